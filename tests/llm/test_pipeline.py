"""The whole corpus pipeline on the small tables."""

import importlib

from paysift.sources.tables import table


def test_stages(spark, small):
    pipeline = importlib.import_module("corpus_pipeline")
    docs = table(spark, small, "documents")
    last = pipeline.run(spark, small)
    assert last.columns == docs.columns
    ids = [r.doc_id for r in last.select("doc_id").collect()]
    assert ids and max(map(ids.count, set(ids))) <= 3
    kept = pipeline.drop_near_duplicates(spark, docs.unionByName(docs), small)
    assert kept.select("doc_id").distinct().count() == pipeline.drop_near_duplicates(spark, docs, small).count()
    assert kept.count() == kept.select("doc_id").distinct().count()
    for name, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), small).count() == 0, name


def test_rows_with_null_and_repeated_ids(spark, small):
    """The address is made up for the test."""
    pipeline = importlib.import_module("corpus_pipeline")
    rows = [(None, "write to a@b.example now", "s"), (None, "other words without an id", "s"), (7, "mine is c@d.example", "s"), (7, "mine is c@d.example", "s"),
            (8, None, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    masked = pipeline.mask_personal_data(spark, docs, small)
    texts = ["mine is [email]", "mine is [email]", "other words without an id", "write to [email] now"]
    assert sorted(r.text for r in masked.where("text is not null").collect()) == texts and masked.count() == 5
    assert sorted(r.text for r in pipeline.mix_sources(spark, masked, small).collect()) == texts
    kept = pipeline.drop_near_duplicates(spark, docs, small).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["7", "8", "None", "None"]
