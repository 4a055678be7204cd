"""From raw documents to a training mix, stage by stage.

``STAGES`` lists the stages in order. Each takes (spark, docs, data_folder) and returns a
DataFrame with the columns of ``docs``; ``run`` writes each result as Parquet to the shared work
folder and hands it to the next stage. The data folder holds the tables documents, labels and
benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm import decontaminate, mixture, personal, setjoin, toxicity
from paysift.llm.rows import one_row_each, without_ids
from paysift.session import cut_lineage, release
from paysift.sources.tables import table

#: Documents with this toxicity or more go.
TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the language models do not take for toxic."""
    labels = table(spark, base_dir, "labels").where(~toxicity.held_out(F.col("doc_id")))
    return toxicity.without_toxic(docs, toxicity.toxicity_model(docs, labels), TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles: the one with the smallest id.

    Rows with the same id are one document, of which the longest text stays.
    """
    return one_row_each(without_ids(docs, setjoin.near_duplicates(docs).where("component_id < doc_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents of which less than a twentieth also stands in the benchmark."""
    return decontaminate.without_contaminated(docs, table(spark, base_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    masked = personal.without_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The training mix in its order; documents of sources that are to weigh more come up to three times."""
    return mixture.mixed_documents(docs, mixture.cycled_weights(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        earlier, docs = docs, cut_lineage(stage(spark, docs, base_dir), name.replace(" ", "-"))
        release(earlier)
    return docs
