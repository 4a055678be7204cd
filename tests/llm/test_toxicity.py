"""Toxicity scores on held-out labels and on odd rows. The texts written here are made up for the test."""

import random

from pyspark.sql import functions as F

from paysift.llm.toxicity import document_toxicity, toxicity_model, toxicity_scores
from paysift.sources.tables import table


def test_held_out_accuracy(spark, data_root):
    base = f"{data_root}/sf0.1"
    rows = document_toxicity(spark, base).where("held_out").join(table(spark, base, "labels"), "doc_id").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == y] for y in (1, 0))
    above = sum((a > b) + (a == b) / 2 for a in toxic for b in clean) / len(toxic) / len(clean)
    assert above >= 0.94
    found = [r.toxic for r in rows if r.predicted]
    assert sum(found) >= 0.8 * len(toxic) and sum(found) >= 0.8 * len(found)


def test_unseen_forms_and_odd_rows(spark):
    rng = random.Random(1)
    plain = lambda n: [rng.choice(["la", "mi", "so"]) + rng.choice(["re", "do", "fa", "ti"]) for _ in range(n)]
    ending = ["", "er", "ing", "ed", "ish", "ly", "est"]
    rows = []
    for i in range(400):
        words = plain(40)
        if i % 4 == 0:
            words[rng.randrange(40)] = "grumwort" + rng.choice(ending[:5])
        rows.append((i, " ".join(words), i % 4 == 0))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows] + [(None, 1), (5, None), (7, 0)], "doc_id long, toxic int")
    model = toxicity_model(docs, labels)
    odd = spark.createDataFrame([(1, "lare GRUMWORTest mido"), (2, None), (3, ""), (4, " ... "), (5, "mido " * 50_000), (None, "sore"), (6, "x" * 100_000)],
                                "doc_id long, text string")
    got = {r.doc_id: r.score for r in toxicity_scores(odd, model).collect()}
    assert got[1] > 0.5 and len(got) == 7
    assert got[2] == got[3] == got[4] < 0.3 and got[5] < 0.3 and all(0 <= s <= 1 for s in got.values())


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in toxicity_scores(docs, toxicity_model(docs, none)).collect()] == [0.5]
    empty = docs.where(F.lit(False))
    assert toxicity_scores(empty, toxicity_model(empty, none)).collect() == []
