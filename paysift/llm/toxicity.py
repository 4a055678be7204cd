"""Toxicity of whole documents from class-conditional Kneser-Ney language models.

Two models, of toxic and of ordinary documents, give the probability of each byte of a word after
the seven before it. What a class has rarely or never shown falls back to four bytes before it,
and then to shorter contexts whose counts both classes share: in how many different surroundings
an ending occurs in the whole corpus. So unseen forms of a known insult still stand out, and words new to both
classes say nothing.

The difference of the two log-likelihoods is a sum over characters. Three figures of a document,
its difference per character, that of its most toxic word and the number of clearly toxic words,
go through a logistic regression that makes them a probability.

Class counts and the regression come from bounded samples of labelled documents (``SAMPLE``);
the shared counts and all scores cover every document and whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.text import HELD_BYTES, Words, slices, words
from paysift.sources.tables import table

#: Labelled documents: most of each class for the counts, and most for the regression.
SAMPLE = 2000
#: Taken off each count and given to shorter contexts; probability of a character without context.
DISCOUNT, ANY = 0.9, 1 / 64
#: The last five bytes of a gram.
SHORT = (1 << 40) - 1
#: A word is clearly toxic from this difference of log-likelihoods on.
CLEAR = 5.0
#: Words are runs of digits, ASCII letters and characters beyond ASCII.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class Level(NamedTuple):
    """Differences of log-likelihoods for grams of one length, and for contexts before an unknown gram."""

    grams: np.ndarray
    gram_value: np.ndarray
    contexts: np.ndarray
    context_value: np.ndarray


class Model(NamedTuple):
    """Grams of eight and of five bytes, and the regression's weights."""

    long: Level
    short: Level
    weights: np.ndarray


def _grams(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grams of the distinct words, the distinct word of each gram, and the distinct word of each word.

    A gram is a byte with the seven before it, as one number; blanks stand around a word.
    """
    _, first, which = np.unique(found.hash, return_index=True, return_inverse=True)
    length = (found.end - found.start)[first]
    begin = np.concatenate([[0], np.cumsum(length + 8)])
    word = np.repeat(np.arange(len(first)), length)
    within = np.arange(len(word)) - np.repeat(np.cumsum(length) - length, length)
    padded = np.full(begin[-1], 32, np.uint8)
    padded[begin[word] + 7 + within] = found.data[found.start[first][word] + within]
    keys = np.zeros(max(len(padded) - 7, 0), np.int64)
    for k in range(8):
        keys = keys << 8 | padded[k : len(padded) - 7 + k]
    owner = np.repeat(np.arange(len(first)), length + 8)[: len(keys)]
    inside = np.arange(len(keys)) - begin[owner] <= length[owner]
    return keys[inside], owner[inside], which


def _endings(docs: DataFrame, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shared probability of each wanted ending (four bytes) after its first three bytes.

    By continuation counts: the number of different bytes seen before an ending in the corpus.
    """
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(0, np.int64)
        for batch in slices(batches, most=HELD_BYTES):
            keys, _, _ = _grams(words(batch.column("text"), True, SEPARATORS))
            known = np.union1d(known, keys & SHORT)
        yield pa.RecordBatch.from_arrays([pa.array(known)], ["gram"])

    endings = docs.select("text").mapInArrow(distinct, "gram long").distinct() \
                  .groupBy(F.col("gram").bitwiseAND(0xFFFFFFFF).alias("ending")).agg(F.count("*").alias("n"))
    context = F.shiftright("ending", 8)
    spark = docs.sparkSession
    asked = spark.createDataFrame(pa.table({"ending": wanted}))
    totals = endings.groupBy(context.alias("context")).agg(F.sum("n").alias("total"), F.count("*").alias("types"))
    rows = endings.join(F.broadcast(asked), "ending").withColumn("context", context).join(totals, "context") \
                  .select("ending", "n", "total", "types").toArrow()
    ending, n, total, types = (rows.column(c).to_numpy().astype(np.int64) for c in rows.column_names)
    share = (np.maximum(n - DISCOUNT, 0) + DISCOUNT * types * ANY) / total
    order = np.argsort(ending)
    return ending[order], share[order]


def _level(grams: np.ndarray, counts: list[np.ndarray], backoff: list[np.ndarray]) -> tuple[Level, list[np.ndarray]]:
    """Values of sorted grams, and their probability in each class given that of their shorter forms."""
    contexts, where = np.unique(grams >> 8, return_inverse=True)
    given, rest = [], []
    for n, shorter in zip(counts, backoff, strict=True):
        total = np.bincount(where, n, len(contexts))
        left = np.where(total > 0, DISCOUNT * np.bincount(where, n > 0, len(contexts)) / np.maximum(total, 1), 1.0)
        given.append(np.maximum(n - DISCOUNT, 0) / np.maximum(total, 1)[where] + left[where] * shorter)
        rest.append(left)
    return Level(grams, np.log(given[1] / given[0]), contexts, np.log(rest[1] / rest[0])), given


def _levels(counts: pa.Table, docs: DataFrame) -> tuple[Level, Level]:
    """Both levels from (gram, ordinary, toxic) counts."""
    grams = counts.column("gram").to_numpy().astype(np.int64)
    order = np.argsort(grams)
    grams = grams[order]
    both = [counts.column(c).to_numpy().astype(float)[order] for c in ("ordinary", "toxic")]
    short, where = np.unique(grams & SHORT, return_inverse=True)
    endings, share = _endings(docs, np.unique(short & 0xFFFFFFFF))
    shared = share[np.searchsorted(endings, short & 0xFFFFFFFF)]
    lower, given = _level(short, [np.bincount(where, n, len(short)) for n in both], [shared, shared])
    return _level(grams, both, [p[where] for p in given])[0], lower


def _value(level: Level, keys: np.ndarray, shorter: np.ndarray | float) -> np.ndarray:
    at = np.minimum(np.searchsorted(level.grams, keys), len(level.grams) - 1)
    context = np.minimum(np.searchsorted(level.contexts, keys >> 8), len(level.contexts) - 1)
    rest = np.where(level.contexts[context] == keys >> 8, level.context_value[context], 0) + shorter
    return np.where(level.grams[at] == keys, level.gram_value[at], rest)


def _figures(found: Words, model: Model) -> np.ndarray:
    """The regression's inputs, a row for each text."""
    out = np.zeros((found.n_texts, 4))
    out[:, 0] = 1
    if not len(found.hash) or not len(model.long.grams):
        return out
    keys, owner, which = _grams(found)
    value = _value(model.long, keys, _value(model.short, keys & SHORT, 0.0))
    value = np.bincount(owner, value)[which]
    length = np.bincount(found.text, found.end - found.start + 1, found.n_texts)
    out[:, 1] = 10 * np.bincount(found.text, value, found.n_texts) / np.maximum(length, 1)
    first = np.flatnonzero(np.diff(found.text, prepend=-1))
    out[found.text[first], 2] = np.clip(np.maximum.reduceat(value, first), 0, 20) / 5
    out[:, 3] = np.log1p(np.bincount(found.text, value >= CLEAR, found.n_texts))
    return out


def _regression(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method."""
    weights = np.zeros(x.shape[1])
    ridge = penalty * np.diag([0.01] + [1.0] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ weights)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def toxicity_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from ``labels`` (doc_id, toxic 0/1); null labels and ids are left out.

    A third of the labelled documents, by a hash of doc_id, serves the regression and the rest
    the counts, at most ``sample`` of each class there and ``sample`` in all here. Without any
    labelled document every score is 0.5.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = F.xxhash64("doc_id", F.lit("sample"))
    held = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(3)) == 0
    chosen = [labels.where(where).orderBy(drawn, "doc_id").limit(sample).withColumn("counted", F.lit(counted))
              for where, counted in ((~held & (F.col("toxic") == 1), True), (~held & (F.col("toxic") == 0), True), (held, False))]
    chosen = labels.sparkSession.createDataFrame(chosen[0].unionByName(chosen[1]).unionByName(chosen[2]).toArrow())
    texts = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=HELD_BYTES):
            found = words(batch.column("text"), True, SEPARATORS)
            toxic = batch.column("toxic").to_numpy()[found.text] if len(found.text) else np.zeros(0, int)
            keys, owner, which = _grams(found) if len(found.hash) else [np.zeros(0, np.int64)] * 3
            both = np.bincount(which * 2 + toxic, minlength=2 * (which.max(initial=-1) + 1)).reshape(-1, 2)
            grams, at = np.unique(keys, return_inverse=True)
            n = [np.bincount(at, both[owner, k], len(grams)).astype(np.int64) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(grams), *map(pa.array, n)], ["gram", "ordinary", "toxic"])

    counts = texts.where("counted").select("text", F.col("toxic").cast("int")) \
                  .mapInArrow(count, "gram long, ordinary long, toxic long") \
                  .groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).toArrow()
    model = Model(*_levels(counts, docs), np.zeros(4))

    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=HELD_BYTES):
            x = _figures(words(batch.column("text"), True, SEPARATORS), model)
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *(pa.array(x[:, k]) for k in range(4))], list("yabcd"))

    rows = texts.where("not counted").select("text", F.col("toxic").cast("int")) \
                .mapInArrow(figures, "y int, a double, b double, c double, d double").toArrow()
    x = np.stack([rows.column(c).to_numpy() for c in "abcd"], axis=1)
    return model._replace(weights=_regression(x, rows.column("y").to_numpy())) if len(x) else model


def _scores(texts: pa.Array, model: Model) -> np.ndarray:
    x = _figures(words(texts, True, SEPARATORS), model)
    return 1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30)))


def toxicity_scores(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) of every document, 0 to 1. Null and wordless texts get the score of an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=HELD_BYTES):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_scores(batch.column("text"), shared.value))],
                                             ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: Model, threshold: float) -> DataFrame:
    """The rows of ``docs``, as given, whose text scores below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=HELD_BYTES):
            yield batch.filter(pa.array(_scores(batch.column("text"), shared.value) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: Column) -> Column:
    """The quarter of the labels that is kept for measuring: crc32 of the id as text leaves 2 over 4."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, base_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity scores of all documents, learnt from three quarters of the labels."""
    docs = table(spark, base_dir, "documents")
    model = toxicity_model(docs, table(spark, base_dir, "labels").where(~held_out(F.col("doc_id"))))
    return toxicity_scores(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                               (F.col("score") >= threshold).cast("int").alias("predicted"))
