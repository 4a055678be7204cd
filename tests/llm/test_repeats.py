"""Removal of repeated passages against a plain search for every passage."""

import hashlib
import random

from paysift.llm.repeats import remove_repeats, repeated_passages_removed
from paysift.sources.tables import table


def plain(rows, size=13):
    """(doc_id, n_words, n_removed, text) by looking up every passage of every document."""
    first = {}
    split = [(i, (t or "").encode().split()) for i, t in rows]
    for i, ws in split:
        for k in range(len(ws) - size + 1):
            key = tuple(ws[k : k + size])
            first[key] = min(first.get(key, i), i)
    for i, ws in split:
        gone = set()
        for k in range(len(ws) - size + 1):
            if first[tuple(ws[k : k + size])] < i:
                gone.update(range(k, k + size))
        yield i, len(ws), len(gone), b" ".join(w for k, w in enumerate(ws) if k not in gone).decode()


def test_matches_plain_search(spark):
    rng = random.Random(5)
    vocabulary = ["a", "b", "é", "dd d"]
    passage = " ".join(rng.choices(vocabulary, k=30))
    rows = [(i, rng.choice(["\n", "  "]).join(rng.choices(vocabulary, k=rng.choice([3, 12, 13, 14, 60]))))
            for i in range(60)]
    rows += [(100 + i, f"{i} {passage} {i}") for i in range(40)]
    rows += [(200, None), (201, ""), (202, " \t "), (203, passage), (203, passage), (204, "x " * 40_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for extra in ({}, {"group_suffixes": 50, "block_bytes": 500}):
        got = sorted((r.doc_id, r.n_words, r.n_removed, r.text) for r in remove_repeats(docs, **extra).collect())
        assert got == sorted(plain(rows))


def test_whole_table(spark, small):
    rows = [(r.doc_id, r.text) for r in table(spark, small, "documents").collect()]
    want = sorted((i, n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, n, gone, text in plain(rows))
    assert sorted(map(tuple, repeated_passages_removed(spark, small).collect())) == want


def test_empty_table_and_missing_id(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, block string")
    assert remove_repeats(empty).collect() == []
    words = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(None, words), (7, words)], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in remove_repeats(docs).collect()} == {None: 20, 7: 0}
