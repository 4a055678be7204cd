"""Benchmark contamination against a plain search for every window."""

import hashlib
import random
import re

from paysift.llm.decontaminate import benchmark_contamination, contamination, without_benchmark_passages, without_contaminated
from paysift.sources.tables import table


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, size=13):
    windows = {}
    for item, text in items:
        ws = split(text)
        for k in range(max(1, len(ws) - size + 1)) if ws else []:
            windows.setdefault(tuple(ws[k : k + size]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    for i, text in docs:
        ws, hit, found = split(text), set(), set()
        for n in lengths:
            for k in range(len(ws) - n + 1):
                if tuple(ws[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[tuple(ws[k : k + n])]
        yield i, len(ws), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(ws), hit


def made_up():
    rng = random.Random(2)
    word = lambda: rng.choice(["a", "B", "c1", "É", "ß", "日"])
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([1, 3, 3, 12, 13, 14, 40, 40])][1:]
    items += [(9, None), (10, ""), (11, "..."), (12, items[4][1])]
    docs = [(i, rng.choice([" ", ", ", "-"]).join(word() for _ in range(rng.choice([2, 12, 30, 90])))) for i in range(60)]
    docs += [(100 + i, f"x{i}. {items[i][1].upper() if i % 2 else items[i][1]}! " + "y " * 40 * i) for i in range(7)]
    return docs + [(200, None), (201, ""), (202, "?!"), (203, "z " * 30_000 + items[6][1])], items


def test_matches_plain_search(spark):
    docs, items = made_up()
    df = spark.createDataFrame([(*r, 1, 2) for r in docs], "doc_id long, text string, item_id int, length int").repartition(4)
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = {r[0]: r[1:5] for r in plain(docs, items)}
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in contamination(df, bench).collect()}
    assert got == want
    assert sorted(r.doc_id for r in without_contaminated(df, bench).collect()) == sorted(i for i in want if not want[i][3])
    hits = {r[0]: r[5] for r in plain(docs, items)}
    for r in without_benchmark_passages(df, bench).collect():
        words = split(dict(docs)[r.doc_id])
        assert split(r.text) == [w for k, w in enumerate(words) if k not in hits[r.doc_id]]


def test_whole_table(spark, small):
    docs, items = ([tuple(r) for r in table(spark, small, t).select(i, "text").collect()]
                   for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    want = sorted((i, n, hit, len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), bad)
                  for i, n, hit, found, bad, _ in plain(docs, items))
    assert sorted(map(tuple, benchmark_contamination(spark, small).collect())) == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.contaminated for r in contamination(docs, none).collect()] == [False]
    assert contamination(docs.limit(0), none).collect() == []


def test_missing_and_repeated_ids(spark):
    item = " ".join(f"w{k}" for k in range(15))
    rows = [(None, item), (None, item), (None, "clean text"), (None, None), (1, item), (1, item), (2, "other " * 300 + item)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, document string").repartition(3)
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = sorted((r.doc_id or 0, r.n_hit, r.contaminated) for r in contamination(docs, bench).collect())
    assert got == [(0, 0, False), (0, 0, False), (0, 15, True), (0, 15, True), (1, 15, True), (1, 15, True), (2, 15, False)]
    assert sorted((r.doc_id or 0, r.text or "") for r in without_contaminated(docs, bench).collect()) == [(0, ""), (0, "clean text"), (2, rows[-1][1])]
    left = without_benchmark_passages(docs, bench)
    assert left.columns == docs.columns and sorted(len(split(r.text)) for r in left.collect()) == [0, 0, 0, 0, 0, 2, 300]


def test_any_column_name_may_stand_beside_the_id(spark):
    from paysift.llm.rows import without_ids
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "doc_id long, _gone string")
    left = without_ids(docs, docs.where("doc_id = 1"))
    assert sorted(left.collect(), key=str) == sorted(docs.where("doc_id is null or doc_id = 2").collect(), key=str) and left.columns == docs.columns
