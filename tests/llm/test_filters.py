"""Filter orders against running the filters one after another."""

import random
import re
from collections import Counter
from itertools import permutations

from paysift.llm.filters import failure_masks, filter_interactions, filter_orders, level_swaps
from paysift.sources.tables import table


def test_level_swaps_reach_every_order():
    for n in (1, 2, 3, 4, 5):
        order = list(range(n))
        seen = [tuple(order)]
        for at in level_swaps(n):
            order[at], order[at + 1] = order[at + 1], order[at]
            seen.append(tuple(order))
        assert sorted(seen) == sorted(permutations(range(n)))


def failures(docs):
    """doc_id, source and the letters of the filters that each text fails."""
    first = {}
    for i, _, text in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    for i, source, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield i, source or "", "".join(letter for letter, bad in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search(r"[#$%&*|]", text),
            "E": text in first and (i is None or i > first[text])}.items() if bad)


def one_by_one(docs, labels):
    checked = list(failures(docs))
    removals = Counter()
    rows = []
    for part in {p for _, p, _ in checked}:
        mine = [(i, f) for i, p, f in checked if p == part]
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, letter in enumerate(order, 1):
                gone = [(i, f) for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                removals[part, letter] += len(gone)
                rows.append((part, order, step, len(left), len(gone), sum(letter in f for _, f in mine) - len(gone),
                             sum(f == letter for _, f in mine), sum(labels.get(i, (0, 0))[0] == 1 for i, _ in gone),
                             sum(labels.get(i, (0, 0))[1] == 1 for i, _ in gone)))
    return sorted((*r, removals[r[0], r[1][r[2] - 1]]) for r in rows)


def test_whole_table(spark, small):
    docs = [(r.doc_id, r.source, r.text) for r in table(spark, small, "documents").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in table(spark, small, "labels").collect()}
    assert sorted(map(tuple, filter_interactions(spark, small).collect())) == one_by_one(docs, labels)


def test_odd_rows(spark):
    rng = random.Random(5)
    texts = [None, "", " \t", "a" * 300, "A b c", "$", " ".join("w%d" % k for k in range(250)), "é " * 210, "x y " * 220]
    docs = [(rng.choice([None, 1, 2, *range(3, 60)]), rng.choice([None, "", "web", "books"]), rng.choice(texts)) for _ in range(80)]
    docs = list({d[0]: d for d in docs}.values()) + [(None, "web", "$"), (None, "books", "")]
    labels = {1: (1, None), 2: (0, 1), 5: (None, None), 7: (1, 1), 99: (1, 1)}
    rows = spark.createDataFrame([(s, i, t, 7) for i, s, t in docs], "source string, doc_id long, text string, mask int")
    marks = spark.createDataFrame([(i, *v, "x") for i, v in labels.items()] + [(None, 1, 1, "x")], "doc_id long, quality int, toxic int, part string")
    got = filter_orders(failure_masks(rows.repartition(3), marks), "ABCDE", ["good", "toxic"])
    assert sorted(map(tuple, got.collect())) == one_by_one(docs, labels)
    assert filter_orders(failure_masks(rows.limit(0), marks), "ABCDE", ["good", "toxic"]).collect() == []
