"""Near-duplicate components against a comparison of all pairs."""

import random
import re

from paysift.llm.setjoin import near_duplicate_components, near_duplicates
from paysift.sources.tables import table


def plain(rows, size, percent):
    sets = {}
    for i, text in rows:
        ws = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(ws[k : k + size]) for k in range(len(ws) - size + 1)} if len(ws) >= size else {tuple(ws)}
        sets[i] = runs if ws else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return sorted((i, len(sets[i]), find(i)) for i in ids)


def test_matches_all_pairs(spark):
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefgh") + rng.choice(["", "X", "é"])
    rows = []
    for length in (1, 3, 4, 9, 40, 150):
        for _ in range(6):
            base = [word() for _ in range(length)]
            for _ in range(9):
                copy = list(base)
                for _ in range(rng.choice([0, 1, 1, 2, length // 20])):
                    copy[rng.randrange(length)] = word()
                rows.append((" ".join(copy + [word()] * rng.choice([0, 0, 1]))))
    rows += [None, "", " \n ", "A b", "a B"]
    rng.shuffle(rows)
    rows = list(enumerate(rows))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    for size, percent in ((4, 85), (5, 80), (1, 60)):
        assert sorted(map(tuple, near_duplicates(docs, size, percent).collect())) == plain(rows, size, percent)


def test_whole_table(spark, small):
    rows = [(r.doc_id, r.text) for r in table(spark, small, "documents").collect()]
    assert sorted(map(tuple, near_duplicate_components(spark, small).collect())) == plain(rows, 4, 85)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string, n int, key int")).collect() == []
