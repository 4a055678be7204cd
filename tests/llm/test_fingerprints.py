"""Fingerprints against a plain walk, edit distances against the usual table, near copies against all pairs."""

import random

import numpy as np
from pyspark.sql import functions as F

from paysift.llm import fingerprints as fp


def plain_walk(text):
    step, left = 0, []
    for byte in text:
        step += int(fp._STAYS[(step % fp.PERIOD << 8) + byte])
        left.append(step)
    at = [next(k for k, end in enumerate(left) if end > s) for s in fp.STEPS[fp.STEPS < step]]
    return step, [int.from_bytes(text[k : k + fp.SHOWN].ljust(fp.SHOWN, b"\0"), "little") for k in at]


def test_pieces_give_the_plain_walk():
    rng = random.Random(2)
    texts = [b"", b"a", b"ab" * 4000, bytes(9000)] + [bytes(rng.choice(b"abcde \xc3\xa9") for _ in range(rng.choice([5, 60, 4096, 4097, 30000]))) for _ in range(30)]
    total, samples, _, shown = fp.walks(texts)
    got = [(int(t), list(map(int, s))) for t, s in zip(total, np.split(shown, np.cumsum(samples)[:-1]))]
    assert got == [plain_walk(t) for t in texts]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        now = [i]
        for j, y in enumerate(b, 1):
            now.append(min(now[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = now
    return row[-1]


def edited(rng, text, edits):
    letters = list(text)
    for _ in range(edits):
        k = rng.randrange(len(letters) + 1)
        letters[k : k + rng.randrange(2)] = rng.choice(["", "x", "é"])
    return "".join(letters)


def test_edit_distance():
    rng = random.Random(3)
    for _ in range(400):
        a = "".join(rng.choice("abé") for _ in range(rng.randrange(14)))
        b = edited(rng, a, rng.randrange(6))
        for most in range(7):
            assert fp.edit_distance_within(a, b, most) == fp._near(a, b, most) == (distance(a, b) <= most)


def test_likeness_falls_with_edits(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(500)]
    text = " ".join(rng.choice(words) for _ in range(700))
    other = " ".join(rng.choice(words) for _ in range(700))
    rows = [(text, text), (text, edited(rng, text, 3)), (text, text[: len(text) // 2] + other[len(text) // 2 :]), (text, other), (None, ""), ("", text)]
    df = fp.with_fingerprints(spark.createDataFrame(rows, "a string, b string"), {"a": "x", "b": "y"})
    same, near, half, far, empty, none = [r[0] for r in df.select(fp.likeness("x", "y")).collect()]
    assert same == empty == 1 and near > half + 0.2 and half > far + 0.2 and 0.1 > far and none == 0


def test_near_copies(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(5)) for _ in range(300)]
    texts, family = [], []
    for length in (12, 40, 150, 900):
        for _ in range(8):
            base = " ".join(rng.choice(words) for _ in range(length))
            for copy in range(6):
                texts.append(edited(rng, base, copy * len(base) // 200))
                family.append(base)
    order = list(range(len(texts)))
    rng.shuffle(order)
    rows = [(k, texts[o], "x") for k, o in enumerate(order)]
    docs = spark.createDataFrame(rows + [(900, None, ""), (901, "", ""), (902, "Yes.", ""), (None, texts[order[0]], "")], "doc_id long, text string, digest string")
    got = {r.doc_id: r.component_id for r in fp.near_copies(docs.repartition(3)).collect()}
    assert got[900] == got[901] == 900 and got[902] == 902 and got[None] == got[0]
    first = {}
    for k, o in enumerate(order):
        first.setdefault(family[o], k)
    right = sum(got[k] == first[family[o]] for k, o in enumerate(order))
    assert all(family[order[got[k]]] == family[o] for k, o in enumerate(order))  # no false link
    assert right > 0.95 * len(order)
    assert fp.near_copies(docs.where(F.lit(False))).collect() == []
