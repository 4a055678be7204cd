"""The source mixture against targets found by repeated sharing."""

import re

import pytest

from paysift.llm.mixture import cycled_weights, mixed_documents, source_mixture
from paysift.sources.tables import table


def shares(sizes):
    """Targets by giving out what full sources leave until none is above three times its size."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: k % 3 + 1 for k, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(3 * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in order if s not in full)
        target = {s: 3.0 * sizes[s] if s in full else rest * weight[s] / open_weight for s in order}
        above = {s for s in order if target[s] > 3 * sizes[s] + 1e-6}
        if not above:
            return target
        full |= above


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    rows = [(i, "w " * (i % 37), None if i % 11 == 0 else f"s{i % 7}", "x") for i in range(900)]
    rows += [(1000, None, "s1", "x"), (1001, "", "empty", "x"), (1002, "a b\nc", "é", None), (1003, "w " * 30_000, "Z", "x")]
    base = str(tmp_path_factory.mktemp("odd"))
    spark.createDataFrame(rows, "doc_id long, text string, source string, size string").write.parquet(f"{base}/documents.parquet")
    return base


@pytest.mark.parametrize("which", ["small", "odd"])
def test_targets_are_met(spark, request, which):
    base = request.getfixturevalue(which)
    docs = {r.doc_id: r for r in table(spark, base, "documents").collect()}
    sizes = {}
    for r in docs.values():
        sizes[r.source] = sizes.get(r.source, 0) + words(r.text)
    want = shares(sizes)
    got = source_mixture(spark, base).collect()
    assert sorted(r.doc_id for r in got) == sorted(docs)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        source = docs[r.doc_id].source
        assert r["size"] == words(docs[r.doc_id].text) and 0 <= r.taken <= 3 * r["size"]
        assert r.source_size == sizes[source] and r.target == pytest.approx(want[source])
        taken[source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)
    assert sorted(source_mixture(spark, base).collect()) == sorted(got)


def test_mixed_texts(spark, odd):
    docs = table(spark, odd, "documents")
    mixed = mixed_documents(docs, cycled_weights(docs)).collect()
    taken = {r.doc_id: r.taken for r in source_mixture(spark, odd).collect() if r.taken}
    counted = {}
    for r in mixed:
        counted[r.doc_id] = counted.get(r.doc_id, 0) + words(r.text)
    assert counted == taken
    assert set(mixed[0].asDict()) == set(docs.columns)


def test_repeated_ids_keep_their_own_sums(spark, tmp_path):
    rows = [(1, "a b c", "s"), (1, "a b c", "s"), (None, "d e", "s"), (None, "f", "s")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted((r["size"], r.taken) for r in source_mixture(spark, str(tmp_path)).collect()) == [(1, 1), (2, 2), (3, 3), (3, 3)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixed_documents(docs, cycled_weights(docs)).collect() == []
