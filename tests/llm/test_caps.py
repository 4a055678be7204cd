"""Near-duplicate vectors against a comparison of all pairs."""

import numpy as np
import pyarrow as pa

from paysift.llm import caps
from paysift.sources.tables import table


def plain(rows, cosine=0.93):
    good = [(i, label, np.array(v, float)) for i, v, label in rows
            if label is not None and v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    links = {i: set() for i, _, _ in rows}
    for label in {x[1] for x in good}:
        ids = [i for i, own, _ in good if own == label]
        x = np.stack([v / np.linalg.norm(v) for _, own, v in good if own == label])
        for a, b in zip(*np.nonzero(x @ x.T >= cosine), strict=True):
            if a != b:
                links[ids[a]].add(ids[b])
    return links


def components(links):
    out = {}
    for i in sorted(links):
        todo = [i]
        while todo:
            j = todo.pop()
            if j not in out:
                out[j] = i
                todo += links[j]
    return out


def made_up(dims=24):
    """Clusters of very different sizes around random centres, with odd vectors between them."""
    rng = np.random.default_rng(8)
    vectors = []
    for size in [1] * 150 + [2] * 40 + [5] * 10 + [150]:
        centre = rng.standard_normal(dims)
        vectors += [(centre + rng.standard_normal(dims) * 0.12 * rng.random()).tolist() for _ in range(size)]
    vectors += [vectors[-1]] * 5 + [(2 * np.array(vectors[0])).tolist()]
    rows = [(i, v, int(rng.integers(2)) if i % 40 else None) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * dims, [None] + [1.0] * (dims - 1), [float("nan")] * dims, [float("inf")] * dims]
    return rows + [(1000 + i, v, 0) for i, v in enumerate(odd)]


def test_recall_and_no_false_links(spark, monkeypatch):
    rows = made_up()
    want = plain(rows)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(4)
    for block in (caps.BLOCK, 16):
        monkeypatch.setattr(caps, "BLOCK", block)
        got = {r.vec_id: r for r in caps.near_vectors(df).collect()}
        assert got.keys() == want.keys()
        assert all(got[i].n_links <= len(want[i]) for i in want)
        assert sum(r.n_links for r in got.values()) >= 0.97 * sum(map(len, want.values()))
        same = components(want)
        assert sum(got[i].component_id == same[i] for i in want) >= 0.97 * len(want)
        assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_recall_just_above_the_least_cosine(spark):
    """500 planted pairs among 20,000 vectors of one label, where caps are small."""
    rng = np.random.default_rng(5)
    x = rng.standard_normal((20_000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    for k, cosine in enumerate(np.linspace(0.931, 0.95, 500)):
        away = x[2 * k + 1] - (x[2 * k + 1] @ x[2 * k]) * x[2 * k]
        x[2 * k + 1] = cosine * x[2 * k] + np.sqrt(1 - cosine**2) * away / np.linalg.norm(away)
    vectors = pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, 64, dtype=np.int32)), pa.array(x.ravel().astype(np.float32)))
    df = spark.createDataFrame(pa.table({"vec_id": np.arange(len(x)), "embedding": vectors, "label": np.zeros(len(x), np.int32)}))
    got = {r.vec_id: r for r in caps.near_vectors(df.repartition(8)).where("n_links > 0").collect()}
    assert all(i < 1000 and r.n_links == 1 and r.component_id == i - i % 2 for i, r in got.items())
    assert len(got) >= 0.99 * 1000, len(got)


def test_whole_table(spark, data_root):
    base = f"{data_root}/sf0.1"
    rows = [(r.vec_id, list(r.embedding), r.label) for r in table(spark, base, "embeddings").collect()]
    want = plain(rows)
    got = {r.vec_id: r.n_links for r in caps.near_duplicate_vectors(spark, base).collect()}
    assert len(got) == len(rows)
    assert sum(got.values()) >= 0.97 * sum(map(len, want.values()))


def test_empty_table(spark):
    assert caps.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


def test_rows_without_id(spark):
    rows = [(None, 1, [1.0, 0.0]), (None, 1, [1.0, 0.01]), (4, 1, [1.0, 0.0]), (5, 1, [1.0, 0.01]), (None, None, None)]
    got = caps.near_vectors(spark.createDataFrame(rows, "vec_id long, label long, embedding array<double>")).collect()
    assert sorted(map(tuple, got), key=repr) == [(4, 1, 4, True), (5, 1, 4, False)] + [(None, 0, None, False)] * 3
