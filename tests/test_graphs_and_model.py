"""Connected components against union-find, alerts against brute force, model quality."""

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from paysift.operators.graph import connected_components
from paysift.plans import clusters
from paysift.sources import tables


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000, 1000 + i) for i in range(1, 50)]
    edges = spark.createDataFrame(chain + star, "src long, dst long")
    got = {r.id: r.component for r in connected_components(edges).collect()}
    assert all(got[i] == 0 for i in range(201))
    assert all(got[1000 + i] == 1000 for i in range(50))


def test_components_of_paths_in_any_order(spark):
    shuffled = random.Random(4).sample(range(300), 300)
    for k, path in enumerate((list(range(300, 0, -1)), shuffled, [0, *range(299, 0, -1)])):
        edges = spark.createDataFrame(list(zip(path, path[1:])), "src long, dst long")
        assert {(r.id, r.component) for r in connected_components(edges).collect()} == {(i, min(path)) for i in path}, k


def test_identity_clusters_match_union_find(spark, small):
    s = pd.read_parquet(f"{small}/txn_store.parquet")
    comp = _union_find([("e:" + e, "p:" + p) for e, p in zip(s.email, s.phone_number)])
    emails = {k[2:]: v[2:] for k, v in comp.items() if k.startswith("e:")}
    sizes = pd.Series(list(emails.values())).value_counts()
    want = {e: (c, sizes[c]) for e, c in emails.items() if sizes[c] >= 2}
    got = {r.email: (r.cluster_id, r.cluster_size) for r in clusters.identity_clusters(spark, small).collect()}
    assert got == want


def test_hotspot_regions_match_union_find(spark, data_root):
    base = f"{data_root}/sf0.01"
    from paysift.plans.geo import failure_hotspots
    cells = [(r.grid_lat, r.grid_lon, r.failed_transaction_count)
             for r in failure_hotspots(spark, base).collect() if r.grid_lat is not None]
    idx = {(round(a / 1.5), round(b / 1.5)): (a, b, n) for a, b, n in cells}
    pairs = [(k, k) for k in idx] + [(k, (k[0] + dy, k[1] + dx)) for k in idx for dy in (-1, 0, 1) for dx in (-1, 0, 1)
                                     if (k[0] + dy, k[1] + dx) in idx]
    comp = _union_find(pairs)
    got = {(r.grid_lat, r.grid_lon): r for r in clusters.hotspot_regions(spark, base).collect()}
    assert len(got) == len(idx)
    for k, (a, b, _) in idx.items():
        members = [m for m in idx if comp[m] == comp[k]]
        region = min(idx[m][:2] for m in members)
        row = got[(a, b)]
        assert (row.region_lat, row.region_lon) == region
        assert row.region_cells == len(members)
        assert row.region_failures == sum(idx[m][2] for m in members)


def test_failure_clusters_cover_every_failed_point(spark, small):
    out = clusters.failure_clusters(spark, small)
    failed = tables.store(spark, small).where((F.col("status") == "Failed") & F.col("lat").isNotNull()
                                              & F.col("lon").isNotNull())
    assert out.count() == failed.count()
    sizes = out.where(F.col("cluster_id").isNotNull()).groupBy("cluster_id", "cluster_failures").count().collect()
    assert all(r["count"] == r.cluster_failures for r in sizes)
