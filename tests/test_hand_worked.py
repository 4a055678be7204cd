"""Location queries on a stored table of a few made-up rows whose results are known."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from paysift.plans import geo
from paysift.sources import tables

#: transaction_id, email, created_at, lat, lon, status
ROWS = [
    ("t1", "a@x.in", "2026-01-01 00:00:00", 0.0, 0.0, "Failed"),
    ("t2", "a@x.in", "2026-01-01 00:00:00", 0.0, 0.0, "Failed"),
    ("t3", "a@x.in", "2026-01-02 00:00:00", 1.0, 0.0, "Failed"),
    ("t4", "a@x.in", None, 0.0, 0.0, "Success"),
    ("t5", "b@x.in", "2026-01-03 00:00:00", None, 0.0, "Failed"),
    *((f"u{k}", f"{k}@x.in", "2026-01-04 00:00:00", 45.0, 90.0, "Failed") for k in range(9)),
]


@pytest.fixture(scope="module")
def stored(spark, small, tmp_path_factory):
    schema = tables.store(spark, small).schema
    made = spark.createDataFrame(ROWS, "transaction_id string, email string, created_at string, lat double, lon double, status string")
    folder = str(tmp_path_factory.mktemp("stored"))
    made.select(*((F.col(f.name) if f.name in made.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema)) \
        .write.parquet(f"{folder}/txn_store.parquet")
    return folder


def test_ordered_pairs_need_two_different_times(spark, stored):
    pairs = {(r.first_id, r.second_id) for r in geo.ordered_pair_join(spark, stored).collect()}
    assert pairs == {("t1", "t3"), ("t2", "t3")}


def test_ordered_pairs_match_all_pairs(spark, small):
    rows = [r for r in tables.store(spark, small).select("email", "created_at", "transaction_id").collect() if r.created_at and r.email]
    by_user = {}
    for r in rows:
        by_user.setdefault(r.email, []).append(r)
    expected = Counter((a.transaction_id, b.transaction_id) for own in by_user.values() for a in own for b in own
                       if a.created_at < b.created_at)
    assert Counter((r.first_id, r.second_id) for r in geo.ordered_pair_join(spark, small).collect()) == expected


def test_distances_to_both_points(spark, stored):
    got = {r.transaction_id: r for r in geo.geo_distance(spark, stored, (0.0, 1.0), (0.0, 180.0)).collect()}
    assert "t5" not in got and len(got) == len(ROWS) - 1
    assert got["t1"].dist_ref == pytest.approx(111319.491, abs=1e-3)
    assert got["t1"].dist_antipode == pytest.approx(20003931.459, abs=1e-3)
    assert geo.geo_distance(spark, stored, (0.0, 0.0)).where("transaction_id = 't3'").first().dist_ref \
        == pytest.approx(110574.389, abs=1e-3)


def test_sample_holds_up_to_k_of_each_cell(spark, stored):
    rows = geo.sampled_failure_audit(spark, stored, k=5).collect()
    assert len({r.transaction_id for r in rows}) == len(rows)
    far = [r for r in rows if r.transaction_id.startswith("u")]
    assert len(far) == 5 and {(r.grid_lat, r.grid_lon) for r in far} == {(45.0, 90.0)}
    assert {r.transaction_id for r in rows} >= {"t1", "t2", "t3"}
