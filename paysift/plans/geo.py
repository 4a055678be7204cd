"""Location jobs: points, grid cells, failure hotspots and far-apart transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.functions import geo as G
from paysift.operators import pairs as P
from paysift.operators import relational as R
from paysift.sources import tables

CELL_DEGREES = G.DEFAULT_CELL_DEGREES
FAR_METRES = 5000.0
REFERENCE_POINT = (20.0, 78.0)       # (lat, lon) used by the distance report
REFERENCE_ANTIPODE = (-20.0, -102.0)


def _with_cells(df: DataFrame, cell_degrees: float) -> DataFrame:
    """Add cell_lat/cell_lon indices of the snapped point (both NULL for a NULL point)."""
    pt = G.point("lon", "lat")
    return df.withColumn("_pt", pt) \
        .withColumn("cell_lat", G.grid_index(F.col("_pt.lat"), cell_degrees)) \
        .withColumn("cell_lon", G.grid_index(F.col("_pt.lon"), cell_degrees)) \
        .drop("_pt")


def _grid_degrees(df: DataFrame, cell_degrees: float) -> DataFrame:
    return df.withColumn("grid_lat", G.grid_coordinate("cell_lat", cell_degrees)) \
             .withColumn("grid_lon", G.grid_coordinate("cell_lon", cell_degrees))


def _hotspot_order():
    return [F.col("failed_transaction_count").desc(), F.col("grid_lat").asc_nulls_first(),
            F.col("grid_lon").asc_nulls_first()]


# ---------------------------------------------------------------- points and cells

def geo_point(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored transaction's folded WGS84 point as double degrees."""
    s = tables.store(spark, base_dir).withColumn("_pt", G.point("lon", "lat"))
    return s.select("transaction_id", F.col("_pt.lon").cast("double").alias("point_lon"),
                    F.col("_pt.lat").cast("double").alias("point_lat"))


def geo_snap_to_grid(spark: SparkSession, base_dir: str, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """Nearest grid node indices of each stored transaction with a point."""
    s = _with_cells(tables.store(spark, base_dir), cell_degrees)
    return s.where(F.col("cell_lat").isNotNull()).select("transaction_id", "cell_lat", "cell_lon")


def geo_cell_coordinates(spark: SparkSession, base_dir: str, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """Distinct occupied cells with their node coordinates in degrees."""
    cells = geo_snap_to_grid(spark, base_dir, cell_degrees).select("cell_lat", "cell_lon").distinct()
    return _grid_degrees(cells, cell_degrees)


def count_by_cell(spark: SparkSession, base_dir: str, threshold: int = 2,
                  cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """Rows per grid cell (NULL point = one NULL cell), kept above ``threshold``."""
    s = _with_cells(tables.store(spark, base_dir), cell_degrees)
    return R.count_above(s, ["cell_lat", "cell_lon"], threshold, "row_count")


def failure_hotspots_frame(store: DataFrame, threshold: int = 2, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    failed = _with_cells(R.with_status(store, "Failed"), cell_degrees)
    counts = R.count_above(failed, ["cell_lat", "cell_lon"], threshold, "failed_transaction_count")
    out = _grid_degrees(counts, cell_degrees).select("grid_lat", "grid_lon", "failed_transaction_count")
    return R.ranked(out, _hotspot_order())


def failure_hotspots(spark: SparkSession, base_dir: str, threshold: int = 2,
                     cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """Cells with more than ``threshold`` failed transactions, busiest first."""
    return failure_hotspots_frame(tables.store(spark, base_dir), threshold, cell_degrees)


def failure_hotspots_monthly(spark: SparkSession, base_dir: str, threshold: int = 2,
                             cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """Failure hotspots per calendar month of transaction time."""
    s = R.with_status(tables.store(spark, base_dir), "Failed").where(F.col("created_at").isNotNull())
    s = _with_cells(s, cell_degrees).withColumn("month", F.trunc(F.to_date("created_at"), "month"))
    counts = R.count_above(s, ["month", "cell_lat", "cell_lon"], threshold, "failed_transaction_count")
    return _grid_degrees(counts, cell_degrees).select("month", "grid_lat", "grid_lon", "failed_transaction_count")


def cell_failure_rates(spark: SparkSession, base_dir: str, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """All and failed rows per cell, and the failed share."""
    s = _with_cells(tables.store(spark, base_dir), cell_degrees)
    out = s.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count(F.when(F.col("status") == "Failed", F.lit(1))).alias("failed_count"),
    )
    out = _grid_degrees(out, cell_degrees)
    return out.select("grid_lat", "grid_lon", "txn_count", "failed_count",
                      (F.col("failed_count") / F.col("txn_count")).alias("failed_share"))


def sampled_failure_audit(spark: SparkSession, base_dir: str, k: int = 5, seed: int = 42,
                          cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """A reproducible uniform sample of up to ``k`` failed transactions per cell.

    Each row gets a seeded hash of its id as a random key; a cell's sample is its k
    smallest keys. Being a function of (seed, id) only, the sample does not depend on
    partitioning, and the per-cell top-k is planned with a map-side group limit.
    """
    s = _with_cells(R.with_status(tables.store(spark, base_dir), "Failed"), cell_degrees)
    s = s.withColumn("_key", F.xxhash64(F.lit(seed), F.col("transaction_id")))
    w = Window.partitionBy("cell_lat", "cell_lon").orderBy("_key", "transaction_id")
    picked = s.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    return _grid_degrees(picked, cell_degrees).select("grid_lat", "grid_lon", "transaction_id")


# ---------------------------------------------------------------- distances

def geo_distance(spark: SparkSession, base_dir: str, reference=REFERENCE_POINT,
                 antipode=REFERENCE_ANTIPODE) -> DataFrame:
    """WGS84 geodesic distance from each point to a reference point and to its antipode."""
    s = tables.store(spark, base_dir).withColumn("_pt", G.point("lon", "lat")).where(F.col("_pt").isNotNull())
    s = s.select("transaction_id", F.col("_pt.lat").cast("double").alias("plat"),
                 F.col("_pt.lon").cast("double").alias("plon"),
                 F.lit(reference[0]).alias("rlat"), F.lit(reference[1]).alias("rlon"),
                 F.lit(antipode[0]).alias("alat"), F.lit(antipode[1]).alias("alon"))
    s = G.with_geodesic(s, "plat", "plon", "rlat", "rlon", "dist_ref")
    s = G.with_geodesic(s, "plat", "plon", "alat", "alon", "dist_antipode")
    return s.select("transaction_id", "dist_ref", "dist_antipode")


def ordered_pair_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ordered pair of one e-mail's rows, first strictly earlier."""
    rows = tables.store(spark, base_dir).select("email", "created_at", "transaction_id")
    p = P.ordered_pairs(rows)
    return p.select("email", F.col("a_transaction_id").alias("first_id"),
                    F.col("b_transaction_id").alias("second_id"), "first_at", "second_at")


def far_location_users_frame(store: DataFrame, min_meters: float = FAR_METRES) -> DataFrame:
    out = P.farthest_per_user(store, min_meters)
    return R.ranked(out, [F.col("max_distance_meters").desc(), F.col("email").asc()])


def far_location_users(spark: SparkSession, base_dir: str, min_meters: float = FAR_METRES) -> DataFrame:
    """Users seen at two different times more than ``min_meters`` apart, farthest first."""
    return far_location_users_frame(tables.store(spark, base_dir), min_meters)


def max_distance_by_user(spark: SparkSession, base_dir: str, threshold: float = 1000.0) -> DataFrame:
    """Each user's largest distance between differently timed rows, above ``threshold``."""
    return P.farthest_per_user(tables.store(spark, base_dir), threshold)


def approx_far_location_users(spark: SparkSession, base_dir: str, min_meters: float = FAR_METRES,
                              tolerance: float = 0.001) -> DataFrame:
    """Far-location users with closed-form spherical distances and early stopping.

    Distances use the osculating-sphere formula (no iteration, no fallback), and the
    search stops refining once nothing left can beat a user's best by ``tolerance``.
    """
    out = P.farthest_per_user(tables.store(spark, base_dir), min_meters, metric="sphere", tolerance=tolerance)
    return out


def far_location_pairs(spark: SparkSession, base_dir: str, min_meters: float = FAR_METRES) -> DataFrame:
    """Every ordered pair of one user's rows, first strictly earlier, farther apart than
    ``min_meters`` - the evidence behind the far-location finding."""
    return P.far_row_pairs(tables.store(spark, base_dir), min_meters)


def rapid_far_location_users(spark: SparkSession, base_dir: str, max_gap_hours: float = 24.0,
                             min_meters: float = FAR_METRES) -> DataFrame:
    """Users with two rows more than ``min_meters`` apart within ``max_gap_hours``, with
    the largest such distance and the number of such pairs (see ``far_pairs_within``)."""
    return P.far_pairs_within(tables.store(spark, base_dir), max_gap_hours, min_meters)


def result_preview(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Total far-location findings with the first ``n`` of them."""
    users = far_location_users(spark, base_dir)
    order = [F.col("max_distance_meters").desc(), F.col("email").asc()]
    out = R.preview(users, order, n)
    return out.select(F.col("position").cast("int"), "email", "max_distance_meters", "findings")


def agent_location_drift(spark: SparkSession, base_dir: str, min_meters: float = FAR_METRES, accuracy: int = 1000) -> DataFrame:
    """Months in which an agent's median location lay more than ``min_meters`` from the agent's usual one.

    Medians come from mergeable summaries, so an agent with most of all rows is no burden; their rank is off by at
    most 1 in ``accuracy`` rows.
    """
    rows = tables.store(spark, base_dir).where("created_at is not null") \
        .select("agent_name", F.trunc("created_at", "month").alias("month"), G.point("lon", "lat").alias("p")).where("p is not null")
    median = lambda axis, of: F.percentile_approx(F.col(f"p.{axis}").cast("double"), 0.5, accuracy).alias(f"{of}_{axis}")
    usual = rows.groupBy(F.col("agent_name").alias("agent")).agg(median("lat", "usual"), median("lon", "usual"))
    months = rows.groupBy("agent_name", "month").agg(F.count(F.lit(1)).alias("txn_count"), median("lat", "month"), median("lon", "month"))
    both = months.join(usual, F.col("agent_name").eqNullSafe(F.col("agent")))
    return G.with_geodesic(both, "usual_lat", "usual_lon", "month_lat", "month_lon", "drift_m").where(F.col("drift_m") > min_meters) \
            .select("agent_name", "month", "txn_count", "usual_lat", "usual_lon", "month_lat", "month_lon", "drift_m")
