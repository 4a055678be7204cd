"""Graph jobs: identities linked through shared phones, and connected failure regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions import geo as G
from paysift.operators import relational as R
from paysift.operators.graph import connected_components
from paysift.plans.geo import CELL_DEGREES, _with_cells, failure_hotspots_frame
from paysift.sources import tables

NEIGHBOURS = [(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1) if (dy, dx) != (0, 0)]


def identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """E-mail addresses linked, directly or through others, by sharing a phone number.

    The graph is bipartite: e-mail and phone nodes, one edge per distinct (email, phone)
    pair. Node ids are prefixed so that e-mails sort before phones, making each
    component's smallest id its smallest e-mail.
    """
    pairs = tables.store(spark, base_dir).select("email", "phone_number").distinct()
    edges = pairs.select(F.concat(F.lit("e:"), "email").alias("src"), F.concat(F.lit("p:"), "phone_number").alias("dst"))
    comp = connected_components(edges)
    emails = comp.where(F.col("id").startswith("e:")).select(
        F.expr("substring(id, 3)").alias("email"), F.expr("substring(component, 3)").alias("cluster_id"))
    sizes = emails.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return emails.join(sizes.where(F.col("cluster_size") >= 2), "cluster_id").select("email", "cluster_id", "cluster_size")


def _touching_cells(cells: DataFrame) -> DataFrame:
    """Edges between occupied cells whose indices differ by at most 1 on both axes: each
    cell proposes its eight neighbour keys, which an equi-join checks for occupancy."""
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy, dx in NEIGHBOURS])
    proposals = cells.select("node", "cell_lat", "cell_lon", F.explode(offsets).alias("o")).select(
        "node", (F.col("cell_lat") + F.col("o.dy")).alias("cell_lat"), (F.col("cell_lon") + F.col("o.dx")).alias("cell_lon"))
    other = cells.select(F.col("node").alias("dst"), "cell_lat", "cell_lon")
    return proposals.join(other, ["cell_lat", "cell_lon"]).select(F.col("node").alias("src"), "dst")


def hotspot_regions(spark: SparkSession, base_dir: str, threshold: int = 2,
                    cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """Failure hotspot cells merged into regions of touching cells, with region totals."""
    hot = failure_hotspots_frame(tables.store(spark, base_dir), threshold, cell_degrees) \
        .where(F.col("grid_lat").isNotNull())
    cells = hot.select(
        "grid_lat", "grid_lon", "failed_transaction_count",
        F.round(F.col("grid_lat") / cell_degrees).cast("long").alias("cell_lat"),
        F.round(F.col("grid_lon") / cell_degrees).cast("long").alias("cell_lon"),
    ).withColumn("node", F.struct("grid_lat", "grid_lon"))
    comp = connected_components(_touching_cells(cells), cells.select(F.col("node").alias("id")))
    members = cells.join(comp.select(F.col("id").alias("node"), "component"), "node")
    totals = members.groupBy("component").agg(F.count(F.lit(1)).alias("region_cells"),
                                               F.sum("failed_transaction_count").alias("region_failures"))
    out = members.join(totals, "component")
    return out.select("grid_lat", "grid_lon", F.col("component.grid_lat").alias("region_lat"),
                      F.col("component.grid_lon").alias("region_lon"), "region_cells",
                      F.col("region_failures").cast("long"))


def failure_clusters(spark: SparkSession, base_dir: str, cell_degrees: float = 0.25,
                     min_failures: int = 3) -> DataFrame:
    """Failed transactions grouped into density clusters found from the data.

    A grid-density clustering: failed transactions are binned into fine cells
    (``cell_degrees``); cells with at least ``min_failures`` are dense, and touching dense
    cells form one cluster (connected components). Unlike the fixed 1.5-degree grid,
    clusters follow the data's shape and size. Transactions in sparse cells are noise
    (cluster NULL). One row per failed transaction with a point: transaction_id,
    cluster_id (the cluster's south-west-most dense cell, 'lat,lon'), cluster_failures,
    and the cluster's failure-weighted centre.
    """
    failed = R.with_status(tables.store(spark, base_dir), "Failed")
    failed = _with_cells(failed, cell_degrees).where(F.col("cell_lat").isNotNull())
    counts = failed.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(G.fold_lat("lat").cast("double")).alias("sum_lat"), F.sum(G.fold_lon("lon").cast("double")).alias("sum_lon"))
    dense = counts.where(F.col("n") >= min_failures).withColumn("node", F.struct("cell_lat", "cell_lon"))
    comp = connected_components(_touching_cells(dense), dense.select(F.col("node").alias("id")))
    members = dense.join(comp.select(F.col("id").alias("node"), "component"), "node")
    per_cluster = members.groupBy("component").agg(
        F.sum("n").alias("cluster_failures"),
        (F.sum("sum_lat") / F.sum("n")).alias("centre_lat"), (F.sum("sum_lon") / F.sum("n")).alias("centre_lon"))
    cell_cluster = members.join(per_cluster, "component").select(
        "cell_lat", "cell_lon",
        F.concat_ws(",", G.grid_coordinate("component.cell_lat", cell_degrees).cast("string"),
                    G.grid_coordinate("component.cell_lon", cell_degrees).cast("string")).alias("cluster_id"),
        "cluster_failures", "centre_lat", "centre_lon")
    return failed.join(cell_cluster, ["cell_lat", "cell_lon"], "left").select(
        "transaction_id", "cluster_id", "cluster_failures", "centre_lat", "centre_lon")
