"""The program run: load the landed files, then report the three fraud findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.plans import geo, ingest, store
from paysift.plans.findings import cell_name
from paysift.session import cut_lineage, fresh_dir

PREVIEW_ROWS = 10


def _report(name: str, result: DataFrame, order, subject, measure, limit: int | None) -> DataFrame:
    """Report lines for one finding: position, subject and measure as text, total count."""
    total = result.agg(F.count(F.lit(1)).alias("findings"))
    head = result.orderBy(*order)
    if limit is not None:
        head = head.limit(limit)
    lines = head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                        subject.alias("subject"), measure.alias("measure"))
    lines = lines.withColumn("_one", F.lit(1)).join(total.withColumn("_one", F.lit(1)), "_one").drop("_one")
    empty = total.where(F.col("findings") == 0).select(
        F.lit(0).alias("position"), F.lit(None).cast("string").alias("subject"),
        F.lit(None).cast("string").alias("measure"), "findings")
    return lines.unionByName(empty).select(F.lit(name).alias("report"), "position", "subject", "measure", "findings")


def screen(spark: SparkSession, table: DataFrame, out_dir: str, as_of=store.REPORT_AS_OF) -> DataFrame:
    """Compute the three findings on ``table``, write each in full under ``out_dir`` and
    return the report lines (first ten far users, first ten hotspots, all top agents)."""
    far = cut_lineage(geo.far_location_users_frame(table))
    hot = cut_lineage(geo.failure_hotspots_frame(table))
    top = cut_lineage(store.top_agents_frame(table, as_of=as_of))
    for name, df in (("far_location_users", far), ("failure_hotspots", hot), ("top_agents", top)):
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    lines = [
        _report("far_location_users", far, [F.col("max_distance_meters").desc(), F.col("email").asc()],
                F.col("email"), F.format_string("%.3f", F.col("max_distance_meters")), PREVIEW_ROWS),
        _report("failure_hotspots", hot, geo._hotspot_order(), cell_name(),
                F.col("failed_transaction_count").cast("string"), PREVIEW_ROWS),
        _report("top_agents", top, store._agent_order("total_transaction_amount"), F.col("agent_name"),
                F.col("total_transaction_amount").cast("string"), None),
    ]
    return lines[0].unionByName(lines[1]).unionByName(lines[2])


def screening_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every landed file into a new version of the stored table, then screen it."""
    table = ingest.ingest_landed(spark, base_dir)
    return screen(spark, table, fresh_dir(spark, "screening"))
