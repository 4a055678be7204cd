"""The three fraud findings as one list: what is new since an earlier version of the table, and how well they tell fraud."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.plans import geo, store
from paysift.sources import tables


def cell_name() -> F.Column:
    """A grid cell as text: 'lat,lon', or 'NULL,NULL' for rows without a point."""
    return F.when(F.col("grid_lat").isNull(), F.lit("NULL,NULL")).otherwise(F.format_string("%.1f,%.1f", F.col("grid_lat"), F.col("grid_lon")))


def all_findings(stored: DataFrame, as_of=store.REPORT_AS_OF) -> DataFrame:
    """(report, subject, measure) of every finding on the stored rows."""
    found = [
        ("far_location_users", geo.far_location_users_frame(stored), F.col("email"), "max_distance_meters"),
        ("failure_hotspots", geo.failure_hotspots_frame(stored), cell_name(), "failed_transaction_count"),
        ("top_agents", store.top_agents_frame(stored, as_of=as_of), F.col("agent_name"), "total_transaction_amount"),
    ]
    return reduce(DataFrame.unionByName, (df.select(F.lit(name).alias("report"), subject.alias("subject"), F.col(measure).cast("double").alias("measure"))
                                          for name, df, subject, measure in found))


def changed_findings(earlier: DataFrame, current: DataFrame, as_of=store.REPORT_AS_OF) -> DataFrame:
    """Findings that only one of two versions of the table has: 'new' in the current one, 'gone' since the earlier one.

    A finding is known by its report and subject; a NULL agent is a subject like any other.
    """
    both = all_findings(earlier, as_of).withColumn("change", F.lit("gone")).unionByName(all_findings(current, as_of).withColumn("change", F.lit("new")))
    return both.groupBy("report", "subject").agg(F.count("*").alias("versions"), F.first("change").alias("change"), F.first("measure").alias("measure")) \
               .where("versions = 1").select("report", "subject", "change", "measure")


def new_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings that are new or gone since the earlier version of the stored table."""
    return changed_findings(tables.store_prior(spark, base_dir), tables.store(spark, base_dir))


def backtest(stored: DataFrame, verdicts: DataFrame, as_of=store.REPORT_AS_OF, days: int = 365) -> DataFrame:
    """For each finding the stored rows it flags, how many of them have a verdict, and how many are fraud.

    ``verdicts`` has transaction_id and is_fraud, one row per judged transaction. ``all`` flags every row, for
    comparison: recall is the share of its fraud. A ratio without anything to divide by is NULL.
    """
    judged = stored.join(verdicts.select("transaction_id", "is_fraud"), "transaction_id", "left")
    far = geo.far_location_users_frame(stored).select("email")
    hot = geo.failure_hotspots_frame(stored).select(cell_name().alias("cell"))
    top = store.top_agents_frame(stored, as_of=as_of, days=days).select(F.col("agent_name").alias("agent"))
    failed = geo._grid_degrees(geo._with_cells(store.R.with_status(judged, "Failed"), geo.CELL_DEGREES), geo.CELL_DEGREES)
    recent = store.R.since(store.R.with_status(judged, "Success"), "created_at", days, as_of)
    flagged = {
        "far_location_users": judged.join(far, "email", "left_semi"),
        "failure_hotspots": failed.withColumn("cell", cell_name()).join(hot, "cell", "left_semi"),
        "top_agents": recent.join(top, F.col("agent_name").eqNullSafe(F.col("agent")), "left_semi"),
        "all": judged,
    }
    counts = reduce(DataFrame.unionByName, (df.agg(F.count("*").alias("flagged"), F.count("is_fraud").alias("labelled"), F.count_if("is_fraud").alias("fraud"))
                                            .select(F.lit(name).alias("finding"), "*") for name, df in flagged.items()))
    everything = counts.where("finding = 'all'").select(F.col("fraud").alias("every"))  # one row
    return counts.join(F.broadcast(everything)).select("finding", "flagged", "labelled", "fraud", F.try_divide("fraud", "labelled").alias("precision"),
                                                       F.try_divide("fraud", "every").alias("recall"))


def findings_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each finding picks out fraudulent transactions."""
    return backtest(tables.store(spark, base_dir), store.labelled_transactions(spark, base_dir))
