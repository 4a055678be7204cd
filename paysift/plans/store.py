"""Jobs over the stored transactions table and the fraud reports.

Reporting jobs default to a fixed reporting date (``REPORT_AS_OF``) so that reruns are
reproducible; the underlying operators default to the current time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.operators import relational as R
from paysift.sources import tables

REPORT_AS_OF = "2026-07-01 00:00:00"
HISTORY_FIRST_MONTH = "2025-02-01"
HISTORY_LAST_MONTH = "2026-07-01"


def _agent_order(total: str):
    return [F.col(total).desc_nulls_first(), F.col("agent_name").asc_nulls_first()]


# ---------------------------------------------------------------- filters

def status_filter(spark: SparkSession, base_dir: str, status: str = "Failed") -> DataFrame:
    """Stored transactions whose status equals ``status`` exactly."""
    return R.with_status(tables.store(spark, base_dir), status)


def trailing_window(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF, days: int = 365) -> DataFrame:
    """Stored transactions created at or after ``as_of`` minus ``days``; no upper bound."""
    return R.since(tables.store(spark, base_dir), "created_at", days, as_of)


# ---------------------------------------------------------------- agent totals

def sum_by_agent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact total amount and row count per agent name, all statuses and times."""
    return R.total_by(tables.store(spark, base_dir), "agent_name", "amount", "total_amount", "txn_count")


def top_agents_frame(store: DataFrame, as_of=None, days: int = 365, limit: int | None = 50) -> DataFrame:
    """Agents ranked by successful amount in the trailing window (NULL totals first)."""
    recent = R.since(R.with_status(store, "Success"), "created_at", days, as_of)
    totals = recent.groupBy("agent_name").agg(F.sum("amount").alias("total_transaction_amount"))
    return R.top_k(totals, _agent_order("total_transaction_amount"), limit)


def top_agents(spark: SparkSession, base_dir: str, as_of=None, days: int = 365,
               limit: int | None = 50) -> DataFrame:
    """The ``limit`` agents with the largest successful amount in ``days`` up to ``as_of``, by default now."""
    return top_agents_frame(tables.store(spark, base_dir), as_of, days, limit)


def agent_daily_frame(store: DataFrame) -> DataFrame:
    """Successful amount and count per agent and calendar day - the summary table that
    trailing-window reports can be answered from."""
    ok = R.with_status(store, "Success").where(F.col("created_at").isNotNull())
    return ok.groupBy("agent_name", F.to_date("created_at").alias("day")).agg(
        F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("txn_count"))


def agent_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily successful amount and count per agent."""
    return agent_daily_frame(tables.store(spark, base_dir))


def _month_starts(first: str, last: str) -> list[dt.datetime]:
    y, m = int(first[:4]), int(first[5:7])
    out = []
    while (y, m) <= (int(last[:4]), int(last[5:7])):
        out.append(dt.datetime(y, m, 1))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def top_agents_history(spark: SparkSession, base_dir: str, first_month: str = HISTORY_FIRST_MONTH,
                       last_month: str = HISTORY_LAST_MONTH, days: int = 365, limit: int = 10) -> DataFrame:
    """Top agents as of the first day of every month, from daily summaries.

    Rows are first reduced to (agent, day) totals; each summary then joins the handful of
    report dates whose window contains its day (a window starting at midnight covers whole
    days, so this is exact). Per-date top-k uses a row_number filter, which Spark plans
    with a map-side group limit, so no date's full agent list meets in one task.
    """
    daily = agent_daily_frame(tables.store(spark, base_dir))
    dates = spark.createDataFrame([(d,) for d in _month_starts(first_month, last_month)], "as_of timestamp_ntz")
    start_day = F.to_date(F.col("as_of") - F.make_dt_interval(F.lit(days)))
    joined = daily.join(F.broadcast(dates), F.col("day") >= start_day)
    total = F.sum("total_amount").cast("decimal(22,2)").alias("total_transaction_amount")
    totals = joined.groupBy("as_of", "agent_name").agg(total)
    w = Window.partitionBy("as_of").orderBy(*_agent_order("total_transaction_amount"))
    ranked = totals.withColumn("position", F.row_number().over(w)).where(F.col("position") <= limit)
    return ranked.select("as_of", "position", "agent_name", "total_transaction_amount")


def approx_top_agents(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF, days: int = 365,
                      limit: int = 50) -> DataFrame:
    """Top agents answered from per-day summaries as floating-point totals.

    Days wholly inside the window come from the summaries; when ``as_of`` is not at
    midnight the boundary day's rows are read exactly, so the estimate is within the
    rounding of double sums.
    """
    store = tables.store(spark, base_dir)
    daily = agent_daily_frame(store)
    cutoff = R.timestamp_literal(as_of) - F.make_dt_interval(F.lit(days))
    whole = daily.where(F.col("day") > F.to_date(cutoff)).select(
        "agent_name", F.col("total_amount").cast("double").alias("t"))
    boundary = R.with_status(store, "Success").where(
        (F.to_date("created_at") == F.to_date(cutoff)) & (F.col("created_at") >= cutoff)
    ).select("agent_name", F.col("amount").cast("double").alias("t"))
    totals = whole.unionByName(boundary).groupBy("agent_name").agg(F.sum("t").alias("total_estimate"))
    totals = totals.where(F.col("total_estimate").isNotNull())
    return R.top_k(totals, _agent_order("total_estimate"), limit)


def agent_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per agent name and raw status value."""
    return tables.store(spark, base_dir).groupBy("agent_name", "status").agg(F.count(F.lit(1)).alias("txn_count"))


def agent_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agent names equal up to case and surrounding spaces, which exact grouping splits."""
    names = tables.store(spark, base_dir).where(F.col("agent_name").isNotNull())
    per_name = names.groupBy("agent_name").agg(F.count(F.lit(1)).alias("n"))
    canon = per_name.withColumn("canonical", F.lower(F.btrim("agent_name", F.lit(" "))))
    out = canon.groupBy("canonical").agg(
        F.array_sort(F.collect_list("agent_name")).alias("variants"),
        F.sum("n").alias("txn_count"),
        F.count(F.lit(1)).alias("_spellings"),
    )
    return out.where(F.col("_spellings") >= 2).select("canonical", "variants", "txn_count")


def approx_users_per_agent(spark: SparkSession, base_dir: str, precision: int = 14) -> DataFrame:
    """Distinct e-mails per agent from a HyperLogLog sketch of 2^``precision`` registers.

    The sketch keeps small sets as they are, so small agents are as exact as large ones, and
    one pass with map-side combining serves all of them. Its relative error is about 0.7%.
    """
    users = F.hll_sketch_estimate(F.hll_sketch_agg("email", precision)).cast("double")
    return tables.store(spark, base_dir).groupBy("agent_name").agg(users.alias("users_estimate"))


def approx_amount_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 2000) -> DataFrame:
    """Approximate median and 95th percentile of successful amounts per agent.

    ``percentile_approx`` keeps a bounded summary per group (rank error <= n/accuracy)
    and returns values that occur in the data.
    """
    s = R.with_status(tables.store(spark, base_dir), "Success").where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.95], accuracy)
    out = s.groupBy("agent_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("agent_name", "n", F.col("_q")[0].cast("double").alias("p50"),
                      F.col("_q")[1].cast("double").alias("p95"))


# ---------------------------------------------------------------- ordering

def _amount_order():
    return [F.col("amount").desc_nulls_first(), F.col("transaction_id").asc_nulls_first()]


def sort_desc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored transaction with its position by amount (NULL first, then largest)."""
    s = tables.store(spark, base_dir).select("transaction_id", "amount")
    out = R.positions(s, _amount_order())
    return out.select(F.col("position").cast("long"), "transaction_id", "amount")


def top_k(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` stored transactions with the largest amounts, NULL amounts first."""
    s = tables.store(spark, base_dir).select("transaction_id", "amount")
    head = R.top_k(s, _amount_order(), k)
    return R.positions_small(head, _amount_order()).select(
        F.col("position").cast("long"), "transaction_id", "amount")


def load_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total rows and distinct ids of the stored table, which must be equal."""
    s = tables.store(spark, base_dir).select("transaction_id")
    rows = s.agg(F.count(F.lit(1)).alias("row_count"))
    ids = s.where(F.col("transaction_id").isNotNull()).distinct().agg(F.count(F.lit(1)).alias("distinct_ids"))
    out = rows.withColumn("_one", F.lit(1)).join(ids.withColumn("_one", F.lit(1)), "_one").drop("_one")
    return out.withColumn("unique_ok", F.col("row_count") == F.col("distinct_ids"))


# ---------------------------------------------------------------- shared identities

def shared_phones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phone numbers used by two or more e-mail addresses."""
    s = tables.store(spark, base_dir)
    pairs = s.groupBy("phone_number", "email").agg(F.count(F.lit(1)).alias("n"))
    per_phone = pairs.groupBy("phone_number").agg(
        F.count(F.lit(1)).alias("email_count"),
        F.array_sort(F.collect_list("email")).alias("emails"),
        F.sum("n").alias("txn_count"),
    )
    return per_phone.where(F.col("email_count") >= 2)


# ---------------------------------------------------------------- fraud labels

def current_verdicts(store: DataFrame, reports: DataFrame) -> DataFrame:
    """Per stored transaction with a non-NULL verdict: the latest verdict and report stats."""
    latest = F.max(F.when(F.col("is_fraud").isNotNull(),
                          F.struct("reported_at", "report_id", "is_fraud")))
    per_id = reports.groupBy("transaction_id").agg(
        latest.alias("_latest"),
        F.count(F.lit(1)).alias("report_count"),
        F.min("reported_at").alias("first_reported_at"),
    ).where(F.col("_latest").isNotNull())
    stored_ids = store.select("transaction_id")
    out = per_id.join(stored_ids, "transaction_id", "left_semi")
    return out.select("transaction_id", F.col("_latest.is_fraud").alias("is_fraud"),
                      "report_count", "first_reported_at")


def labelled_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored transactions with their current fraud verdict."""
    return current_verdicts(tables.store(spark, base_dir), tables.fraud_reports(spark, base_dir))


def agent_fraud_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per agent: stored rows, rows with a verdict, confirmed fraud."""
    store = tables.store(spark, base_dir)
    verdicts = current_verdicts(store, tables.fraud_reports(spark, base_dir)).select("transaction_id", "is_fraud")
    joined = store.select("transaction_id", "agent_name").join(verdicts, "transaction_id", "left")
    return joined.groupBy("agent_name").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count("is_fraud").alias("labelled"),
        F.count(F.when(F.col("is_fraud"), F.lit(1))).alias("fraud"),
    )
