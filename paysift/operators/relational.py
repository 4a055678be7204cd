"""Generic relational building blocks: filters, totals, thresholds, ordering and top-k."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.session import cut_lineage


def timestamp_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal (wall-clock, independent of any zone setting); NULL means now."""
    if value is None:
        return F.localtimestamp()
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def with_status(df: DataFrame, status: str, column: str = "status") -> DataFrame:
    """Rows whose status equals ``status`` exactly (case and spaces significant)."""
    return df.where(F.col(column) == F.lit(status))


def since(df: DataFrame, ts: str = "created_at", days: int = 365, as_of=None) -> DataFrame:
    """Rows with ``ts`` at or after ``as_of`` minus ``days`` x 24 h; no upper bound.

    ``as_of`` defaults to the current local time. The cutoff folds to a constant, so the
    predicate is pushed into the Parquet scan as a min/max filter.
    """
    cutoff = timestamp_literal(as_of) - F.make_dt_interval(F.lit(days))
    return df.where(F.col(ts) >= cutoff)


def total_by(df: DataFrame, key: str | list, value: str, out: str = "total_amount",
             count_as: str | None = "txn_count") -> DataFrame:
    """Exact decimal sum of ``value`` per key (NULL keys form a group; NULL if no value)."""
    keys = [key] if isinstance(key, str) else key
    aggs = [F.sum(value).alias(out)]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*keys).agg(*aggs)


def count_above(df: DataFrame, keys: list, threshold: int, out: str = "row_count") -> DataFrame:
    """Rows per key, kept when the count is strictly above ``threshold``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out)).where(F.col(out) > threshold)


def max_above(df: DataFrame, key: str, value: str, threshold: float, out: str) -> DataFrame:
    """Largest ``value`` per key, kept when strictly above ``threshold``."""
    return df.groupBy(key).agg(F.max(value).alias(out)).where(F.col(out) > threshold)


def ranked(df: DataFrame, order: list[Column]) -> DataFrame:
    """The whole result ordered (range-partitioned sort)."""
    return df.orderBy(*order)


def top_k(df: DataFrame, order: list[Column], k: int | None) -> DataFrame:
    """First ``k`` rows in ``order`` (TakeOrderedAndProject: per-partition top-k, merged)."""
    out = df.orderBy(*order)
    return out if k is None else out.limit(k)


def positions_small(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """1-based positions for a result already bounded to a small size (a top-k)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """1-based global positions in ``order`` for a result of any size.

    The data is range-partitioned and sorted once, materialised in the checkpoint folder
    (so both passes below see identical partitions), then each row's position is its
    partition's offset plus its index inside the partition. Offsets come from one count
    per partition - a table bounded by the partition count, not by the data.
    """
    sorted_df = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    sorted_df = cut_lineage(sorted_df)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    out = sorted_df.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_off") + within + F.lit(1))
    return out.drop("_pid", "_mid", "_off")


def preview(df: DataFrame, order: list[Column], n: int = 10, total_as: str = "findings",
            position_as: str = "position") -> DataFrame:
    """The first ``n`` rows with positions, plus the total row count on every row."""
    head = positions_small(df.orderBy(*order).limit(n), order, position_as)
    total = df.agg(F.count(F.lit(1)).alias(total_as)).withColumn("_one", F.lit(1))
    return head.withColumn("_one", F.lit(1)).join(total, "_one").drop("_one")
