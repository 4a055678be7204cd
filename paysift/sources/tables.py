"""Reading the stored tables of a data folder.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``. Reads are
lazy; Catalyst pushes filters and column pruning into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.schema import STORE_COLUMNS


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged CSV records: file_id, line_no and the ten text fields."""
    return table(spark, base_dir, "txn_landing")


def landing_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per arrived file: file_id, file_name, source_system, arrived_at, header_line."""
    return table(spark, base_dir, "landing_files")


def store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored transactions table (ten typed columns, unique transaction_id)."""
    return table(spark, base_dir, "txn_store").select(*STORE_COLUMNS)


def store_prior(spark: SparkSession, base_dir: str) -> DataFrame:
    """An earlier version of the stored transactions table."""
    return table(spark, base_dir, "txn_store_prior").select(*STORE_COLUMNS)


def fraud_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud reports: report_id, transaction_id, reported_at, channel, is_fraud, note."""
    return table(spark, base_dir, "fraud_reports")
