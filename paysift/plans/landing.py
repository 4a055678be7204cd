"""Jobs over the staged landing records: cleaning, validation, deduplication, audits.

Each job takes ``(spark, base_dir)`` - the folder holding the tables - and returns a lazy
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators import dedup, landing as L
from paysift.session import cut_lineage, fresh_dir
from paysift.sources import tables

FILE_ORDER = ["arrived_at", "file_id", "line_no"]


def phone_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed record's phone reduced to ten digits, or NULL."""
    lf = tables.landing(spark, base_dir)
    return lf.select("file_id", "line_no", L.C.normalize_phone("phone_number").alias("phone_norm"))


def phone_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed records whose normalised phone is ten digits starting 6-9."""
    v = phone_normalize(spark, base_dir)
    return v.where(L.C.is_valid_phone("phone_norm"))


def email_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed record's e-mail, space-trimmed and lower-cased."""
    lf = tables.landing(spark, base_dir)
    return lf.select("file_id", "line_no", L.C.normalize_email("email").alias("email_norm"))


def email_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed records whose normalised e-mail is shaped local@domain.suffix."""
    return email_normalize(spark, base_dir).where(L.C.is_valid_email("email_norm"))


def timestamp_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both landed timestamps parsed, with flags for unparseable text."""
    return L.parse_times(tables.landing(spark, base_dir))


def schema_enforce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed numeric columns, cut status and a violation flag per landed record."""
    return L.enforce_schema(tables.landing(spark, base_dir))


def clean_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid landed records shaped to the stored columns (repeats all kept)."""
    return L.clean_rows(tables.landing(spark, base_dir))


def quarantine_into(staged: DataFrame, error_table: str) -> DataFrame:
    """Append the invalid records of ``staged`` (unchanged, with reasons) to the Parquet
    error table at ``error_table``, and the number quarantined per file to the table beside
    it (``.counts``); returns these numbers.

    The rows are materialised once, so the append and the counts agree.
    """
    rejected = cut_lineage(L.quarantine(staged), "quarantine")
    rejected.write.mode("append").parquet(error_table)
    counts = rejected.groupBy("file_id").agg(F.count(F.lit(1)).alias("quarantined"))
    counts.write.mode("append").parquet(error_table.rstrip("/") + ".counts")
    return counts


def quarantine_invalid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed records failing phone or e-mail validation, unchanged, with reasons,
    appended to a new error table and read back from it."""
    table = fresh_dir(spark, "errors")
    quarantine_into(tables.landing(spark, base_dir), table)
    return spark.read.parquet(table)


def rejection_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected records per file and reason."""
    q = L.quarantine(tables.landing(spark, base_dir))
    return q.groupBy("file_id", "reasons").agg(F.count(F.lit(1)).alias("rejected"))


def row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of landed records (answered from Parquet metadata where possible)."""
    return tables.landing(spark, base_dir).agg(F.count(F.lit(1)).alias("row_count"))


def distinct_key_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of distinct non-NULL transaction ids among landed records."""
    ids = tables.landing(spark, base_dir).select("transaction_id").where(F.col("transaction_id").isNotNull())
    return ids.distinct().agg(F.count(F.lit(1)).alias("distinct_keys"))


def approx_distinct_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct landed ids (relative s.d. 0.5%, one pass)."""
    lf = tables.landing(spark, base_dir)
    return lf.agg(F.approx_count_distinct("transaction_id", 0.005).cast("double").alias("distinct_keys_estimate"))


def _candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = L.clean_rows(tables.landing(spark, base_dir))
    return dedup.with_file_order(clean, tables.landing_files(spark, base_dir))


def dedup_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """First valid landed record per id, by file arrival then line."""
    first = dedup.first_per_key(_candidates(spark, base_dir), "transaction_id", FILE_ORDER, [])
    return first.select("transaction_id", "file_id", "line_no")


def dedup_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most recently updated valid landed record per id; ties to the earliest arrival."""
    best = dedup.latest_per_key(_candidates(spark, base_dir), "transaction_id", "updated_at", FILE_ORDER, [])
    return best.select("transaction_id", "file_id", "line_no", "updated_at")


def existing_key_anti_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean landed records whose id is not stored yet (NULL ids stay)."""
    clean = L.clean_rows(tables.landing(spark, base_dir))
    out = dedup.unseen(clean, tables.store(spark, base_dir), "transaction_id")
    return out.select("file_id", "line_no", "transaction_id")


def unloaded_anti_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed records, as landed, whose id is not in the stored table."""
    lf = tables.landing(spark, base_dir)
    return dedup.unseen(lf, tables.store(spark, base_dir), "transaction_id").select(*L.RAW_COLUMNS)


def conflicting_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids arriving more than once among valid records, with distinct versions and files.

    A version is the struct of the ten shaped columns, so NULL fields compare equal.
    """
    clean = L.clean_rows(tables.landing(spark, base_dir)).where(F.col("transaction_id").isNotNull())
    shaped = L.stored_shape(clean).columns
    version = F.struct(*shaped)
    per_id = clean.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(version).alias("versions"),
        F.count_distinct("file_id").alias("files"),
    ).where(F.col("records") >= 2)
    stored = tables.store(spark, base_dir).select(F.col("transaction_id").alias("_sid")).distinct()
    out = per_id.join(stored, per_id["transaction_id"] == stored["_sid"], "left")
    return out.select("transaction_id", "records", "versions", "files", F.col("_sid").isNotNull().alias("stored"))
