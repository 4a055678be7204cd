"""Rejected landed records that the stored table can correct.

A record fails validation for its phone number or its e-mail address. When only one of them is bad, the good one
may be known: if all stored rows that hold it agree on the other, that value is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators import dedup
from paysift.operators import landing as L
from paysift.plans import ingest
from paysift.schema import STORE_COLUMNS
from paysift.session import cut_lineage, fresh_dir
from paysift.sources import store as S
from paysift.sources import tables


def _agreed(stored: DataFrame, known: str, wanted: str) -> DataFrame:
    """(known value, the only ``wanted`` value that stored rows have with it)."""
    return stored.groupBy(F.col(known).alias("_known")).agg(F.min(wanted).alias("_value"), F.max(wanted).alias("_other")) \
                 .where("_value = _other").drop("_other")


def repaired_records(staged: DataFrame, files: DataFrame, stored: DataFrame) -> DataFrame:
    """file_id, line_no, arrived_at, ``repaired`` ('phone' or 'email') and the ten stored columns of all records that can be corrected.

    ``files`` (file_id, arrived_at) holds the files that loaded. Records without transaction id or
    with a timestamp that does not parse stay out.
    """
    failing = L.with_validation(staged).where((F.col("phone_ok") != F.col("email_ok")) & F.col("transaction_id").isNotNull())
    failing = L.with_typed(failing).where(~L.unparsed(L.TIME_FIELDS))
    shaped = L.shaped_columns()
    failing = dedup.with_file_order(failing.select("file_id", "line_no", F.when(F.col("phone_ok"), "email").otherwise("phone").alias("repaired"), *shaped), files)
    out = []
    for wrong, column, known in (("phone", "phone_number", "email"), ("email", "email", "phone_number")):
        found = failing.where(F.col("repaired") == wrong).join(_agreed(stored, known, column), F.col(known) == F.col("_known"))
        out.append(found.withColumn(column, F.col("_value")).select("file_id", "line_no", "arrived_at", "repaired", *STORE_COLUMNS))
    return out[0].unionByName(out[1])


def repair_into(staged: DataFrame, files: DataFrame, target: str, error_table: str) -> DataFrame:
    """Correct rejected records from the stored table at ``target`` and append those with new ids to it.

    The first record per id counts, by arrival. Records that stay rejected are appended to the
    error table as landed, with their reasons. Returns the appended rows with ``repaired``. Once its rows are stored, a
    second run appends nothing.
    """
    spark = staged.sparkSession
    stored = S.read_table(spark, target)
    rejected = cut_lineage(L.quarantine(staged), "rejected")  # few of all records, so only these are looked at again
    repaired = cut_lineage(repaired_records(rejected, files, stored), "repaired")
    first = dedup.first_per_key(repaired, "transaction_id", ingest.FILE_ORDER, ["repaired", *STORE_COLUMNS])
    added = cut_lineage(dedup.unseen(first, stored, "transaction_id").select(*STORE_COLUMNS, "repaired"), "added")
    rejected.join(repaired.select("file_id", "line_no"), ["file_id", "line_no"], "left_anti").write.mode("append").parquet(error_table)
    S.write_clustered(added, target, mode="append", deal=False)
    return added


def quarantine_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the folder's staged records, then correct and load rejected ones; returns the corrected rows."""
    target = ingest.publish_copy(spark, base_dir, "repair")
    staged, files = tables.landing(spark, base_dir), tables.landing_files(spark, base_dir)
    report = ingest.ingest(spark, staged, files, target)
    return repair_into(staged, files.join(report.where("not failed"), "file_id", "left_semi"), target, fresh_dir(spark, "errors"))
