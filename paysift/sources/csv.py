"""Landed CSV files: strict, positional, text-only reading.

Fields bind by position to the ten-column text schema; header names are ignored. An
unquoted empty field is NULL and a quoted empty field is the empty string (Spark only
keeps them apart when ``nullValue`` is set to a string that never occurs). Quotes are
escaped by doubling and quoted fields may span lines. A record with the wrong number of
fields fails the whole read.

Provenance: each row gets ``file_id`` parsed from its file path and ``line_no``, its
record number within the file. A multi-line CSV file is never split, so one task reads a
file front to back and numbers its rows in record order. The rows are stored with these numbers;
each file's smallest one, sent to all tasks, turns them into line numbers, without sorting or moving any row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.schema import CSV_TEXT_SCHEMA, TEXT_FIELDS
from paysift.session import cut_lineage

NULL_SENTINEL = "\u0001"


def read_landing_csv(spark: SparkSession, path: str, multiline: bool = True,
                     file_id_pattern: str = r"file_id=(\d+)") -> DataFrame:
    """Read landed CSV files (a file, folder or glob) as staged records.

    Returns file_id, line_no and the ten text fields. ``file_id_pattern`` extracts the
    numeric file id from each file's path.
    """
    raw = (
        spark.read.schema(CSV_TEXT_SCHEMA)
        .options(header=True, multiLine=multiline, escape='"', quote='"', mode="FAILFAST",
                 nullValue=NULL_SENTINEL, encoding="UTF-8", ignoreLeadingWhiteSpace=False,
                 ignoreTrailingWhiteSpace=False)
        .csv(path)
    )
    tagged = cut_lineage(raw.select(
        F.regexp_extract(F.col("_metadata.file_path"), file_id_pattern, 1).cast("long").alias("file_id"),
        *TEXT_FIELDS,
        F.col("_metadata.file_path").alias("_path"),
        F.monotonically_increasing_id().alias("_seq"),
    ), "csv-rows")
    first = tagged.groupBy("_path").agg(F.min("_seq").alias("_first"))
    return tagged.join(F.broadcast(first), "_path").select("file_id", (F.col("_seq") - F.col("_first") + 1).alias("line_no"), *TEXT_FIELDS)


def csv_field(col) -> F.Column:
    """One CSV field: NULL as an empty unquoted field, text quoted with quotes doubled."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), F.lit("")).otherwise(F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"')))


def write_landing_csv(records: DataFrame, files: DataFrame, out_dir: str) -> str:
    """Write staged records back out as one CSV file per file id, header line first.

    Records are hash-partitioned by file and sorted by line inside each task, so every
    file is written by exactly one task, in record order, under ``file_id=<id>/``.
    """
    header = files.select("file_id", F.lit(0).cast("long").alias("line_no"), F.col("header_line").alias("value"))
    body = records.select("file_id", "line_no", F.concat_ws(",", *[csv_field(c) for c in TEXT_FIELDS]).alias("value"))
    lines = header.unionByName(body)
    (lines.repartition("file_id").sortWithinPartitions("file_id", "line_no")
     .select("file_id", "value").write.partitionBy("file_id").text(out_dir))
    return out_dir
