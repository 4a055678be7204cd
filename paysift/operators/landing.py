"""Operators over staged landing records (file_id, line_no and ten text fields).

All of these are narrow transformations (projections and filters): they run in the scan
stage with no shuffle, so they scale with the number of input files.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions import cleaning as C
from paysift.schema import NUMERIC_TYPES, STORE_COLUMNS, TEXT_FIELDS, TEXT_LIMITS

RAW_COLUMNS = ["file_id", "line_no"] + TEXT_FIELDS
TIME_FIELDS = ["created_at", "updated_at"]


def with_validation(df: DataFrame) -> DataFrame:
    """Add phone_norm, email_norm, phone_ok, email_ok and valid (all non-NULL booleans)."""
    return (
        df.withColumn("_digits", C.ascii_digits("phone_number"))
        .withColumn("phone_norm", C.normalize_phone("phone_number", "_digits")).drop("_digits")
        .withColumn("email_norm", C.normalize_email("email"))
        .withColumn("phone_ok", F.coalesce(C.is_valid_phone("phone_norm"), F.lit(False)))
        .withColumn("email_ok", F.coalesce(C.is_valid_email("email_norm"), F.lit(False)))
        .withColumn("valid", F.col("phone_ok") & F.col("email_ok"))
    )


def with_typed(df: DataFrame) -> DataFrame:
    """Add the numbers and times of the raw text as ``typed_<field>``, NULL where a text has none.

    Checks and stored columns both read these columns, so each text is parsed once. It also keeps the code that Spark
    generates in methods short enough for the JVM to compile; longer ones are interpreted, at twice the time.
    """
    numbers = {f"typed_{n}": C.parse_decimal(n, *kind) for n, kind in NUMERIC_TYPES.items()}
    return df.withColumns(numbers).withColumns({f"typed_{n}": C.parse_timestamp(n) for n in TIME_FIELDS})


def unparsed(fields) -> Column:
    """True when one of these fields has text, but no typed value (see ``with_typed``)."""
    return reduce(or_, [F.col(n).isNotNull() & F.col(f"typed_{n}").isNull() for n in fields])


def shaped_columns() -> list:
    """The ten stored columns of validated and typed records, as clean rows carry them."""
    return [
        F.col("transaction_id"),
        F.col("agent_name"),
        F.col("typed_amount").alias("amount"),
        C.fit_text("status", 10).alias("status"),
        F.col("typed_created_at").alias("created_at"),
        F.col("typed_updated_at").alias("updated_at"),
        F.col("typed_lat").alias("lat"),
        F.col("typed_lon").alias("lon"),
        F.col("email_norm").alias("email"),
        F.col("phone_norm").alias("phone_number"),
    ]


def clean_rows(landing: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Records passing phone and e-mail validation, shaped to the stored columns.

    Output: file_id, line_no, any ``keep`` columns, then the ten stored columns. Values a
    type rule rejects become NULL here; failing a whole file for them is the loader's job.
    """
    keep = keep or []
    return (
        with_typed(with_validation(landing).where("valid"))
        .select("file_id", "line_no", *keep, *shaped_columns())
    )


def quarantine(landing: DataFrame) -> DataFrame:
    """Records failing phone or e-mail validation, unchanged, with ``reasons``."""
    v = with_validation(landing)
    reasons = F.concat_ws(
        ",",
        F.when(~F.col("phone_ok"), F.lit("phone")),
        F.when(~F.col("email_ok"), F.lit("email")),
    )
    return v.where(~F.col("valid")).select(*RAW_COLUMNS, reasons.alias("reasons"))


def enforce_schema(landing: DataFrame) -> DataFrame:
    """Typed status/amount/lat/lon and a ``violation`` flag for any stored-schema rule."""
    return landing.select(
        "file_id",
        "line_no",
        C.fit_text("status", 10).alias("status"),
        C.parse_decimal("amount", *NUMERIC_TYPES["amount"]).alias("amount"),
        C.parse_decimal("lat", *NUMERIC_TYPES["lat"]).alias("lat"),
        C.parse_decimal("lon", *NUMERIC_TYPES["lon"]).alias("lon"),
        C.schema_violation().alias("violation"),
    )


def parse_times(landing: DataFrame) -> DataFrame:
    """Both timestamps parsed, with flags for non-NULL text that does not parse."""
    return landing.select(
        "file_id",
        "line_no",
        C.parse_timestamp("created_at").alias("created_ts"),
        C.parse_timestamp("updated_at").alias("updated_ts"),
        C.timestamp_is_bad("created_at").alias("created_bad"),
        C.timestamp_is_bad("updated_at").alias("updated_bad"),
    )


def with_load_checks(landing: DataFrame) -> DataFrame:
    """Per record: validation columns, typed values and the rule that would fail its file, if any.

    ``fail_rule`` is 'schema' for a stored-schema violation (any record), else, for records
    passing phone and e-mail validation, 'null_id' for a NULL id and 'timestamp' for a bad
    timestamp; NULL when the record does not fail the file.
    """
    v = with_typed(with_validation(landing))
    too_long = reduce(or_, [C.text_violation(name, limit) for name, limit in TEXT_LIMITS.items()])
    rule = (
        F.when(too_long | unparsed(NUMERIC_TYPES), F.lit("schema"))
        .when(F.col("valid") & F.col("transaction_id").isNull(), F.lit("null_id"))
        .when(F.col("valid") & unparsed(TIME_FIELDS), F.lit("timestamp"))
    )
    return v.withColumn("fail_rule", rule)


def stored_shape(clean: DataFrame) -> DataFrame:
    """Just the ten stored columns of shaped records."""
    return clean.select(*STORE_COLUMNS)
