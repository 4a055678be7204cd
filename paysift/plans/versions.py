"""What changed between two versions of the stored table, and copies of it that can be shared."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.plans.geo import CELL_DEGREES, _grid_degrees, _with_cells
from paysift.schema import STORE_COLUMNS
from paysift.session import fresh_dir
from paysift.sources import tables

VALUES = [c for c in STORE_COLUMNS if c != "transaction_id"]
#: Bytes that HMAC hashes at once.
HMAC_BLOCK = 64


# ---------------------------------------------------------------- differences

def table_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that differ between two versions of the stored table, by transaction id.

    ``change`` is 'added', 'removed' or 'changed'; ``changed_columns`` names the columns that differ,
    compared exactly and with NULL equal to NULL. Both versions' values follow as old_* and new_*. Ids are unique
    and not NULL in a stored table. One full join on the id, so each version is shuffled once.
    """
    side = lambda df, name: df.select(F.col("transaction_id").alias(f"{name}_id"), *(F.col(c).alias(f"{name}_{c}") for c in VALUES))
    both = side(old, "old").join(side(new, "new"), F.col("old_id") == F.col("new_id"), "full")
    differs = {c: ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in VALUES}
    change = F.when(F.col("old_id").isNull(), "added").when(F.col("new_id").isNull(), "removed").otherwise("changed")
    names = F.concat_ws(",", *(F.when(d, c) for c, d in differs.items()))
    return both.where(F.col("old_id").isNull() | F.col("new_id").isNull() | reduce(Column.__or__, differs.values())) \
               .select(F.coalesce("new_id", "old_id").alias("transaction_id"), change.alias("change"),
                       F.when(change == "changed", names).alias("changed_columns"), *(f"{side}_{c}" for c in VALUES for side in ("old", "new")))


def stored_table_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """What changed in the stored table since its earlier version."""
    return table_diff(tables.store_prior(spark, base_dir), tables.store(spark, base_dir))


# ---------------------------------------------------------------- sharing

def keyed_token(value, key: bytes) -> Column:
    """HMAC-SHA256 of a text under ``key``, in hexadecimal; NULL for NULL.

    Built from two ordinary hashes, so it runs inside generated code. Equal texts have equal tokens under one key.
    """
    value = F.col(value) if isinstance(value, str) else value
    if len(key) > HMAC_BLOCK:
        raise ValueError(f"a key has at most {HMAC_BLOCK} bytes")
    padded = key.ljust(HMAC_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in padded)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def pseudonymised(stored: DataFrame, key: bytes, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """Stored rows with tokens in place of e-mail addresses and phone numbers, and grid cells in place of locations.

    The two kinds are hashed with a prefix of their own, so the same text gives different tokens. A key
    should have 16 random bytes or more: then nobody without it can find a number by trying all of them.
    """
    if len(key) < 16:
        raise ValueError("a key needs 16 bytes or more")
    token = lambda column, kind: keyed_token(F.concat(F.lit(f"{kind}:"), column), key)
    return _grid_degrees(_with_cells(stored, cell_degrees), cell_degrees).select(
        "transaction_id", "agent_name", "amount", "status", "created_at", "updated_at", "grid_lat", "grid_lon",
        token("email", "email").alias("user_token"), token("phone_number", "phone").alias("phone_token"))


def pseudonymised_export(spark: SparkSession, base_dir: str, key: bytes) -> DataFrame:
    """Write a copy of the stored table that can be shared to a folder of its own, and read it back."""
    path = fresh_dir(spark, "export")
    pseudonymised(tables.store(spark, base_dir), key).write.parquet(path)
    return spark.read.parquet(path)
