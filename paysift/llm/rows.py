"""Row filters by id that leave texts where they are as long as the ids are few."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.session import cut_lineage

#: Ids that may be broadcast, 16 MB of them; more are joined by a shuffle.
BROADCAST_IDS = 1 << 21


def document_key() -> Column:
    """What tells a document apart: its doc_id, or its text if it has none."""
    return F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256)))


def without_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``document_key`` is not in the one column of ``keys``."""
    keys = cut_lineage(keys.distinct(), "gone")
    gone = F.broadcast(keys) if keys.count() <= BROADCAST_IDS // 4 else keys
    return docs.join(gone, document_key() == gone[gone.columns[0]], "left_anti")


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not among ``ids``, a table with that one column."""
    ids = cut_lineage(ids.select("doc_id"), "gone")
    gone = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return docs.join(gone, "doc_id", "left_anti")


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is among ``ids``, a stored table with that one column."""
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_semi")


def one_row_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, but of those with the same doc_id only the one with the longest text; all without doc_id stay."""
    repeated = cut_lineage(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return docs
    own = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    chosen = with_ids(docs, repeated).groupBy("doc_id").agg(F.max_by(own, F.struct(F.length("text"), "text")).alias("_own"))
    return without_ids(docs, repeated).unionByName(chosen.select("_own.*"))
