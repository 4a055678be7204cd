"""Order chat and mail messages by who answers whom, found from the passages they quote.

Quoted lines begin with one ``>`` for each level. A reply quotes its parent on the first level,
so each such line, normalised and hashed, is looked up among the lines that earlier messages of
the same channel wrote themselves; the latest of them is meant. A line counts the less the more
messages wrote it, and the message with the largest count is the parent. Short answers repeat, so
a line is also looked up together with what it answers: the parent's own quote, which the reply
has on its second level. If no message wrote the first level, the parent is missing, and the
writer of the next deeper level stands in for it. Following the parents gives each thread its root
and every message its depth; the quotes are then no longer needed and go.

A line that everybody writes or quotes costs one row for each use and not one for each pair: the
latest earlier writer is a running maximum, taken inside slots of the message ids first and over
the slots after, so no task sees all uses of a line. All steps are built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.session import cut_lineage, release

_MARKS = r"^(?:[ \t]*>)+"


def _lines(text: Column) -> Column:
    """(level, line) of each line; the line is without its marks."""
    level = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", ""))
    return F.transform(F.split(text, "\r?\n"), lambda x: F.struct(level(x).alias("level"), F.regexp_replace(x, _MARKS, "").alias("line")))


def _hash(line: Column) -> Column:
    """Alike for lines that differ in case, punctuation or spacing only; null for lines without a word."""
    plain = F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))
    return F.when(plain != "", F.xxhash64(plain))


def link_replies(messages: DataFrame) -> DataFrame:
    """Messages without quotes: channel, message_id, parent_id, root_id, depth, role, text.

    ``messages`` has channel, message_id (ascending in time within a channel), role and text. A
    message that quotes nothing, or nothing that an earlier message wrote, starts a thread: it
    has no parent, depth 0 and itself as root. Sorted by channel, root, depth and id the rows
    read as conversations in reply order, and they are returned range-sorted like that. Null
    texts stay null; a null channel is a channel of its own; of rows with the same channel and
    id all are returned, with one parent. Other columns are not read.
    """
    read = messages.select("channel", F.col("message_id").cast("long").alias("message_id"), "role", _lines(F.col("text")).alias("lines"))
    key = F.coalesce(F.xxhash64("channel", F.col("channel").isNull()), F.lit(0)).alias("key")
    hashed = read.select(key, "message_id", F.transform("lines", lambda x: F.struct(x["level"].alias("level"), _hash(x["line"]).alias("line"))).alias("lines"))
    hashed = hashed.select("key", "message_id", F.filter("lines", lambda x: x["line"].isNotNull()).alias("lines"))
    answered = lambda level: F.try_element_at(F.filter("lines", lambda x: x["level"] == level + 1), F.lit(-1))["line"]
    paired = lambda level: F.when(answered(level).isNotNull(), F.transform(
        F.filter("lines", lambda x: x["level"] == level), lambda x: F.struct(x["level"].alias("level"), F.xxhash64(answered(level), x["line"]).alias("line"))))
    none = F.array().cast("array<struct<level:int,line:bigint>>")
    lines = hashed.select("key", "message_id", F.explode(F.concat("lines", *(F.coalesce(paired(k), none) for k in (0, 1)))).alias("x")) \
                  .select("key", "message_id", "x.level", "x.line").distinct()
    writer = F.when(F.col("level") == 0, F.col("message_id"))
    used = lines.groupBy("key", "line").agg(F.count(writer).alias("n"), F.count("*").alias("uses"), F.min(writer).alias("first"),
                                            F.max("message_id").alias("last")).where("n > 0 and uses > n")
    slot = F.floor((F.col("message_id") - F.col("first")) / (F.col("last") - F.col("first") + 1) * F.ceil(F.sqrt("uses"))).alias("slot")
    placed = lines.join(used, ["key", "line"]).where("message_id >= first").select("key", "line", "message_id", "level", "n", slot)
    inside = Window.partitionBy("key", "line", "slot").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("key", "line").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = placed.groupBy("key", "line", "slot").agg(F.max(writer).alias("latest")) \
                  .select("key", "line", "slot", F.max("latest").over(before).alias("earlier"))
    votes = placed.withColumn("near", F.max(writer).over(inside)).where("level > 0").join(slots, ["key", "line", "slot"]) \
                  .select("key", "message_id", "level", "n", F.coalesce("near", "earlier").alias("parent_id")).where("parent_id is not null") \
                  .groupBy("key", "message_id", "level", "parent_id").agg(F.sum(1 / F.col("n")).alias("votes"))
    parents = votes.groupBy("key", "message_id").agg(F.max_by("parent_id", F.struct(-F.col("level"), "votes", "parent_id")).alias("parent_id"))
    # Each round doubles how far every message looks up its thread.
    above = cut_lineage(parents.select("key", "message_id", "parent_id", F.col("parent_id").alias("root_id"), F.lit(1).alias("depth")), "thread")
    while True:
        further = above.select("key", F.col("message_id").alias("root_id"), F.col("root_id").alias("next"), F.col("depth").alias("more"))
        if above.join(further, ["key", "root_id"], "left_semi").isEmpty():
            break
        longer = above.join(further, ["key", "root_id"], "left") \
                      .select("key", "message_id", "parent_id", F.coalesce("next", "root_id").alias("root_id"),
                              (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
        earlier, above = above, cut_lineage(longer, "thread")
        release(earlier)
    own = F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["line"]), "\n")
    return read.select("*", key).join(above, ["key", "message_id"], "left") \
               .select("channel", "message_id", "parent_id", F.coalesce("root_id", "message_id").alias("root_id"),
                       F.coalesce("depth", F.lit(0)).alias("depth"), "role", F.trim(F.regexp_replace(own, r"^\n+|\n+$", "")).alias("text")) \
               .repartitionByRange("channel", "root_id", "depth", "message_id").sortWithinPartitions("channel", "root_id", "depth", "message_id")
