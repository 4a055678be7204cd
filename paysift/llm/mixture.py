"""Mix sources to target weights with weighted fair queueing.

Every source queues its documents in shuffled order, up to ``repeats`` times over. A document's
virtual finish time is the number of words queued up to its end divided by the source's weight,
so at any moment of virtual time all sources have sent words in proportion to their weights.
The queues merge by a global range sort on that time and stop when the total budget is sent; a
document that is under way then is cut there. Sources that run out leave their share to the
others, in proportion to their weights.

The place in a queue is a running total over a source that may hold most rows. It is summed over
slots of the shuffle order first and inside each slot after, as many slots as rows in each, so no
task sees a whole source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.session import cut_lineage
from paysift.sources.tables import table

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def cycled_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """(source, weight): sources in code-point order, null last, weigh 1, 2, ... ``cycle``, repeating."""
    order = Window.orderBy(F.col("source").isNull(), "source")
    return docs.select("source").distinct() \
               .select("source", ((F.row_number().over(order) - 1) % cycle + 1).cast("double").alias("weight"))


def _targets(sources: DataFrame, repeats: int) -> DataFrame:
    """Words each source sends until the budget, all sources' words once, is used up."""
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    sums = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    budget, weights = float(sums[0] or 0), float(sums[1] or 1)
    most = F.col("source_size") * repeats
    level = sources.select((most / F.col("weight")).alias("empty_at"),
                           ((budget - F.coalesce(F.sum(most).over(earlier), F.lit(0)))
                            / (weights - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))).alias("time")) \
                   .where("time <= empty_at").agg(F.min_by("time", "empty_at")).first()[0] or 0.0
    return sources.withColumn("target", F.least(F.col("weight") * level, most.cast("double")))


def fair_queue(docs: DataFrame, weights: DataFrame, repeats: int = 3) -> tuple[DataFrame, DataFrame]:
    """(documents, mix): every document with its source's figures, and what is taken of them.

    ``docs`` has a unique number ``row`` for each row, since ids may be null or repeated.
    ``documents`` has row, doc_id, source, size (words), source_size and target. ``mix`` has row, doc_id,
    copy (0 up to ``repeats`` - 1), size, taken (words taken from the start of the text) and
    finish_time. ``weights`` (source, weight above 0) names every source,
    null included; documents of others are left out. Null and empty texts have size 0 and are
    never in the mix. The order depends on doc_id and text only, so reruns agree.
    """
    shuffled = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")), F.lit("shuffle"))
    sized = docs.select("row", "doc_id", "source", shuffled.alias("place"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = cut_lineage(sized, "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    sources = sources.join(weights.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))).drop("named")
    sources = cut_lineage(_targets(cut_lineage(sources, "sources"), repeats), "targets")
    documents = sized.join(sources.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))).drop("named")

    slot = F.pmod("place", F.ceil(F.sqrt("rows"))).alias("slot")
    placed = documents.where("size > 0").select("*", slot)
    slots = placed.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
    before = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select(F.col("source").alias("named"), F.col("slot").alias("at"),
                         F.coalesce(F.sum("slot_size").over(before), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("source", "slot").orderBy("place", "doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, 0)
    queued = placed.withColumn("upto", F.sum("size").over(inside)) \
                   .join(slots, F.col("source").eqNullSafe(F.col("named")) & (F.col("slot") == F.col("at")))
    copy = F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("copy")
    end = F.col("copy") * F.col("source_size") + F.col("earlier") + F.col("upto")
    left = F.round("target").cast("long") - (end - F.col("size"))
    mix = queued.select("*", copy).select("row", "doc_id", "copy", "size", F.least("size", left).alias("taken"),
                                          (end / F.col("weight")).alias("finish_time")).where("taken > 0")
    return documents.drop("rows", "weight", "place"), mix


def in_order(mix: DataFrame) -> DataFrame:
    """The mix sorted by virtual finish time over all partitions."""
    return mix.repartitionByRange("finish_time", "doc_id", "row").sortWithinPartitions("finish_time", "doc_id", "row")


def mixed_documents(docs: DataFrame, weights: DataFrame, repeats: int = 3) -> DataFrame:
    """The mix as documents in its order: a row for each copy taken, cut where the budget ended it.

    Returns the columns of ``docs``. The rows are stored with their numbers first, so that texts
    and places in the mix meet whatever the ids are.
    """
    own = cut_lineage(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_own")), "numbered")
    _, mix = fair_queue(own.select("row", "_own.doc_id", "_own.source", "_own.text"), weights, repeats)
    mix = mix.select("row", F.struct("finish_time", "doc_id", "row", "taken", "size").alias("_sent"))
    words = F.regexp_extract_all("_own.text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), 0)
    text = F.when(F.col("_sent.taken") < F.col("_sent.size"), F.array_join(F.slice(words, 1, F.col("_sent.taken").cast("int")), "")) \
            .otherwise(F.col("_own.text"))
    order = ["_sent.finish_time", "_sent.doc_id", "_sent.row"]
    joined = mix.join(own, "row").repartitionByRange(*order).sortWithinPartitions(*order)
    return joined.select(*((text if c == "text" else F.col(f"_own.`{c}`")).alias(c) for c in docs.columns))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix with weights 1, 2, 3 over the sources takes from each document."""
    docs = table(spark, base_dir, "documents")
    documents, mix = fair_queue(docs.withColumn("row", F.monotonically_increasing_id()), cycled_weights(docs))
    taken = in_order(mix).groupBy("row").agg(F.sum("taken").alias("taken"))
    return documents.join(taken, "row", "left") \
                    .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
