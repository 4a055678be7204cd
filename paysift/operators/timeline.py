"""Running totals over a key's events in time, as they stood at any moment.

A key may hold a large share of all events. They are put in order once for the whole table and summed
in stretches; a stretch starts from the totals of the key's earlier ones, so no task needs all of a key's events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.operators.relational import positions

#: Events of a stretch that are summed together.
STRETCH = 1 << 17


def totals_before(events: DataFrame, moments: DataFrame, key: str, sums: list[str], latest: str | None = None,
                  stretch: int = STRETCH) -> DataFrame:
    """Each row of ``moments`` (``key``, ``at`` and own columns) with totals of the key's events strictly before ``at``.

    ``events`` has ``key``, ``at`` (not NULL), the columns to sum and, if asked for, the column whose largest value counts.
    Keys compare exactly, NULL with NULL. Totals are NULL where nothing was to be added.
    """
    values = [*sums, *([latest] if latest else [])]
    total = {**{c: F.sum(c) for c in sums}, **({latest: F.max(latest)} if latest else {})}
    both = events.select(key, "at", *values, F.lit(False).alias("asks")) \
                 .unionByName(moments.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    # Of equal times the questions come first, which leaves events of that time out.
    placed = positions(both, [F.asc_nulls_first(key), F.asc("at"), F.desc("asks")], "place") \
        .withColumn("stretch", F.floor(F.col("place") / stretch))
    earlier = Window.partitionBy(key).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    again = {c: (F.max if c == latest else F.sum)(f"sum_{c}") for c in values}
    carried = placed.groupBy(key, "stretch").agg(*(t.alias(f"sum_{c}") for c, t in total.items())) \
                    .select(F.col(key).alias("of"), F.col("stretch").alias("s"), *(a.over(earlier).alias(f"carried_{c}") for c, a in again.items()))
    upto = Window.partitionBy(key, "stretch").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    within = placed.select(*moments.columns, "stretch", "asks", *(t.over(upto).alias(f"within_{c}") for c, t in total.items())).where("asks")
    joined = within.join(carried, (F.col("stretch") == F.col("s")) & F.col(key).eqNullSafe(F.col("of")))

    def whole(c: str):
        inner, before = F.col(f"within_{c}"), F.col(f"carried_{c}")
        return F.greatest(inner, before) if c == latest else F.coalesce(inner + before, inner, before)

    return joined.select(*moments.columns, *(whole(c).alias(c) for c in values))
