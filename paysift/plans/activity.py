"""Jobs over the order of events: runs of failures per agent, and where users turn up next.

An agent or a user can hold a large share of all transactions. Rows are therefore put in order once
for the whole table, in ranges of any size, and what follows what is told from their
positions; no task needs all rows of an agent or a user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.functions import geo as G
from paysift.operators import nearest
from paysift.operators import pairs as P
from paysift.operators.dedup import micros
from paysift.operators.relational import positions
from paysift.sources import tables

#: Rows of a stretch whose failures are counted together.
STRETCH = 1 << 17
MAX_SPEED_KMH = 900.0
FAR_METRES = 5000.0


def agent_outages_frame(stored: DataFrame, threshold: int = 2, stretch: int = STRETCH) -> DataFrame:
    """Unbroken runs of more than ``threshold`` failed transactions of an agent, by time and then id.

    A run is told by the agent's other transactions before it. They are counted inside stretches of the
    ordered table, and the counts of an agent's earlier stretches are added, so a run goes on from one to the next.
    """
    rows = stored.where("created_at is not null").select("agent_name", "created_at", "transaction_id", "email",
                                                         F.coalesce(F.col("status") == "Failed", F.lit(False)).alias("failed"))
    placed = positions(rows, [F.asc_nulls_first("agent_name"), F.asc("created_at"), F.asc("transaction_id")], "place") \
        .withColumn("stretch", F.floor(F.col("place") / stretch))
    others = F.count_if(~F.col("failed"))
    ends = placed.groupBy("agent_name", "stretch").agg(others.alias("others"))
    before = F.sum("others").over(Window.partitionBy("agent_name").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1))
    ends = ends.select(F.col("agent_name").alias("agent"), F.col("stretch").alias("s"), F.coalesce(before, F.lit(0)).alias("before"))
    within = others.over(Window.partitionBy("agent_name", "stretch").orderBy("place"))
    runs = placed.withColumn("within", within).where("failed") \
                 .join(ends, (F.col("stretch") == F.col("s")) & F.col("agent_name").eqNullSafe(F.col("agent"))) \
                 .groupBy("agent_name", (F.col("before") + F.col("within")).alias("run"))
    return runs.agg(F.min_by("transaction_id", "place").alias("first_id"), F.min("created_at").alias("started_at"),
                    F.max("created_at").alias("ended_at"), F.count(F.lit(1)).alias("failed_count"),
                    F.count_distinct("email").alias("user_count")) \
               .where(F.col("failed_count") > threshold).drop("run")


def agent_outages(spark: SparkSession, base_dir: str, threshold: int = 2) -> DataFrame:
    """Runs of failures per agent, as signs of an outage."""
    return agent_outages_frame(tables.store(spark, base_dir), threshold)


def velocity_alerts_frame(stored: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH) -> DataFrame:
    """Pairs of a user's consecutive transactions that took travelling faster than ``max_speed_kmh``.

    Rows of one time are not consecutive to each other; each pairs with every row of the user's next time.
    """
    rows = P.located(stored)
    times = positions(rows.select("email", "created_at").distinct(), [F.asc("email"), F.asc("created_at")], "place")
    after = times.select((F.col("place") - 1).alias("place"), F.col("email").alias("who"), F.col("created_at").alias("second_at"))
    steps = times.join(after, "place").where("email = who").select("email", F.col("created_at").alias("first_at"), "second_at")
    side = lambda name, at: rows.select("email", F.col("created_at").alias(f"{name}_at"), F.col("transaction_id").alias(f"{name}_id"),
                                        F.col("plat").alias(f"{at}lat"), F.col("plon").alias(f"{at}lon"))
    pairs = steps.join(side("first", "p"), ["email", "first_at"]).join(side("second", "q"), ["email", "second_at"])
    kmh = lambda metres: metres * 3.6e6 / (micros("second_at") - micros("first_at"))
    may = kmh(P.central_angle("plat", "plon", "qlat", "qlon") * P.R_HIGH + P.BOUND_SLACK_M) > max_speed_kmh  # most pairs end here
    return G.with_geodesic(pairs.where(may), "plat", "plon", "qlat", "qlon", "distance_m") \
            .withColumn("speed_kmh", kmh(F.col("distance_m"))).where(F.col("speed_kmh") > max_speed_kmh) \
            .select("email", "first_id", "second_id", "first_at", "second_at", "distance_m", "speed_kmh")


def velocity_alerts(spark: SparkSession, base_dir: str, max_speed_kmh: float = MAX_SPEED_KMH) -> DataFrame:
    """Consecutive transactions of a user at places too far apart for the time between them."""
    return velocity_alerts_frame(tables.store(spark, base_dir), max_speed_kmh)


def unknown_location_transactions_frame(stored: DataFrame, threshold: float = FAR_METRES, few_rows: int = P.LEAF_PAIRS // 4) -> DataFrame:
    """Transactions more than ``threshold`` metres from every place where the user had transacted before.

    Only the first transactions at a place can be; a user's very first ones have no past and are left out.
    Users with more than ``few_rows`` rows are searched cell by cell.
    """
    rows = P.located(stored)
    first_seen = lambda seen: seen.groupBy("email", "ly", "lx", "plat", "plon").agg(F.min("created_at").alias("since"))
    few, busy = P.by_activity(rows, few_rows)
    far = nearest.far_from_earlier_few(first_seen(few.repartition("email")), threshold)
    if busy is not None:
        far = far.unionByName(nearest.far_from_earlier(first_seen(busy), threshold))
    far = far.withColumnRenamed("since", "created_at")
    return rows.join(far, ["email", "ly", "lx", "created_at"]).select("transaction_id", "email", "created_at", "nearest_m")


def unknown_location_transactions(spark: SparkSession, base_dir: str, threshold: float = FAR_METRES) -> DataFrame:
    """Transactions at places new to their user."""
    return unknown_location_transactions_frame(tables.store(spark, base_dir), threshold)
