"""Jobs that start from confirmed fraud: what was known before a payment, and what lies close to fraud.

A transaction is a fraud if its latest report with a verdict says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.functions import geo as G
from paysift.operators import pairs as P
from paysift.operators.dedup import micros
from paysift.operators.timeline import STRETCH, totals_before
from paysift.plans.store import current_verdicts
from paysift.session import cut_lineage, release
from paysift.sources import tables

NEAR_METRES, NEAR_HOURS = 5000.0, 24
EXPOSED_DAYS = 90
#: Walks go on until a step adds less than this share to every user's exposure.
SETTLED = 1e-3


def _days(n):
    return F.make_dt_interval(F.lit(n) if isinstance(n, int) else n)


def _frauds(stored: DataFrame, reports: DataFrame) -> DataFrame:
    """Ids of the stored transactions that are confirmed fraud."""
    return current_verdicts(stored, reports).where("is_fraud").select("transaction_id")


# ---------------------------------------------------------------- before a transaction

def verdict_changes(stored: DataFrame, reports: DataFrame) -> DataFrame:
    """(email, agent_name, at, frauds): a transaction becomes a known fraud (1) or stops being one (-1) at ``at``."""
    own = Window.partitionBy("transaction_id").orderBy("reported_at", "report_id")
    told = F.col("is_fraud").cast("int")
    steps = reports.where("is_fraud is not null and reported_at is not null") \
                   .select("transaction_id", "reported_at", (told - F.coalesce(F.lag(told).over(own), F.lit(0))).alias("frauds")).where("frauds != 0")
    return steps.join(stored.where("created_at is not null"), "transaction_id") \
                .select("email", "agent_name", F.greatest("created_at", "reported_at").alias("at"), "frauds")


def known_before(stored: DataFrame, reports: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Per transaction with a time, its user's and agent's history strictly before that time.

    Verdicts are those reported by then, so rules and models can be tried on the result without hindsight.
    Counts over the last day or month are differences of running totals.
    """
    rows = stored.where("created_at is not null")
    changes = cut_lineage(verdict_changes(stored, reports), "verdicts")
    events = rows.select("email", F.col("created_at").alias("at"), F.lit(1).alias("n"), "amount", F.col("amount").isNotNull().cast("int").alias("priced"),
                         F.col("created_at").alias("seen")).unionByName(changes.drop("agent_name"), allowMissingColumns=True)
    back = F.explode(F.array(*map(F.lit, (0, 1, 30)))).alias("back")
    moments = rows.select("email", "created_at").distinct().select("*", back).withColumn("at", F.col("created_at") - _days(F.col("back")))
    past = totals_before(events, moments, "email", ["n", "amount", "priced", "frauds"], "seen", stretch)
    was = lambda c, days: F.coalesce(F.max(F.when(F.col("back") == days, F.col(c))), F.lit(0))
    spent = F.when(was("priced", 0) > was("priced", 30), was("amount", 0) - was("amount", 30))
    users = past.groupBy("email", "created_at").agg(
        was("n", 0).alias("past_count"), F.max(F.when(F.col("back") == 0, F.col("seen"))).alias("last_at"),
        (was("n", 0) - was("n", 1)).alias("day_count"), spent.cast("decimal(22,2)").alias("month_amount"), was("frauds", 0).alias("user_frauds"))
    agents = totals_before(changes.drop("email"), rows.select("agent_name", F.col("created_at").alias("at")).distinct(), "agent_name", ["frauds"], stretch=stretch)
    agents = agents.select(F.col("agent_name").alias("agent"), F.col("at").alias("created_at"), F.coalesce("frauds", F.lit(0)).alias("agent_frauds"))
    met = rows.groupBy("email", F.col("agent_name").alias("agent")).agg(F.min("created_at").alias("met_at"))
    same_agent = F.col("agent_name").eqNullSafe(F.col("agent"))
    out = rows.select("transaction_id", "email", "agent_name", "created_at").join(users, ["email", "created_at"])
    out = out.join(met.withColumnRenamed("email", "who"), (F.col("email") == F.col("who")) & same_agent).drop("who", "agent")
    out = out.join(agents.withColumnRenamed("created_at", "then"), (F.col("created_at") == F.col("then")) & same_agent)
    return out.select("transaction_id", "past_count", "last_at", "day_count", "month_amount", (F.col("met_at") == F.col("created_at")).alias("new_agent"),
                      "user_frauds", "agent_frauds")


def known_before_transaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """What was known about user and agent just before each stored transaction."""
    return known_before(tables.store(spark, base_dir), tables.fraud_reports(spark, base_dir))


# ---------------------------------------------------------------- where details may have leaked

def compromise_points(spark: SparkSession, base_dir: str, days: int = EXPOSED_DAYS) -> DataFrame:
    """Agents where users paid in the ``days`` before their first fraud, against how many users they have.

    ``lift`` compares the agent's share of such users with the share of defrauded users overall.
    """
    stored = tables.store(spark, base_dir)
    rows = stored.where("created_at is not null").select("transaction_id", "email", "agent_name", "created_at")
    frauds = _frauds(stored, tables.fraud_reports(spark, base_dir))
    hit = cut_lineage(rows.join(frauds, "transaction_id").groupBy("email").agg(F.min("created_at").alias("fraud_at")), "defrauded")
    share = hit.count() / max(rows.select("email").distinct().count(), 1)
    before = (F.col("created_at") < F.col("fraud_at")) & (F.col("created_at") >= F.col("fraud_at") - _days(days))
    visits = rows.join(hit, "email", "left").groupBy("agent_name", "email").agg(F.max(F.coalesce(before, F.lit(False))).alias("exposed"))
    agents = visits.groupBy("agent_name").agg(F.count_if("exposed").alias("exposed_users"), F.count(F.lit(1)).alias("users")).where("exposed_users > 0")
    return agents.withColumn("lift", F.col("exposed_users") / F.col("users") / F.lit(share))


# ---------------------------------------------------------------- near in place and time

def near_frauds(stored: DataFrame, frauds: DataFrame, metres: float = NEAR_METRES, hours: float = NEAR_HOURS) -> DataFrame:
    """Other users' transactions at most ``metres`` and ``hours`` from a fraud (``frauds`` has their transaction_id).

    Places are points on the unit sphere, so neither the poles nor the date line matter. Space and time are cut into
    boxes twice as wide as the limits; a fraud looks into the boxes that its surroundings touch, two or three as a rule.
    """
    reach, span = (metres + P.BOUND_SLACK_M) / P.R_LOW * (1 + 1e-9), int(hours * 3_600_000_000)
    lat, lon = F.radians("plat"), F.radians("plon")
    axes = {"x": (F.cos(lat) * F.cos(lon), reach), "y": (F.cos(lat) * F.sin(lon), reach), "z": (F.sin(lat), reach), "t": (micros("created_at"), span)}
    box = lambda value, limit: F.floor(value / F.lit(2 * limit))
    rows = P.located(stored)
    boxed = rows.select("transaction_id", "email", "created_at", "plat", "plon", *(box(v, r).alias(a) for a, (v, r) in axes.items()))
    leads = rows.join(frauds, "transaction_id")
    for a, (value, limit) in axes.items():
        leads = leads.select("*", F.explode(F.sequence(box(value - limit, limit), box(value + limit, limit))).alias(a))
    leads = leads.select(F.col("transaction_id").alias("fraud_id"), F.col("email").alias("victim"), F.col("created_at").alias("fraud_at"),
                         F.col("plat").alias("flat"), F.col("plon").alias("flon"), *axes)
    close = (F.abs(micros("created_at") - micros("fraud_at")) <= span) & (P.central_angle("plat", "plon", "flat", "flon") * P.R_LOW <= metres + P.BOUND_SLACK_M)
    found = boxed.join(leads, list(axes)).where((F.col("email") != F.col("victim")) & close)
    return G.with_geodesic(found, "plat", "plon", "flat", "flon", "distance_m").where(F.col("distance_m") <= metres) \
            .select("fraud_id", "transaction_id", "email", "created_at", "distance_m")


def near_fraud_transactions(spark: SparkSession, base_dir: str, metres: float = NEAR_METRES, hours: float = NEAR_HOURS) -> DataFrame:
    """Transactions of others close to a confirmed fraud in place and time, as leads."""
    stored = tables.store(spark, base_dir)
    return near_frauds(stored, _frauds(stored, tables.fraud_reports(spark, base_dir)), metres, hours)


# ---------------------------------------------------------------- tied to fraud by shared details

def exposure(stored: DataFrame, frauds: DataFrame) -> DataFrame:
    """Where random walks from the frauds end: (email, exposure, lift) for every user.

    A walk ends at each user with probability one half. Otherwise it goes on by a random row of the user to its phone
    number or agent, equally likely (the phone if there is no agent), and from there to the user of a random row with the same value.
    Every step is two joins with the shares of users and values, which stay dealt by user and by value, so only
    the walks move. Steps go on until none adds
    more than SETTLED to any user's exposure, which also means that no new users are reached.
    """
    rows = stored.select("transaction_id", "email", "phone_number", "agent_name")
    by_phone = F.when(F.col("agent_name").isNull(), 1.0).otherwise(0.5)
    ways = F.explode(F.array(F.struct(F.lit("phone").alias("kind"), F.col("phone_number").alias("value"), by_phone.alias("odds")),
                             F.struct(F.lit("agent").alias("kind"), F.col("agent_name").alias("value"), F.lit(0.5).alias("odds")))).alias("way")
    links = rows.select("email", ways).select("email", "way.*").where("value is not null") \
                .groupBy("email", "kind", "value").agg(F.sum("odds").alias("odds"), F.count(F.lit(1)).alias("n"))
    number = F.monotonically_increasing_id()
    users = cut_lineage(rows.groupBy("email").agg(F.count(F.lit(1)).alias("rows")).withColumn("user", number), "users")
    values = cut_lineage(links.groupBy("kind", "value").agg(F.sum("n").alias("of")).withColumn("detail", number), "details")
    links = cut_lineage(links.join(users, "email").join(values, ["kind", "value"])
                        .select("user", "detail", (F.col("odds") / F.col("rows")).alias("leave"), (F.col("n") / F.col("of")).alias("arrive")), "links")
    parts = int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    leaving = links.select("user", "detail", "leave").repartition(parts, "user").persist()
    arriving = links.select("user", "detail", "arrive").repartition(parts, "detail").persist()
    starts = rows.join(frauds, "transaction_id").groupBy("email").agg(F.count(F.lit(1)).alias("n")).join(users, "email")
    n_frauds = starts.agg(F.sum("n")).first()[0] or 1
    state = cut_lineage(starts.select("user", (F.col("n") / n_frauds).alias("here"), (F.col("n") / n_frauds / 2).alias("exposure")), "walk")
    while not state.where(F.col("here") > SETTLED * F.col("exposure")).isEmpty():
        there = state.where("here > 0").join(leaving, "user").groupBy("detail").agg((F.sum(F.col("here") * F.col("leave")) / 2).alias("there"))
        moved = there.join(arriving, "detail").groupBy("user").agg(F.sum(F.col("there") * F.col("arrive")).alias("here"))
        total = F.coalesce("exposure", F.lit(0.0)) + F.coalesce("here", F.lit(0.0)) / 2
        earlier, state = state, cut_lineage(state.drop("here").join(moved, "user", "full").select("user", F.coalesce("here", F.lit(0.0)).alias("here"), total.alias("exposure")), "walk")
        release(earlier)
    for held in (leaving, arriving):
        held.unpersist()
    release(links)
    share = F.col("rows") / F.lit(float(users.agg(F.sum("rows")).first()[0] or 1))
    ends = F.coalesce("exposure", F.lit(0.0))
    return users.join(state, "user", "left").select("email", ends.alias("exposure"), (ends / share).alias("lift"))


def fraud_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """How closely every user is tied to confirmed fraud through phone numbers and agents."""
    stored = tables.store(spark, base_dir)
    return exposure(stored, _frauds(stored, tables.fraud_reports(spark, base_dir)))
