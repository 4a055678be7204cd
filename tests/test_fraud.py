"""Jobs around confirmed fraud against plain loops, a solved system of equations and reference SQL."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from paysift.plans import fraud
from paysift.plans.sql import reference_sql
from paysift.plans.store import current_verdicts
from paysift.sources import tables
from tests.compare_util import compare


@pytest.fixture(params=["sf0.001", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def confirmed(spark, base):
    stored = tables.store(spark, base)
    return stored, current_verdicts(stored, tables.fraud_reports(spark, base)).where("is_fraud").select("transaction_id")


def test_known_before(spark, base):
    """Stretches of seven events make most users' and agents' totals go on from one to the next."""
    got = fraud.known_before(tables.store(spark, base), tables.fraud_reports(spark, base), stretch=7)
    assert compare(got, base, reference_sql("known_before_transaction")) is None


def test_later_rows_and_reports_do_not_matter(spark, base):
    stored, reports = tables.store(spark, base), tables.fraud_reports(spark, base)
    cut = stored.agg(F.percentile_approx(F.unix_micros(F.col("created_at").cast("timestamp")), 0.6)).first()[0]
    early = lambda df, c: df.where(F.unix_micros(F.col(c).cast("timestamp")) < cut)
    want = fraud.known_before(stored, reports).join(early(stored, "created_at").select("transaction_id"), "transaction_id", "left_semi")
    got = fraud.known_before(early(stored, "created_at"), early(reports, "reported_at"))
    assert got.count() and not got.exceptAll(want).count() and not want.exceptAll(got).count()


def test_compromise_points(spark, base):
    assert compare(fraud.compromise_points(spark, base), base, reference_sql("compromise_points")) is None


def test_near_frauds_across_the_date_line(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [("f", t, 10, 180, "a"), ("same", t + dt.timedelta(hours=24), 10, -180, "b"), ("late", t + dt.timedelta(hours=24, microseconds=1), 10, 180, "b"),
            ("own", t, 10, 180, "a"), ("close", t - dt.timedelta(hours=24), 10, "-179.96", "c"), ("no time", None, 10, 180, "b")]
    stored = spark.createDataFrame([(i, at, str(lat), str(lon), e) for i, at, lat, lon, e in rows],
                                   "transaction_id string, created_at timestamp_ntz, lat string, lon string, email string") \
        .withColumns({c: F.col(c).cast("decimal(9,6)") for c in ("lat", "lon")})
    got = fraud.near_frauds(stored, spark.createDataFrame([("f",)], "transaction_id string")).collect()
    assert sorted(r.transaction_id for r in got) == ["close", "same"]


def test_exposure_solves_the_walk(spark, base):
    stored, frauds = confirmed(spark, base)
    rows, ids = stored.collect(), {r.transaction_id for r in frauds.collect()}
    users = {e: k for k, e in enumerate(sorted({r.email for r in rows}))}
    held, count = defaultdict(Counter), Counter(r.email for r in rows)
    for r in rows:
        for key in (("phone", r.phone_number), ("agent", r.agent_name)):
            held[key][r.email] += 1
    step = np.zeros((len(users), len(users)))
    for r in rows:
        ways = [(("phone", r.phone_number), 1.0)] if r.agent_name is None else [(("phone", r.phone_number), 0.5), (("agent", r.agent_name), 0.5)]
        for key, odds in ways:
            for other, n in held[key].items():
                step[users[other], users[r.email]] += odds / count[r.email] * n / sum(held[key].values())
    start = np.zeros(len(users))
    for r in rows:
        start[users[r.email]] += (r.transaction_id in ids) / len(ids)
    want = np.linalg.solve(np.eye(len(users)) - step / 2, start / 2)
    got = {r.email: r for r in fraud.exposure(stored, frauds).collect()}
    assert got.keys() == users.keys() and sum(r.exposure for r in got.values()) == pytest.approx(1, abs=0.01)
    for email, k in users.items():
        assert got[email].exposure == pytest.approx(want[k], rel=0.005, abs=1e-15)
        assert got[email].lift == pytest.approx(got[email].exposure * len(rows) / count[email])
    assert {r.exposure for r in fraud.exposure(stored, frauds.limit(0)).collect()} == {0.0}


def test_walks_store_numbers_only(spark, data_root, monkeypatch):
    """Each step stores every user reached, so it names them by a number."""
    steps, store = [], fraud.cut_lineage
    monkeypatch.setattr(fraud, "cut_lineage", lambda df, label="stage": steps.append((label, dict(df.dtypes))) or store(df, label))
    assert fraud.fraud_exposure(spark, f"{data_root}/sf0.001").count() > 0
    walks = [types for label, types in steps if label == "walk"]
    assert walks and all("string" not in types.values() for types in walks)
