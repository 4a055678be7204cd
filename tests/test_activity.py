"""Runs of failures, fast travel and new places against plain loops over each user's or agent's rows."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from paysift.plans import activity
from paysift.sources import tables


@pytest.fixture(params=["sf0.001", "odd"])
def stored(request, spark, data_root):
    return tables.store(spark, f"{data_root}/{request.param}")


@pytest.mark.parametrize("threshold, stretch", [(0, activity.STRETCH), (0, 3), (1, 3)])
def test_outages(stored, threshold, stretch):
    agents = defaultdict(list)
    for r in stored.where("created_at is not null").collect():
        agents[r.agent_name].append((r.created_at, r.transaction_id, r.status == "Failed", r.email))
    want = []
    for agent, rows in agents.items():
        run = []
        for row in sorted(rows, key=lambda r: (r[0], r[1])) + [(None, None, False, None)]:
            if row[2]:
                run.append(row)
                continue
            if len(run) > threshold:
                want.append((agent, run[0][1], run[0][0], run[-1][0], len(run), len({r[3] for r in run})))
            run = []
    got = sorted(map(tuple, activity.agent_outages_frame(stored, threshold, stretch).collect()), key=lambda r: r[1])
    assert want and got == sorted(want, key=lambda r: r[1])


def test_ties_in_time_pair_with_the_next_time(spark):
    t = lambda h: dt.datetime(2025, 1, 1, h)
    rows = [("a", t(1), 0, 0), ("b", t(1), 0, 90), ("c", t(2), 0, 0), ("d", t(2), 0, 90), ("e", t(3), 0, 0)]
    stored = spark.createDataFrame([(*r, "u@x.org") for r in rows], "transaction_id string, created_at timestamp_ntz, lat int, lon int, email string") \
        .withColumns({c: F.col(c).cast("decimal(9,6)") for c in ("lat", "lon")})
    got = sorted((r.first_id, r.second_id) for r in activity.velocity_alerts_frame(stored).collect())
    assert got == [("a", "d"), ("b", "c"), ("d", "e")]
