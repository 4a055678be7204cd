"""Approximate queries stay within their stated error against exact computations."""

import math

import numpy as np
import pandas as pd
import pytest

from paysift.plans import landing, store

SIZES = ["sf0.01", "sf0.1", "odd"]


@pytest.mark.parametrize("size", SIZES)
def test_approx_distinct_ids_within_two_percent(spark, data_root, size):
    base = f"{data_root}/{size}"
    exact = pd.read_parquet(f"{base}/txn_landing.parquet").transaction_id.dropna().nunique()
    est = landing.approx_distinct_ids(spark, base).collect()[0].distinct_keys_estimate
    assert abs(est / exact - 1) <= 0.02


@pytest.mark.parametrize("size", SIZES)
def test_approx_users_per_agent_within_three_percent(spark, data_root, size):
    base = f"{data_root}/{size}"
    s = pd.read_parquet(f"{base}/txn_store.parquet")
    exact = s.groupby("agent_name", dropna=False).email.nunique()
    got = {r.agent_name: r.users_estimate for r in store.approx_users_per_agent(spark, base).collect()}
    assert len(got) == len(exact)
    for name, n in exact.items():
        key = None if isinstance(name, float) and math.isnan(name) else name
        assert abs(got[key] / n - 1) <= 0.03


@pytest.mark.parametrize("size", SIZES)
def test_approx_quantiles_fall_in_the_allowed_ranks(spark, data_root, size):
    base = f"{data_root}/{size}"
    s = pd.read_parquet(f"{base}/txn_store.parquet")
    s = s[(s.status == "Success") & s.amount.notna()]
    groups = {(None if isinstance(k, float) and math.isnan(k) else k): np.sort(g.amount.astype(float).to_numpy())
              for k, g in s.groupby("agent_name", dropna=False)}
    for r in store.approx_amount_quantiles(spark, base).collect():
        values = groups[r.agent_name]
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            ranks = np.nonzero(values == got)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - target)) <= 0.01 * n + 1


@pytest.mark.parametrize("size", SIZES)
def test_approx_top_agents_membership_and_totals(spark, data_root, size):
    base = f"{data_root}/{size}"
    exact = [(r.agent_name, float(r.total_transaction_amount)) for r in
             store.top_agents(spark, base, store.REPORT_AS_OF, limit=None).collect() if r.total_transaction_amount is not None]
    exact.sort(key=lambda x: -x[1])
    cut = exact[49][1]
    totals = dict(exact)
    got = {r.agent_name: r.total_estimate for r in store.approx_top_agents(spark, base).collect()}
    assert len(got) <= 50
    for name, value in got.items():
        assert abs(value / totals[name] - 1) <= 0.01
        assert totals[name] >= 0.99 * cut
    for name, value in exact:
        if value > 1.01 * cut:
            assert name in got
