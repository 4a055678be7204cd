"""The far-location search equals a brute-force pass over every ordered pair of rows."""

import numpy as np
import pandas as pd
import pytest

from paysift.functions import geo as G
from paysift.plans import geo


def test_result_preview_positions(spark, small):
    rows = geo.result_preview(spark, small).orderBy("position").collect()
    users = geo.far_location_users(spark, small).collect()
    assert [r.position for r in rows] == list(range(1, min(10, len(users)) + 1))
    assert all(r.findings == len(users) for r in rows)
    assert [r.email for r in rows] == [u.email for u in users[:10]]


def test_closed_form_distance_from_pole_to_pole(spark):
    places = [(lat, lon) for lat in (-90, -60, -1, 0, 0.5, 33, 89.9, 90) for lon in (-179.9, 0, 0.001, 90, 179.5)]
    df = spark.createDataFrame([tuple(map(float, (*a, *b))) for a in places for b in places], "a double, b double, c double, d double")
    rows = df.select(G.sphere_distance("a", "b", "c", "d"), G.geodesic("a", "b", "c", "d")).collect()
    assert all(abs(got - want) <= 0.005 * want + 1e-6 for got, want in rows)


def _recorded(monkeypatch, module):
    """Rows of each table that ``module`` stores on the way."""
    stored, store = [], module.cut_lineage
    def keep(df, label="stage"):
        out = store(df, label)
        stored.append(out.count())
        return out
    monkeypatch.setattr(module, "cut_lineage", keep)
    return stored
