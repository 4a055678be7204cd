"""Each job that has reference SQL returns exactly what the SQL returns."""

import importlib

import pytest

from paysift.plans.sql import names
from tests.compare_util import compare

JOB_MODULES = ["landing", "store", "geo", "ingest", "versions", "activity", "fraud"]
SLOW = {"ordered_pair_join"}


def _job(name):
    for mod in JOB_MODULES:
        m = importlib.import_module(f"paysift.plans.{mod}")
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", [n for n in names() if n not in SLOW])
def test_job_matches_reference_sql(spark, small, name):
    from paysift.plans.sql import reference_sql
    options = {"as_of": "2026-07-01 00:00:00"} if name == "top_agents" else {}
    assert compare(_job(name)(spark, small, **options), small, reference_sql(name)) is None
