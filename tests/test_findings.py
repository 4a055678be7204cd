"""Changed findings, their value against verdicts, and the lines of the screening report."""

from collections import Counter

import pytest

from paysift.plans import findings, geo, screening, store
from paysift.sources import tables


def subjects(stored):
    cell = lambda r: "NULL,NULL" if r.grid_lat is None else f"{r.grid_lat:.1f},{r.grid_lon:.1f}"
    return {("far_location_users", r.email): r.max_distance_meters for r in geo.far_location_users_frame(stored).collect()} \
        | {("failure_hotspots", cell(r)): r.failed_transaction_count for r in geo.failure_hotspots_frame(stored).collect()} \
        | {("top_agents", r.agent_name): r.total_transaction_amount for r in store.top_agents_frame(stored, store.REPORT_AS_OF).collect()}


def test_changes_and_backtest(spark, small):
    old, new = tables.store_prior(spark, small), tables.store(spark, small)
    before, after = subjects(old), subjects(new)
    want = {(*k, "new"): v for k, v in after.items() if k not in before} | {(*k, "gone"): v for k, v in before.items() if k not in after}
    got = {(r.report, r.subject, r.change): r.measure for r in findings.new_findings(spark, small).collect()}
    assert want and got.keys() == want.keys()
    assert all(got[k] == (None if v is None else pytest.approx(float(v))) for k, v in want.items())

    verdict = {r.transaction_id: r.is_fraud for r in store.labelled_transactions(spark, small).collect()}
    since = "created_at >= timestamp_ntz'2025-07-01 00:00:00'"
    cells = geo._grid_degrees(geo._with_cells(new, 1.5), 1.5).withColumn("cell", findings.cell_name())
    flagged = {
        "far_location_users": [r.transaction_id for r in new.collect() if ("far_location_users", r.email) in after],
        "failure_hotspots": [r.transaction_id for r in cells.collect() if r.status == "Failed" and ("failure_hotspots", r.cell) in after],
        "top_agents": [r.transaction_id for r in new.where(since).collect() if r.status == "Success" and ("top_agents", r.agent_name) in after],
        "all": [r.transaction_id for r in new.collect()],
    }
    fraud = {name: sum(verdict.get(i) is True for i in ids) for name, ids in flagged.items()}
    judged = {name: sum(verdict.get(i) is not None for i in ids) for name, ids in flagged.items()}
    ratio = lambda a, b: a / b if b else None
    assert sorted(map(tuple, findings.findings_backtest(spark, small).collect())) == sorted(
        (n, len(ids), judged[n], fraud[n], ratio(fraud[n], judged[n]), ratio(fraud[n], fraud["all"])) for n, ids in flagged.items())


def test_screening_lines(spark, small, tmp_path):
    stored = tables.store(spark, small)
    known = subjects(stored)
    lines = screening.screen(spark, stored, str(tmp_path / "out")).collect()
    total = Counter(report for report, _ in known)
    shown = Counter(r.report for r in lines if r.position)
    assert all((r.report, r.subject) in known and r.findings == total[r.report] for r in lines if r.position)
    assert shown == {k: n if k == "top_agents" else min(n, 10) for k, n in total.items()}
