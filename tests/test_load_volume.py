"""Loading moves no more rows than it needs to, and checks them with compiled code."""

import re

import pytest
from paysift.operators import landing as L
from paysift.plans import repair
from paysift.sources import csv, tables


def test_line_numbers_move_no_rows(spark, small, tmp_path):
    folder = csv.write_landing_csv(tables.landing(spark, small), tables.landing_files(spark, small), str(tmp_path / "csv"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of any size
    try:
        plan = csv.read_landing_csv(spark, folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("job", [L.with_load_checks, L.clean_rows, L.quarantine])
def test_generated_checks_are_short_enough_to_compile(spark, small, job):
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    code = job(tables.landing(spark, small))._jdf.queryExecution().explainString(mode)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < 8000  # bytes; the JVM interprets longer methods


def test_repairs_check_rejected_records_only(spark, small, monkeypatch):
    seen, repaired_records = [], repair.repaired_records
    monkeypatch.setattr(repair, "repaired_records", lambda records, *rest: seen.append(records.count()) or repaired_records(records, *rest))
    repair.quarantine_repair(spark, small)
    staged = tables.landing(spark, small)
    assert seen == [L.quarantine(staged).count()] and 0 < seen[0] < staged.count()
