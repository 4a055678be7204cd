"""Physical-plan properties the jobs rely on to scale."""

from paysift.plans import geo, landing, store


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_agents_pushes_filters_and_takes_top_k(spark, small):
    plan = _plan(store.top_agents(spark, small, store.REPORT_AS_OF))
    assert "PushedFilters: [IsNotNull(status), IsNotNull(created_at), EqualTo(status,Success)" in plan
    assert "GreaterThanOrEqual(created_at" in plan
    assert "TakeOrderedAndProject" in plan or "AdaptiveSparkPlan" in plan
    assert "partial_sum" in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(geo.failure_hotspots(spark, small))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "lat" in scan and "lon" in scan and "status" in scan
    assert "email" not in scan and "amount" not in scan and "phone_number" not in scan


def test_aggregations_combine_map_side(spark, small):
    for df in (store.sum_by_agent(spark, small), geo.count_by_cell(spark, small), landing.dedup_first(spark, small)):
        plan = _plan(df)
        assert "partial_" in plan, plan


def test_choosing_one_record_per_id_is_not_a_window(spark, small):
    plan = _plan(landing.dedup_first(spark, small))
    assert "Window" not in plan and "partial_min" in plan


def test_no_cartesian_products_and_no_python_on_common_paths(spark, small):
    for df in (store.top_agents(spark, small, store.REPORT_AS_OF), geo.failure_hotspots(spark, small), landing.clean_rows(spark, small),
               store.top_agents_history(spark, small), geo.sampled_failure_audit(spark, small)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_per_group_top_k_limits_before_the_shuffle(spark, small):
    plan = _plan(geo.sampled_failure_audit(spark, small))
    assert "WindowGroupLimit" in plan


def test_history_totals_have_the_stored_precision(spark, small):
    assert dict(store.top_agents_history(spark, small).dtypes)["total_transaction_amount"] == "decimal(22,2)"
