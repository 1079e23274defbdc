"""Physical plan properties: pruning, pushdown, join strategy and no Python on the hot path."""

from __future__ import annotations

from cairn.plans import flights as fl
from cairn.plans import itineraries as it
from cairn.plans import telemetry as tm


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flight_reports_prune_columns_and_stay_in_the_jvm(spark, small_dir):
    for run in (fl.run_top_airports, fl.run_airport_carrier_rankings, fl.run_route_scorecard, fl.run_on_time_policy_matrix):
        p = plan(run(spark, small_dir))
        assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p
    p = plan(fl.run_top_airports(spark, small_dir))
    assert "ReadSchema: struct<origin:string,dest:string>" in p
    assert "TakeOrderedAndProject" in p


def test_year_filter_reaches_the_scan(spark, small_dir):
    p = plan(fl.run_day_parts(spark, small_dir))
    assert "PushedFilters: [IsNotNull(flight_date), GreaterThanOrEqual(flight_date,2008-01-01)" in p


def test_itineraries_use_an_equi_join(spark, small_dir):
    p = plan(it.run_two_leg_itineraries(spark, small_dir))
    assert "NestedLoopJoin" not in p and "CartesianProduct" not in p
    assert "HashJoin" in p or "SortMergeJoin" in p
    lines = p.splitlines()
    for day in ("2008-01-01", "2008-01-03"):  # morning legs, and afternoon legs two days later
        at = next(i for i, line in enumerate(lines) if "Filter" in line and f">= {day}" in line)
        assert any("FileScan" in line for line in lines[at + 1 : at + 3])


def test_rankings_limit_groups_before_the_shuffle(spark, small_dir):
    df = fl.run_top_carriers_per_route(spark, small_dir)
    df.collect()
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in p


def test_host_bandwidth_shuffles_once(spark, small_dir):
    p = plan(tm.run_host_bandwidth(spark, small_dir))
    assert p.count("hashpartitioning(ts") == 1


def test_leg_records_are_dealt_out_before_they_are_compared(spark, small_dir):
    p = plan(it.run_distinct_legs(spark, small_dir))
    assert p.count("Exchange") == 1 and "HashAggregate" not in p[p.index("Exchange"):]
