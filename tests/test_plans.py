"""Plan checks: no Python evaluation, no cartesian product or nested-loop join,
and filters and column pruning reach the Parquet scans."""

from __future__ import annotations

import pytest

from unspent.operators import backtest
from unspent.plans import jobs

JOBS = [
    "breakage_mart",
    "backtest_pooled",
    "backtest_scorecard",
    "lesson_cycle_attribution",
    "check_report",
    "cycle_stats",
    "raw_profile",
    "pace_curve",
    "global_rate_history",
    "estimate_history",
    "load_payment_csv",
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "ArrowEvalPython", "BatchEvalPython")


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_products_or_python(spark, sf001, name):
    plan = executed_plan(getattr(jobs, name)(spark, sf001))
    assert not [f for f in FORBIDDEN if f in plan]


def test_profile_holds_one_column_at_a_time(spark, sf001):
    plan = executed_plan(jobs.raw_profile(spark, sf001))
    # Rows of several columns in one aggregate would need the memory of all their values together.
    assert "Generate" not in plan and "ReadSchema: struct<lesson_id:bigint>" in plan


def test_projection_reaches_the_scan(spark, sf001):
    df = jobs.stage_payments(spark, sf001).select("payment_id").where("payment_id > 5")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<payment_id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(payment_id), GreaterThan(payment_id,5)]" in plan


@pytest.mark.parametrize("limit", [200_000, 1])
def test_cycles_stay_where_they_are_when_rates_are_few(spark, sf001, monkeypatch, limit):
    expected = sorted(map(repr, jobs.rate_lookup(spark, sf001).collect()))
    monkeypatch.setattr(backtest, "BROADCAST_RATES", limit)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = jobs.rate_lookup(spark, sf001)
        # A sort-merge join moves both of its sides; a broadcast one leaves the cycles in place.
        assert ("SortMergeJoin" in executed_plan(found)) == (limit == 1)
        assert sorted(map(repr, found.collect())) == expected and expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("limit", [200_000, 1])
def test_cohort_search_copies_cycles_after_their_join(spark, sf001, monkeypatch, limit):
    expected = sorted(map(repr, jobs.cohort_definition_search(spark, sf001).select("cohort_columns", "payment_count", "fallback_count").collect()))
    monkeypatch.setattr(backtest, "BROADCAST_RATES", limit)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = jobs.cohort_definition_search(spark, sf001)
        plan = executed_plan(found)
        # Read from the result down: a cycle's 16 copies are made above the join that moves it.
        assert plan.index("Generate explode") < plan.index("SortMergeJoin")
        assert sorted(map(repr, found.select("cohort_columns", "payment_count", "fallback_count").collect())) == expected and len(expected) == 16
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
