"""Estimation quality and the scores of published estimates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from unspent.functions.columns import DEFAULT_SNAPSHOTS
from unspent.plans import best_estimator, guarded, jobs


def test_pace_estimates_stay_within_the_remaining_hours(spark, sf01):
    rows = jobs.pace_model_estimate(spark, sf01).join(
        jobs.breakage_estimated(spark, sf01).select("payment_id", "hours_remaining", "price_per_hour_usd"), "payment_id"
    )
    hours = F.col("estimated_unbooked_hours")
    assert rows.count() > 0
    assert rows.where(hours.isNull() & F.col("hours_remaining").isNotNull()).count() == 0
    assert rows.where((hours < 0) | (hours > F.col("hours_remaining"))).count() == 0


def test_pace_model_beats_the_global_rate(spark, sf01):
    scores = {r.cohort_strategy: r.wape for r in jobs.pace_model_backtest(spark, sf01).collect()}
    assert scores["pace_model"] <= scores["global_only"]


def test_scale_of_one_snapshot_equals_its_own_search(spark, sf01):
    rows = {r.as_of_date: r for r in jobs.rate_scale_by_snapshot(spark, sf01).collect()}
    day = min(rows)
    alone = jobs.calibrate_rate_scale(spark, sf01, [day]).first()
    for name in ("scale", "total_actual_usd", "total_estimated_usd", "wape"):
        assert rows[day][name] == pytest.approx(alone[name], rel=1e-6)
    assert all(r.total_estimated_usd == pytest.approx(r.total_actual_usd, rel=1e-6) for r in rows.values())


def test_combined_mart_without_exports_is_the_mart(spark, tmp_path):
    from tests.fixtures import write_tables

    d = write_tables(spark, str(tmp_path))
    both = jobs.combined_source_mart(spark, d)
    assert both.where("source <> 'payments'").count() == 0
    mart = jobs.breakage_mart(spark, d)
    assert both.drop("source").exceptAll(mart).count() == 0 and both.count() == mart.count() == 11


def test_published_scores_count_only_rows_loaded_by_then(spark, tmp_path):
    from tests.fixtures import write_tables

    # Every row of the worked example is loaded after the snapshot.
    d = write_tables(spark, str(tmp_path))
    assert jobs.published_estimate_accuracy(spark, d, ["2026-02-15"]).count() == 0


def test_best_estimator_fills_the_mart(spark, sf01):
    best = best_estimator.mart_with_best_estimator(spark, sf01).cache()
    scores = {r.cohort_strategy: r.wape for r in spark.table("breakage.estimator_scores").collect()}
    assert set(scores) == set(best_estimator.ESTIMATORS)
    winner, wape = best.select("estimator", "estimator_wape").distinct().first()
    assert wape == scores[winner] == min(scores.values())
    mart = jobs.breakage_mart(spark, sf01)
    same = [c for c in mart.columns if c != "revenue"]
    assert mart.select(same).exceptAll(best.select(same)).count() == 0 and mart.count() == best.count()
    actual = F.col("type") == "actual"
    assert mart.where(actual).exceptAll(best.select(mart.columns)).count() == 0


def test_without_past_snapshots_the_mart_keeps_the_global_rate(spark, tmp_path):
    from tests.fixtures import write_tables

    d = write_tables(spark, str(tmp_path))
    best = best_estimator.mart_with_best_estimator(spark, d, as_of="2025-09-01")
    assert [tuple(r) for r in best.select("estimator", "estimator_wape").distinct().collect()] == [("global_only", None)]
    assert best.drop("estimator", "estimator_wape").exceptAll(jobs.breakage_mart(spark, d, "2025-09-01")).count() == 0


def test_ranges_are_ordered_and_beat_plain_quantiles(spark, sf01):
    ranges = jobs.breakage_ranges(spark, sf01, DEFAULT_SNAPSHOTS).cache()
    assert ranges.where("low_usd > median_usd or median_usd > high_usd or low_usd < 0").count() == 0
    m = jobs.model(spark, sf01)
    levels = {"low_usd": 0.1, "median_usd": 0.5, "high_usd": 0.9}
    plain = jobs._training_cycles(m.usage(DEFAULT_SNAPSHOTS), DEFAULT_SNAPSHOTS).groupBy("as_of_date").agg(
        *[F.percentile("pct_unbooked", F.lit(q)).alias(f"plain_{c}") for c, q in levels.items()]
    )
    final = jobs.breakage_actual(spark, sf01).where("breakage_usd is not null").select("payment_id", "breakage_usd")
    open_ = jobs.breakage_estimated_of(m, DEFAULT_SNAPSHOTS).drop("breakage_usd")
    rows = ranges.join(final, "payment_id").join(plain, "as_of_date").join(open_, ["as_of_date", "payment_id"])

    def loss(value, q):
        over = F.col("breakage_usd") - value
        return F.sum(F.when(over >= 0, q * over).otherwise((q - 1) * over))

    for c, q in levels.items():
        hours = F.least(F.col("hours_remaining").cast("double"), F.greatest(F.lit(0), "hours_purchased") * F.col(f"plain_{c}"))
        n, own, other = rows.agg(F.count("*"), loss(F.col(c), q), loss(hours * F.col("price_per_hour_usd").cast("double"), q)).first()
        assert n > 1000 and own < other


def test_a_payment_in_no_table_or_in_both_is_found(spark):
    ids = lambda *n: spark.createDataFrame([(i,) for i in n], "payment_id bigint")
    wrong = guarded.misplaced_payments(ids(1, 2, 3, 4), ids(1, 2, 5), ids(2, 3))
    assert sorted(r.payment_id for r in wrong.collect()) == [2, 4, 5]
