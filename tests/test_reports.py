"""Laws of the reports and models, checked on the generated tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from unspent.operators.published import published_estimates
from unspent.operators.staging import student_dimension
from unspent.plans import jobs
from unspent.plans.model import BreakageModel
from unspent.sources.tables import RawTables


def test_approx_counts_within_five_percent(spark, sf01):
    exact = {r.month: r for r in jobs.active_students_by_month(spark, sf01).collect()}
    approx = {r.month: r for r in jobs.approx_active_students_by_month(spark, sf01).collect()}
    assert set(exact) == set(approx)
    for month, e in exact.items():
        a = approx[month]
        for c in ("paying_students", "booking_students", "active_students"):
            assert abs(a[c] - e[c]) <= 0.05 * e[c], (month, c)
        assert e.active_students >= max(e.paying_students, e.booking_students)
        assert e.active_students <= e.paying_students + e.booking_students


def _rank_ok(values, q, got):
    n = len(values)
    lo, hi = q * n - 0.01 * n - 1, q * n + 0.01 * n + 1
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == got]
    return any(lo <= r <= hi for r in ranks)


def test_breakage_quantiles_hit_allowed_ranks(spark, sf01):
    actual = jobs.breakage_actual(spark, sf01).where(F.col("breakage_usd").isNotNull())
    groups = {}
    for r in actual.select("country_code", "breakage_usd").collect():
        groups.setdefault(r.country_code, []).append(r.breakage_usd)
    for r in jobs.breakage_quantiles_by_country(spark, sf01).collect():
        values = groups[r.country_code]
        assert r.cycle_count == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, q, got), (r.country_code, q)


def test_pace_curve_matches_brute_force(spark, sf001):
    curve = {r.day: r for r in jobs.pace_curve(spark, sf001).collect()}
    m = jobs.model(spark, sf001)
    training = jobs._training(m, jobs.DEFAULT_AS_OF, "date")
    cycles = {
        r.payment_id: r
        for r in training.where(
            (F.unix_micros("cycle_end_ts") - F.unix_micros("cycle_start_ts")) >= 28 * 86400 * 1_000_000
        ).collect()
    }
    lessons = {}
    for r in m.attributed.collect():
        if r.payment_id in cycles:
            lessons.setdefault(r.payment_id, []).append(r)
    assert sorted(curve) == list(range(29))
    for d in range(29):
        fracs = []
        for pid, c in cycles.items():
            cut = c.cycle_start_ts + dt.timedelta(days=d)
            booked = sum(float(x.hours_booked or 0) for x in lessons.get(pid, []) if x.booking_ts < cut)
            fracs.append(booked / c.hours_purchased)
        assert curve[d].cycle_count == len(fracs)
        assert curve[d].mean_booked_fraction == pytest.approx(sum(fracs) / len(fracs))
    assert curve[0].mean_booked_fraction == 0


def test_rate_history_equals_single_day_runs(spark, sf001):
    history = {r.as_of_date: r for r in jobs.global_rate_history(spark, sf001).collect()}
    days = sorted(history)
    assert all((b - a).days == 1 for a, b in zip(days, days[1:]))
    counts = [history[d].training_cycle_count for d in days]
    assert counts == sorted(counts)
    for d in (days[0], days[len(days) // 2], days[-1]):
        (one,) = jobs.global_rate(spark, sf001, d).collect()
        assert history[d].training_cycle_count == one.cycle_count
        if one.avg_pct_unbooked is None:
            assert history[d].avg_pct_unbooked is None
        else:
            assert history[d].avg_pct_unbooked == pytest.approx(one.avg_pct_unbooked)


def test_shrunk_rates_lie_between_raw_and_prior(spark, sf001):
    for r in jobs.shrunk_cohort_rates(spark, sf001, k=5).collect():
        lo, hi = sorted((r.raw_rate, r.prior_rate))
        assert lo - 1e-12 <= r.posterior_rate <= hi + 1e-12
    for r in jobs.student_shrunk_rates(spark, sf001, k=5).collect():
        lo, hi = sorted((r.raw_rate, r.prior_rate))
        assert lo - 1e-12 <= r.posterior_rate <= hi + 1e-12


def test_rate_scale_is_the_smallest_reaching_the_actual_total(spark, sf001):
    m = jobs.model(spark, sf001)
    _, lookup, _ = jobs.backtest_rows(m, jobs.DEFAULT_SNAPSHOTS, jobs.DEFAULT_DATASET_END, "instant")
    rows = lookup.where("cohort_strategy = 'global_only'").collect()

    def total(s):
        out = 0.0
        for r in rows:
            if r.rate is None or r.hours_purchased is None or r.price_per_hour_usd is None:
                continue
            p, b, price = r.hours_purchased, float(r.hours_booked_to_date), float(r.price_per_hour_usd)
            rate = min(1.0, s * r.rate)
            above = p != 0 and b / p > 1 - rate
            out += (max(0.0, p - b) if above else max(0, p) * rate) * price
        return out

    actual = sum(r.actual_breakage_usd for r in rows if r.actual_breakage_usd is not None)
    (got,) = jobs.calibrate_rate_scale(spark, sf001).collect()
    assert got.total_actual_usd == pytest.approx(actual)
    assert total(got.scale) >= actual * (1 - 1e-9)
    assert total(got.scale * (1 - 1e-3)) < actual
    assert got.total_estimated_usd == pytest.approx(total(got.scale))
    assert math.isfinite(got.wape)


def test_shrinkage_backtest_keeps_the_base_strategies(spark, sf001):
    got = {r.cohort_strategy: r for r in jobs.shrinkage_backtest(spark, sf001, k=10).collect()}
    base = {r.cohort_strategy: r for r in jobs.backtest_pooled(spark, sf001).collect()}
    assert set(got) == set(base) | {"shrunk_hierarchy", "student_shrunk"}
    for name, r in base.items():
        assert got[name].payment_count == r.payment_count
        assert got[name].wape == pytest.approx(r.wape)
    counts = {r.payment_count for r in got.values()}
    assert len(counts) == 1


def test_published_estimates_equal_a_build_for_each_day(spark, sf001):
    """One plan for all snapshots gives what a separate model over the rows loaded by then gives."""
    raw = RawTables(spark, sf001)
    days = [dt.date(2025, 9, 15), dt.date(2025, 12, 15), dt.date(2026, 3, 15)]
    columns = ["as_of_date", "payment_id", "hours_booked_to_date", "is_above_booking_pace", "estimated_breakage_usd"]
    expected = []
    for day in days:
        loaded = F.to_date("loaded_at") <= F.lit(day)
        then = BreakageModel(raw.students, raw.payments.where(loaded), raw.lessons.where(loaded))
        expected += jobs.breakage_estimated_of(then, [day]).select(*columns).collect()
    found = published_estimates(student_dimension(raw.students), raw.payments, raw.lessons, days).select(*columns).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, expected)) and len({r["as_of_date"] for r in found}) == 3
