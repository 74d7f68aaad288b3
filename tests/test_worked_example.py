"""The worked example end to end: cycles, actuals, estimates, mart and backtests."""

from __future__ import annotations

import datetime as dt

import pytest

from unspent.plans import jobs
from tests.fixtures import write_tables

D = dt.date


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("worked")))


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_actual(spark, worked):
    rows = by_key(jobs.breakage_actual(spark, worked, D(2026, 4, 17)), "payment_id")
    expected = {
        101: (D(2026, 1, 29), 6, 4, 80),
        102: (D(2026, 2, 26), 8, 2, 40),
        103: (D(2026, 3, 26), 0, 10, 200),
        201: (D(2026, 2, 15), 5, 0, 0),
        202: (D(2026, 3, 15), 2, 2, 60),
        301: (D(2026, 2, 2), 2, 6, 150),
        302: (D(2026, 4, 1), 2, 6, 150),
        401: (D(2026, 3, 10), 1.5, 4.5, 67.5),
        501: (D(2026, 4, 10), 1, 3, 120),
    }
    assert set(rows) == set(expected)
    for pid, (end, booked, unbooked, usd) in expected.items():
        r = rows[pid]
        assert r["cycle_end_date"] == end
        assert float(r["hours_booked_in_cycle"]) == booked
        assert float(r["hours_unbooked"]) == unbooked
        assert r["breakage_usd"] == pytest.approx(usd)
        assert r["country_code"] is not None


def test_estimated(spark, worked):
    rows = by_key(jobs.breakage_estimated(spark, worked, D(2026, 4, 17)), "payment_id")
    assert set(rows) == {303, 502}
    r = rows[303]
    assert (r["days_into_cycle"], r["days_remaining"]) == (16, 12)
    assert float(r["hours_booked_to_date"]) == 5.5
    assert float(r["hours_remaining"]) == 2.5
    assert r["utilization_pct"] == pytest.approx(0.6875)
    assert r["estimation_method"] == "remaining_hours"
    assert r["is_above_booking_pace"] is True
    assert r["estimated_breakage_usd"] == pytest.approx(62.5)
    r = rows[502]
    assert (r["days_into_cycle"], r["days_remaining"]) == (7, 21)
    assert r["estimation_method"] == "global_rate"
    assert r["expected_booking_pct"] == pytest.approx(1 - 5.1 / 9)
    assert r["estimated_unbooked_hours"] == pytest.approx(4 * 5.1 / 9)
    assert r["estimated_breakage_usd"] == pytest.approx(160 * 5.1 / 9)


def test_mart(spark, worked):
    mart = jobs.breakage_mart(spark, worked, D(2026, 4, 17))
    rows = mart.collect()
    assert len(rows) == 11
    assert len({r.payment_id for r in rows}) == 11
    actual = sum(r.revenue for r in rows if r.type == "actual")
    predicted = sum(r.revenue for r in rows if r.type == "predicted")
    assert actual == pytest.approx(867.5)
    assert predicted == pytest.approx(62.5 + 160 * 5.1 / 9)
    r302 = next(r for r in rows if r.payment_id == 302)
    assert r302.payment_month == D(2026, 2, 1)
    assert r302.payment_quarter == D(2026, 1, 1)
    assert r302.payment_year == D(2026, 1, 1)


def test_global_rate_is_mean_of_ratios(spark, worked):
    (row,) = jobs.global_rate(spark, worked, D(2026, 4, 17)).collect()
    assert row.cycle_count == 9
    assert row.avg_pct_unbooked == pytest.approx(5.1 / 9)


def test_scorecard_date_mode(spark, worked):
    rows = by_key(jobs.backtest_scorecard(spark, worked, [D(2026, 2, 15)], D(2026, 4, 17)), "cohort_strategy")
    expected = {
        "generic_only": (6, 320.50, 637.50, -317.00, -52.83, 52.83, 0.4973, 0, 4),
        "hierarchy": (6, 356.50, 637.50, -281.00, -46.83, 53.50, 0.5035, 1, 4),
        "global_only": (6, 355.17, 637.50, -282.33, -47.06, 53.72, 0.5056, 1, 5),
    }
    cols = (
        "payment_count",
        "total_estimated_usd",
        "total_actual_usd",
        "total_error_usd",
        "mean_error_usd",
        "mae_usd",
        "wape",
        "overestimate_count",
        "underestimate_count",
    )
    for strategy, values in expected.items():
        got = tuple(rows[strategy][c] for c in cols)
        assert got == pytest.approx(values), strategy


def test_scorecard_ranked_by_wape(spark, worked):
    rows = jobs.backtest_scorecard(spark, worked, [D(2026, 2, 15)], D(2026, 4, 17)).collect()
    assert [r.cohort_strategy for r in rows] == ["generic_only", "hierarchy", "global_only"]


def test_instant_mode_by_snapshot_and_pooled(spark, worked):
    snaps = [D(2026, 1, 15), D(2026, 2, 15), D(2026, 2, 28)]
    rows = jobs.backtest_by_snapshot(spark, worked, snaps, D(2026, 4, 17)).collect()
    got = {(r.as_of_date, r.cohort_strategy): r for r in rows}
    expected = {
        (D(2026, 2, 15), "hierarchy"): (7, 473.75, 637.5, -23.392857, 34.821429, 0.382353),
        (D(2026, 2, 15), "generic_only"): (7, 473.75, 637.5, -23.392857, 34.821429, 0.382353),
        (D(2026, 2, 15), "global_only"): (7, 522.75, 637.5, -16.392857, 30.392857, 0.333725),
        (D(2026, 2, 28), "hierarchy"): (5, 272.375, 597.5, -65.025, 65.025, 0.544142),
        (D(2026, 2, 28), "generic_only"): (5, 276.375, 597.5, -64.225, 64.225, 0.537448),
        (D(2026, 2, 28), "global_only"): (5, 259.875, 597.5, -67.525, 67.525, 0.565063),
    }
    assert set(got) == set(expected)
    for key, (n, est, act, me, mae, wape) in expected.items():
        r = got[key]
        assert r.payment_count == n
        assert (r.total_estimated_usd, r.total_actual_usd) == pytest.approx((est, act))
        assert (r.mean_error_usd, r.mae_usd, r.wape) == pytest.approx((me, mae, wape), abs=1e-6)

    pooled = jobs.backtest_pooled(spark, worked, snaps, D(2026, 4, 17)).collect()
    assert [r.cohort_strategy for r in pooled] == ["global_only", "generic_only", "hierarchy"]
    exp = {
        "global_only": (12, 782.625, 1235, -37.697917, 45.864583, 0.445648),
        "generic_only": (12, 750.125, 1235, -40.40625, 47.072917, 0.457389),
        "hierarchy": (12, 746.125, 1235, -40.739583, 47.40625, 0.460628),
    }
    for r in pooled:
        n, est, act, me, mae, wape = exp[r.cohort_strategy]
        assert r.payment_count == n
        assert (r.total_estimated_usd, r.total_actual_usd) == pytest.approx((est, act))
        assert (r.mean_error_usd, r.mae_usd, r.wape) == pytest.approx((me, mae, wape), abs=1e-6)
