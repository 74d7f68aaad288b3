"""Boundary rules of the cycle model, one small made-up input each."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.fixtures import lesson_rows, payment_rows, student_rows, write_tables
from unspent.plans import jobs

D = dt.date
STUDENT = [(1, "ES", "CRM", "relocator", "english")]


def build(spark, tmp_path, payments, lessons=(), students=None):
    return write_tables(
        spark,
        str(tmp_path),
        students=student_rows(students if students is not None else STUDENT),
        payments=payment_rows(payments),
        lessons=lesson_rows(lessons),
    )


def rows(df, key="payment_id"):
    return {r[key]: r for r in df.collect()}


def test_same_instant_payments_give_lower_id_an_empty_cycle(spark, tmp_path):
    d = build(
        spark,
        tmp_path,
        [(10, 1, "2026-01-01 10:00:00", 5, "10"), (11, 1, "2026-01-01 10:00:00", 5, "10")],
        [(1, 1, "2026-01-01 10:00:00", "2"), (2, 1, "2026-01-05 10:00:00", "1")],
    )
    usage = rows(jobs.hours_booked_in_cycle(spark, d))
    assert float(usage[10].hours_booked_in_cycle) == 0 and usage[10].lesson_count == 0
    assert float(usage[11].hours_booked_in_cycle) == 3
    empty = jobs.empty_cycles(spark, d).collect()
    assert [(r.payment_id, r.next_payment_id) for r in empty] == [(10, 11)]


def test_guard_is_strict_and_ignores_days(spark, tmp_path):
    # Two closed cycles give a rate of 0.4; the open one has 6 of 10 hours booked.
    d = build(
        spark,
        tmp_path,
        [
            (1, 1, "2026-01-01 00:00:00", 10, "10"),
            (2, 1, "2026-01-29 00:00:00", 10, "10"),
            (3, 1, "2026-04-10 00:00:00", 10, "10"),
        ],
        [(1, 1, "2026-01-02 00:00:00", "6"), (2, 1, "2026-01-30 00:00:00", "6"),
         (3, 1, "2026-04-11 00:00:00", "6")],
    )
    est = rows(jobs.breakage_estimated(spark, d, D(2026, 4, 17)))
    r = est[3]
    assert r.expected_booking_pct == pytest.approx(0.6)
    assert r.is_above_booking_pace is False
    assert r.estimation_method == "global_rate"
    assert r.estimated_unbooked_hours == pytest.approx(4.0)


def test_payment_after_snapshot_is_open_with_nothing_booked(spark, tmp_path):
    d = build(spark, tmp_path, [(1, 1, "2026-05-01 00:00:00", 10, "10")], [(1, 1, "2026-05-02 00:00:00", "1")])
    r = rows(jobs.breakage_estimated(spark, d, D(2026, 4, 17)))[1]
    assert float(r.hours_booked_to_date) == 0
    assert r.days_into_cycle == 0
    mart = rows(jobs.breakage_mart(spark, d, D(2026, 4, 17)))
    assert mart[1].type == "predicted"


def test_missing_student_kept_when_closed_dropped_when_open(spark, tmp_path):
    d = build(
        spark,
        tmp_path,
        [(1, 9, "2026-01-01 00:00:00", 10, "10"), (2, 9, "2026-04-10 00:00:00", 10, "10")],
    )
    actual = rows(jobs.breakage_actual(spark, d, D(2026, 4, 17)))
    assert actual[1].country_code is None and actual[1].breakage_usd == pytest.approx(100)
    assert jobs.breakage_estimated(spark, d, D(2026, 4, 17)).count() == 0
    missing = [r.payment_id for r in jobs.check_coverage(spark, d, D(2026, 4, 17)).collect()]
    assert missing == [2]


def test_zero_hour_open_payment(spark, tmp_path):
    d = build(
        spark,
        tmp_path,
        [(1, 1, "2026-01-01 00:00:00", 10, "10"), (2, 1, "2026-04-10 00:00:00", 0, "10")],
    )
    r = rows(jobs.breakage_estimated(spark, d, D(2026, 4, 17)))[2]
    assert r.utilization_pct is None and r.is_above_booking_pace is None
    assert r.estimation_method == "global_rate"
    assert r.estimated_breakage_usd == 0


def test_no_training_cycles_gives_null_estimates(spark, tmp_path):
    d = build(spark, tmp_path, [(1, 1, "2026-01-01 00:00:00", 10, "10")])
    mart = jobs.breakage_mart(spark, d, D(2025, 12, 1)).collect()
    assert [(r.type, r.revenue) for r in mart] == [("predicted", None)]
    (g,) = jobs.global_rate(spark, d, D(2025, 12, 1)).collect()
    assert (g.cycle_count, g.avg_pct_unbooked) == (0, None)


def test_null_hours_gives_null_breakage_and_no_training(spark, tmp_path):
    d = build(spark, tmp_path, [(1, 1, "2026-01-01 00:00:00", None, "10")])
    r = rows(jobs.breakage_actual(spark, d, D(2026, 4, 17)))[1]
    assert r.hours_unbooked is None and r.breakage_usd is None
    assert jobs.training_cycles(spark, d, D(2026, 4, 17)).count() == 0


def test_null_payment_time_is_neither_open_nor_closed(spark, tmp_path):
    d = build(spark, tmp_path, [(1, 1, None, 10, "10")])
    assert jobs.breakage_mart(spark, d, D(2026, 4, 17)).count() == 0
    assert [r.payment_id for r in jobs.check_coverage(spark, d).collect()] == [1]
    status = jobs.cycle_status(spark, d).collect()
    assert status[0].status is None


def test_null_cohort_keys_fall_back(spark, tmp_path):
    students = [
        (1, "ES", "CRM", None, "english"),
        (2, None, "CRM", "relocator", "english"),
        (3, "ES", "CRM", "relocator", "english"),
    ]
    pays = [
        (10, 1, "2026-01-01 00:00:00", 10, "10"),
        (20, 2, "2026-01-01 00:00:00", 10, "10"),
        (30, 3, "2026-01-01 00:00:00", 10, "10"),
        (11, 1, "2026-02-20 00:00:00", 10, "10"),
        (21, 2, "2026-02-20 00:00:00", 10, "10"),
    ]
    d = build(spark, tmp_path, pays, students=students)
    look = jobs.rate_lookup(spark, d, D(2026, 2, 21), D(2026, 4, 17), "date").collect()
    levels = {(r.payment_id, r.cohort_strategy): r.rate_level for r in look}
    assert levels[(11, "hierarchy")] == "country"
    assert levels[(21, "hierarchy")] == "global"
    assert levels[(21, "generic_only")] == "global"


def test_modes_differ_at_noon_boundaries(spark, tmp_path):
    # The open cycle ends at noon on dataset_end: scored in date mode only.
    pays = [
        (1, 1, "2026-01-01 00:00:00", 10, "10"),
        (2, 1, "2026-03-20 12:00:00", 10, "10"),
    ]
    d = build(spark, tmp_path, pays)
    date_rows = jobs.evaluable_cycles(spark, d, D(2026, 3, 25), D(2026, 4, 17), "date").collect()
    instant_rows = jobs.evaluable_cycles(spark, d, D(2026, 3, 25), D(2026, 4, 17), "instant").collect()
    assert [r.payment_id for r in date_rows] == [2]
    assert instant_rows == []


def test_fully_booked_wape(spark, tmp_path):
    pays = [(1, 1, "2026-01-01 00:00:00", 2, "10"), (2, 1, "2026-02-01 00:00:00", 2, "10")]
    les = [(1, 1, "2026-01-02 00:00:00", "2"), (2, 1, "2026-02-02 00:00:00", "2")]
    d = build(spark, tmp_path, pays, les)
    card = jobs.backtest_scorecard(spark, d, [D(2026, 2, 1)], D(2026, 4, 17)).collect()
    assert card and all(r.wape is None for r in card)
    pooled = jobs.backtest_pooled(spark, d, [D(2026, 2, 1)], D(2026, 4, 17)).collect()
    assert all(r.total_actual_usd == 0 for r in pooled)


def test_newest_delivery_wins_and_conflicting_students_drop(spark, tmp_path):
    t0 = dt.datetime(2026, 4, 18, 1, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2026, 4, 19, 1, tzinfo=dt.timezone.utc)
    pays = payment_rows([(1, 1, "2026-01-01 00:00:00", 10, "10")], loaded=t0) + payment_rows(
        [(1, 1, "2026-01-01 00:00:00", 12, "10")], loaded=t1
    ) + payment_rows([(1, 1, "2026-01-01 00:00:00", 10, "10")], loaded=t0)
    students = student_rows([(1, "ES", "CRM", "relocator", "english"), (1, "ES", "CRM", "relocator", "english"),
                             (2, "ES", "CRM", "relocator", "english"), (2, "es", "CRM", "relocator", "english")])
    d = write_tables(spark, str(tmp_path), students=students, payments=pays, lessons=[])
    (cur,) = jobs.current_payments(spark, d).collect()
    assert cur.hours == 12
    dims = [r.student_id for r in jobs.student_dimension(spark, d).collect()]
    assert dims == [1]
    dup = {(r.table_name, r.value): r.occurrences for r in jobs.check_unique(spark, d).collect()}
    assert dup[("stg_payments", 1)] == 3 and dup[("stg_students", 2)] == 2
