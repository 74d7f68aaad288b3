"""A hot account: several payments a day and most of the lessons.

The input is made up for the test.  Attribution must equal the definition,
and the lesson-grain window must be partitioned by (student, slice), never by
student alone.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from unspent.operators import cycles as C
from unspent.plans import jobs
from unspent.sources.tables import LESSONS, PAYMENTS

BASE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
LOAD = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
HOT = 3999999


def test_hot_account_attribution_and_partitioning(spark):
    pays = [(i, HOT, BASE + dt.timedelta(hours=5 * i + (i % 3))) for i in range(1, 120)]
    pays += [(1000, 7, BASE), (1001, 7, BASE + dt.timedelta(days=30))]
    lessons = [(10_000 + j, HOT, BASE + dt.timedelta(minutes=37 * j)) for j in range(4000)]
    lessons += [(20_000, 7, BASE + dt.timedelta(days=3)), (20_001, 7, BASE + dt.timedelta(days=61))]
    p = spark.createDataFrame([(a, b, c, 4, Decimal("10"), LOAD) for a, b, c in pays], PAYMENTS)
    ls = spark.createDataFrame([(a, b, c, Decimal("0.50"), LOAD) for a, b, c in lessons], LESSONS)
    cyc = C.payment_cycles(p)
    attributed = C.lesson_cycle_attribution(cyc, ls)
    got = {r.lesson_id: r.payment_id for r in attributed.collect()}

    by_student = {}
    for pid, sid, ts in sorted(pays, key=lambda x: (x[1], x[2], x[0])):
        by_student.setdefault(sid, []).append((pid, ts))
    spans = {}
    for sid, rows in by_student.items():
        for i, (pid, ts) in enumerate(rows):
            end = rows[i + 1][1] if i + 1 < len(rows) else ts + dt.timedelta(hours=672)
            spans.setdefault(sid, []).append((pid, ts, end))
    expected = {}
    for lid, sid, ts in lessons:
        hits = [pid for pid, a, b in spans[sid] if a <= ts < b]
        if hits:
            expected[lid] = hits[0]
    assert got == expected

    plan = attributed._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(student_id#" in plan
    lesson_window_keys = [
        line for line in plan.splitlines() if "Window [last(" in line
    ]
    assert lesson_window_keys and all("_day" in line for line in lesson_window_keys)


def test_only_busy_accounts_are_cut_into_slices(spark, monkeypatch):
    pays = [(i, HOT + i % 2, BASE + dt.timedelta(hours=5 * i)) for i in range(1, 60)] + [(90, None, BASE), (91, HOT, None)]
    lessons = [(100 + j, HOT + j % 3 % 2, BASE + dt.timedelta(minutes=37 * j)) for j in range(600)]
    p = spark.createDataFrame([(a, b, c, 4, Decimal("10"), LOAD) for a, b, c in pays], PAYMENTS)
    ls = spark.createDataFrame([(a, b, c, Decimal("0.50"), LOAD) for a, b, c in lessons], LESSONS)
    monkeypatch.setattr(C, "BUSY_ROWS", 300)
    busy = C.busy_accounts(p, ls)
    assert len(busy) == 1
    cycles, owners = C.payment_cycles(p), C.lesson_cycle_attribution(C.payment_cycles(p), ls)
    for accounts in (busy, []):
        some = C.payment_cycles(p, busy=accounts)
        assert sorted(map(repr, some.collect())) == sorted(map(repr, cycles.collect()))
        found = C.attribute_lessons(some, ls, busy=accounts, bookings=ls).select(*C.ATTRIBUTION_COLUMNS)
        assert sorted(map(repr, found.collect())) == sorted(map(repr, owners.collect()))


def test_current_lessons_are_found_once(spark, sf001):
    plan = jobs.lesson_cycle_attribution(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(lesson_id") == 1
