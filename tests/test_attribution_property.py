"""Cycles and lesson attribution against a brute-force model on random inputs.

Random students, payments (with repeated instants, NULL instants and NULL
students) and lessons are generated; the expected cycle of every lesson is
found by checking every cycle of its student, which is exactly the
definition.  Instants are packed into a few days so that day boundaries,
same-instant payments and lessons at payment instants are frequent.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from unspent.operators import cycles as C
from unspent.sources.tables import LESSONS, PAYMENTS

BASE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
LOAD = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
STEP = dt.timedelta(hours=7)


def instant(k):
    return None if k is None else BASE + k * STEP


payments_st = st.lists(
    st.tuples(
        st.sampled_from([1, 2, 3, None]),
        st.one_of(st.none(), st.integers(0, 40)),
    ),
    min_size=1,
    max_size=25,
)
lessons_st = st.lists(
    st.tuples(st.sampled_from([1, 2, 3, None]), st.one_of(st.none(), st.integers(-5, 160))),
    max_size=60,
)


def expected(pays, lessons):
    """payment_id -> (end) and lesson_id -> payment_id by definition."""
    ends = {}
    by_student = {}
    for pid, sid, ts in pays:
        by_student.setdefault(sid, []).append((pid, ts))
    for sid, rows in by_student.items():
        rows.sort(key=lambda r: (r[1] is not None, r[1] or BASE, r[0]))
        for i, (pid, ts) in enumerate(rows):
            if i + 1 < len(rows):
                ends[pid] = rows[i + 1][1]
            else:
                ends[pid] = None if ts is None else ts + dt.timedelta(hours=672)
    owner = {}
    starts = {pid: ts for pid, _, ts in pays}
    students = {pid: sid for pid, sid, _ in pays}
    for lid, sid, ts in lessons:
        if sid is None or ts is None:
            continue
        hits = [
            pid
            for pid in starts
            if students[pid] == sid
            and starts[pid] is not None
            and ends[pid] is not None
            and starts[pid] <= ts < ends[pid]
        ]
        assert len(hits) <= 1
        if hits:
            owner[lid] = hits[0]
    return ends, owner


@settings(max_examples=20, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate], suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(payments_st, lessons_st)
def test_attribution_matches_definition(spark, pays_in, lessons_in):
    pays = [(100 + i, sid, instant(k)) for i, (sid, k) in enumerate(pays_in)]
    lessons = [(1000 + i, sid, instant(k) if k is None else BASE + k * STEP / 2) for i, (sid, k) in enumerate(lessons_in)]
    p_df = spark.createDataFrame(
        [(pid, sid, ts, 10, Decimal("5"), LOAD) for pid, sid, ts in pays], PAYMENTS
    )
    l_df = spark.createDataFrame(
        [(lid, sid, ts, Decimal("1.00"), LOAD) for lid, sid, ts in lessons], LESSONS
    )
    ends, owner = expected(pays, lessons)
    naive = {k: (None if v is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)) for k, v in ends.items()}
    for unit in ("DAY", "HOUR"):
        cyc = C.payment_cycles(p_df, unit)
        got_ends = {r.payment_id: r.cycle_end_ts for r in cyc.collect()}
        got_owner = {
            r.lesson_id: r.payment_id for r in C.lesson_cycle_attribution(cyc, l_df, unit).collect()
        }
        assert got_ends == naive
        assert got_owner == owner
