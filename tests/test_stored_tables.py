"""Tables that are changed by key: what a step writes, what it leaves, and what a stopped step does."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from unspent.plans import jobs
from unspent.sources import payment_exports as X
from unspent.sources.tables import RawTables
from unspent.streaming import divided
from unspent.streaming import incremental as I
from unspent.streaming.divided import DividedTable
from unspent.streaming.state import StateStore


def test_versions_of_a_key_are_moved_once(spark, tmp_path, monkeypatch):
    plans, write = [], StateStore.write

    def noted(store, df, name, by=None):
        if by:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(store, df, name, by)

    monkeypatch.setattr(StateStore, "write", noted)
    day = lambda n: dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)
    raw = spark.createDataFrame([(k, v, day(v)) for k in range(9) for v in (1, 2, 3)], "id long, v long, loaded_at timestamp")
    found = I.load_current(spark, raw, "id", [day(2), day(3)], str(tmp_path / "s"))
    assert sorted((r["id"], r["v"]) for r in found.collect()) == [(k, 3) for k in range(9)]
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1, 1]


def folders(record):
    return {n: d["folder"] for n, d in record["divisions"].items()}


def test_a_step_rewrites_only_what_its_keys_touch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(divided, "ROWS", 10)
    store = StateStore(spark, str(tmp_path / "s"))
    table = DividedTable(store, "t", "id", {"total": F.sum("v")})
    rows = lambda *r: spark.createDataFrame(list(r), "id long, v long")
    assert table.rows() is None
    store.commit({"t": table.merged(rows(*[(i, i) for i in range(200)]))}, {})
    first = table.record()
    assert len(first["divisions"]) > 10 and table.total("total") == sum(range(200)) and table.total("rows") == 200
    store.commit({"t": table.merged(rows((5, 1000), (777, 1)), rows((6, 0), (888, 0)))}, {})
    kept = {i: i for i in range(200) if i != 6} | {5: 1000, 777: 1}
    assert {r["id"]: r["v"] for r in table.rows().collect()} == kept and table.total("total") == sum(kept.values())
    before, after = folders(first), folders(table.record())
    assert 0 < sum(before[n] != after.get(n) for n in before) <= 4
    # Everything leaves, and the table can still be read.
    store.commit({"t": table.merged(rows(), table.rows())}, {})
    assert table.rows().collect() == [] and table.rows().columns == ["id", "v"]


def test_replaced_folders_go_and_unfinished_steps_do_not_count(spark, tmp_path):
    root = str(tmp_path / "s")
    store = StateStore(spark, root)
    table = DividedTable(store, "t", "id")
    for i in range(3):
        store.commit({"t": table.merged(spark.range(i, i + 2))}, {})
    stopped = StateStore(spark, root)
    DividedTable(stopped, "t", "id").merged(spark.range(50))  # never committed
    assert {r["id"] for r in table.rows().collect()} == {0, 1, 2, 3}
    store.tidy()
    data = os.path.join(root, "data", "t")
    assert len(os.listdir(data)) == 2  # the table, and the folder of the other run
    stopped.tidy()
    assert len(os.listdir(data)) == 1 and {r["id"] for r in table.rows().collect()} == {0, 1, 2, 3}


AT = lambda day, month=1: dt.datetime(2026, month, day, tzinfo=dt.timezone.utc)
PAYMENTS = "payment_id long, student_id long, payment_ts timestamp, hours long, price_per_hour_usd decimal(12,4), loaded_at timestamp"
STUDENTS = "student_id long, join_ts timestamp, country_code string, acquisition_channel string, persona string, first_subject string"
LESSONS = "lesson_id long, student_id long, booking_ts timestamp, hours_booked decimal(12,2), loaded_at timestamp"


def test_stored_mart_follows_each_step(spark, tmp_path, monkeypatch):
    """Rows made up for this test: cycles close and reopen, a payment moves, the rate changes all estimates."""
    monkeypatch.setattr(divided, "ROWS", 2)
    from decimal import Decimal as D

    pay = lambda *r: spark.createDataFrame([(p, s, ts, h, D(10), AT(load)) for p, s, ts, h, load in r], PAYMENTS)
    les = lambda *r: spark.createDataFrame([(i, s, ts, D(h), AT(load)) for i, s, ts, h, load in r], LESSONS)
    people = lambda *ids: spark.createDataFrame([(i, None, f"C{i}", None, None, None) for i in ids], STUDENTS)
    steps = [
        dict(payments=pay((1, 7, AT(1), 4, 1), (2, 8, AT(1), 4, 1), (3, 9, AT(10, 4), 8, 1)), students=people(7, 9)),
        dict(lessons=les((1, 7, AT(2), 3, 2), (2, 9, AT(11, 4), 1, 2))),
        dict(payments=pay((1, 8, AT(1), 4, 3))),  # moves to another student
        dict(students=people(8)),  # its attributes arrive late
        dict(payments=pay((4, 9, AT(12, 4), 2, 4), (5, None, AT(3), 1, 4))),  # ends an open cycle early
        dict(payments=pay((2, 8, None, 4, 5))),  # no longer has an instant
    ]
    kept = I.IncrementalBreakage(spark, str(tmp_path / "state"))
    given: dict[str, list] = {}
    for n, step in enumerate(steps):
        kept.apply({"n": n}, **step)
        for name, rows in step.items():
            given.setdefault(name, []).append(rows)
        data = tmp_path / f"raw{n}"
        for name, schema in (("students", STUDENTS), ("payments", PAYMENTS), ("lessons", LESSONS)):
            rows = spark.createDataFrame([], schema)
            for g in given.get(name, []):
                rows = rows.unionByName(g)
            rows.write.parquet(str(data / f"{name}.parquet"))
        expected = jobs.breakage_mart(spark, str(data)).collect()
        assert sorted(map(repr, kept.mart().collect())) == sorted(map(repr, expected)), n
        again = kept.mart()
        assert "Exchange" not in again._jdf.queryExecution().executedPlan().toString()


def test_merged_payments_change_by_payment(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(divided, "ROWS", 50)
    current = jobs.current_payments(spark, sf001)
    exported = X.load_payment_csv(RawTables(spark, sf001).payment_csv_lines)
    # Made up for this test: an export that repeats payments of the main source, before they arrive.
    extra = current.limit(5).select("payment_id", "student_id", "payment_ts", F.lit(1).cast("long").alias("hours"), "price_per_hour_usd")
    extra = extra.withColumns({"file_name": F.lit("zzz"), "line_number": F.lit(2).cast("long")})
    exported = exported.select(*extra.columns).unionByName(extra).cache()
    merged = I.MergedPayments(spark, str(tmp_path / "m"))
    files = sorted(r[0] for r in exported.select("file_name").distinct().collect())
    merged.merge(exported=exported.where(F.col("file_name") > files[0]))
    merged.merge(payments=current)
    before = folders(merged._table.record())
    merged.merge(exported=exported.where(F.col("file_name") == files[0]).limit(1))
    after = folders(merged._table.record())
    assert sum(before[n] != after[n] for n in before) <= 1
    merged.merge(exported=exported.where(F.col("file_name") == files[0]))
    expected = X.merge_payment_sources(current, exported)
    assert sorted(map(repr, merged.rows().collect())) == sorted(map(repr, expected.select(*I.MERGED_COLUMNS).collect()))
