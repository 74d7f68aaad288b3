"""Incremental loads and streams: restartable, and equal to one full build."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from unspent.plans import jobs
from unspent.sources.tables import RawTables
from unspent.streaming import incremental as I
from unspent.streaming import jobs as SJ
from unspent.streaming import state
from unspent.streaming.state import StateStore


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def small(sf001):
    return sf001


@pytest.mark.parametrize("folders", [1, 16])
def test_load_resumes_and_repeats_cleanly(spark, small, tmp_path, monkeypatch, folders):
    monkeypatch.setattr(state, "FOLDERS", folders)
    raw = RawTables(spark, small).payments
    marks = I.even_watermarks([raw], 4)
    root = str(tmp_path / "state")
    I.load_current(spark, raw, "payment_id", marks[:2], root)
    # A step that wrote its table but stopped before committing.
    StateStore(spark, root).write(raw.limit(3), "loaded")
    resumed = I.load_current(spark, raw, "payment_id", marks, root)
    again = I.load_current(spark, raw, "payment_id", marks, root)
    full = jobs.current_payments(spark, small)
    assert same_rows(resumed, full)
    assert same_rows(again, full)


def test_partial_watermark_equals_current_rows_loaded_by_then(spark, small, tmp_path):
    raw = RawTables(spark, small).lessons
    marks = I.even_watermarks([raw], 3)
    got = I.load_current(spark, raw, "lesson_id", marks[:2], str(tmp_path / "s"))
    expected = jobs.S.current_lessons(raw.where(F.col("loaded_at") <= F.lit(marks[1])))
    assert same_rows(got, expected)


def test_mart_refresh_equals_full_build(spark, small, tmp_path):
    got = jobs.incremental_mart_refresh(spark, small, state_dir=str(tmp_path / "m"))
    full = jobs.breakage_mart(spark, small)
    key = ["payment_id", "type"]
    assert same_rows(got.select(*key), full.select(*key))
    diff = got.alias("a").join(full.alias("b"), "payment_id").where(
        F.abs(F.coalesce(F.col("a.revenue"), F.lit(0.0)) - F.coalesce(F.col("b.revenue"), F.lit(0.0))) > 1e-6
    )
    assert diff.count() == 0


def test_first_step_takes_all_students_without_looking_them_up(spark, small, tmp_path, monkeypatch):
    looked_up = []
    find = I._of_students
    monkeypatch.setattr(I, "_of_students", lambda rows, students: looked_up.append(1) or find(rows, students))
    raw = RawTables(spark, small)
    mark = I.even_watermarks([raw.payments, raw.lessons], 2)
    I.refresh_mart(spark, raw.students, raw.payments, raw.lessons, mark[:1], str(tmp_path / "m"))
    assert not looked_up
    got = I.refresh_mart(spark, raw.students, raw.payments, raw.lessons, mark, str(tmp_path / "m"))
    assert looked_up
    key = ["payment_id", "type"]
    assert same_rows(got.select(*key), jobs.breakage_mart(spark, small).select(*key))


def split_by_load(spark, src, dst, name, parts=3):
    """Rewrite a raw table as a folder of files, one per load-time slice."""
    raw = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
    out = os.path.join(dst, f"{name}.parquet")
    if "loaded_at" not in raw.columns:
        raw.coalesce(1).write.parquet(out)
        return
    lo, hi = raw.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    step = (hi - lo) / parts
    for i in range(parts):
        a, b = lo + step * i, (hi if i == parts - 1 else lo + step * (i + 1))
        cond = (F.col("loaded_at") <= F.lit(b)) & ((F.col("loaded_at") > F.lit(a)) if i else F.lit(True))
        raw.where(cond).coalesce(1).write.mode("append").parquet(out)


@pytest.mark.parametrize("folders", [2, 16])
def test_stream_usage_over_several_batches_and_restart(spark, small, tmp_path, monkeypatch, folders):
    monkeypatch.setattr(state, "FOLDERS", folders)  # with 2, changes are combined on the way
    data = str(tmp_path / "data")
    for name in ("students", "payments", "lessons"):
        split_by_load(spark, small, data, name)
    root = str(tmp_path / "stream")
    first = SJ.maintain_breakage(spark, data, root, files_per_trigger=1)
    assert first.last_commit()["batch"] >= 2
    again = SJ.maintain_breakage(spark, data, root, files_per_trigger=1)
    got = again.usage().select("payment_id", "student_id", "hours_booked_in_cycle", "lesson_count")
    assert same_rows(got, jobs.hours_booked_in_cycle(spark, small))


def test_stream_export_ingest_loads_each_file_once(spark, small, tmp_path):
    root = str(tmp_path / "ingest")
    first = SJ.stream_payment_csv_ingest(spark, small, state_dir=root)
    second = SJ.stream_payment_csv_ingest(spark, small, state_dir=root)
    expected = jobs.load_payment_csv(spark, small)
    assert same_rows(first, expected) and same_rows(second, expected)


def test_stream_export_ingest_with_repeated_and_split_files(spark, small, tmp_path):
    lines = RawTables(spark, small).payment_csv_lines
    data = str(tmp_path / "payment_csv_lines.parquet")
    root = str(tmp_path / "ingest")
    # Headers arrive last; every line of the second delivery is a repeat.
    for part in (F.col("line_number") > 40, F.col("line_number").between(2, 40), F.col("line_number") == 1):
        lines.where(part).coalesce(1).write.mode("append").parquet(data)
        SJ.ingest_payment_exports(spark, str(tmp_path), root)
    lines.unionByName(lines).coalesce(1).write.mode("append").parquet(data)
    store = SJ.ingest_payment_exports(spark, str(tmp_path), root)
    assert same_rows(store.table("payments"), jobs.load_payment_csv(spark, small))
    assert same_rows(SJ.ingested_rejects(store), jobs.payment_csv_rejects(spark, small))
    once = SJ.stream_payment_csv_ingest(spark, str(tmp_path), state_dir=str(tmp_path / "at_once"))
    assert same_rows(once, jobs.load_payment_csv(spark, small))


def test_step_follows_moved_payments_and_writes_only_changes(spark, tmp_path):
    """Rows made up for this test: a correction moves payment 1 from student 7 to student 8."""
    at = lambda day: dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)
    schema = "payment_id long, student_id long, payment_ts timestamp, hours long, price_per_hour_usd decimal(12,4), loaded_at timestamp"
    rows = lambda *r: spark.createDataFrame([(p, s, at(day), 4, None, at(load)) for p, s, day, load in r], schema)
    kept = I.IncrementalBreakage(spark, str(tmp_path / "s"))
    kept.apply({"n": 1}, payments=rows((1, 7, 1, 1), (2, 9, 1, 1), (3, None, 2, 1)))
    kept.apply({"n": 2}, payments=rows((1, 8, 1, 2)))
    kept.apply({"n": 3}, payments=rows((4, 7, 3, 3)))
    assert {(r["payment_id"], r["student_id"]) for r in kept.usage().collect()} == {(1, 8), (2, 9), (3, None), (4, 7)}
    last = spark.read.parquet(kept.store.folders("usage")[-1])
    assert [r["payment_id"] for r in last.collect()] == [4]
