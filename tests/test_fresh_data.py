"""Jobs see files that land between two runs of one session."""

from __future__ import annotations

import os
import shutil
import time

from unspent.plans import jobs
from unspent.streaming.incremental import even_watermarks


def test_new_payment_files_are_seen(spark, sf001, tmp_path):
    for name in ("students", "lessons"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    payments = spark.read.parquet(os.path.join(sf001, "payments.parquet"))
    folder = str(tmp_path / "payments.parquet")
    payments.where("payment_id % 2 = 0").write.parquet(folder)
    before = jobs.payment_cycles(spark, str(tmp_path)).count()
    payments.where("payment_id % 2 = 1").write.mode("append").parquet(folder)
    current = jobs.current_payments(spark, str(tmp_path)).count()
    assert before < jobs.payment_cycles(spark, str(tmp_path)).count() == current
    assert jobs.breakage_mart(spark, str(tmp_path)).count() > before
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_watermarks_do_not_depend_on_the_local_zone(spark, monkeypatch):
    rows = spark.sql("select timestamp '2025-01-01 00:00:00' as loaded_at union all select timestamp '2025-01-03 12:00:00'")
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        marks = even_watermarks([rows], 2)
    finally:
        monkeypatch.undo()
        time.tzset()
    assert [m.isoformat() for m in marks] == ["2025-01-02T06:00:00+00:00", "2025-01-03T12:00:00+00:00"]
