"""The materializing jobs: descriptions, data checks and partition replacement."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.fixtures import payment_rows, write_tables
from unspent.plans import build

D = dt.date


def test_build_writes_described_tables_and_passes_checks(spark, tmp_path):
    d = write_tables(spark, str(tmp_path / "raw"))
    report = build.build_mart(spark, d, database="built_ok")
    assert report.count() == 13 and report.where("not passed").count() == 0
    mart = spark.table("built_ok.mart_breakage_revenue")
    assert mart.count() == 11
    assert mart.schema["revenue"].metadata.get("comment")
    desc = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED built_ok.mart_breakage_revenue").collect()}
    assert "breakage" in desc.get("Comment", "").lower()


def test_build_fails_on_checks_and_keeps_offenders(spark, tmp_path):
    # A payment whose student is unknown and still open: dropped from the mart.
    pays = payment_rows([(1, 77, "2026-04-10 00:00:00", 10, "10")])
    d = write_tables(spark, str(tmp_path / "raw"), payments=pays)
    with pytest.raises(build.ChecksFailed):
        build.build_mart(spark, d, database="built_bad")
    missing = spark.table("built_bad.check_failures_coverage").collect()
    assert [r.payment_id for r in missing] == [1]


def test_offenders_follow_the_newest_build(spark, tmp_path):
    # A payment without a student, corrected before the second build.
    bad = write_tables(spark, str(tmp_path / "bad"), payments=payment_rows([(1, None, "2026-01-01 00:00:00", 10, "10")]))
    report = build.build_mart_report(spark, bad, database="rebuilt")
    assert not report.where("check_name = 'not_null_stg_payments_student_id'").first().passed
    kept = spark.table("rebuilt.check_failures_not_null").first()
    assert (kept.table_name, kept.column_name) == ("stg_payments", "student_id") and '"payment_id":1' in kept.row
    good = build.build_mart_report(spark, write_tables(spark, str(tmp_path / "good")), database="rebuilt")
    assert good.where("not passed").count() == 0 and report.where("not passed").count() > 0
    assert spark.table("rebuilt.check_failures_not_null").count() == 0
    assert spark.table("rebuilt.int_breakage_actual").schema["breakage_usd"].metadata.get("comment")


def test_history_replaces_only_recomputed_snapshots(spark, tmp_path):
    d = write_tables(spark, str(tmp_path / "raw"))
    name = build.write_estimate_history(spark, d, "hist", [D(2026, 2, 15), D(2026, 4, 17)])
    before = spark.table(name).groupBy("as_of_date").count().collect()
    build.write_estimate_history(spark, d, "hist", [D(2026, 4, 17)])
    after = {r.as_of_date: r["count"] for r in spark.table(name).groupBy("as_of_date").count().collect()}
    assert after == {r.as_of_date: r["count"] for r in before}


def test_rebuild_replaces_instead_of_appending(spark, tmp_path):
    d = write_tables(spark, str(tmp_path / "raw"))
    build.build_mart(spark, d, database="built_twice")
    build.build_mart(spark, d, database="built_twice")
    assert spark.table("built_twice.mart_breakage_revenue").count() == 11
    assert spark.table("built_twice.stg_payments").count() == 11


def test_backtest_and_export_tables(spark, sf001):
    names = build.write_backtest(spark, sf001, database="bt", snapshots=[D(2026, 2, 15)])
    preds = spark.table(names["predictions"])
    pooled = spark.table(names["pooled"]).collect()
    assert preds.count() > 0
    assert sum(r.payment_count for r in pooled) == preds.count()
    out = build.load_payment_exports(spark, sf001, database="ex")
    lines = spark.read.parquet(f"{sf001}/payment_csv_lines.parquet")
    good, bad = spark.table(out["payments"]).count(), spark.table(out["quarantine"]).count()
    assert 0 < good + bad <= lines.count()
    merged = spark.table(build.write_merged_payments(spark, sf001, database="ex"))
    assert merged.groupBy("payment_id").count().where("count > 1").count() == 0
    quarantine = spark.table(build.write_payment_quarantine(spark, sf001, database="ex"))
    assert quarantine.where("size(reasons) = 0").count() == 0
