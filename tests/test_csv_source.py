"""Raw CSV extracts: a round trip gives the same mart; header and value errors fail."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.fixtures import write_tables
from unspent.operators import breakage as K
from unspent.plans.model import BreakageModel
from unspent.sources.tables import RawTables


def to_csv(spark, parquet_dir, csv_dir, name, columns=None):
    df = spark.read.parquet(os.path.join(parquet_dir, f"{name}.parquet"))
    if columns:
        df = df.select(*columns)
    out = df.select(
        *[F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSS").alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    )
    out.coalesce(1).write.option("header", True).csv(os.path.join(csv_dir, f"{name}.csv"))


def test_csv_round_trip_gives_the_same_mart(spark, tmp_path):
    parquet = write_tables(spark, str(tmp_path / "p"))
    csv = str(tmp_path / "c")
    for name in ("students", "payments", "lessons"):
        to_csv(spark, parquet, csv, name)
    as_of = [dt.date(2026, 4, 17)]

    def mart(fmt, folder):
        raw = RawTables(spark, folder, fmt)
        m = BreakageModel(raw.students, raw.payments, raw.lessons)
        return K.breakage_mart(K.breakage_actual(m.usage(as_of), as_of), K.breakage_estimated(m.usage(as_of), as_of))

    a, b = mart("parquet", parquet), mart("csv", csv)
    assert a.count() == 11
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_columns_bind_by_header_name(spark, tmp_path):
    parquet = write_tables(spark, str(tmp_path / "p"))
    csv = str(tmp_path / "c")
    to_csv(spark, parquet, csv, "payments", ["student_id", "price_per_hour_usd", "payment_id", "payment_ts", "hours"])
    got, expected = RawTables(spark, csv).payments, RawTables(spark, parquet).payments
    assert got.columns == expected.columns and got.where("loaded_at is null").count() == 0
    assert got.drop("loaded_at").exceptAll(expected.drop("loaded_at")).count() == 0


def test_missing_column_and_bad_value_fail(spark, tmp_path):
    parquet = write_tables(spark, str(tmp_path / "p"))
    to_csv(spark, parquet, str(tmp_path / "c"), "payments", ["payment_id", "payment_ts", "hours"])
    with pytest.raises(ValueError, match="student_id"):
        RawTables(spark, str(tmp_path / "c")).payments
    (tmp_path / "d").mkdir()
    (tmp_path / "d" / "lessons.csv").write_text(
        "lesson_id,student_id,booking_ts,hours_booked\n1,2,2026-01-01 00:00:00.000,one\n"
    )
    with pytest.raises(Exception):
        RawTables(spark, str(tmp_path / "d")).lessons.collect()


def test_text_comes_through_unchanged(spark, tmp_path):
    # Made-up text: quotes, commas, line breaks, white space, an empty text and a NULL.
    (tmp_path / "students.csv").write_text(
        "persona,student_id,join_ts,country_code,acquisition_channel,first_subject\n"
        '"a ""b"", c\nd",1,,"", x ,"fran\u00e7ais "\n', encoding="utf-8"
    )
    r = RawTables(spark, str(tmp_path)).students.first()
    assert (r.persona, r.student_id, r.join_ts) == ('a "b", c\nd', 1, None)
    assert (r.country_code, r.acquisition_channel, r.first_subject) == ("", " x ", "fran\u00e7ais ")


@pytest.mark.parametrize("share", [90, 700, 5000])
def test_a_large_file_is_read_by_many_tasks(spark, tmp_path, share):
    """Made-up text with line breaks, quotes and commas; some records run over several stretches."""
    r = random.Random(share)
    piece = lambda: r.choice(["a", ",", "\n", '"', "\n\n", "é", " ", "x" * 60, '\n"",\n' * 8])
    rows = [(i, *("".join(piece() for _ in range(r.randint(0, 4))) or None for _ in range(3))) for i in range(300)]
    quoted = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"' if r.random() < 0.5 or set(v) & set(',"\n') else v
    for n, part in enumerate((rows[:200], rows[200:])):
        text = "".join(f"{quoted(a)},{i},{quoted(b)},,{quoted(c)},\n" for i, a, b, c in part)
        (tmp_path / "students.csv").mkdir(exist_ok=True)
        (tmp_path / "students.csv" / f"{n}.csv").write_text("persona,student_id,country_code,join_ts,acquisition_channel,first_subject\n" + text, encoding="utf-8", newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(share))
        found = RawTables(spark, str(tmp_path)).students.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((f.student_id, f.persona, f.country_code, f.acquisition_channel) for f in found) == rows
    assert {(f.join_ts, f.first_subject) for f in found} == {(None, None)}
