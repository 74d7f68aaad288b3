"""Export line parsing: binding by header name, quarantine reasons, source merge.

The export lines below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from unspent.sources import payment_exports as X

LINES = [
    ("a.csv", 1, "payment_id,student_id,payment_ts,hours,price_per_hour_usd"),
    ("a.csv", 2, "7001,4001,2025-03-30 13:09:39.966,20,17.75"),
    ("a.csv", 3, '7002,4002,2025-04-01 10:00:00.000,10,"12.5"'),
    ("a.csv", 4, '7003,4003,2025-04-01 10:00:00.000,10,"16,5"'),
    ("a.csv", 5, "7004,4004,2025-04-01 10:00:00.000,10.0,12"),
    ("a.csv", 6, ""),
    ("a.csv", 7, "7005,4005,2025-04-01 10:00:00.000,10,12,extra"),
    ("a.csv", 8, "7006,,2025-04-01 10:00:00.000,10,12"),
    ("a.csv", 9, "7007,n/a,2025-04-01 10:00:00.000,10,12"),
    ("a.csv", 10, "7008,4008,2025/04/01 10:00,10,12"),
    ("a.csv", 11, "-7009,+4009,2025-04-01 10:00:00.000,-3,12.1234"),
    ("a.csv", 12, "7010,4010,2025-04-01 10:00:00.000,10,12.12345"),
    ("b.csv", 1, "hours,currency,payment_ts,payment_id,student_id,price_per_hour_usd"),
    ("b.csv", 2, "8,USD,2025-05-01 00:00:00.000,7101,4101,30"),
    ("b.csv", 3, "8,USD,2025-05-01 00:00:00.000,7001,4101,31"),
    ("c.csv", 1, "payment_id,student_id,payment_ts,hours"),
    ("c.csv", 2, "7201,4201,2025-05-01 00:00:00.000,8"),
    ("c.csv", 3, ""),
    ("d.csv", 1, "payment_id,payment_id,student_id,payment_ts,hours,price_per_hour_usd"),
    ("d.csv", 2, "1,1,1,2025-05-01 00:00:00.000,8,1"),
]


def frame(spark):
    return spark.createDataFrame(LINES, X.LINES_SCHEMA)


def test_good_lines_bind_by_header_name(spark):
    got = {(r.file_name, r.line_number): r for r in X.load_payment_csv(frame(spark)).collect()}
    assert set(got) == {("a.csv", 2), ("a.csv", 3), ("a.csv", 8), ("a.csv", 11), ("b.csv", 2), ("b.csv", 3)}
    r = got[("b.csv", 2)]
    assert (r.payment_id, r.student_id, r.hours, r.price_per_hour_usd) == (7101, 4101, 8, Decimal("30.0000"))
    assert r.payment_ts == dt.datetime(2025, 5, 1)
    assert got[("a.csv", 3)].price_per_hour_usd == Decimal("12.5000")
    assert got[("a.csv", 8)].student_id is None
    signed = got[("a.csv", 11)]
    assert (signed.payment_id, signed.student_id, signed.hours) == (-7009, 4009, -3)


def test_rejects_with_first_reason(spark):
    got = {(r.file_name, r.line_number): r.reason for r in X.payment_csv_rejects(frame(spark)).collect()}
    assert got == {
        ("a.csv", 4): "bad_value",
        ("a.csv", 5): "bad_value",
        ("a.csv", 7): "field_count",
        ("a.csv", 9): "bad_value",
        ("a.csv", 10): "bad_value",
        ("a.csv", 12): "bad_value",
        ("c.csv", 1): "bad_header",
        ("c.csv", 2): "bad_header",
        ("c.csv", 3): "bad_header",
        ("d.csv", 1): "bad_header",
        ("d.csv", 2): "bad_header",
    }


def test_every_line_of_good_files_accounted_once(spark):
    df = frame(spark)
    good = X.load_payment_csv(df).where("file_name in ('a.csv', 'b.csv')").count()
    bad = X.payment_csv_rejects(df).where("file_name in ('a.csv', 'b.csv')").count()
    empty_or_header = df.where("file_name in ('a.csv', 'b.csv') and (line = '' or line_number = 1)").count()
    assert good + bad + empty_or_header == df.where("file_name in ('a.csv', 'b.csv')").count()


def test_merge_prefers_main_source_then_latest_line(spark):
    load = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    main = spark.createDataFrame(
        [(7001, 1, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), 5, Decimal("9"), load)],
        "payment_id long, student_id long, payment_ts timestamp, hours long, "
        "price_per_hour_usd decimal(12,4), loaded_at timestamp",
    )
    merged = {r.payment_id: r for r in X.merge_payment_sources(main, X.load_payment_csv(frame(spark))).collect()}
    assert merged[7001].source == "payments" and merged[7001].hours == 5
    assert merged[7101].source == "export"
    assert merged[7002].price_per_hour_usd == Decimal("12.5000")


def test_quotes_are_read_from_the_left(spark):
    head = "payment_id,student_id,payment_ts,hours,price_per_hour_usd"
    start = "1,2,2025-04-01 10:00:00.000,3,"
    rows = [
        head,
        start + '"12',  # unclosed, after all commas: five fields, one of them no number
        '"1,2,2025-04-01 10:00:00.000,3,12',  # unclosed from the start: a single field
        start + "12\r",
        start + "12.",
        start + '"' * 100_000,
        start + '"c',
    ]
    lines = spark.createDataFrame([("q.csv", i + 1, r) for i, r in enumerate(rows)], X.LINES_SCHEMA)
    assert {r.line_number: r.reason for r in X.payment_csv_rejects(lines).collect()} == {
        2: "bad_value", 3: "field_count", 4: "bad_value", 6: "bad_value", 7: "bad_value",
    }
    assert [(r.line_number, r.price_per_hour_usd) for r in X.load_payment_csv(lines).collect()] == [(5, Decimal("12"))]
