"""Small hand-built inputs with exactly known results.

The worked example: five students, eleven payments and twenty-two lessons
chosen so that every boundary rule shows up (half-open cycles, the 28-day
fallback, overbooking, fallback levels of the cohort rates).  The rows are
made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import SparkSession

from unspent.sources.tables import LESSONS, PAYMENTS, PAYMENT_CSV_LINES, STUDENTS

LOAD = dt.datetime(2026, 4, 18, 1, 0, tzinfo=dt.timezone.utc)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


WORKED_STUDENTS = [
    (1, "ES", "CRM", "relocator", "english"),
    (2, "ES", "Paid", "exam_prepper", "spanish"),
    (3, "US", "CRM", "relocator", "french"),
    (4, "BR", "WoM", "conversationalist", "german"),
    (5, "ES", "WoM", "conversationalist", "italian"),
]

WORKED_PAYMENTS = [
    (101, 1, "2026-01-01 10:00:00", 10, "20"),
    (102, 1, "2026-01-29 10:00:00", 10, "20"),
    (103, 1, "2026-02-26 10:00:00", 10, "20"),
    (201, 2, "2026-01-18 12:00:00", 4, "30"),
    (202, 2, "2026-02-15 12:00:00", 4, "30"),
    (301, 3, "2026-01-05 08:00:00", 8, "25"),
    (302, 3, "2026-02-02 08:00:00", 8, "25"),
    (303, 3, "2026-04-01 08:00:00", 8, "25"),
    (401, 4, "2026-02-10 09:00:00", 6, "15"),
    (501, 5, "2026-02-01 09:00:00", 4, "40"),
    (502, 5, "2026-04-10 09:00:00", 4, "40"),
]

WORKED_LESSONS = [
    (1, 1, "2026-01-01 10:00:00", "2"),
    (2, 1, "2026-01-10 10:00:00", "2"),
    (3, 1, "2026-01-20 10:00:00", "2"),
    (4, 1, "2026-01-29 10:00:00", "2"),
    (5, 1, "2026-02-05 10:00:00", "2"),
    (6, 1, "2026-02-10 10:00:00", "2"),
    (7, 1, "2026-02-15 18:00:00", "1"),
    (8, 1, "2026-02-20 10:00:00", "1"),
    (9, 1, "2026-03-26 10:00:00", "1"),
    (10, 2, "2026-01-20 10:00:00", "2"),
    (11, 2, "2026-01-25 10:00:00", "2"),
    (12, 2, "2026-02-01 10:00:00", "1"),
    (13, 2, "2026-02-20 10:00:00", "2"),
    (14, 3, "2026-01-06 10:00:00", "2"),
    (15, 3, "2026-03-10 10:00:00", "2"),
    (16, 3, "2026-04-02 10:00:00", "2"),
    (17, 3, "2026-04-05 10:00:00", "2"),
    (18, 3, "2026-04-17 23:00:00", "1.5"),
    (19, 3, "2026-04-18 00:00:00", "1"),
    (20, 4, "2026-02-11 10:00:00", "1.5"),
    (21, 5, "2026-02-03 10:00:00", "1"),
    (22, 5, "2026-04-11 10:00:00", "0.5"),
]


def student_rows(rows):
    return [
        (sid, ts("2025-12-01 00:00:00"), c, ch, p, s) for sid, c, ch, p, s in rows
    ]


def payment_rows(rows, loaded=LOAD):
    return [
        (
            pid,
            sid,
            ts(t) if t else None,
            h,
            Decimal(pr) if pr is not None else None,
            loaded,
        )
        for pid, sid, t, h, pr in rows
    ]


def lesson_rows(rows, loaded=LOAD):
    return [
        (lid, sid, ts(t) if t else None, Decimal(h) if h is not None else None, loaded)
        for lid, sid, t, h in rows
    ]


def write_tables(
    spark: SparkSession,
    folder: str,
    students=None,
    payments=None,
    lessons=None,
    csv_lines=None,
) -> str:
    """Write raw tables as ``<name>.parquet`` under ``folder``; returns ``folder``."""
    tables = {
        "students": (students if students is not None else student_rows(WORKED_STUDENTS), STUDENTS),
        "payments": (payments if payments is not None else payment_rows(WORKED_PAYMENTS), PAYMENTS),
        "lessons": (lessons if lessons is not None else lesson_rows(WORKED_LESSONS), LESSONS),
        "payment_csv_lines": (csv_lines or [], PAYMENT_CSV_LINES),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
