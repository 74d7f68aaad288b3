"""Data checks.  Each returns the offending rows; an empty result passes.

The declarations mirror the data tests run after every build: unique and
non-NULL keys in the staged tables and the mart, the accepted ``type``
values and full coverage of staged payments by the mart.  Further checks
report orphans, off-rhythm payments and lessons no cycle covers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unspent.functions.columns import CYCLE_HOURS
from unspent.operators.breakage import BREAKAGE_SQL_CTE
from unspent.operators.cycles import CYCLE_MODEL_SQL_CTE
from unspent.operators.staging import CURRENT_ROWS_SQL_CTE

MART = "mart_breakage_revenue"
ACCEPTED_TYPES = ("actual", "predicted")

# (table, column) pairs declared unique, and declared not NULL.
UNIQUE_KEYS = (
    ("stg_students", "student_id"),
    ("stg_payments", "payment_id"),
    ("stg_lessons", "lesson_id"),
    (MART, "payment_id"),
)
NOT_NULL_KEYS = (
    ("stg_students", "student_id"),
    ("stg_payments", "payment_id"),
    ("stg_payments", "student_id"),
    ("stg_lessons", "lesson_id"),
    ("stg_lessons", "student_id"),
    (MART, "payment_id"),
    (MART, "type"),
)


def _union(frames) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated non-NULL values of each declared key: table, column, value, occurrences."""
    frames = [
        tables[t]
        .where(F.col(c).isNotNull())
        .groupBy(F.col(c).cast("long").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "occurrences"
        )
        for t, c in UNIQUE_KEYS
    ]
    return _union(frames)


def not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of every declared column, one row each, passing or not.

    One aggregate per table counts all of its declared columns in one scan.
    """
    frames = []
    for t in dict.fromkeys(t for t, _ in NOT_NULL_KEYS):
        cols = [c for tt, c in NOT_NULL_KEYS if tt == t]
        counts = tables[t].agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
        )
        per_column = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols]
        )
        frames.append(counts.select(F.lit(t).alias("table_name"), F.inline(per_column)))
    return _union(frames).withColumn("passed", F.col("null_rows") == 0)


def null_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Every row with a NULL in a declared column, as JSON, once per such column."""
    frames = []
    for t in dict.fromkeys(t for t, _ in NOT_NULL_KEYS):
        missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), c) for tt, c in NOT_NULL_KEYS if tt == t]))
        frames.append(
            tables[t].select(
                F.lit(t).alias("table_name"),
                F.explode(missing).alias("column_name"),
                F.to_json(F.struct("*")).alias("row"),
            )
        )
    return _union(frames)


def accepted_values(mart: DataFrame) -> DataFrame:
    return (
        mart.where(F.col("type").isNotNull() & ~F.col("type").isin(*ACCEPTED_TYPES))
        .groupBy(F.col("type").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def coverage(staged_payments: DataFrame, mart: DataFrame) -> DataFrame:
    """Staged rows whose payment_id is NULL or absent from the mart (repeats kept)."""
    ids = mart.select("payment_id").where(F.col("payment_id").isNotNull())
    return staged_payments.join(ids, on="payment_id", how="left_anti").select(
        "payment_id", "student_id", "payment_date"
    )


def report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per assertion: check_name, failures, passed (thirteen rows).

    Pass the mart as a materialized table: every assertion reads it.
    """
    uniq = unique(tables).groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("failures")
    )
    declared_unique = tables[MART].sparkSession.createDataFrame(
        list(UNIQUE_KEYS), "table_name string, column_name string"
    )
    unique_rows = declared_unique.join(uniq, on=["table_name", "column_name"], how="left").select(
        F.concat(F.lit("unique_"), "table_name", F.lit("_"), "column_name").alias("check_name"),
        F.coalesce("failures", F.lit(0)).cast("long").alias("failures"),
    )
    null_rows = not_null(tables).select(
        F.concat(F.lit("not_null_"), "table_name", F.lit("_"), "column_name").alias("check_name"),
        F.col("null_rows").alias("failures"),
    )
    accepted = accepted_values(tables[MART]).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(f"accepted_values_{MART}_type").alias("check_name"), "failures"
    )
    covered = coverage(tables["stg_payments"], tables[MART]).agg(
        F.count(F.lit(1)).alias("failures")
    ).select(F.lit(f"coverage_stg_payments_{MART}").alias("check_name"), "failures")
    return _union([unique_rows, null_rows, accepted, covered]).withColumn(
        "passed", F.col("failures") == 0
    )


def off_cycle(cycles_with_next: DataFrame) -> DataFrame:
    """Consecutive payments of a student not exactly 672 hours apart."""
    gap_us = F.unix_micros(F.col("next_payment_ts")) - F.unix_micros(F.col("payment_ts"))
    return (
        cycles_with_next.where(
            F.col("student_id").isNotNull()
            & F.col("payment_ts").isNotNull()
            & F.col("next_payment_id").isNotNull()
        )
        .select(
            "student_id",
            "payment_id",
            "next_payment_id",
            "payment_ts",
            F.col("cycle_end_ts").alias("next_payment_ts"),
        )
        .where(gap_us != F.lit(CYCLE_HOURS * 3600 * 1_000_000))
        .withColumn("gap_days", gap_us.cast("double") / 1e6 / 86400.0)
    )


def orphans(current_payments: DataFrame, current_lessons: DataFrame, students: DataFrame) -> DataFrame:
    """Current payments and lessons whose student is NULL or in no students row."""
    known = students.select("student_id").where(F.col("student_id").isNotNull()).distinct()

    def side(df: DataFrame, table: str, key: str) -> DataFrame:
        nulls = df.where(F.col("student_id").isNull()).select(
            F.lit(table).alias("table_name"),
            F.col(key).alias("row_id"),
            "student_id",
            F.lit("null_student").alias("reason"),
        )
        unknown = (
            df.where(F.col("student_id").isNotNull())
            .join(known, on="student_id", how="left_anti")
            .select(
                F.lit(table).alias("table_name"),
                F.col(key).alias("row_id"),
                "student_id",
                F.lit("unknown_student").alias("reason"),
            )
        )
        return nulls.unionByName(unknown)

    return side(current_payments, "payments", "payment_id").unionByName(
        side(current_lessons, "lessons", "lesson_id")
    )


def unattributed_lessons(
    current_lessons: DataFrame, attributed: DataFrame, cycles: DataFrame
) -> DataFrame:
    """Current lessons that no cycle covers, with the first reason that applies."""
    missing = current_lessons.join(
        attributed.select("lesson_id"), on="lesson_id", how="left_anti"
    )
    first_start = (
        cycles.where(F.col("student_id").isNotNull() & F.col("cycle_start_ts").isNotNull())
        .groupBy("student_id")
        .agg(F.min("cycle_start_ts").alias("_first"))
    )
    rows = missing.join(first_start, on="student_id", how="left")
    reason = (
        F.when(F.col("student_id").isNull(), "no_student")
        .when(F.col("booking_ts").isNull(), "no_time")
        .when(F.col("_first").isNull(), "no_payment")
        .when(F.col("booking_ts") < F.col("_first"), "before_first_cycle")
        .otherwise("after_last_cycle")
    )
    return rows.select(
        "lesson_id", "student_id", "booking_ts", "hours_booked", reason.alias("reason")
    )


# Independent DuckDB statements of the checks at the default snapshot, over
# the raw tables registered as views.
CHECK_UNIQUE_SQL = f"""WITH {BREAKAGE_SQL_CTE}
SELECT 'stg_students' AS table_name, 'student_id' AS column_name, student_id AS value,
       count(*) AS occurrences
FROM students WHERE student_id IS NOT NULL GROUP BY student_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_payments', 'payment_id', payment_id, count(*)
FROM payments WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_lessons', 'lesson_id', lesson_id, count(*)
FROM lessons WHERE lesson_id IS NOT NULL GROUP BY lesson_id HAVING count(*) > 1
UNION ALL
SELECT 'mart_breakage_revenue', 'payment_id', payment_id, count(*)
FROM mart WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1"""

CHECK_NOT_NULL_SQL = f"""WITH {BREAKAGE_SQL_CTE},
counts AS (
    SELECT 'stg_students' AS table_name, 'student_id' AS column_name,
           count(*) FILTER (WHERE student_id IS NULL) AS null_rows FROM students
    UNION ALL SELECT 'stg_payments', 'payment_id', count(*) FILTER (WHERE payment_id IS NULL) FROM payments
    UNION ALL SELECT 'stg_payments', 'student_id', count(*) FILTER (WHERE student_id IS NULL) FROM payments
    UNION ALL SELECT 'stg_lessons', 'lesson_id', count(*) FILTER (WHERE lesson_id IS NULL) FROM lessons
    UNION ALL SELECT 'stg_lessons', 'student_id', count(*) FILTER (WHERE student_id IS NULL) FROM lessons
    UNION ALL SELECT 'mart_breakage_revenue', 'payment_id', count(*) FILTER (WHERE payment_id IS NULL) FROM mart
    UNION ALL SELECT 'mart_breakage_revenue', 'type', count(*) FILTER (WHERE type IS NULL) FROM mart
)
SELECT table_name, column_name, null_rows, null_rows = 0 AS passed FROM counts"""

CHECK_ACCEPTED_VALUES_SQL = f"""WITH {BREAKAGE_SQL_CTE}
SELECT type AS value, count(*) AS occurrences FROM mart
WHERE type IS NOT NULL AND type NOT IN ('actual', 'predicted') GROUP BY type"""

CHECK_COVERAGE_SQL = f"""WITH {BREAKAGE_SQL_CTE}
SELECT p.payment_id, p.student_id, CAST(timezone('UTC', p.payment_ts) AS DATE) AS payment_date
FROM payments p
WHERE p.payment_id IS NULL
   OR p.payment_id NOT IN (SELECT payment_id FROM mart WHERE payment_id IS NOT NULL)"""

CHECK_OFF_CYCLE_SQL = f"""WITH {CURRENT_ROWS_SQL_CTE},
pairs AS (
    SELECT student_id, payment_id, payment_ts,
           lead(payment_id) OVER w AS next_payment_id, lead(payment_ts) OVER w AS next_payment_ts
    FROM current_payments
    WHERE student_id IS NOT NULL AND payment_ts IS NOT NULL
    WINDOW w AS (PARTITION BY student_id ORDER BY payment_ts, payment_id)
)
SELECT student_id, payment_id, next_payment_id, payment_ts, next_payment_ts,
       (epoch_us(next_payment_ts) - epoch_us(payment_ts)) / 1e6 / 86400 AS gap_days
FROM pairs
WHERE next_payment_id IS NOT NULL
  AND epoch_us(next_payment_ts) - epoch_us(payment_ts) <> CAST(2419200000000 AS BIGINT)"""

CHECK_ORPHANS_SQL = f"""WITH {CURRENT_ROWS_SQL_CTE},
known AS (SELECT DISTINCT student_id FROM students WHERE student_id IS NOT NULL)
SELECT 'payments' AS table_name, payment_id AS row_id, student_id,
       CASE WHEN student_id IS NULL THEN 'null_student' ELSE 'unknown_student' END AS reason
FROM current_payments
WHERE student_id IS NULL OR student_id NOT IN (SELECT student_id FROM known)
UNION ALL
SELECT 'lessons', lesson_id, student_id,
       CASE WHEN student_id IS NULL THEN 'null_student' ELSE 'unknown_student' END
FROM current_lessons
WHERE student_id IS NULL OR student_id NOT IN (SELECT student_id FROM known)"""

UNATTRIBUTED_LESSONS_SQL = f"""WITH {CYCLE_MODEL_SQL_CTE},
first_start AS (
    SELECT student_id, min(cycle_start_ts) AS first_ts FROM payment_cycles
    WHERE student_id IS NOT NULL AND cycle_start_ts IS NOT NULL GROUP BY student_id
)
SELECT l.lesson_id, l.student_id, l.booking_ts, l.hours_booked,
       CASE WHEN l.student_id IS NULL THEN 'no_student'
            WHEN l.booking_ts IS NULL THEN 'no_time'
            WHEN f.first_ts IS NULL THEN 'no_payment'
            WHEN l.booking_ts < f.first_ts THEN 'before_first_cycle'
            ELSE 'after_last_cycle' END AS reason
FROM current_lessons l
LEFT JOIN first_start f USING (student_id)
WHERE l.lesson_id NOT IN (SELECT lesson_id FROM lesson_cycle_attribution)"""

CHECK_REPORT_SQL = f"""WITH {BREAKAGE_SQL_CTE},
repeats AS (
    SELECT 'unique_stg_students_student_id' AS check_name, count(*) AS failures
    FROM (SELECT student_id FROM students WHERE student_id IS NOT NULL
          GROUP BY student_id HAVING count(*) > 1)
    UNION ALL SELECT 'unique_stg_payments_payment_id', count(*)
    FROM (SELECT payment_id FROM payments WHERE payment_id IS NOT NULL
          GROUP BY payment_id HAVING count(*) > 1)
    UNION ALL SELECT 'unique_stg_lessons_lesson_id', count(*)
    FROM (SELECT lesson_id FROM lessons WHERE lesson_id IS NOT NULL
          GROUP BY lesson_id HAVING count(*) > 1)
    UNION ALL SELECT 'unique_mart_breakage_revenue_payment_id', count(*)
    FROM (SELECT payment_id FROM mart WHERE payment_id IS NOT NULL
          GROUP BY payment_id HAVING count(*) > 1)
),
nulls AS (
    SELECT 'not_null_stg_students_student_id' AS check_name,
           count(*) FILTER (WHERE student_id IS NULL) AS failures FROM students
    UNION ALL SELECT 'not_null_stg_payments_payment_id', count(*) FILTER (WHERE payment_id IS NULL) FROM payments
    UNION ALL SELECT 'not_null_stg_payments_student_id', count(*) FILTER (WHERE student_id IS NULL) FROM payments
    UNION ALL SELECT 'not_null_stg_lessons_lesson_id', count(*) FILTER (WHERE lesson_id IS NULL) FROM lessons
    UNION ALL SELECT 'not_null_stg_lessons_student_id', count(*) FILTER (WHERE student_id IS NULL) FROM lessons
    UNION ALL SELECT 'not_null_mart_breakage_revenue_payment_id', count(*) FILTER (WHERE payment_id IS NULL) FROM mart
    UNION ALL SELECT 'not_null_mart_breakage_revenue_type', count(*) FILTER (WHERE type IS NULL) FROM mart
),
others AS (
    SELECT 'accepted_values_mart_breakage_revenue_type' AS check_name, count(DISTINCT type) AS failures
    FROM mart WHERE type IS NOT NULL AND type NOT IN ('actual', 'predicted')
    UNION ALL
    SELECT 'coverage_stg_payments_mart_breakage_revenue', count(*)
    FROM payments p
    WHERE p.payment_id IS NULL
       OR p.payment_id NOT IN (SELECT payment_id FROM mart WHERE payment_id IS NOT NULL)
),
all_checks AS (SELECT * FROM repeats UNION ALL SELECT * FROM nulls UNION ALL SELECT * FROM others)
SELECT check_name, failures, failures = 0 AS passed FROM all_checks"""
