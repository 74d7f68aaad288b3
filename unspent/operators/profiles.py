"""Profiles and reports built on the raw tables and the cycle model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unspent.functions.columns import floor0, month_start, safe_ratio
from unspent.operators.breakage import BREAKAGE_SQL_CTE
from unspent.operators.cycles import CYCLE_MODEL_SQL_CTE
from unspent.operators.staging import CURRENT_ROWS_SQL_CTE
from unspent.sources.tables import SCHEMAS

# Relative accuracy requested from approximate sketches.  For distinct
# counts, 0.01 standard error keeps every count well inside 5%.
APPROX_DISTINCT_RSD = 0.01
# Rank accuracy of percentile sketches: 1/10000 of the group size.
PERCENTILE_ACCURACY = 10000


# --- raw tables ---------------------------------------------------------------


def _column_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows, NULLs and distinct values (as text) of one column; no row for an empty table."""
    values = df.groupBy(F.col(column).cast("string").alias("v")).agg(F.count(F.lit(1)).alias("n"))
    return values.groupBy(F.lit(column).alias("column_name")).agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.count("v").alias("distinct_count"),
    )


def raw_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, exact distinct non-NULL values and repeated whole rows, per column.

    Each column is read and counted by itself, so that a task never holds the
    distinct values of several; the repeated-row count comes from one distinct
    over whole rows.
    """
    frames = []
    for name, df in tables.items():
        per_column = reduce(DataFrame.unionByName, [_column_counts(df, c) for c in df.columns])
        # Distinct whole rows: one value per table, as a scalar subquery.
        distinct_rows = df.distinct().agg(F.count(F.lit(1))).scalar()
        frames.append(
            per_column.select(
                F.lit(name).alias("table_name"),
                "column_name",
                "row_count",
                "null_count",
                "distinct_count",
                (F.col("row_count") - distinct_rows).alias("repeated_rows"),
            )
        )
    return reduce(DataFrame.unionByName, frames)


LATENESS_BUCKETS = (
    ("under_1h", 0, 3600),
    ("1h_to_1d", 3600, 86400),
    ("1d_to_7d", 86400, 7 * 86400),
    ("7d_to_30d", 7 * 86400, 30 * 86400),
)


def lateness_bucket(seconds: Column) -> Column:
    b = F.when(seconds.isNull(), "unknown").when(seconds < 0, "negative")
    for name, lo, hi in LATENESS_BUCKETS:
        b = b.when(seconds < hi, name)
    return b.otherwise("30d_plus")


def lateness_profile(payments: DataFrame, lessons: DataFrame) -> DataFrame:
    def side(df: DataFrame, table: str, event: str) -> DataFrame:
        late_us = F.unix_micros("loaded_at") - F.unix_micros(event)
        return df.select(F.lit(table).alias("table_name"), late_us.alias("_us"))

    rows = side(payments, "payments", "payment_ts").unionByName(
        side(lessons, "lessons", "booking_ts")
    )
    seconds = F.col("_us") / 1e6
    return (
        rows.withColumn("bucket", lateness_bucket(seconds))
        .groupBy("table_name", "bucket")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            (F.max("_us") / 3.6e9).alias("max_lateness_hours"),
        )
    )


# --- activity ---------------------------------------------------------------------


def _activity(current_payments: DataFrame, current_lessons: DataFrame) -> DataFrame:
    pay = current_payments.where(
        F.col("student_id").isNotNull() & F.col("payment_ts").isNotNull()
    ).select(
        "student_id",
        month_start(F.to_date("payment_ts")).alias("month"),
        F.lit(True).alias("_pay"),
        F.lit(False).alias("_book"),
    )
    book = current_lessons.where(
        F.col("student_id").isNotNull() & F.col("booking_ts").isNotNull()
    ).select(
        "student_id",
        month_start(F.to_date("booking_ts")).alias("month"),
        F.lit(False).alias("_pay"),
        F.lit(True).alias("_book"),
    )
    return pay.unionByName(book)


def active_students_by_month(current_payments: DataFrame, current_lessons: DataFrame) -> DataFrame:
    """Exact distinct paying, booking and active students per month.

    The first aggregate collapses rows to one per (month, student), combining
    map-side, so a student with many rows adds one row per month.
    """
    per_student = (
        _activity(current_payments, current_lessons)
        .groupBy("month", "student_id")
        .agg(F.max("_pay").alias("_pay"), F.max("_book").alias("_book"))
    )
    return per_student.groupBy("month").agg(
        F.count_if("_pay").alias("paying_students"),
        F.count_if("_book").alias("booking_students"),
        F.count(F.lit(1)).alias("active_students"),
    )


def approx_active_students_by_month(
    current_payments: DataFrame, current_lessons: DataFrame, rsd: float = APPROX_DISTINCT_RSD
) -> DataFrame:
    """The same counts from HyperLogLog++ sketches merged map-side: no per-student shuffle."""
    rows = _activity(current_payments, current_lessons)
    return rows.groupBy("month").agg(
        F.approx_count_distinct(F.when(F.col("_pay"), F.col("student_id")), rsd).alias(
            "paying_students"
        ),
        F.approx_count_distinct(F.when(F.col("_book"), F.col("student_id")), rsd).alias(
            "booking_students"
        ),
        F.approx_count_distinct("student_id", rsd).alias("active_students"),
    )


# --- cycles -----------------------------------------------------------------------


def empty_cycles(cycles_with_next: DataFrame) -> DataFrame:
    return cycles_with_next.where(
        F.col("cycle_start_ts").isNotNull() & (F.col("cycle_end_ts") == F.col("cycle_start_ts"))
    ).select("payment_id", "student_id", "payment_ts", "hours_purchased", "next_payment_id")


def overbooked_cycles(usage: DataFrame) -> DataFrame:
    return usage.where(
        F.col("hours_purchased").isNotNull()
        & (F.col("hours_booked_in_cycle") > F.col("hours_purchased"))
    ).select(
        "payment_id",
        "student_id",
        "hours_purchased",
        "hours_booked_in_cycle",
        (F.col("hours_booked_in_cycle") - F.col("hours_purchased"))
        .cast("decimal(22,2)")
        .alias("overbooked_hours"),
    )


def cycle_length_profile(cycles_with_next: DataFrame) -> DataFrame:
    us = F.unix_micros("cycle_end_ts") - F.unix_micros("cycle_start_ts")
    days = F.floor(us / F.lit(86400 * 1_000_000)).cast("long")
    return (
        cycles_with_next.where(
            F.col("cycle_start_ts").isNotNull() & F.col("cycle_end_ts").isNotNull()
        )
        .groupBy(days.alias("length_days"))
        .agg(
            F.count(F.lit(1)).alias("cycle_count"),
            F.count_if(F.col("next_payment_id").isNull()).alias("fallback_count"),
        )
    )


# --- rates and breakage reports ------------------------------------------------


def breakage_rate_trend(training: DataFrame) -> DataFrame:
    """Per payment month: mean of per-cycle unbooked fractions and the pooled ratio."""
    unbooked = floor0(F.col("hours_purchased") - F.col("hours_booked_in_cycle"))
    return training.groupBy(month_start(F.col("payment_date")).alias("payment_month")).agg(
        F.count(F.lit(1)).alias("cycle_count"),
        F.avg("pct_unbooked").alias("mean_pct_unbooked"),
        safe_ratio(F.sum(unbooked), F.sum("hours_purchased")).alias("pooled_pct_unbooked"),
    )


def utilization_band(booked: Column, purchased: Column) -> Column:
    """floor(10 x min(booked / purchased, 2)) / 10, computed exactly.

    Hours have two decimals, so 10 x booked / purchased = cents / (10 x
    purchased); floor division on these integers avoids float rounding at the
    many exact band edges (3 of 10 hours is 0.3, not 0.29999...).
    """
    cents = (booked * 100).cast("long")
    den = purchased * 10
    k = F.floor(cents / den)
    exact = (cents - F.pmod(cents, den)) / den
    k = F.when(den > 0, exact).otherwise(k)
    return F.least(k, F.lit(20)).cast("double") / 10.0


def utilization_distribution(training: DataFrame) -> DataFrame:
    usd = floor0(F.col("hours_purchased") - F.col("hours_booked_in_cycle")) * F.col(
        "price_per_hour_usd"
    )
    return training.groupBy(
        utilization_band(F.col("hours_booked_in_cycle"), F.col("hours_purchased")).alias(
            "band_start"
        )
    ).agg(F.count(F.lit(1)).alias("cycle_count"), F.sum(usd).cast("double").alias("breakage_usd"))


PACE_DAYS = 28


def pace_curve(training: DataFrame, attributed: DataFrame, days: int = PACE_DAYS) -> DataFrame:
    """Mean share of bought hours booked before each day of the cycle.

    A lesson booked during day k-1 (k = whole days since the start + 1)
    counts from day k onwards, so the curve is a cumulative sum over a
    29-row table of per-day contributions; no cycle x day grid is built.
    """
    long_enough = training.where(
        (F.unix_micros("cycle_end_ts") - F.unix_micros("cycle_start_ts"))
        >= F.lit(days * 86400 * 1_000_000)
    ).select("payment_id", "hours_purchased", "cycle_start_ts")
    n = long_enough.agg(F.count(F.lit(1))).scalar()
    k = (
        F.floor(
            (F.unix_micros("booking_ts") - F.unix_micros("cycle_start_ts"))
            / F.lit(86400 * 1_000_000)
        ).cast("long")
        + 1
    )
    share = F.coalesce(F.col("hours_booked"), F.lit(0)).cast("double") / F.col(
        "hours_purchased"
    ).cast("double")
    contrib = (
        attributed.select("payment_id", "booking_ts", "hours_booked")
        .join(long_enough, on="payment_id", how="inner")
        .select(k.alias("day"), share.alias("_share"))
        .where(F.col("day") <= days)
        .groupBy("day")
        .agg(F.sum("_share").alias("_share"))
    )
    grid = training.sparkSession.range(0, days + 1).select(F.col("id").alias("day"))
    # 29 rows: a single ordered window is the whole cumulative sum.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = grid.join(contrib, on="day", how="left").withColumn(
        "_cum", F.sum(F.coalesce("_share", F.lit(0.0))).over(running)
    )
    # The cycle count is one value: a scalar subquery.
    return curve.select("day", n.alias("cycle_count"), "_cum").select(
        "day",
        "cycle_count",
        F.try_divide(F.col("_cum"), F.col("cycle_count").cast("double")).alias(
            "mean_booked_fraction"
        ),
    )


def open_balance_by_month(estimated: DataFrame) -> DataFrame:
    remaining = F.col("hours_remaining") * F.col("price_per_hour_usd")
    return estimated.groupBy(month_start(F.col("payment_date")).alias("payment_month")).agg(
        F.count(F.lit(1)).alias("open_cycles"),
        F.sum(remaining).cast("double").alias("remaining_usd"),
        F.sum("estimated_breakage_usd").alias("estimated_breakage_usd"),
    )


def breakage_quantiles_by_country(actual: DataFrame) -> DataFrame:
    q = F.percentile_approx("breakage_usd", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        actual.where(F.col("breakage_usd").isNotNull())
        .groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("cycle_count"), q.alias("_q"))
        .select(
            "country_code",
            "cycle_count",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def utilization_quantiles(training_with_student: DataFrame) -> DataFrame:
    u = safe_ratio(F.col("hours_booked_in_cycle"), F.col("hours_purchased"))
    q = F.percentile_approx("_u", [0.1, 0.5, 0.9], PERCENTILE_ACCURACY)
    return (
        training_with_student.withColumn("_u", u)
        .groupBy("persona")
        .agg(F.count(F.lit(1)).alias("cycle_count"), q.alias("_q"))
        .select(
            "persona",
            "cycle_count",
            F.col("_q")[0].alias("p10"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p90"),
        )
    )


def breakage_by_cycle_end_month(actual: DataFrame) -> DataFrame:
    return actual.groupBy(month_start(F.col("cycle_end_date")).alias("end_month")).agg(
        F.count(F.lit(1)).alias("cycle_count"),
        F.sum("breakage_usd").alias("breakage_usd"),
        F.sum("hours_unbooked").cast("decimal(22,2)").alias("hours_unbooked"),
    )


def student_breakage_summary(usage: DataFrame, mart: DataFrame) -> DataFrame:
    """Per student: purchases, bookings, actual and predicted breakage, first/last payment."""
    revenue = mart.select("payment_id", "type", "revenue")
    rows = usage.where(F.col("student_id").isNotNull()).join(revenue, on="payment_id", how="left")
    return rows.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("hours_purchased").alias("hours_purchased"),
        F.sum("hours_booked_in_cycle").cast("decimal(22,2)").alias("hours_booked"),
        F.coalesce(
            F.sum(F.when(F.col("type") == "actual", F.col("revenue"))), F.lit(0.0)
        ).alias("actual_breakage_usd"),
        F.coalesce(
            F.sum(F.when(F.col("type") == "predicted", F.col("revenue"))), F.lit(0.0)
        ).alias("predicted_breakage_usd"),
        F.min("payment_ts").alias("first_payment_ts"),
        F.max("payment_ts").alias("last_payment_ts"),
    )


def global_rate_history(training_all: DataFrame, first_day: Column, last_day: Column, bounds: DataFrame) -> DataFrame:
    """Production rate for every day between the bounds, from per-close-day sums.

    ``training_all`` holds every cycle with hours bought and its final unbooked
    fraction; a cycle trains every snapshot on or after its UTC end date.  Sums
    per end date are accumulated over the calendar (one row per day).
    """
    per_day = (
        training_all.groupBy(F.to_date("cycle_end_ts").alias("as_of_date"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("pct_unbooked").alias("_s"))
    )
    days = bounds.select(F.explode(F.sequence(first_day, last_day)).alias("as_of_date"))
    # One row per calendar day: the running sum is a small ordered window.
    running = Window.orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = days.join(per_day, on="as_of_date", how="left").select(
        "as_of_date",
        F.sum(F.coalesce("_n", F.lit(0))).over(running).cast("long").alias("training_cycle_count"),
        F.sum(F.coalesce("_s", F.lit(0.0))).over(running).alias("_sum"),
    )
    return cum.select(
        "as_of_date",
        "training_cycle_count",
        F.when(
            F.col("training_cycle_count") > 0, F.col("_sum") / F.col("training_cycle_count")
        ).alias("avg_pct_unbooked"),
    )



# Independent DuckDB statements of the reports at the default snapshot.
_PAIRS_SQL = """,
ordered AS (
    SELECT payment_id, lead(payment_id) OVER (
               PARTITION BY student_id ORDER BY payment_ts ASC NULLS FIRST, payment_id
           ) AS next_payment_id
    FROM current_payments
)"""

EMPTY_CYCLES_SQL = f"""WITH {CYCLE_MODEL_SQL_CTE}{_PAIRS_SQL}
SELECT c.payment_id, c.student_id, c.payment_ts, c.hours_purchased, o.next_payment_id
FROM payment_cycles c JOIN ordered o USING (payment_id)
WHERE c.cycle_start_ts IS NOT NULL AND c.cycle_end_ts = c.cycle_start_ts"""

OVERBOOKED_CYCLES_SQL = f"""WITH {CYCLE_MODEL_SQL_CTE}
SELECT payment_id, student_id, hours_purchased, hours_booked_in_cycle,
       hours_booked_in_cycle - hours_purchased AS overbooked_hours
FROM usage
WHERE hours_purchased IS NOT NULL AND hours_booked_in_cycle > hours_purchased"""

CYCLE_LENGTH_PROFILE_SQL = f"""WITH {CYCLE_MODEL_SQL_CTE}{_PAIRS_SQL}
SELECT (epoch_us(c.cycle_end_ts) - epoch_us(c.cycle_start_ts)) // CAST(86400000000 AS BIGINT) AS length_days,
       count(*) AS cycle_count, count(*) FILTER (WHERE o.next_payment_id IS NULL) AS fallback_count
FROM payment_cycles c JOIN ordered o USING (payment_id)
WHERE c.cycle_start_ts IS NOT NULL AND c.cycle_end_ts IS NOT NULL
GROUP BY 1"""

ACTIVE_STUDENTS_BY_MONTH_SQL = f"""WITH {CURRENT_ROWS_SQL_CTE},
events AS (
    SELECT student_id, date_trunc('month', payment_ts)::DATE AS month, 1 AS pay, 0 AS book
    FROM current_payments WHERE student_id IS NOT NULL AND payment_ts IS NOT NULL
    UNION ALL
    SELECT student_id, date_trunc('month', booking_ts)::DATE, 0, 1
    FROM current_lessons WHERE student_id IS NOT NULL AND booking_ts IS NOT NULL
)
SELECT month,
       count(DISTINCT student_id) FILTER (WHERE pay = 1) AS paying_students,
       count(DISTINCT student_id) FILTER (WHERE book = 1) AS booking_students,
       count(DISTINCT student_id) AS active_students
FROM events GROUP BY month"""

LATENESS_PROFILE_SQL = """WITH late AS (
    SELECT 'payments' AS table_name, epoch_us(loaded_at) - epoch_us(payment_ts) AS us FROM payments
    UNION ALL
    SELECT 'lessons', epoch_us(loaded_at) - epoch_us(booking_ts) FROM lessons
)
SELECT table_name,
       CASE WHEN us IS NULL THEN 'unknown'
            WHEN us < 0 THEN 'negative'
            WHEN us < 3600e6 THEN 'under_1h'
            WHEN us < 86400e6 THEN '1h_to_1d'
            WHEN us < 7 * 86400e6 THEN '1d_to_7d'
            WHEN us < 30 * 86400e6 THEN '7d_to_30d'
            ELSE '30d_plus' END AS bucket,
       count(*) AS row_count, max(us) / 3600e6 AS max_lateness_hours
FROM late GROUP BY ALL"""

_TRAINING_SQL = """,
training AS (
    SELECT *, greatest(0, hours_purchased - hours_booked_in_cycle) AS unbooked,
           greatest(0, hours_purchased - hours_booked_in_cycle) / hours_purchased AS pct
    FROM usage
    WHERE CAST(cycle_end_ts AS DATE) <= DATE '2026-04-17' AND hours_purchased > 0
)"""

BREAKAGE_RATE_TREND_SQL = f"""WITH {CYCLE_MODEL_SQL_CTE}{_TRAINING_SQL}
SELECT date_trunc('month', payment_date)::DATE AS payment_month, count(*) AS cycle_count,
       avg(pct) AS mean_pct_unbooked,
       sum(unbooked) / sum(hours_purchased) AS pooled_pct_unbooked
FROM training GROUP BY 1"""

UTILIZATION_DISTRIBUTION_SQL = f"""WITH {CYCLE_MODEL_SQL_CTE}{_TRAINING_SQL}
SELECT least(CAST(hours_booked_in_cycle * 100 AS BIGINT) // (hours_purchased * 10), 20) / 10.0
           AS band_start,
       count(*) AS cycle_count, CAST(sum(unbooked * price_per_hour_usd) AS DOUBLE) AS breakage_usd
FROM training GROUP BY 1"""

OPEN_BALANCE_BY_MONTH_SQL = f"""WITH {BREAKAGE_SQL_CTE}
SELECT date_trunc('month', payment_date)::DATE AS payment_month, count(*) AS open_cycles,
       CAST(sum(hours_remaining * price_per_hour_usd) AS DOUBLE) AS remaining_usd,
       sum(estimated_unbooked_hours * price) AS estimated_breakage_usd
FROM estimated GROUP BY 1"""

BREAKAGE_BY_CYCLE_END_MONTH_SQL = f"""WITH {BREAKAGE_SQL_CTE}
SELECT date_trunc('month', cycle_end_date)::DATE AS end_month, count(*) AS cycle_count,
       sum(breakage_usd) AS breakage_usd, sum(hours_unbooked) AS hours_unbooked
FROM actual GROUP BY 1"""

STUDENT_BREAKAGE_SUMMARY_SQL = f"""WITH {BREAKAGE_SQL_CTE}
SELECT u.student_id, count(*) AS payment_count, sum(u.hours_purchased) AS hours_purchased,
       sum(u.hours_booked_in_cycle) AS hours_booked,
       coalesce(sum(m.revenue) FILTER (WHERE m.type = 'actual'), 0) AS actual_breakage_usd,
       coalesce(sum(m.revenue) FILTER (WHERE m.type = 'predicted'), 0) AS predicted_breakage_usd,
       min(u.payment_ts) AS first_payment_ts, max(u.payment_ts) AS last_payment_ts
FROM usage u LEFT JOIN mart m USING (payment_id)
WHERE u.student_id IS NOT NULL
GROUP BY u.student_id"""

REVENUE_ROLLUP_SQL = f"""WITH {BREAKAGE_SQL_CTE}
SELECT payment_month AS period_start, type, count(*) AS payment_count, sum(revenue) AS revenue
FROM mart GROUP BY 1, 2"""

GLOBAL_RATE_HISTORY_SQL = f"""WITH {CYCLE_MODEL_SQL_CTE},
bounds AS (
    SELECT min(CAST(payment_ts AS DATE)) AS lo, max(CAST(payment_ts AS DATE)) AS hi
    FROM current_payments
),
days AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS as_of_date FROM bounds
),
closed AS (
    SELECT CAST(cycle_end_ts AS DATE) AS end_date,
           greatest(0, hours_purchased - hours_booked_in_cycle) / hours_purchased AS pct
    FROM usage WHERE hours_purchased > 0 AND cycle_end_ts IS NOT NULL
)
SELECT d.as_of_date, count(c.pct) AS training_cycle_count, avg(c.pct) AS avg_pct_unbooked
FROM days d LEFT JOIN closed c ON c.end_date <= d.as_of_date
GROUP BY d.as_of_date"""


def _profile_sql(table: str, columns) -> str:
    rows = f"(SELECT count(*) FROM {table})"
    distinct_rows = f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))"
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(DISTINCT {c}) AS distinct_count, "
        f"{rows} - {distinct_rows} AS repeated_rows FROM {table}"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


# Independent DuckDB statement of the raw profile: one SELECT per column.
RAW_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql(name, schema.fieldNames()) for name, schema in SCHEMAS.items()
)

PACE_CURVE_SQL = f"""WITH {CYCLE_MODEL_SQL_CTE}{_TRAINING_SQL},
long_cycles AS (
    SELECT payment_id, hours_purchased, cycle_start_ts FROM training
    WHERE epoch_us(cycle_end_ts) - epoch_us(cycle_start_ts) >= CAST(2419200000000 AS BIGINT)
),
days AS (SELECT CAST(unnest(range(0, 29)) AS BIGINT) AS day),
per_cycle AS (
    SELECT d.day, c.payment_id,
           COALESCE(sum(COALESCE(a.hours_booked, 0)), 0) / c.hours_purchased AS f
    FROM long_cycles c CROSS JOIN days d
    LEFT JOIN lesson_cycle_attribution a
      ON a.payment_id = c.payment_id AND a.booking_ts < c.cycle_start_ts + d.day * INTERVAL 1 DAY
    GROUP BY d.day, c.payment_id, c.hours_purchased
)
SELECT d.day, (SELECT count(*) FROM long_cycles) AS cycle_count, avg(p.f) AS mean_booked_fraction
FROM days d LEFT JOIN per_cycle p USING (day) GROUP BY d.day"""
