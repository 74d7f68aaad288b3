"""Actual and estimated breakage at a snapshot, and the payment-grain mart.

* Closed cycle (UTC end date <= as_of): breakage = unbooked hours x price.
* Open cycle: estimate from the historical unbooked rate r.  A student who
  has already booked more than the expected share ``1 - r`` is assumed to
  leave only the remaining hours unbooked (``remaining_hours``); otherwise
  ``purchased x r`` hours break (``global_rate``).

Open does not mean started: nothing filters on ``payment_ts <= as_of``, so a
payment made after the snapshot is open with nothing booked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unspent.functions.columns import floor0, safe_ratio, snapshot_array, within_cutoff
from unspent.operators.cycles import CYCLE_MODEL_SQL_CTE, booked_to_date
from unspent.operators.rates import global_rates, training_cycles
from unspent.operators.staging import STUDENT_ATTRIBUTES

MART_COLUMNS = (
    "payment_id",
    "payment_date",
    "as_of_date",
    "payment_year",
    "payment_quarter",
    "payment_month",
    "type",
    "revenue",
    "country_code",
    "acquisition_channel",
    "persona",
    "subject_learned",
)


def unbooked_hours(purchased: Column, booked: Column) -> Column:
    return floor0(purchased - booked).cast("decimal(22,2)")


def breakage_actual(enriched: DataFrame, snapshots) -> DataFrame:
    """Cycles closed at each snapshot (UTC end date <= as_of), one row per (as_of_date, payment).

    Students missing keep NULL attributes.  ``enriched`` is whole-cycle usage
    with student attributes.
    """
    closed_at = F.filter(
        snapshot_array(snapshots), lambda s: within_cutoff(F.col("cycle_end_ts"), s, "date")
    )
    closed = enriched.select("*", F.explode(closed_at).alias("as_of_date"))
    unbooked = unbooked_hours(F.col("hours_purchased"), F.col("hours_booked_in_cycle"))
    return closed.select(
        "payment_id",
        "student_id",
        "payment_date",
        F.to_date("cycle_start_ts").alias("cycle_start_date"),
        F.to_date("cycle_end_ts").alias("cycle_end_date"),
        "as_of_date",
        "hours_purchased",
        "hours_booked_in_cycle",
        unbooked.alias("hours_unbooked"),
        "price_per_hour_usd",
        (unbooked * F.col("price_per_hour_usd")).cast("double").alias("breakage_usd"),
        *STUDENT_ATTRIBUTES,
    )


def rate_estimate(
    purchased: Column, booked: Column, price: Column, rate: Column
) -> tuple[Column, Column, Column]:
    """(is_above_pace, estimated_unbooked_hours, estimated_usd) for one rate.

    The guard is strict: utilization must exceed ``1 - rate``.  A NULL
    comparison takes the rate branch; a NULL rate gives a NULL estimate.
    """
    above = safe_ratio(booked, purchased) > (F.lit(1.0) - rate)
    remaining = floor0(purchased - booked).cast("double")
    by_rate = floor0(purchased).cast("double") * rate
    hours = F.when(above, remaining).otherwise(by_rate)
    hours = F.when(rate.isNotNull(), hours)
    usd = hours * price.cast("double")
    return above, hours, usd


def open_cycles(usage: DataFrame, snapshots) -> DataFrame:
    """Cycles open at each snapshot (date mode) whose student is known, with bookings to date.

    ``usage`` must carry bookings to date for these snapshots in date mode.
    """
    end = F.col("cycle_end_ts")
    open_at = F.filter(
        snapshot_array(snapshots), lambda s: end.isNotNull() & ~within_cutoff(end, s, "date")
    )
    rows = usage.where(~F.col("student_missing")).select(
        "*", F.explode(open_at).alias("as_of_date")
    )
    return rows.withColumn("hours_booked_to_date", booked_to_date(snapshots))


def production_rates(enriched: DataFrame, snapshots) -> DataFrame:
    """The production rate per snapshot: cycles closed by then, students missing or not."""
    training = training_cycles(enriched, snapshots, "date")
    return global_rates(training, snapshots, with_student_only=False)


def breakage_estimated(
    enriched: DataFrame, snapshots, rates: DataFrame | None = None
) -> DataFrame:
    """Open cycles at each snapshot whose student is known, with the global-rate estimate.

    The rate is the mean unbooked fraction of cycles closed at the snapshot
    with hours bought, students missing or not (``production_rates``).
    ``enriched`` is usage with student attributes, built for these snapshots
    in date mode.
    """
    if rates is None:
        rates = production_rates(enriched, snapshots)
    return estimate_open(open_cycles(enriched, snapshots), rates)


def estimate_open(open_rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Apply the rate estimate to open rows keyed by ``as_of_date``.

    ``open_rows`` carry ``hours_booked_to_date`` and the student attributes;
    ``rates`` has one row per snapshot (``as_of_date``, ``avg_pct_unbooked``).
    """
    rate = rates.select("as_of_date", F.col("avg_pct_unbooked").alias("_rate"))
    # One row per snapshot: a parameter-sized table.
    o = open_rows.join(F.broadcast(rate), on="as_of_date", how="left")
    r = F.col("_rate")
    a = F.col("as_of_date")
    purchased, booked, price = (
        F.col("hours_purchased"),
        F.col("hours_booked_to_date"),
        F.col("price_per_hour_usd"),
    )
    above, hours, usd = rate_estimate(purchased, booked, price, r)
    start_date = F.to_date("cycle_start_ts")
    end_date = F.to_date("cycle_end_ts")
    return o.select(
        "payment_id",
        "student_id",
        "payment_date",
        start_date.alias("cycle_start_date"),
        end_date.alias("cycle_end_date"),
        "as_of_date",
        floor0(F.datediff(a, start_date)).cast("long").alias("days_into_cycle"),
        floor0(F.datediff(end_date, a)).cast("long").alias("days_remaining"),
        "hours_purchased",
        "hours_booked_to_date",
        unbooked_hours(purchased, booked).alias("hours_remaining"),
        "price_per_hour_usd",
        safe_ratio(booked, purchased).alias("utilization_pct"),
        (F.lit(1.0) - r).alias("expected_booking_pct"),
        above.alias("is_above_booking_pace"),
        F.when(above, F.lit("remaining_hours")).otherwise(F.lit("global_rate")).alias(
            "estimation_method"
        ),
        usd.alias("estimated_breakage_usd"),
        hours.alias("estimated_unbooked_hours"),
        *STUDENT_ATTRIBUTES,
    )


def _to_mart(rows: DataFrame, kind: str, revenue: str) -> DataFrame:
    d = F.col("payment_date")
    return rows.select(
        "payment_id",
        "payment_date",
        "as_of_date",
        F.trunc(d, "year").alias("payment_year"),
        F.trunc(d, "quarter").alias("payment_quarter"),
        F.trunc(d, "month").alias("payment_month"),
        F.lit(kind).alias("type"),
        F.col(revenue).cast("double").alias("revenue"),
        "country_code",
        "acquisition_channel",
        "persona",
        F.col("first_subject").alias("subject_learned"),
    )


def actual_revenue(actual: DataFrame) -> DataFrame:
    """Mart rows of closed cycles."""
    return _to_mart(actual, "actual", "breakage_usd")


def predicted_revenue(estimated: DataFrame) -> DataFrame:
    """Mart rows of open cycles."""
    return _to_mart(estimated, "predicted", "estimated_breakage_usd")


def breakage_mart(actual: DataFrame, estimated: DataFrame) -> DataFrame:
    """Actual rows then predicted rows; revenue is bucketed by payment date."""
    return actual_revenue(actual).unionByName(predicted_revenue(estimated))


GRAINS = {"year": "payment_year", "quarter": "payment_quarter", "month": "payment_month"}
SPLITS = ("country_code", "acquisition_channel", "persona", "subject_learned")


def revenue_rollup(mart: DataFrame, grain: str = "month", split=()) -> DataFrame:
    """Revenue per period and type, optionally split by student attributes."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {tuple(GRAINS)}, got {grain!r}")
    split = list(split or ())
    bad = [c for c in split if c not in SPLITS]
    if bad:
        raise ValueError(f"split columns must come from {SPLITS}, got {bad}")
    return (
        mart.groupBy(F.col(GRAINS[grain]).alias("period_start"), "type", *split)
        .agg(F.count(F.lit(1)).alias("payment_count"), F.sum("revenue").alias("revenue"))
    )


# Independent DuckDB statements at the default snapshot 2026-04-17 (date mode).
BREAKAGE_SQL_CTE = CYCLE_MODEL_SQL_CTE + """,
actual AS (
    SELECT u.payment_id, u.student_id, u.payment_date,
           CAST(u.cycle_start_ts AS DATE) AS cycle_start_date,
           CAST(u.cycle_end_ts AS DATE) AS cycle_end_date, DATE '2026-04-17' AS as_of_date,
           u.hours_purchased, u.hours_booked_in_cycle,
           CASE WHEN u.hours_purchased IS NOT NULL
                THEN CAST(greatest(0, u.hours_purchased - u.hours_booked_in_cycle) AS DECIMAL(22, 2))
           END AS hours_unbooked,
           u.price_per_hour_usd,
           CAST(CASE WHEN u.hours_purchased IS NOT NULL
                THEN greatest(0, u.hours_purchased - u.hours_booked_in_cycle) END
                * u.price_per_hour_usd AS DOUBLE) AS breakage_usd,
           s.country_code, s.acquisition_channel, s.persona, s.first_subject
    FROM usage u LEFT JOIN student_dimension s USING (student_id)
    WHERE CAST(u.cycle_end_ts AS DATE) <= DATE '2026-04-17'
),
rate AS (
    SELECT avg(greatest(0, hours_purchased - hours_booked_in_cycle) / hours_purchased) AS r
    FROM usage
    WHERE CAST(cycle_end_ts AS DATE) <= DATE '2026-04-17' AND hours_purchased > 0
),
booked_to_date AS (
    SELECT payment_id, SUM(hours_booked) AS booked
    FROM lesson_cycle_attribution
    WHERE CAST(booking_ts AS DATE) <= DATE '2026-04-17'
    GROUP BY payment_id
),
open_cycles AS (
    SELECT u.*, CAST(COALESCE(b.booked, 0) AS DECIMAL(22, 2)) AS hours_booked_to_date,
           s.country_code, s.acquisition_channel, s.persona, s.first_subject, rate.r
    FROM usage u
    JOIN student_dimension s USING (student_id)
    LEFT JOIN booked_to_date b USING (payment_id)
    CROSS JOIN rate
    WHERE CAST(u.cycle_end_ts AS DATE) > DATE '2026-04-17'
),
estimated AS (
    SELECT payment_id, student_id, payment_date,
           CAST(cycle_start_ts AS DATE) AS cycle_start_date,
           CAST(cycle_end_ts AS DATE) AS cycle_end_date, DATE '2026-04-17' AS as_of_date,
           greatest(0, DATE '2026-04-17' - CAST(cycle_start_ts AS DATE)) AS days_into_cycle,
           greatest(0, CAST(cycle_end_ts AS DATE) - DATE '2026-04-17') AS days_remaining,
           hours_purchased, hours_booked_to_date,
           CASE WHEN hours_purchased IS NOT NULL
                THEN CAST(greatest(0, hours_purchased - hours_booked_to_date) AS DECIMAL(22, 2))
           END AS hours_remaining,
           price_per_hour_usd,
           CASE WHEN hours_purchased <> 0 THEN hours_booked_to_date / hours_purchased END
               AS utilization_pct,
           1 - r AS expected_booking_pct,
           (CASE WHEN hours_purchased <> 0 THEN hours_booked_to_date / hours_purchased END) > 1 - r
               AS is_above_booking_pace,
           CASE WHEN (CASE WHEN hours_purchased <> 0
                           THEN hours_booked_to_date / hours_purchased END) > 1 - r
                THEN 'remaining_hours' ELSE 'global_rate' END AS estimation_method,
           CASE WHEN (CASE WHEN hours_purchased <> 0
                           THEN hours_booked_to_date / hours_purchased END) > 1 - r
                THEN CASE WHEN hours_purchased IS NOT NULL
                          THEN greatest(0, hours_purchased - hours_booked_to_date) END
                ELSE CASE WHEN hours_purchased IS NOT NULL THEN greatest(0, hours_purchased) END * r
           END AS estimated_unbooked_hours,
           country_code, acquisition_channel, persona, first_subject, price_per_hour_usd AS price
    FROM open_cycles
),
mart AS (
    SELECT payment_id, payment_date, as_of_date,
           date_trunc('year', payment_date)::DATE AS payment_year,
           date_trunc('quarter', payment_date)::DATE AS payment_quarter,
           date_trunc('month', payment_date)::DATE AS payment_month,
           'actual' AS type, breakage_usd AS revenue,
           country_code, acquisition_channel, persona, first_subject AS subject_learned
    FROM actual
    UNION ALL
    SELECT payment_id, payment_date, as_of_date,
           date_trunc('year', payment_date)::DATE, date_trunc('quarter', payment_date)::DATE,
           date_trunc('month', payment_date)::DATE,
           'predicted', CAST(estimated_unbooked_hours * price AS DOUBLE),
           country_code, acquisition_channel, persona, first_subject
    FROM estimated
)"""

BREAKAGE_ACTUAL_SQL = f"WITH {BREAKAGE_SQL_CTE}\nSELECT * FROM actual"
BREAKAGE_ESTIMATED_SQL = f"""WITH {BREAKAGE_SQL_CTE}
SELECT * EXCLUDE (price, estimated_unbooked_hours),
       CAST(estimated_unbooked_hours * price AS DOUBLE) AS estimated_breakage_usd,
       CAST(estimated_unbooked_hours AS DOUBLE) AS estimated_unbooked_hours
FROM estimated"""
BREAKAGE_MART_SQL = f"WITH {BREAKAGE_SQL_CTE}\nSELECT * FROM mart"
GLOBAL_RATE_SQL = f"""WITH {BREAKAGE_SQL_CTE}
SELECT DATE '2026-04-17' AS as_of_date,
       (SELECT count(*) FROM usage
         WHERE CAST(cycle_end_ts AS DATE) <= DATE '2026-04-17' AND hours_purchased > 0)
           AS cycle_count,
       (SELECT r FROM rate) AS avg_pct_unbooked"""


def restatements(published: DataFrame, current: DataFrame) -> DataFrame:
    """Payments whose mart type or revenue differs between two builds (NULL equals NULL)."""
    p = published.select(
        "payment_id",
        F.col("type").alias("published_type"),
        F.col("revenue").alias("published_revenue"),
        F.lit(True).alias("_in_p"),
    )
    c = current.select(
        "payment_id",
        F.col("type").alias("current_type"),
        F.col("revenue").alias("current_revenue"),
        F.lit(True).alias("_in_c"),
    )
    both = p.join(c, on="payment_id", how="full")
    differs = (
        F.col("_in_p").isNull()
        | F.col("_in_c").isNull()
        | ~F.col("published_type").eqNullSafe(F.col("current_type"))
        | ~F.col("published_revenue").eqNullSafe(F.col("current_revenue"))
    )
    return both.where(differs).select(
        "payment_id",
        "published_type",
        "published_revenue",
        "current_type",
        "current_revenue",
        (F.coalesce("current_revenue", F.lit(0.0)) - F.coalesce("published_revenue", F.lit(0.0))).alias(
            "revenue_change"
        ),
    )


# Independent DuckDB statement of the mart at each of the ten history snapshots.
ESTIMATE_HISTORY_SQL = f"""WITH {CYCLE_MODEL_SQL_CTE},
snapshots AS (
    SELECT unnest([DATE '2025-09-30', DATE '2025-10-30', DATE '2025-11-30', DATE '2025-12-15',
                   DATE '2025-12-30', DATE '2026-01-15', DATE '2026-01-30', DATE '2026-02-28',
                   DATE '2026-03-15', DATE '2026-04-17']) AS as_of_date
),
enr AS (
    SELECT u.*, s.student_id IS NOT NULL AS has_student, s.country_code, s.acquisition_channel,
           s.persona, s.first_subject
    FROM usage u LEFT JOIN student_dimension s USING (student_id)
),
rate AS (
    SELECT n.as_of_date,
           avg(greatest(0, e.hours_purchased - e.hours_booked_in_cycle) / e.hours_purchased) AS r
    FROM enr e JOIN snapshots n ON CAST(e.cycle_end_ts AS DATE) <= n.as_of_date
    WHERE e.hours_purchased > 0
    GROUP BY n.as_of_date
),
booked AS (
    SELECT n.as_of_date, a.payment_id, sum(a.hours_booked) AS b
    FROM lesson_cycle_attribution a JOIN snapshots n ON CAST(a.booking_ts AS DATE) <= n.as_of_date
    GROUP BY ALL
),
rows AS (
    SELECT e.payment_id, e.payment_date, n.as_of_date, 'actual' AS type,
           CAST(CASE WHEN e.hours_purchased IS NOT NULL
                     THEN greatest(0, e.hours_purchased - e.hours_booked_in_cycle) END
                * e.price_per_hour_usd AS DOUBLE) AS revenue,
           e.country_code, e.acquisition_channel, e.persona, e.first_subject
    FROM enr e JOIN snapshots n ON CAST(e.cycle_end_ts AS DATE) <= n.as_of_date
    UNION ALL
    SELECT e.payment_id, e.payment_date, n.as_of_date, 'predicted',
           CASE WHEN r.r IS NULL THEN NULL
                WHEN (CASE WHEN e.hours_purchased <> 0
                           THEN COALESCE(b.b, 0) / e.hours_purchased END) > 1 - r.r
                THEN CAST(CASE WHEN e.hours_purchased IS NOT NULL
                               THEN greatest(0, e.hours_purchased - COALESCE(b.b, 0)) END AS DOUBLE)
                     * CAST(e.price_per_hour_usd AS DOUBLE)
                ELSE CAST(CASE WHEN e.hours_purchased IS NOT NULL
                               THEN greatest(0, e.hours_purchased) END AS DOUBLE)
                     * r.r * CAST(e.price_per_hour_usd AS DOUBLE) END,
           e.country_code, e.acquisition_channel, e.persona, e.first_subject
    FROM enr e
    JOIN snapshots n ON CAST(e.cycle_end_ts AS DATE) > n.as_of_date
    LEFT JOIN booked b ON b.as_of_date = n.as_of_date AND b.payment_id = e.payment_id
    LEFT JOIN rate r ON r.as_of_date = n.as_of_date
    WHERE e.has_student
)
SELECT payment_id, payment_date, as_of_date,
       date_trunc('year', payment_date)::DATE AS payment_year,
       date_trunc('quarter', payment_date)::DATE AS payment_quarter,
       date_trunc('month', payment_date)::DATE AS payment_month,
       type, revenue, country_code, acquisition_channel, persona, first_subject AS subject_learned
FROM rows"""


def _mart_sql_at(as_of: str, loaded_until: str | None = None) -> str:
    """The mart statement at another snapshot, optionally over rows loaded by a time."""
    sql = BREAKAGE_MART_SQL.replace("DATE '2026-04-17'", f"DATE '{as_of}'")
    if loaded_until:
        cut = f"WHERE loaded_at <= TIMESTAMPTZ '{loaded_until}'"
        sql = sql.replace("    FROM payments\n    QUALIFY", f"    FROM payments {cut}\n    QUALIFY")
        sql = sql.replace("    FROM lessons\n    QUALIFY", f"    FROM lessons {cut}\n    QUALIFY")
    return sql


# Independent DuckDB statement of the restatements of the 2026-03-31 mart
# published at 2026-04-01 06:00 UTC.  Its rates are means of doubles, whose last bits depend
# on the order of the rows; hence the tolerance.
LATE_RESTATEMENTS_SQL = f"""SELECT payment_id, p.type AS published_type, p.revenue AS published_revenue,
       c.type AS current_type, c.revenue AS current_revenue,
       COALESCE(c.revenue, 0) - COALESCE(p.revenue, 0) AS revenue_change
FROM ({_mart_sql_at("2026-03-31", "2026-04-01 06:00:00+00")}) p
FULL JOIN ({_mart_sql_at("2026-03-31")}) c USING (payment_id)
WHERE p.payment_id IS NULL OR c.payment_id IS NULL
   OR p.type IS DISTINCT FROM c.type
   OR (p.revenue IS NULL) <> (c.revenue IS NULL)
   OR abs(p.revenue - c.revenue) > 1e-9 * (1 + abs(p.revenue))"""
