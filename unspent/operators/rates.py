"""Training sets and unbooked rates, keyed by snapshot.

Every function takes a list of snapshot dates and returns rows keyed by
``as_of_date``; a single snapshot is a list of one.  Cycles are fanned out
only to the snapshots at which they qualify, with ``explode`` over a literal
array, so the snapshot list never becomes a join input.

The rate is a *mean of per-cycle unbooked fractions*, not unbooked hours over
purchased hours in total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unspent.functions.columns import (
    check_mode,
    floor0,
    safe_ratio,
    snapshot_array,
    within_cutoff,
)
from unspent.operators.cycles import CYCLE_MODEL_SQL_CTE
from unspent.operators.staging import STUDENT_ATTRIBUTES

COHORT_KEYS = ("country_code", "persona", "acquisition_channel")


def with_students(usage: DataFrame, dimension: DataFrame) -> DataFrame:
    """Attach the student's attributes and ``student_missing``.

    The dimension grows with the data, so the join is left to the planner
    (AQE broadcasts it at run time only when it is measured small).
    """
    dim = dimension.select(
        "student_id", F.lit(False).alias("_has_student"), *STUDENT_ATTRIBUTES
    )
    return usage.join(dim, on="student_id", how="left").withColumn(
        "student_missing", F.col("_has_student").isNull()
    ).drop("_has_student")


def pct_unbooked(purchased: Column, booked: Column) -> Column:
    return safe_ratio(floor0(purchased - booked), purchased)


def snapshot_frame(spark, snapshots) -> DataFrame:
    """One row per distinct snapshot date (a parameter-sized table)."""
    return spark.range(1).select(F.explode(snapshot_array(snapshots)).alias("as_of_date"))


def training_cycles(enriched: DataFrame, snapshots, mode: str = "date") -> DataFrame:
    """Closed cycles with hours bought > 0 at each snapshot, with their unbooked fraction."""
    check_mode(mode)
    closed_at = F.filter(
        snapshot_array(snapshots), lambda s: within_cutoff(F.col("cycle_end_ts"), s, mode)
    )
    return (
        enriched.where(F.col("hours_purchased") > 0)
        .select("*", F.explode(closed_at).alias("as_of_date"))
        .withColumn(
            "pct_unbooked", pct_unbooked(F.col("hours_purchased"), F.col("hours_booked_in_cycle"))
        )
    )


def _rate_aggs() -> list[Column]:
    """Cycle count and mean fraction.  A decimal sum is the same in any order of the rows, so
    equal training sets give equal rates to the last bit."""
    total = F.sum(F.col("pct_unbooked").cast("decimal(28,18)")).cast("double")
    return [
        F.count(F.lit(1)).alias("cycle_count"),
        F.try_divide(total, F.count("pct_unbooked").cast("double")).alias("avg_pct_unbooked"),
    ]


def global_rates(training: DataFrame, snapshots, with_student_only: bool) -> DataFrame:
    """One row per snapshot, also when it has no training cycle (count 0, rate NULL)."""
    rows = training.where(~F.col("student_missing")) if with_student_only else training
    rates = rows.groupBy("as_of_date").agg(*_rate_aggs())
    snaps = snapshot_frame(training.sparkSession, snapshots)
    return (
        snaps.join(F.broadcast(rates), on="as_of_date", how="left")
        .select(
            "as_of_date",
            F.coalesce("cycle_count", F.lit(0)).cast("long").alias("cycle_count"),
            "avg_pct_unbooked",
        )
    )


def country_rates(training: DataFrame) -> DataFrame:
    return (
        training.where(~F.col("student_missing"))
        .groupBy("as_of_date", "country_code")
        .agg(*_rate_aggs())
    )


def cohort_rates(training: DataFrame) -> DataFrame:
    return (
        training.where(~F.col("student_missing"))
        .groupBy("as_of_date", *COHORT_KEYS)
        .agg(*_rate_aggs())
    )


# Independent DuckDB statements at the default snapshot 2026-04-17, date mode.
_TRAINING_SQL_CTE = """,
training AS (
    SELECT u.payment_id, u.student_id, DATE '2026-04-17' AS as_of_date, u.hours_purchased,
           u.hours_booked_in_cycle,
           greatest(0, u.hours_purchased - u.hours_booked_in_cycle) / u.hours_purchased
               AS pct_unbooked,
           s.student_id IS NULL AS student_missing,
           s.country_code, s.persona, s.acquisition_channel
    FROM usage u LEFT JOIN student_dimension s USING (student_id)
    WHERE CAST(u.cycle_end_ts AS DATE) <= DATE '2026-04-17' AND u.hours_purchased > 0
)"""

TRAINING_CYCLES_SQL = f"""WITH {CYCLE_MODEL_SQL_CTE}{_TRAINING_SQL_CTE}
SELECT payment_id, student_id, as_of_date, hours_purchased, hours_booked_in_cycle,
       pct_unbooked, student_missing
FROM training"""

COUNTRY_RATES_SQL = f"""WITH {CYCLE_MODEL_SQL_CTE}{_TRAINING_SQL_CTE}
SELECT as_of_date, country_code, count(*) AS cycle_count, avg(pct_unbooked) AS avg_pct_unbooked
FROM training WHERE NOT student_missing GROUP BY ALL"""

COHORT_RATES_SQL = f"""WITH {CYCLE_MODEL_SQL_CTE}{_TRAINING_SQL_CTE}
SELECT as_of_date, country_code, persona, acquisition_channel, count(*) AS cycle_count,
       avg(pct_unbooked) AS avg_pct_unbooked
FROM training WHERE NOT student_missing GROUP BY ALL"""
