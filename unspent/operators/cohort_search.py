"""Backtest of every choice of student attributes as the cohort that sets the unbooked rate."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unspent.operators.backtest import BACKTEST_PREDICTIONS_SQL_CTE, measured, pooled_scores, predictions

COHORT_ATTRIBUTES = ("country_code", "persona", "acquisition_channel", "first_subject")
DEFINITIONS = [names for n in range(len(COHORT_ATTRIBUTES) + 1) for names in combinations(COHORT_ATTRIBUTES, n)]


def per_definition(rows: DataFrame) -> DataFrame:
    """Every row once for each definition, with its cohort there: the values of the named columns."""
    options = [
        F.struct(F.lit(",".join(names)).alias("cohort_columns"), F.array(*names).cast("array<string>").alias("cohort"))
        for names in DEFINITIONS
    ]
    return rows.select("*", F.inline(F.array(*options)))


def rates_by_attributes(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """The rates of all definitions for each snapshot and set of attribute values in ``rows``.

    ``own_rates`` maps a definition to its rate, NULL where it has none.  The other columns are
    the snapshot and the attributes.
    """
    values = ["as_of_date", *COHORT_ATTRIBUTES]
    rated = per_definition(rows.select(*values).distinct()).join(rates, ["as_of_date", "cohort_columns", "cohort"], "left")
    return rated.groupBy(*values).agg(
        F.map_from_entries(F.collect_list(F.struct("cohort_columns", "own"))).alias("own_rates")
    )


def definition_scores(evaluable: DataFrame, training: DataFrame) -> DataFrame:
    """Pooled scores of each definition over all snapshots.

    ``training`` holds the cycles, students known, that teach each snapshot's rates.  They are
    added up once by all attributes, and the 16 definitions come out of these sums.  Decimal
    sums are the same in any order, so the empty definition gives the global rate exactly.

    A cycle meets the rates of all definitions in one join and is copied for each of them only
    afterwards, so that the copies never move.
    """
    pct = F.col("pct_unbooked").cast("decimal(28,18)")
    sums = training.groupBy("as_of_date", *COHORT_ATTRIBUTES).agg(F.sum(pct).alias("total"), F.count(pct).alias("n"))
    rates = measured(
        per_definition(sums)
        .where(F.forall("cohort", F.isnotnull))
        .groupBy("as_of_date", "cohort_columns", "cohort")
        .agg((F.sum("total").cast("double") / F.sum("n").cast("double")).alias("own"))
    )
    overall = rates.where("cohort_columns = ''").select("as_of_date", F.col("own").alias("overall"))
    # One row per snapshot; those without training cycles aren't scored.
    rows = evaluable.select(
        "as_of_date", "payment_id", "hours_purchased", "hours_booked_to_date", "price_per_hour_usd", "actual_breakage_usd", *COHORT_ATTRIBUTES
    ).join(F.broadcast(overall), "as_of_date")
    found = rates_by_attributes(evaluable, rates)
    found = found.select("own_rates", *[F.col(c).alias(f"_{c}") for c in found.columns if c != "own_rates"])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("as_of_date", *COHORT_ATTRIBUTES)]
    rated = rows.join(found, same).select("*", F.explode("own_rates").alias("cohort_strategy", "own"))
    rated = rated.select(
        "*",
        F.coalesce("own", "overall").alias("rate"),
        (F.col("own").isNull() | (F.col("cohort_strategy") == "")).alias("fallback"),
    )
    scores = predictions(rated, keep=("fallback",)).groupBy(F.col("cohort_strategy").alias("cohort_columns"))
    count, *others = pooled_scores()
    return scores.agg(count, F.count_if("fallback").alias("fallback_count"), *others)


COHORT_DEFINITION_SEARCH_SQL = f"""WITH {BACKTEST_PREDICTIONS_SQL_CTE},
definitions AS (
    SELECT * FROM (VALUES (false), (true)) a(by_country), (VALUES (false), (true)) b(by_persona),
                  (VALUES (false), (true)) c(by_channel), (VALUES (false), (true)) d(by_subject)
),
taught AS (
    SELECT n.as_of_date, s.country_code, s.persona, s.acquisition_channel, s.first_subject,
           greatest(0, u.hours_purchased - u.hours_booked_in_cycle) / u.hours_purchased AS pct
    FROM usage u JOIN student_dimension s USING (student_id)
    JOIN snapshots n ON u.cycle_end_ts <= CAST(n.as_of_date AS TIMESTAMP)
    WHERE u.hours_purchased > 0
),
own_rate AS (
    SELECT as_of_date, by_country, by_persona, by_channel, by_subject,
           CASE WHEN by_country THEN country_code ELSE '' END AS k1,
           CASE WHEN by_persona THEN persona ELSE '' END AS k2,
           CASE WHEN by_channel THEN acquisition_channel ELSE '' END AS k3,
           CASE WHEN by_subject THEN first_subject ELSE '' END AS k4, avg(pct) AS r
    FROM taught CROSS JOIN definitions GROUP BY ALL
),
defined AS (
    SELECT concat_ws(',', CASE WHEN d.by_country THEN 'country_code' END,
                     CASE WHEN d.by_persona THEN 'persona' END,
                     CASE WHEN d.by_channel THEN 'acquisition_channel' END,
                     CASE WHEN d.by_subject THEN 'first_subject' END) AS cohort_columns,
           e.*, r.r IS NULL AS missing, coalesce(r.r, g.r) AS rate
    FROM evaluable e
    JOIN usage u USING (payment_id)
    JOIN student_dimension s ON s.student_id = u.student_id
    JOIN global_rate g ON g.as_of_date = e.as_of_date
    CROSS JOIN definitions d
    LEFT JOIN own_rate r
      ON r.as_of_date = e.as_of_date AND r.by_country = d.by_country AND r.by_persona = d.by_persona
     AND r.by_channel = d.by_channel AND r.by_subject = d.by_subject
     AND r.k1 = CASE WHEN d.by_country THEN s.country_code ELSE '' END
     AND r.k2 = CASE WHEN d.by_persona THEN s.persona ELSE '' END
     AND r.k3 = CASE WHEN d.by_channel THEN s.acquisition_channel ELSE '' END
     AND r.k4 = CASE WHEN d.by_subject THEN s.first_subject ELSE '' END
),
estimates AS (
    SELECT cohort_columns, missing, actual_usd,
           CASE WHEN booked / hours_purchased > 1 - rate
                THEN CAST(greatest(0, hours_purchased - booked) AS DOUBLE)
                ELSE CAST(hours_purchased AS DOUBLE) * rate END * CAST(price_per_hour_usd AS DOUBLE) AS estimated_usd
    FROM defined
)
SELECT cohort_columns, count(*) AS payment_count,
       count(*) FILTER (WHERE missing OR cohort_columns = '') AS fallback_count,
       sum(estimated_usd) AS total_estimated_usd, sum(actual_usd) AS total_actual_usd,
       avg(abs(estimated_usd - actual_usd)) AS mae_usd, avg(estimated_usd - actual_usd) AS mean_error_usd,
       sum(abs(estimated_usd - actual_usd)) / greatest(sum(actual_usd), 1e-9) AS wape
FROM estimates GROUP BY cohort_columns"""
