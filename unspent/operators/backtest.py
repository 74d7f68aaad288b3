"""Backtest of the cohort-rate strategies over past snapshots.

At each snapshot the model trains rates on cycles closed by then and predicts
the breakage of cycles still open that have closed by the end of the data
(``dataset_end``); the prediction is compared with the actual outcome.

Three strategies pick the rate of a cycle:

* ``hierarchy``    -- cohort (country, persona, channel), else country, else global
* ``generic_only`` -- country, else global
* ``global_only``  -- global

Two boundary modes are kept side by side (see ``within_cutoff``): ``date``
compares UTC dates, ``instant`` compares with 00:00 UTC of the snapshot day.
In instant mode a snapshot with no training cycle is skipped and zero-hour
cycles are not scored; in date mode such snapshots keep NULL estimates.

All snapshots run in one plan keyed by ``as_of_date``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unspent.functions.columns import (
    STRATEGIES,
    check_mode,
    date_lit,
    floor0,
    snapshot_array,
    within_cutoff,
)
from unspent.operators.breakage import rate_estimate
from unspent.operators.cycles import CYCLE_MODEL_SQL_CTE, booked_to_date
from unspent.operators.rates import (
    COHORT_KEYS,
    cohort_rates,
    country_rates,
    global_rates,
    training_cycles,
)
from unspent.sources.checkpoints import ensure_checkpoint_folder

EVALUABLE_COLUMNS = (
    "payment_id",
    "as_of_date",
    "hours_purchased",
    "price_per_hour_usd",
    "hours_booked_to_date",
    "hours_booked_in_cycle",
    "actual_breakage_usd",
)


def evaluable_cycles(enriched: DataFrame, snapshots, dataset_end, mode: str) -> DataFrame:
    """Cycles open at each snapshot and closed at ``dataset_end``, with a known student.

    ``enriched`` is usage with student attributes, built for these snapshots
    in this mode.  Keeps the attributes for the rate lookup.
    """
    check_mode(mode)
    end = F.col("cycle_end_ts")
    base = enriched.where(
        ~F.col("student_missing") & within_cutoff(end, date_lit(dataset_end), mode)
    )
    if mode == "instant":
        base = base.where(F.col("hours_purchased") > 0)
    open_at = F.filter(snapshot_array(snapshots), lambda s: ~within_cutoff(end, s, mode))
    rows = base.select("*", F.explode(open_at).alias("as_of_date")).withColumn(
        "hours_booked_to_date", booked_to_date(snapshots)
    )
    actual = floor0(F.col("hours_purchased") - F.col("hours_booked_in_cycle")) * F.col(
        "price_per_hour_usd"
    )
    return rows.withColumn("actual_breakage_usd", actual.cast("double"))


def rates_for(enriched: DataFrame, snapshots, mode: str):
    """(global, country, cohort) rate tables per snapshot, from cycles with a student."""
    training = training_cycles(enriched, snapshots, mode).where(~F.col("student_missing"))
    return (
        global_rates(training, snapshots, with_student_only=True),
        country_rates(training),
        cohort_rates(training),
    )


#: Rates, one for each cohort and snapshot, that every task can hold.
BROADCAST_RATES = 200_000


def measured(rates: DataFrame) -> DataFrame:
    """Rates ready for a join: stored, counted, and sent to the cycles if they are few.

    Their number isn't known at planning, so Spark would move all cycles, many of them to the
    tasks of a few large cohorts.  With more rates than ``BROADCAST_RATES`` it still does.
    """
    ensure_checkpoint_folder(rates.sparkSession)
    stored = rates.checkpoint()
    return F.broadcast(stored) if stored.count() <= BROADCAST_RATES else stored


def rate_lookup(evaluable: DataFrame, rates, mode: str) -> DataFrame:
    """One row per (evaluable cycle, strategy) with the rate and its fallback level.

    Keys match only when equal and non-NULL, so a NULL attribute falls back a
    level; with no rate at any level the level is NULL.  ``_training_n`` keeps
    the snapshot's training-cycle count for ``scored``.
    """
    check_mode(mode)
    glob, country, cohort = rates
    g = glob.select(
        "as_of_date", F.col("cycle_count").alias("_training_n"), F.col("avg_pct_unbooked").alias("_g")
    )
    how = "left"
    c1 = cohort.select("as_of_date", *COHORT_KEYS, F.col("avg_pct_unbooked").alias("_cohort"))
    c2 = country.select("as_of_date", "country_code", F.col("avg_pct_unbooked").alias("_country"))
    # The global table has one row per snapshot: a parameter-sized broadcast.
    rows = (
        evaluable.join(F.broadcast(g), on="as_of_date", how=how)
        .join(measured(c1), on=["as_of_date", *COHORT_KEYS], how="left")
        .join(measured(c2), on=["as_of_date", "country_code"], how="left")
    )

    def level(rate_col, name):
        return F.when(F.col(rate_col).isNotNull(), F.struct(F.lit(name).alias("l"), F.col(rate_col).alias("r")))

    cohort_l, country_l = level("_cohort", "cohort"), level("_country", "country")
    global_l = level("_g", "global")
    none = F.struct(F.lit(None).cast("string").alias("l"), F.lit(None).cast("double").alias("r"))
    picks = {
        "hierarchy": F.coalesce(cohort_l, country_l, global_l, none),
        "generic_only": F.coalesce(country_l, global_l, none),
        "global_only": F.coalesce(global_l, none),
    }
    per_strategy = F.array(
        *[
            F.struct(
                F.lit(s).alias("cohort_strategy"),
                picks[s]["l"].alias("rate_level"),
                picks[s]["r"].alias("rate"),
            )
            for s in STRATEGIES
        ]
    )
    return rows.select("*", F.inline(per_strategy)).drop("_g", "_cohort", "_country")


def scored(lookup: DataFrame, mode: str) -> DataFrame:
    """The lookup rows a backtest scores: in instant mode a snapshot without any
    training cycle (with a student) is skipped; date mode keeps it with NULL rates."""
    if check_mode(mode) == "instant":
        return lookup.where(F.col("_training_n") > 0)
    return lookup


def predictions(lookup: DataFrame, keep=()) -> DataFrame:
    """Estimated vs actual breakage per (snapshot, payment, strategy).

    ``keep`` names extra lookup columns to carry (e.g. ``country_code``).
    """
    _, _, usd = rate_estimate(
        F.col("hours_purchased"),
        F.col("hours_booked_to_date"),
        F.col("price_per_hour_usd"),
        F.col("rate"),
    )
    err = F.col("estimated_usd") - F.col("actual_usd")
    return (
        lookup.select(
            "as_of_date",
            "payment_id",
            "cohort_strategy",
            usd.alias("estimated_usd"),
            F.col("actual_breakage_usd").alias("actual_usd"),
            *keep,
        )
        .withColumn("err", err)
        .withColumn("abs_err", F.abs(err))
    )


def scorecard(preds: DataFrame) -> DataFrame:
    """The SQL backtest's rounded scores per snapshot and strategy, best WAPE first."""
    def r2(c):
        return F.round(c, 2)

    wape = F.try_divide(F.sum("abs_err"), F.nullif(F.sum("actual_usd"), F.lit(0.0)))
    return (
        preds.groupBy(F.col("as_of_date").alias("backtest_as_of_date"), "cohort_strategy")
        .agg(
            F.count(F.lit(1)).alias("payment_count"),
            r2(F.sum("estimated_usd")).alias("total_estimated_usd"),
            r2(F.sum("actual_usd")).alias("total_actual_usd"),
            r2(F.sum("err")).alias("total_error_usd"),
            r2(F.avg("err")).alias("mean_error_usd"),
            r2(F.avg("abs_err")).alias("mae_usd"),
            F.round(wape, 4).alias("wape"),
            F.count_if(F.col("err") > 0).alias("overestimate_count"),
            F.count_if(F.col("err") < 0).alias("underestimate_count"),
        )
        .orderBy(F.col("wape").asc_nulls_last(), "backtest_as_of_date", "cohort_strategy")
    )


def pooled_wape(abs_err_sum, actual_sum):
    """sum |err| / max(sum actual, 1e-9), as the notebook computes it."""
    return abs_err_sum / F.greatest(actual_sum, F.lit(1e-9))


def score_by_snapshot(preds: DataFrame) -> DataFrame:
    return preds.groupBy("as_of_date", "cohort_strategy").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("estimated_usd").alias("total_estimated_usd"),
        F.sum("actual_usd").alias("total_actual_usd"),
        F.avg("abs_err").alias("mae_usd"),
        pooled_wape(F.sum("abs_err"), F.sum("actual_usd")).alias("wape"),
        F.avg("err").alias("mean_error_usd"),
    )


def pooled_scores() -> list[Column]:
    """Count, totals and errors of a group's predictions; WAPE from pooled sums."""
    return [
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("estimated_usd").alias("total_estimated_usd"),
        F.sum("actual_usd").alias("total_actual_usd"),
        F.avg("abs_err").alias("mae_usd"),
        F.avg("err").alias("mean_error_usd"),
        pooled_wape(F.sum("abs_err"), F.sum("actual_usd")).alias("wape"),
    ]


def score_pooled(preds: DataFrame) -> DataFrame:
    """One score per strategy over every snapshot's rows."""
    scores = preds.groupBy("cohort_strategy").agg(*pooled_scores())
    return scores.orderBy(F.col("wape").asc_nulls_last(), "cohort_strategy")


def mode_comparison(date_preds: DataFrame, instant_preds: DataFrame) -> DataFrame:
    """Per snapshot and strategy: row counts and WAPE of the date and instant backtests."""
    d = date_preds.groupBy("as_of_date", "cohort_strategy").agg(
        F.count(F.lit(1)).alias("date_count"),
        F.try_divide(F.sum("abs_err"), F.nullif(F.sum("actual_usd"), F.lit(0.0))).alias(
            "date_wape"
        ),
    )
    i = instant_preds.groupBy("as_of_date", "cohort_strategy").agg(
        F.count(F.lit(1)).alias("instant_count"),
        pooled_wape(F.sum("abs_err"), F.sum("actual_usd")).alias("instant_wape"),
    )
    return d.join(i, on=["as_of_date", "cohort_strategy"], how="full").select(
        "as_of_date",
        "cohort_strategy",
        F.coalesce("date_count", F.lit(0)).cast("long").alias("date_count"),
        F.coalesce("instant_count", F.lit(0)).cast("long").alias("instant_count"),
        "date_wape",
        "instant_wape",
    )


def error_by_country(preds_with_country: DataFrame) -> DataFrame:
    return preds_with_country.groupBy("cohort_strategy", "country_code").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("estimated_usd").alias("total_estimated_usd"),
        F.sum("actual_usd").alias("total_actual_usd"),
        F.avg("err").alias("mean_error_usd"),
        pooled_wape(F.sum("abs_err"), F.sum("actual_usd")).alias("wape"),
    )


def _scaled_estimate(scale: Column) -> Column:
    rate = F.least(F.lit(1.0), scale * F.col("rate"))
    _, _, usd = rate_estimate(
        F.col("hours_purchased"), F.col("hours_booked_to_date"), F.col("price_per_hour_usd"), rate
    )
    return F.when(scale.isNotNull(), usd)


def calibrate_scale(lookup: DataFrame, by_snapshot: bool = False, max_steps: int = 200) -> DataFrame:
    """Smallest factor s on the global rate whose estimates reach the actual total.

    One row over all snapshots together, or one per snapshot.  The scale is NULL when no
    factor reaches the actual total or there is none.

    With r = min(1, s x g), a row's estimate is price x min(purchased x r,
    remaining) (the guard switches exactly where the two branches meet), so
    T(s) = sum c_i min(s, k_i) with c_i = price x purchased x g and
    k_i = remaining / (purchased x g): concave and piecewise linear.  Newton
    steps from s = 0 stay below the root and reach it exactly once they land
    on its linear piece; each step is one aggregate over the checkpointed
    rows and returns three numbers per snapshot to the driver.
    """
    group = F.col("as_of_date") if by_snapshot else F.lit(0)
    p = F.col("hours_purchased").cast("double")
    b = F.col("hours_booked_to_date").cast("double")
    price = F.col("price_per_hour_usd").cast("double")
    g = F.col("rate")
    linear = F.coalesce((p > 0) & (g > 0) & price.isNotNull(), F.lit(False))
    rows = lookup.where(F.col("cohort_strategy") == "global_only").select(
        "as_of_date",
        group.alias("_group"),
        "hours_purchased",
        "hours_booked_to_date",
        "price_per_hour_usd",
        "rate",
        F.col("actual_breakage_usd").alias("actual_usd"),
        F.when(linear, price * p * g).alias("_c"),
        F.when(linear, F.greatest(F.lit(0.0), p - b) / (p * g)).alias("_k"),
        F.when(~linear, _scaled_estimate(F.lit(1.0))).alias("_const"),
    )
    # Every Newton step scans these rows: store them once.
    ensure_checkpoint_folder(rows.sparkSession)
    rows = rows.checkpoint()

    totals = rows.groupBy("_group").agg(F.sum("actual_usd").alias("a")).collect()
    target = {r["_group"]: r["a"] for r in totals if r["a"] is not None}
    scales: dict = dict.fromkeys(target, 0.0)
    searching = set(target)

    def scale() -> Column:
        found = F.lit(None).cast("double")
        for k, s in scales.items():
            found = F.when(F.col("_group") == F.lit(k), F.lit(s).cast("double")).otherwise(found)
        return found

    for _ in range(max_steps):
        if not searching:
            break
        below = F.col("_k") <= scale()
        steps = rows.where(F.col("_group").isin(*searching)).groupBy("_group").agg(
            (
                F.coalesce(F.sum(F.when(below, F.col("_c") * F.col("_k"))), F.lit(0.0))
                + F.coalesce(F.sum("_const"), F.lit(0.0))
            ).alias("k"),
            F.coalesce(F.sum(F.when(~below, F.col("_c"))), F.lit(0.0)).alias("c"),
        )
        for r in steps.collect():
            key, s = r["_group"], scales[r["_group"]]
            missing = target[key] - (r["k"] + s * r["c"])
            if missing <= 1e-9 * abs(target[key]):  # reached, up to rounding of the sums
                searching.discard(key)
            elif r["c"] <= 0:
                scales[key] = None
                searching.discard(key)
            else:
                scales[key] = (target[key] - r["k"]) / r["c"]
    else:
        raise RuntimeError(f"the rate scale has not converged after {max_steps} steps")
    est = F.col("_est")
    return (
        rows.withColumn("_scale", scale())
        .withColumn("_est", _scaled_estimate(F.col("_scale")))
        .groupBy(*(["as_of_date"] if by_snapshot else []))
        .agg(
            F.max("_scale").alias("scale"),
            F.sum("actual_usd").alias("total_actual_usd"),
            F.sum(est).alias("total_estimated_usd"),
            F.when(
                F.max("_scale").isNotNull(),
                pooled_wape(F.sum(F.abs(est - F.col("actual_usd"))), F.sum("actual_usd")),
            ).alias("wape"),
        )
    )


def published_accuracy(published: DataFrame, final: DataFrame) -> DataFrame:
    """Score estimates as published at each snapshot against the breakage known at the end."""
    final = final.select("payment_id", F.col("breakage_usd").alias("_a"), F.lit(True).alias("_settled"))
    rows = published.join(final, on="payment_id", how="left")
    e, a = F.col("estimated_breakage_usd"), F.col("_a")
    both = e.isNotNull() & a.isNotNull()
    err = F.when(both, e - a)
    return rows.groupBy("as_of_date").agg(
        F.count(F.lit(1)).alias("published_count"),
        F.count("_settled").alias("settled_count"),
        F.sum(F.when(both, e)).alias("total_estimated_usd"),
        F.sum(F.when(both, a)).alias("total_actual_usd"),
        F.avg(err).alias("mean_error_usd"),
        F.avg(F.abs(err)).alias("mae_usd"),
        # A NULL total must stay NULL, and greatest() skips NULLs.
        F.when(F.count(err) > 0, pooled_wape(F.sum(F.abs(err)), F.sum(F.when(both, a)))).alias("wape"),
    )


# Independent DuckDB statement of the date-mode scorecard at 2026-02-15 with
# data to 2026-04-17.
DATE_BACKTEST_SQL_CTE = CYCLE_MODEL_SQL_CTE + """,
training AS (
    SELECT s.country_code, s.persona, s.acquisition_channel,
           greatest(0, u.hours_purchased - u.hours_booked_in_cycle) / u.hours_purchased AS pct
    FROM usage u JOIN student_dimension s USING (student_id)
    WHERE CAST(u.cycle_end_ts AS DATE) <= DATE '2026-02-15' AND u.hours_purchased > 0
),
global_rate AS (SELECT avg(pct) AS r FROM training),
cohort_rate AS (
    SELECT country_code, persona, acquisition_channel, avg(pct) AS r FROM training GROUP BY ALL
),
country_rate AS (SELECT country_code, avg(pct) AS r FROM training GROUP BY ALL),
booked AS (
    SELECT payment_id, sum(hours_booked) AS b FROM lesson_cycle_attribution
    WHERE CAST(booking_ts AS DATE) <= DATE '2026-02-15' GROUP BY payment_id
),
evaluable AS (
    SELECT u.payment_id, DATE '2026-02-15' AS as_of_date, u.hours_purchased,
           u.price_per_hour_usd, CAST(COALESCE(b.b, 0) AS DECIMAL(22, 2)) AS booked,
           u.hours_booked_in_cycle, s.country_code, s.persona, s.acquisition_channel,
           CAST(CASE WHEN u.hours_purchased IS NOT NULL
                     THEN greatest(0, u.hours_purchased - u.hours_booked_in_cycle) END
                * u.price_per_hour_usd AS DOUBLE) AS actual
    FROM usage u JOIN student_dimension s USING (student_id) LEFT JOIN booked b USING (payment_id)
    WHERE CAST(u.cycle_end_ts AS DATE) > DATE '2026-02-15'
      AND CAST(u.cycle_end_ts AS DATE) <= DATE '2026-04-17'
),
rated AS (
    SELECT e.*, k.cohort_strategy,
           CASE k.cohort_strategy
               WHEN 'hierarchy' THEN coalesce(c1.r, c2.r, g.r)
               WHEN 'generic_only' THEN coalesce(c2.r, g.r)
               ELSE g.r END AS rate,
           CASE k.cohort_strategy
               WHEN 'hierarchy' THEN CASE WHEN c1.r IS NOT NULL THEN 'cohort'
                                          WHEN c2.r IS NOT NULL THEN 'country'
                                          WHEN g.r IS NOT NULL THEN 'global' END
               WHEN 'generic_only' THEN CASE WHEN c2.r IS NOT NULL THEN 'country'
                                             WHEN g.r IS NOT NULL THEN 'global' END
               ELSE CASE WHEN g.r IS NOT NULL THEN 'global' END END AS rate_level
    FROM evaluable e
    CROSS JOIN global_rate g
    CROSS JOIN (VALUES ('hierarchy'), ('generic_only'), ('global_only')) k(cohort_strategy)
    LEFT JOIN cohort_rate c1
      ON e.country_code = c1.country_code AND e.persona = c1.persona
     AND e.acquisition_channel = c1.acquisition_channel
    LEFT JOIN country_rate c2 ON e.country_code = c2.country_code
)"""

EVALUABLE_CYCLES_SQL = f"""WITH {DATE_BACKTEST_SQL_CTE}
SELECT payment_id, as_of_date, hours_purchased, price_per_hour_usd,
       booked AS hours_booked_to_date, hours_booked_in_cycle, actual AS actual_breakage_usd
FROM evaluable"""

RATE_LOOKUP_SQL = f"""WITH {DATE_BACKTEST_SQL_CTE}
SELECT payment_id, as_of_date, cohort_strategy, rate_level, rate FROM rated"""

BACKTEST_SCORECARD_SQL = f"""WITH {DATE_BACKTEST_SQL_CTE},
predicted AS (
    SELECT cohort_strategy, actual,
           CASE WHEN rate IS NULL THEN NULL
                WHEN (CASE WHEN hours_purchased <> 0 THEN booked / hours_purchased END) > 1 - rate
                THEN CAST(CASE WHEN hours_purchased IS NOT NULL
                               THEN greatest(0, hours_purchased - booked) END AS DOUBLE)
                     * CAST(price_per_hour_usd AS DOUBLE)
                ELSE CAST(CASE WHEN hours_purchased IS NOT NULL
                               THEN greatest(0, hours_purchased) END AS DOUBLE)
                     * rate * CAST(price_per_hour_usd AS DOUBLE) END AS estimated
    FROM rated
)
SELECT DATE '2026-02-15' AS backtest_as_of_date, cohort_strategy, count(*) AS payment_count,
       round(sum(estimated), 2) AS total_estimated_usd, round(sum(actual), 2) AS total_actual_usd,
       round(sum(estimated - actual), 2) AS total_error_usd,
       round(avg(estimated - actual), 2) AS mean_error_usd,
       round(avg(abs(estimated - actual)), 2) AS mae_usd,
       round(sum(abs(estimated - actual)) / nullif(sum(actual), 0), 4) AS wape,
       count(*) FILTER (WHERE estimated - actual > 0) AS overestimate_count,
       count(*) FILTER (WHERE estimated - actual < 0) AS underestimate_count
FROM predicted GROUP BY cohort_strategy"""


# Independent DuckDB statement of the instant-mode predictions over the nine
# default snapshots with data to 2026-04-17.
BACKTEST_PREDICTIONS_SQL_CTE = CYCLE_MODEL_SQL_CTE + """,
snapshots AS (
    SELECT unnest([DATE '2025-09-30', DATE '2025-10-30', DATE '2025-11-30', DATE '2025-12-15',
                   DATE '2026-01-15', DATE '2026-03-15', DATE '2025-12-30', DATE '2026-01-30',
                   DATE '2026-02-28']) AS as_of_date
),
known AS (
    SELECT u.*, s.country_code, s.persona, s.acquisition_channel
    FROM usage u JOIN student_dimension s USING (student_id)
),
training AS (
    SELECT n.as_of_date, k.country_code, k.persona, k.acquisition_channel,
           greatest(0, k.hours_purchased - k.hours_booked_in_cycle) / k.hours_purchased AS pct
    FROM known k JOIN snapshots n ON k.cycle_end_ts <= CAST(n.as_of_date AS TIMESTAMP)
    WHERE k.hours_purchased > 0
),
global_rate AS (SELECT as_of_date, avg(pct) AS r FROM training GROUP BY as_of_date),
cohort_rate AS (
    SELECT as_of_date, country_code, persona, acquisition_channel, avg(pct) AS r
    FROM training GROUP BY ALL
),
country_rate AS (SELECT as_of_date, country_code, avg(pct) AS r FROM training GROUP BY ALL),
booked AS (
    SELECT n.as_of_date, a.payment_id, sum(a.hours_booked) AS b
    FROM lesson_cycle_attribution a JOIN snapshots n ON a.booking_ts <= CAST(n.as_of_date AS TIMESTAMP)
    GROUP BY ALL
),
evaluable AS (
    SELECT n.as_of_date, k.payment_id, k.hours_purchased, k.price_per_hour_usd,
           COALESCE(b.b, 0) AS booked, k.country_code, k.persona, k.acquisition_channel,
           CAST(greatest(0, k.hours_purchased - k.hours_booked_in_cycle)
                * k.price_per_hour_usd AS DOUBLE) AS actual_usd
    FROM known k
    JOIN snapshots n
      ON k.cycle_end_ts > CAST(n.as_of_date AS TIMESTAMP)
     AND k.cycle_end_ts <= TIMESTAMP '2026-04-17 00:00:00'
    LEFT JOIN booked b ON b.as_of_date = n.as_of_date AND b.payment_id = k.payment_id
    WHERE k.hours_purchased > 0
),
rated AS (
    SELECT e.*, s.cohort_strategy,
           CASE s.cohort_strategy
               WHEN 'hierarchy' THEN coalesce(c1.r, c2.r, g.r)
               WHEN 'generic_only' THEN coalesce(c2.r, g.r)
               ELSE g.r END AS rate,
           CASE s.cohort_strategy
               WHEN 'hierarchy' THEN CASE WHEN c1.r IS NOT NULL THEN 'cohort'
                                          WHEN c2.r IS NOT NULL THEN 'country' ELSE 'global' END
               WHEN 'generic_only' THEN CASE WHEN c2.r IS NOT NULL THEN 'country' ELSE 'global' END
               ELSE 'global' END AS rate_level
    FROM evaluable e
    JOIN global_rate g ON g.as_of_date = e.as_of_date
    CROSS JOIN (VALUES ('hierarchy'), ('generic_only'), ('global_only')) s(cohort_strategy)
    LEFT JOIN cohort_rate c1
      ON c1.as_of_date = e.as_of_date AND e.country_code = c1.country_code
     AND e.persona = c1.persona AND e.acquisition_channel = c1.acquisition_channel
    LEFT JOIN country_rate c2 ON c2.as_of_date = e.as_of_date AND e.country_code = c2.country_code
),
predictions AS (
    SELECT as_of_date, payment_id, cohort_strategy, actual_usd, rate_level, country_code,
           CASE WHEN rate IS NULL THEN NULL
                WHEN booked / hours_purchased > 1 - rate
                THEN CAST(greatest(0, hours_purchased - booked) AS DOUBLE)
                     * CAST(price_per_hour_usd AS DOUBLE)
                ELSE CAST(hours_purchased AS DOUBLE) * rate * CAST(price_per_hour_usd AS DOUBLE)
           END AS estimated_usd
    FROM rated
)"""

BACKTEST_PREDICTIONS_SQL = f"""WITH {BACKTEST_PREDICTIONS_SQL_CTE}
SELECT as_of_date, payment_id, cohort_strategy, estimated_usd, actual_usd,
       estimated_usd - actual_usd AS err, abs(estimated_usd - actual_usd) AS abs_err
FROM predictions"""

BACKTEST_BY_SNAPSHOT_SQL = f"""WITH {BACKTEST_PREDICTIONS_SQL_CTE}
SELECT as_of_date, cohort_strategy, count(*) AS payment_count,
       sum(estimated_usd) AS total_estimated_usd, sum(actual_usd) AS total_actual_usd,
       avg(abs(estimated_usd - actual_usd)) AS mae_usd,
       sum(abs(estimated_usd - actual_usd)) / greatest(sum(actual_usd), 1e-9) AS wape,
       avg(estimated_usd - actual_usd) AS mean_error_usd
FROM predictions GROUP BY ALL"""

BACKTEST_POOLED_SQL = f"""WITH {BACKTEST_PREDICTIONS_SQL_CTE}
SELECT cohort_strategy, count(*) AS payment_count,
       sum(estimated_usd) AS total_estimated_usd, sum(actual_usd) AS total_actual_usd,
       avg(abs(estimated_usd - actual_usd)) AS mae_usd,
       avg(estimated_usd - actual_usd) AS mean_error_usd,
       sum(abs(estimated_usd - actual_usd)) / greatest(sum(actual_usd), 1e-9) AS wape
FROM predictions GROUP BY ALL"""

RATE_FALLBACK_COVERAGE_SQL = f"""WITH {BACKTEST_PREDICTIONS_SQL_CTE}
SELECT as_of_date, cohort_strategy, rate_level, count(*) AS cycle_count
FROM predictions GROUP BY ALL"""

BACKTEST_ERROR_BY_COUNTRY_SQL = f"""WITH {BACKTEST_PREDICTIONS_SQL_CTE}
SELECT cohort_strategy, country_code, count(*) AS payment_count,
       sum(estimated_usd) AS total_estimated_usd, sum(actual_usd) AS total_actual_usd,
       avg(estimated_usd - actual_usd) AS mean_error_usd,
       sum(abs(estimated_usd - actual_usd)) / greatest(sum(actual_usd), 1e-9) AS wape
FROM predictions GROUP BY ALL"""

CYCLE_STATS_SQL = f"""WITH {BACKTEST_PREDICTIONS_SQL_CTE}
SELECT n.as_of_date,
       (SELECT count(*) FROM students) AS student_rows,
       (SELECT count(*) FROM payments) AS payment_rows,
       (SELECT count(*) FROM lessons) AS lesson_rows,
       (SELECT count(*) FROM usage) AS cycle_count,
       (SELECT count(*) FROM usage WHERE lesson_count > 0) AS cycles_with_bookings,
       (SELECT count(*) FROM training t WHERE t.as_of_date = n.as_of_date) AS training_cycle_count,
       (SELECT avg(pct) FROM training t WHERE t.as_of_date = n.as_of_date) AS global_rate,
       (SELECT count(*) FROM evaluable e WHERE e.as_of_date = n.as_of_date) AS evaluable_cycle_count
FROM snapshots n"""

BACKTEST_MODE_COMPARISON_SQL = f"""WITH {BACKTEST_PREDICTIONS_SQL_CTE},
date_training AS (
    SELECT n.as_of_date, k.country_code, k.persona, k.acquisition_channel,
           greatest(0, k.hours_purchased - k.hours_booked_in_cycle) / k.hours_purchased AS pct
    FROM known k JOIN snapshots n ON CAST(k.cycle_end_ts AS DATE) <= n.as_of_date
    WHERE k.hours_purchased > 0
),
date_global AS (SELECT as_of_date, avg(pct) AS r FROM date_training GROUP BY as_of_date),
date_cohort AS (
    SELECT as_of_date, country_code, persona, acquisition_channel, avg(pct) AS r
    FROM date_training GROUP BY ALL
),
date_country AS (SELECT as_of_date, country_code, avg(pct) AS r FROM date_training GROUP BY ALL),
date_booked AS (
    SELECT n.as_of_date, a.payment_id, sum(a.hours_booked) AS b
    FROM lesson_cycle_attribution a JOIN snapshots n ON CAST(a.booking_ts AS DATE) <= n.as_of_date
    GROUP BY ALL
),
date_evaluable AS (
    SELECT n.as_of_date, k.payment_id, k.hours_purchased, k.price_per_hour_usd,
           COALESCE(b.b, 0) AS booked, k.country_code, k.persona, k.acquisition_channel,
           CAST(CASE WHEN k.hours_purchased IS NOT NULL
                     THEN greatest(0, k.hours_purchased - k.hours_booked_in_cycle) END
                * k.price_per_hour_usd AS DOUBLE) AS actual_usd
    FROM known k
    JOIN snapshots n
      ON CAST(k.cycle_end_ts AS DATE) > n.as_of_date
     AND CAST(k.cycle_end_ts AS DATE) <= DATE '2026-04-17'
    LEFT JOIN date_booked b ON b.as_of_date = n.as_of_date AND b.payment_id = k.payment_id
),
date_rated AS (
    SELECT e.*, s.cohort_strategy,
           CASE s.cohort_strategy
               WHEN 'hierarchy' THEN coalesce(c1.r, c2.r, g.r)
               WHEN 'generic_only' THEN coalesce(c2.r, g.r)
               ELSE g.r END AS rate
    FROM date_evaluable e
    LEFT JOIN date_global g ON g.as_of_date = e.as_of_date
    CROSS JOIN (VALUES ('hierarchy'), ('generic_only'), ('global_only')) s(cohort_strategy)
    LEFT JOIN date_cohort c1
      ON c1.as_of_date = e.as_of_date AND e.country_code = c1.country_code
     AND e.persona = c1.persona AND e.acquisition_channel = c1.acquisition_channel
    LEFT JOIN date_country c2 ON c2.as_of_date = e.as_of_date AND e.country_code = c2.country_code
),
date_predictions AS (
    SELECT as_of_date, cohort_strategy, actual_usd,
           CASE WHEN rate IS NULL THEN NULL
                WHEN (CASE WHEN hours_purchased <> 0 THEN booked / hours_purchased END) > 1 - rate
                THEN CAST(CASE WHEN hours_purchased IS NOT NULL
                               THEN greatest(0, hours_purchased - booked) END AS DOUBLE)
                     * CAST(price_per_hour_usd AS DOUBLE)
                ELSE CAST(CASE WHEN hours_purchased IS NOT NULL
                               THEN greatest(0, hours_purchased) END AS DOUBLE)
                     * rate * CAST(price_per_hour_usd AS DOUBLE) END AS estimated_usd
    FROM date_rated
),
by_date AS (
    SELECT as_of_date, cohort_strategy, count(*) AS date_count,
           sum(abs(estimated_usd - actual_usd)) / nullif(sum(actual_usd), 0) AS date_wape
    FROM date_predictions GROUP BY ALL
),
by_instant AS (
    SELECT as_of_date, cohort_strategy, count(*) AS instant_count,
           sum(abs(estimated_usd - actual_usd)) / greatest(sum(actual_usd), 1e-9) AS instant_wape
    FROM predictions GROUP BY ALL
)
SELECT as_of_date, cohort_strategy, COALESCE(date_count, 0) AS date_count,
       COALESCE(instant_count, 0) AS instant_count, date_wape, instant_wape
FROM by_date FULL JOIN by_instant USING (as_of_date, cohort_strategy)"""
