"""Estimation models beyond the single global rate.

* Shrinkage: a small cohort's (or a single student's) mean unbooked fraction
  is pulled toward a prior with weight ``k`` cycles:
  ``posterior = (n x raw + k x prior) / (n + k)``.
* Pace model: learn, from cycles already closed, which share of the hours
  still unbooked at day d of a cycle ends up unused, given how much had been
  booked by then (booking pace) and the student's persona.  Estimates are
  ``remaining x share``, so they never exceed the hours still unbooked.

All training is grouped aggregation; snapshots are a key like elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unspent.functions.columns import floor0, safe_ratio, snapshot_array, within_cutoff
from unspent.operators.breakage import BREAKAGE_SQL_CTE
from unspent.operators.cycles import CYCLE_MODEL_SQL_CTE
from unspent.operators.rates import COHORT_KEYS

# Prior weight of the shrinkage estimators, in cycles, when the caller does
# not give one.
DEFAULT_PRIOR_CYCLES = 10.0


def shrink(n: Column, raw: Column, prior: Column, k: float) -> Column:
    k_ = F.lit(float(k))
    return (n.cast("double") * raw + k_ * prior) / (n.cast("double") + k_)


def shrunk_cohort_rates(
    cohort: DataFrame, country: DataFrame, glob: DataFrame, k: float = DEFAULT_PRIOR_CYCLES
) -> DataFrame:
    """Cohort rates shrunk toward their country rate (else the global rate)."""
    if k <= 0:
        raise ValueError("k must be > 0")
    c = country.select(
        "as_of_date", "country_code", F.col("avg_pct_unbooked").alias("_country")
    )
    g = glob.select("as_of_date", F.col("avg_pct_unbooked").alias("_global"))
    rows = cohort.join(c, on=["as_of_date", "country_code"], how="left").join(
        F.broadcast(g), on="as_of_date", how="left"
    )
    prior = F.coalesce(F.col("_country"), F.col("_global"))
    return rows.select(
        "as_of_date",
        *COHORT_KEYS,
        "cycle_count",
        F.col("avg_pct_unbooked").alias("raw_rate"),
        prior.alias("prior_rate"),
        shrink(F.col("cycle_count"), F.col("avg_pct_unbooked"), prior, k).alias("posterior_rate"),
    )


def student_shrunk_rates(
    training_with_student: DataFrame, glob: DataFrame, k: float = DEFAULT_PRIOR_CYCLES
) -> DataFrame:
    """Each student's mean unbooked fraction shrunk toward the global rate."""
    if k <= 0:
        raise ValueError("k must be > 0")
    g = glob.select("as_of_date", F.col("avg_pct_unbooked").alias("prior_rate"))
    per_student = training_with_student.groupBy("as_of_date", "student_id").agg(
        F.count(F.lit(1)).alias("cycle_count"), F.avg("pct_unbooked").alias("raw_rate")
    )
    return per_student.join(F.broadcast(g), on="as_of_date", how="left").select(
        "as_of_date",
        "student_id",
        "cycle_count",
        "raw_rate",
        "prior_rate",
        shrink(F.col("cycle_count"), F.col("raw_rate"), F.col("prior_rate"), k).alias(
            "posterior_rate"
        ),
    )


def student_level_estimate(estimated: DataFrame, student_rates: DataFrame, glob: DataFrame) -> DataFrame:
    """Open-cycle estimates with the student's shrunk rate, keeping the fast-booker guard."""
    s = student_rates.select("as_of_date", "student_id", F.col("posterior_rate").alias("_s"))
    g = glob.select("as_of_date", F.col("avg_pct_unbooked").alias("_g"))
    rows = estimated.join(s, on=["as_of_date", "student_id"], how="left").join(
        F.broadcast(g), on="as_of_date", how="left"
    )
    rate = F.coalesce(F.col("_s"), F.col("_g"))
    purchased, booked, price = (
        F.col("hours_purchased"),
        F.col("hours_booked_to_date"),
        F.col("price_per_hour_usd"),
    )
    above = safe_ratio(booked, purchased) > (F.lit(1.0) - rate)
    usd = F.when(above, F.col("hours_remaining").cast("double") * price.cast("double")).otherwise(
        floor0(purchased).cast("double") * rate * price.cast("double")
    )
    return rows.select(
        "payment_id",
        F.when(F.col("_s").isNotNull(), "student").otherwise("global").alias("rate_source"),
        rate.alias("rate"),
        F.when(above, "remaining_hours").otherwise("global_rate").alias("estimation_method"),
        usd.alias("estimated_breakage_usd"),
    )


# --- pace model ----------------------------------------------------------------------

# Closed cycles are observed on every day, for as long as they lasted.
PACE_STEP_DAYS = 1
# Width of a booking-pace band (share of bought hours booked so far).
PACE_BAND = 0.1


def pace_band(booked: Column, purchased: Column) -> Column:
    """Band of the share booked so far; from 100 % on nothing remains, so one band holds the rest."""
    return F.least(F.floor(safe_ratio(booked, purchased) / PACE_BAND), F.lit(round(1 / PACE_BAND))).cast("int")


def _days_until_seen(ts: Column, start_date: Column, mode: str) -> Column:
    """The first day of the cycle at whose cutoff ``ts`` counts as past (``within_cutoff``)."""
    days = F.datediff(F.to_date(ts), start_date)
    if mode == "date":
        return days
    return F.when(ts > F.date_trunc("DAY", ts), days + 1).otherwise(days)


def pace_observations(usage: DataFrame, attributed: DataFrame, snapshots, mode: str) -> DataFrame:
    """(closed_by, day, band, persona, share) for every day on which a closed cycle had hours left.

    Each closed cycle with hours bought is observed every day while it was open, with the
    bookings that the same cutoff would have shown on that day; its share is the part of the
    hours unbooked then that stayed unbooked.  A cycle closed at one snapshot is closed at all
    later ones; ``closed_by`` is the first.
    """
    closed_at = F.filter(snapshot_array(snapshots), lambda s: within_cutoff(F.col("cycle_end_ts"), s, mode))
    start_date = F.to_date("cycle_start_ts")
    cycles = usage.where((F.col("hours_purchased") > 0) & F.col("cycle_start_ts").isNotNull()).select(
        "payment_id",
        "persona",
        "hours_purchased",
        "hours_booked_in_cycle",
        (_days_until_seen(F.col("cycle_end_ts"), start_date, mode) - 1).alias("_last_day"),
        F.array_min(closed_at).alias("closed_by"),
    ).where(F.col("closed_by").isNotNull() & (F.col("_last_day") >= 0))
    # Bookings per cycle and day, then one short list per cycle: no longer than the cycle has days.
    seen = _days_until_seen(F.col("booking_ts"), start_date, mode)
    per_day = attributed.groupBy("payment_id", seen.alias("seen")).agg(
        F.coalesce(F.sum("hours_booked"), F.lit(0)).cast("double").alias("hours")
    )
    booked = per_day.groupBy("payment_id").agg(F.collect_list(F.struct("seen", "hours")).alias("_booked"))
    observed = cycles.join(booked, on="payment_id", how="left").select(
        "*", F.explode(F.sequence(F.lit(0), F.col("_last_day"), F.lit(PACE_STEP_DAYS))).alias("day")
    )
    so_far = F.aggregate(
        F.coalesce("_booked", F.array().cast("array<struct<seen:int,hours:double>>")),
        F.lit(0.0),
        lambda total, b: total + F.when(b["seen"] <= F.col("day"), b["hours"]).otherwise(0.0),
    )
    rows = observed.withColumn("_so_far", so_far)
    remaining = F.col("hours_purchased") - F.col("_so_far")
    final = floor0(F.col("hours_purchased") - F.col("hours_booked_in_cycle")).cast("double")
    return rows.where(remaining > 0).select(
        "closed_by",
        "day",
        pace_band(F.col("_so_far"), F.col("hours_purchased")).alias("band"),
        "persona",
        F.least(F.lit(1.0), final / remaining).alias("share"),
    )


def at_later_snapshots(counts: DataFrame, snapshots) -> DataFrame:
    """Counts by ``closed_by`` repeated for that and every later snapshot, as ``as_of_date``."""
    later = F.filter(snapshot_array(snapshots), lambda s: s >= F.col("closed_by"))
    return counts.select("*", F.explode(later).alias("as_of_date"))


def pace_cells(usage: DataFrame, attributed: DataFrame, snapshots, mode: str) -> DataFrame:
    """Observed shares per (as_of_date, day, band, persona): their sum ``total`` and number ``n``.

    Every cycle is counted once, and the small table of counts is added up over the snapshots.
    """
    counts = (
        pace_observations(usage, attributed, snapshots, mode)
        .groupBy("closed_by", "day", "band", "persona")
        .agg(F.sum("share").alias("total"), F.count(F.lit(1)).alias("n"))
    )
    return (
        at_later_snapshots(counts, snapshots)
        .groupBy("as_of_date", "day", "band", "persona")
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    )


def pace_predict(open_rows: DataFrame, cells: DataFrame, k: float = DEFAULT_PRIOR_CYCLES) -> DataFrame:
    """Estimated unbooked hours for open rows (keyed by as_of_date) from the learned cells.

    The share of a snapshot, of its day, of its day and band, and of its day, band and persona
    are each shrunk toward the one before with weight ``k``, so a small cell counts for as much
    as it holds.  A snapshot with no closed cycle gives NULL.

    ``open_rows`` need payment_id, as_of_date, hours_purchased,
    hours_booked_to_date, price_per_hour_usd, persona and cycle_start_date
    (or cycle_start_ts).
    """
    start = "cycle_start_date" if "cycle_start_date" in open_rows.columns else "cycle_start_ts"
    days = F.greatest(F.lit(0), F.datediff(F.col("as_of_date"), F.to_date(start)))
    rows = open_rows.select(
        "*",
        (days - days % PACE_STEP_DAYS).alias("day"),
        pace_band(F.col("hours_booked_to_date"), F.col("hours_purchased")).alias("band"),
    )
    share = None
    for level, keys in enumerate(([], ["day"], ["day", "band"], ["day", "band", "persona"])):
        total, n = f"_total{level}", f"_n{level}"
        known = cells.groupBy("as_of_date", *keys).agg(F.sum("total").alias(total), F.sum("n").alias(n))
        rows = rows.join(known, on=["as_of_date", *keys], how="left")
        if share is None:
            share = F.col(total) / F.col(n)
        else:
            share = (F.coalesce(total, F.lit(0.0)) + k * share) / (F.coalesce(n, F.lit(0)) + k)
    remaining = floor0(F.col("hours_purchased") - F.col("hours_booked_to_date")).cast("double")
    hours = remaining * F.least(F.lit(1.0), share)
    return rows.select(
        *open_rows.columns,
        F.when(share.isNotNull(), hours).alias("estimated_unbooked_hours"),
        F.when(share.isNotNull(), hours * F.col("price_per_hour_usd").cast("double")).alias("estimated_breakage_usd"),
    )


# Independent DuckDB statements at 2026-04-17 (date mode) with k = 10 cycles.
_SHRINK_SQL_CTE = """,
training AS (
    SELECT u.student_id, s.country_code, s.persona, s.acquisition_channel,
           greatest(0, u.hours_purchased - u.hours_booked_in_cycle) / u.hours_purchased AS pct
    FROM usage u JOIN student_dimension s USING (student_id)
    WHERE CAST(u.cycle_end_ts AS DATE) <= DATE '2026-04-17' AND u.hours_purchased > 0
),
g AS (SELECT avg(pct) AS r FROM training)"""

SHRUNK_COHORT_RATES_SQL = f"""WITH {CYCLE_MODEL_SQL_CTE}{_SHRINK_SQL_CTE},
cohort AS (
    SELECT country_code, persona, acquisition_channel, count(*) AS n, avg(pct) AS raw
    FROM training GROUP BY ALL
),
country AS (SELECT country_code, avg(pct) AS r FROM training GROUP BY ALL)
SELECT c.country_code, c.persona, c.acquisition_channel, c.n AS cycle_count, c.raw AS raw_rate,
       coalesce(k.r, g.r) AS prior_rate,
       (c.n * c.raw + 10 * coalesce(k.r, g.r)) / (c.n + 10) AS posterior_rate
FROM cohort c LEFT JOIN country k ON c.country_code = k.country_code CROSS JOIN g"""

STUDENT_SHRUNK_RATES_SQL = f"""WITH {CYCLE_MODEL_SQL_CTE}{_SHRINK_SQL_CTE}
SELECT t.student_id, count(*) AS cycle_count, avg(t.pct) AS raw_rate, any_value(g.r) AS prior_rate,
       (count(*) * avg(t.pct) + 10 * any_value(g.r)) / (count(*) + 10) AS posterior_rate
FROM training t CROSS JOIN g GROUP BY t.student_id"""

STUDENT_LEVEL_ESTIMATE_SQL = f"""WITH {BREAKAGE_SQL_CTE}{_SHRINK_SQL_CTE},
own AS (
    SELECT t.student_id, (count(*) * avg(t.pct) + 10 * any_value(g.r)) / (count(*) + 10) AS r
    FROM training t CROSS JOIN g GROUP BY t.student_id
),
rated AS (
    SELECT e.*, o.r AS own_rate, coalesce(o.r, g.r) AS use_rate
    FROM estimated e LEFT JOIN own o USING (student_id) CROSS JOIN g
)
SELECT payment_id,
       CASE WHEN own_rate IS NOT NULL THEN 'student' ELSE 'global' END AS rate_source,
       use_rate AS rate,
       CASE WHEN (CASE WHEN hours_purchased <> 0 THEN hours_booked_to_date / hours_purchased END)
                 > 1 - use_rate THEN 'remaining_hours' ELSE 'global_rate' END AS estimation_method,
       CASE WHEN (CASE WHEN hours_purchased <> 0 THEN hours_booked_to_date / hours_purchased END)
                 > 1 - use_rate
            THEN CAST(hours_remaining AS DOUBLE) * CAST(price AS DOUBLE)
            ELSE CAST(CASE WHEN hours_purchased IS NOT NULL THEN greatest(0, hours_purchased) END
                      AS DOUBLE) * use_rate * CAST(price AS DOUBLE) END AS estimated_breakage_usd
FROM rated"""
