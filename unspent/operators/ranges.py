"""Low, middle and high breakage of open cycles, from how closed cycles went on.

A closed cycle shows, for each day it was open, which share of the hours unbooked then stayed
unbooked.  The shares seen on the same day at the same booking pace form a distribution, and
its quantiles times the hours remaining are the range of an open cycle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unspent.operators.models import DEFAULT_PRIOR_CYCLES, at_later_snapshots, pace_band

LEVELS = {"low_usd": 0.1, "median_usd": 0.5, "high_usd": 0.9}
#: Shares of exactly 0 and 1 are common and count apart; those between fall into steps.
STEPS = 40
SHARES = [0.0, *[(i + 0.5) / STEPS for i in range(STEPS)], 1.0]


def share_counts(observed: DataFrame, snapshots) -> DataFrame:
    """Observations per (as_of_date, day, band, step of the share)."""
    share = F.col("share")
    step = F.when(share <= 0, 0).when(share >= 1, STEPS + 1).otherwise(F.floor(share * STEPS) + 1)
    counts = observed.groupBy("closed_by", "day", "band", step.cast("int").alias("step")).agg(F.count(F.lit(1)).alias("n"))
    return at_later_snapshots(counts, snapshots).groupBy("as_of_date", "day", "band", "step").agg(F.sum("n").alias("n"))


def _quantile(weights: Column, q: float) -> Column:
    """The first share up to which the weights add up to ``q``."""
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("below"))

    def add(seen: Column, weight: Column) -> Column:
        total = seen["sum"] + weight
        return F.struct(total.alias("sum"), (seen["below"] + (total < q).cast("int")).alias("below"))

    below = F.aggregate(weights, start, add)["below"]
    return F.element_at(F.array(*map(F.lit, SHARES)), F.least(below + 1, F.lit(len(SHARES))))


def share_quantiles(counts: DataFrame, k: float = DEFAULT_PRIOR_CYCLES) -> list[tuple[list[str], DataFrame]]:
    """(keys, quantiles) for a snapshot, its days, and its days and bands.

    Each distribution is drawn toward the one before with the weight of ``k`` cycles, the first
    toward one in which all shares are equally likely.
    """
    tables = []
    wider = None
    for keys in (["as_of_date"], ["as_of_date", "day"], ["as_of_date", "day", "band"]):
        seen = [F.sum(F.when(F.col("step") == i, F.col("n")).otherwise(0)).cast("double") for i in range(len(SHARES))]
        table = counts.groupBy(*keys).agg(F.array(*seen).alias("seen"), F.sum("n").alias("n"))
        if wider is None:
            prior = F.array_repeat(F.lit(1.0 / len(SHARES)), len(SHARES))
        else:
            table = table.join(F.broadcast(wider.withColumnRenamed("weights", "prior")), keys[:-1])
            prior = F.col("prior")
        weights = F.zip_with("seen", prior, lambda s, p: (s + k * p) / (F.col("n") + k))
        wider = table.select(*keys, weights.alias("weights"))
        tables.append((keys, wider.select(*keys, *[_quantile(F.col("weights"), q).alias(c) for c, q in LEVELS.items()])))
    return tables


def breakage_ranges(open_rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Ranges for open cycles (rows of ``breakage_estimated``) that began by their snapshot.

    A snapshot without any closed cycle takes all shares for equally likely.
    """
    rows = open_rows.where(F.col("payment_date") <= F.col("as_of_date")).select(
        "as_of_date",
        "payment_id",
        F.col("days_into_cycle").cast("int").alias("day"),
        pace_band(F.col("hours_booked_to_date"), F.col("hours_purchased")).alias("band"),
        F.col("hours_remaining").cast("double").alias("hours"),
        F.col("price_per_hour_usd").cast("double").alias("price"),
    )
    found = {c: [F.lit(q)] for c, q in LEVELS.items()}
    for i, (keys, table) in enumerate(share_quantiles(counts)):
        for c in LEVELS:
            table = table.withColumnRenamed(c, f"{c}_{i}")
            found[c].insert(0, F.col(f"{c}_{i}"))
        # No more rows than snapshots x days of the calendar x bands.
        rows = rows.join(F.broadcast(table), keys, "left")
    usd = [(F.col("hours") * F.coalesce(*found[c]) * F.col("price")).alias(c) for c in LEVELS]
    return rows.select("as_of_date", "payment_id", *usd)
