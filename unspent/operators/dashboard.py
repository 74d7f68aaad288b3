"""Tables behind the finance dashboard: every filter precomputed, and moves between snapshots."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unspent.functions.columns import snapshot_array, unique_dates
from unspent.operators.breakage import (
    BREAKAGE_SQL_CTE,
    ESTIMATE_HISTORY_SQL,
    GRAINS,
    SPLITS,
    revenue_rollup,
)


def revenue_cube(mart: DataFrame, grain: str = "month") -> DataFrame:
    """Revenue per period and type under each of the 16 filters on student attributes.

    ``filtered_by`` names the fixed columns; the others are NULL.  The mart is rolled up by all
    four columns first, so only that small result is repeated per filter.
    """
    finest = revenue_rollup(mart, grain, SPLITS)
    keys = ["period_start", "type"]
    filters = [keys + list(c) for n in range(len(SPLITS) + 1) for c in combinations(SPLITS, n)]
    cube = finest.groupingSets(filters, *keys, *SPLITS).agg(
        F.sum("payment_count").alias("payment_count"),
        F.sum("revenue").alias("revenue"),
        *[F.grouping(c).alias(f"_without_{c}") for c in SPLITS],
    )
    named = F.array_compact(F.array(*[F.when(F.col(f"_without_{c}") == 0, c) for c in SPLITS]))
    return cube.select(*keys, F.array_join(named, ",").alias("filtered_by"), *SPLITS, "payment_count", "revenue")


def revision_bridge(history: DataFrame, snapshots) -> DataFrame:
    """How revenue moves between neighbouring snapshots, per payment month.

    Estimates settle as actuals, are revised, or belong to payments newly in the mart; together
    these explain the difference of the two totals.  Each mart row takes part as the later state
    of one step and the earlier state of the next, so one shuffle by payment pairs them.
    """
    dates = unique_dates(snapshots)
    known = snapshot_array(dates)
    position = F.array_position(known, F.col("as_of_date")).cast("int")
    roles = F.array(
        F.struct(F.lit("before").alias("role"), position.alias("step")),
        F.struct(F.lit("after").alias("role"), (position - 1).alias("step")),
    )
    rows = history.select(
        "payment_id", "payment_month", "type", F.coalesce("revenue", F.lit(0.0)).alias("usd"), F.inline(roles)
    ).where(F.col("step").between(1, len(dates) - 1))

    def at(role: str, c: str):
        return F.max(F.when(F.col("role") == role, F.col(c)))

    pairs = rows.groupBy("step", "payment_id").agg(
        F.max("payment_month").alias("payment_month"),
        at("before", "type").alias("was"),
        at("after", "type").alias("now"),
        F.coalesce(at("before", "usd"), F.lit(0.0)).alias("old"),
        F.coalesce(at("after", "usd"), F.lit(0.0)).alias("new"),
    )
    settled = (F.col("was") == "predicted") & (F.col("now") == "actual")
    still_open = (F.col("was") == "predicted") & (F.col("now") == "predicted")

    def usd(column: str, condition=F.lit(True)):
        return F.sum(F.when(condition, F.col(column)).otherwise(0.0))

    return pairs.groupBy("step", "payment_month").agg(
        usd("old").alias("opening_usd"),
        F.count_if(settled).alias("settled_count"),
        usd("old", settled).alias("settled_estimated_usd"),
        usd("new", settled).alias("settled_actual_usd"),
        usd("old", still_open).alias("open_before_usd"),
        usd("new", still_open).alias("open_after_usd"),
        usd("new", F.col("was").isNull()).alias("added_usd"),
        usd("new").alias("closing_usd"),
    ).select(
        F.element_at(known, F.col("step")).alias("from_date"),
        F.element_at(known, F.col("step") + 1).alias("to_date"),
        "*",
    ).drop("step")


# Independent DuckDB statements at the default parameters.
REVENUE_CUBE_SQL = f"""WITH {BREAKAGE_SQL_CTE}
SELECT {GRAINS["month"]} AS period_start, type,
       concat_ws(',', CASE WHEN grouping(country_code) = 0 THEN 'country_code' END,
                 CASE WHEN grouping(acquisition_channel) = 0 THEN 'acquisition_channel' END,
                 CASE WHEN grouping(persona) = 0 THEN 'persona' END,
                 CASE WHEN grouping(subject_learned) = 0 THEN 'subject_learned' END) AS filtered_by,
       country_code, acquisition_channel, persona, subject_learned,
       count(*) AS payment_count, sum(revenue) AS revenue
FROM mart
GROUP BY payment_month, type, CUBE (country_code, acquisition_channel, persona, subject_learned)"""

REVISION_BRIDGE_SQL = f"""WITH history AS ({ESTIMATE_HISTORY_SQL}),
steps AS (
    SELECT as_of_date AS from_date, lead(as_of_date) OVER (ORDER BY as_of_date) AS to_date
    FROM (SELECT DISTINCT as_of_date FROM history)
),
a AS (SELECT s.*, h.* FROM steps s JOIN history h ON h.as_of_date = s.from_date WHERE s.to_date IS NOT NULL),
b AS (SELECT s.*, h.* FROM steps s JOIN history h ON h.as_of_date = s.to_date),
pairs AS (
    SELECT coalesce(a.from_date, b.from_date) AS from_date, coalesce(a.to_date, b.to_date) AS to_date,
           coalesce(a.payment_month, b.payment_month) AS payment_month, a.type AS was, b.type AS now,
           coalesce(a.revenue, 0) AS old, coalesce(b.revenue, 0) AS new
    FROM a FULL JOIN b ON a.from_date = b.from_date AND a.payment_id = b.payment_id
)
SELECT from_date, to_date, payment_month, sum(old) AS opening_usd,
       count(*) FILTER (was = 'predicted' AND now = 'actual') AS settled_count,
       coalesce(sum(old) FILTER (was = 'predicted' AND now = 'actual'), 0) AS settled_estimated_usd,
       coalesce(sum(new) FILTER (was = 'predicted' AND now = 'actual'), 0) AS settled_actual_usd,
       coalesce(sum(old) FILTER (was = 'predicted' AND now = 'predicted'), 0) AS open_before_usd,
       coalesce(sum(new) FILTER (was = 'predicted' AND now = 'predicted'), 0) AS open_after_usd,
       coalesce(sum(new) FILTER (was IS NULL), 0) AS added_usd,
       sum(new) AS closing_usd
FROM pairs GROUP BY ALL"""
