"""The mart with the estimator that erred least in a backtest of all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unspent.functions.columns import DEFAULT_AS_OF, DEFAULT_SNAPSHOTS, as_date
from unspent.operators import backtest as B
from unspent.operators import breakage as K
from unspent.operators import models as M
from unspent.operators.rates import global_rates, training_cycles
from unspent.plans import jobs
from unspent.plans.build import MART_COLUMN_DOCS
from unspent.plans.model import BreakageModel, cut_lineage
from unspent.sources.sinks import write_table

#: In order of preference where errors are equal; the first also stands in without a backtest.
ESTIMATORS = ("global_only", "generic_only", "hierarchy", "student_level", "pace_model")


def estimator_scores(m: BreakageModel, snapshots, dataset_end) -> DataFrame:
    """Pooled scores of every estimator over past snapshots (instant mode), learned anew at each."""
    ev, lookup, preds = jobs.backtest_rows(m, snapshots, dataset_end, "instant")
    training = training_cycles(m.usage(snapshots, "instant"), snapshots, "instant").where(~F.col("student_missing"))
    overall = global_rates(training, snapshots, with_student_only=True)
    by_student = jobs.with_student_rates(lookup, M.student_shrunk_rates(training, overall), "student_level")
    pace = jobs.pace_predictions(m, ev, lookup, snapshots)
    return B.score_pooled(preds.unionByName(B.predictions(by_student)).unionByName(pace))


def estimates_by(m: BreakageModel, estimator: str, as_of) -> DataFrame:
    """Open cycles at ``as_of`` with the estimates of one estimator."""
    rows = jobs.breakage_estimated_of(m, [as_of])
    if estimator == "global_only":
        return rows
    usage = m.usage([as_of], "date")
    bare = rows.drop("estimated_breakage_usd", "estimated_unbooked_hours")
    if estimator == "pace_model":
        return jobs.pace_model_of(m, bare, [as_of], "date")
    if estimator == "student_level":
        training = training_cycles(usage, [as_of], "date").where(~F.col("student_missing"))
        overall = global_rates(training, [as_of], with_student_only=True)
        found = M.student_level_estimate(rows, M.student_shrunk_rates(training, overall), overall)
        return bare.join(found.select("payment_id", "estimated_breakage_usd"), "payment_id")
    rated = B.rate_lookup(bare, B.rates_for(usage, [as_of], "date"), "date").where(F.col("cohort_strategy") == estimator)
    hours, booked, price = F.col("hours_purchased"), F.col("hours_booked_to_date"), F.col("price_per_hour_usd")
    return rated.withColumn("estimated_breakage_usd", K.rate_estimate(hours, booked, price, F.col("rate"))[2])


def mart_with_best_estimator(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, database: str = "breakage"
) -> DataFrame:
    """Score all estimators up to ``as_of``, write the scores and the mart of the best, and return the mart."""
    m = BreakageModel.from_dir(spark, data_dir)
    m.store_attributed()
    snapshots = [s for s in DEFAULT_SNAPSHOTS if s < as_date(as_of)]
    wapes = {}
    if snapshots:
        scores = cut_lineage(estimator_scores(m, snapshots, as_of))
        write_table(scores, database, "estimator_scores", "Pooled backtest scores of every way to estimate open cycles.")
        wapes = {r.cohort_strategy: r.wape for r in scores.collect() if r.wape is not None}
    best = min(ESTIMATORS, key=lambda e: wapes.get(e, float("inf")))
    mart = K.breakage_mart(jobs.breakage_actual_of(m, [as_of]), estimates_by(m, best, as_of))
    mart = mart.withColumns({"estimator": F.lit(best), "estimator_wape": F.lit(wapes.get(best)).cast("double")})
    docs = {
        **MART_COLUMN_DOCS,
        "estimator": "The estimator behind the predicted rows: the one with the lowest error in the backtest",
        "estimator_wape": "Its error: summed absolute errors over summed actual breakage",
    }
    name = write_table(mart, database, "mart_breakage_revenue_best", "The breakage mart with the best estimator.", docs)
    return spark.table(name)
