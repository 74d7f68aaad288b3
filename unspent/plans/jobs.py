"""End-to-end jobs: each takes ``(spark, data_dir, **params)`` and returns a DataFrame.

``data_dir`` holds the raw tables as ``<name>.parquet``.  Every job reads the
whole tables with declared schemas and leaves its last steps to the caller, who runs
the action (``collect``, ``write`` ...).  Tables that several branches share, and stored
tables, are written while the job is being built.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unspent.functions.columns import (
    DEFAULT_AS_OF,
    DEFAULT_BACKTEST_AS_OF,
    DEFAULT_DATASET_END,
    DEFAULT_SNAPSHOTS,
    HISTORY_SNAPSHOTS,
    check_mode,
    date_lit,
    within_cutoff,
)
from unspent.operators import backtest as B
from unspent.operators import breakage as K
from unspent.operators import checks as Q
from unspent.operators import models as M
from unspent.operators import cycles as C
from unspent.operators import dashboard as D
from unspent.operators import profiles as P
from unspent.operators import staging as S
from unspent.operators.cohort_search import definition_scores
from unspent.operators.published import published_estimates
from unspent.operators import ranges as R
from unspent.operators.rates import COHORT_KEYS, cohort_rates as _cohort_rates
from unspent.operators.rates import country_rates as _country_rates
from unspent.operators.rates import global_rates as _global_rates
from unspent.operators.rates import pct_unbooked
from unspent.operators.rates import training_cycles as _training_cycles
from unspent.plans.model import BreakageModel, cut_lineage
from unspent.sources import payment_exports as X
from unspent.sources.checkpoints import ensure_checkpoint_folder
from unspent.streaming import incremental as I
from unspent.streaming.state import new_job_folder
from unspent.sources.tables import RawTables


def model(spark: SparkSession, data_dir: str) -> BreakageModel:
    return BreakageModel.from_dir(spark, data_dir)


# --- staging and current rows ------------------------------------------------


def stage_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stage_students(RawTables(spark, data_dir).students)


def stage_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stage_payments(RawTables(spark, data_dir).payments)


def stage_lessons(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stage_lessons(RawTables(spark, data_dir).lessons)


def current_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).current_payments


def current_lessons(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).current_lessons


def student_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).students


def conformed_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.conformed_students(RawTables(spark, data_dir).students)


# --- cycles and usage ----------------------------------------------------------


def payment_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).cycles


def lesson_cycle_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).attributed.select(*C.ATTRIBUTION_COLUMNS)


def hours_booked_in_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.hours_booked_in_cycle(model(spark, data_dir).usage(shared=False))


def hours_booked_to_date(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, mode: str = "date"
) -> DataFrame:
    return C.hours_booked_to_date(model(spark, data_dir).usage([as_of], mode, shared=False), as_of)


def cycle_status(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, mode: str = "date"
) -> DataFrame:
    end = F.col("cycle_end_ts")
    closed = within_cutoff(end, date_lit(as_of), check_mode(mode))
    status = F.when(end.isNull(), F.lit(None).cast("string")).when(closed, "closed").otherwise("open")
    return model(spark, data_dir).cycles.select(
        "payment_id", date_lit(as_of).alias("as_of_date"), status.alias("status")
    )


def training_cycles(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, mode: str = "date"
) -> DataFrame:
    t = _training_cycles(model(spark, data_dir).usage(shared=False), [as_of], mode)
    return t.select(
        "payment_id",
        "student_id",
        "as_of_date",
        "hours_purchased",
        "hours_booked_in_cycle",
        "pct_unbooked",
        "student_missing",
    )


def evaluable_cycles(
    spark: SparkSession,
    data_dir: str,
    as_of=DEFAULT_BACKTEST_AS_OF,
    dataset_end=DEFAULT_DATASET_END,
    mode: str = "date",
) -> DataFrame:
    m = model(spark, data_dir)
    ev = B.evaluable_cycles(m.usage([as_of], mode, shared=False), [as_of], dataset_end, mode)
    return ev.select(*B.EVALUABLE_COLUMNS)


# --- rates -----------------------------------------------------------------------


def _training(m: BreakageModel, as_of, mode: str) -> DataFrame:
    return _training_cycles(m.usage(shared=False), [as_of], mode)


def global_rate(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, mode: str = "date"
) -> DataFrame:
    t = _training(model(spark, data_dir), as_of, mode)
    return _global_rates(t, [as_of], with_student_only=(check_mode(mode) == "instant"))


def country_rates(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, mode: str = "date"
) -> DataFrame:
    t = _training(model(spark, data_dir), as_of, mode)
    return _country_rates(t).select("as_of_date", "country_code", "cycle_count", "avg_pct_unbooked")


def cohort_rates(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, mode: str = "date"
) -> DataFrame:
    t = _training(model(spark, data_dir), as_of, mode)
    return _cohort_rates(t).select(
        "as_of_date", *COHORT_KEYS, "cycle_count", "avg_pct_unbooked"
    )


# --- breakage and the mart ---------------------------------------------------------


def breakage_actual_of(m: BreakageModel, snapshots) -> DataFrame:
    return K.breakage_actual(m.usage(snapshots, "date"), snapshots)


def breakage_estimated_of(m: BreakageModel, snapshots) -> DataFrame:
    return K.breakage_estimated(m.usage(snapshots, "date"), snapshots)


def breakage_mart_of(m: BreakageModel, snapshots) -> DataFrame:
    """The mart at every snapshot of the list, keyed by (as_of_date, payment_id)."""
    return K.breakage_mart(breakage_actual_of(m, snapshots), breakage_estimated_of(m, snapshots))


def breakage_actual(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return breakage_actual_of(model(spark, data_dir), [as_of])


def breakage_estimated(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return breakage_estimated_of(model(spark, data_dir), [as_of])


def breakage_mart(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return breakage_mart_of(model(spark, data_dir), [as_of])


def estimate_history(
    spark: SparkSession, data_dir: str, snapshots=HISTORY_SNAPSHOTS
) -> DataFrame:
    """The mart at each snapshot, to follow estimates turning into actuals."""
    return breakage_mart_of(model(spark, data_dir), snapshots)


def revenue_rollup(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, grain: str = "month", split=()
) -> DataFrame:
    return K.revenue_rollup(breakage_mart(spark, data_dir, as_of), grain, split)


def revenue_dashboard_cube(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, grain: str = "month"
) -> DataFrame:
    return D.revenue_cube(breakage_mart(spark, data_dir, as_of), grain)


def estimate_revision_bridge(spark: SparkSession, data_dir: str, snapshots=HISTORY_SNAPSHOTS) -> DataFrame:
    return D.revision_bridge(estimate_history(spark, data_dir, snapshots), snapshots)


# --- backtest ------------------------------------------------------------------------


def backtest_rows(m: BreakageModel, snapshots, dataset_end, mode: str):
    """(evaluable rows, scored rate lookup, predictions) for a snapshot list.

    The lookup returned here already skips the snapshots the mode skips.
    """
    ev, lookup = _lookup(m, snapshots, dataset_end, mode)
    kept = B.scored(lookup, mode)
    return ev, kept, B.predictions(kept)


def _lookup(m: BreakageModel, snapshots, dataset_end, mode: str):
    enriched = m.usage(snapshots, mode)
    ev = B.evaluable_cycles(enriched, snapshots, dataset_end, mode)
    return ev, B.rate_lookup(ev, B.rates_for(enriched, snapshots, mode), mode)


def rate_lookup(
    spark: SparkSession,
    data_dir: str,
    as_of=DEFAULT_BACKTEST_AS_OF,
    dataset_end=DEFAULT_DATASET_END,
    mode: str = "date",
) -> DataFrame:
    _, lookup = _lookup(model(spark, data_dir), [as_of], dataset_end, mode)
    return lookup.select("payment_id", "as_of_date", "cohort_strategy", "rate_level", "rate")


def backtest_predictions(
    spark: SparkSession,
    data_dir: str,
    snapshots=DEFAULT_SNAPSHOTS,
    dataset_end=DEFAULT_DATASET_END,
    mode: str = "instant",
) -> DataFrame:
    _, _, preds = backtest_rows(model(spark, data_dir), snapshots, dataset_end, mode)
    return preds


def backtest_scorecard(
    spark: SparkSession,
    data_dir: str,
    snapshots=(DEFAULT_BACKTEST_AS_OF,),
    dataset_end=DEFAULT_DATASET_END,
) -> DataFrame:
    return B.scorecard(backtest_predictions(spark, data_dir, snapshots, dataset_end, "date"))


def backtest_by_snapshot(
    spark: SparkSession,
    data_dir: str,
    snapshots=DEFAULT_SNAPSHOTS,
    dataset_end=DEFAULT_DATASET_END,
) -> DataFrame:
    return B.score_by_snapshot(
        backtest_predictions(spark, data_dir, snapshots, dataset_end, "instant")
    )


def backtest_pooled(
    spark: SparkSession,
    data_dir: str,
    snapshots=DEFAULT_SNAPSHOTS,
    dataset_end=DEFAULT_DATASET_END,
) -> DataFrame:
    return B.score_pooled(backtest_predictions(spark, data_dir, snapshots, dataset_end, "instant"))


def cycle_stats(
    spark: SparkSession,
    data_dir: str,
    snapshots=DEFAULT_SNAPSHOTS,
    dataset_end=DEFAULT_DATASET_END,
    mode: str = "instant",
) -> DataFrame:
    """Sanity figures per snapshot: raw counts, cycles, training and evaluable sets."""
    m = model(spark, data_dir)
    enriched = m.usage(snapshots, mode)
    training = _training_cycles(enriched, snapshots, mode).where(~F.col("student_missing"))
    rates = _global_rates(training, snapshots, with_student_only=True)
    ev = B.evaluable_cycles(enriched, snapshots, dataset_end, mode)
    ev_counts = ev.groupBy("as_of_date").agg(F.count(F.lit(1)).alias("evaluable_cycle_count"))
    # Whole-table counts enter as scalar subqueries: one value each, no join.
    def total(df: DataFrame, agg) -> "F.Column":
        return df.agg(agg).scalar()

    count = F.count(F.lit(1))
    return rates.join(ev_counts, on="as_of_date", how="left").select(
        "as_of_date",
        total(m.raw_students, count).alias("student_rows"),
        total(m.raw_payments, count).alias("payment_rows"),
        total(m.raw_lessons, count).alias("lesson_rows"),
        total(enriched, count).alias("cycle_count"),
        total(enriched, F.count_if(F.col("lesson_count") > 0)).alias("cycles_with_bookings"),
        F.col("cycle_count").alias("training_cycle_count"),
        F.col("avg_pct_unbooked").alias("global_rate"),
        F.coalesce("evaluable_cycle_count", F.lit(0)).cast("long").alias("evaluable_cycle_count"),
    )


def rate_fallback_coverage(
    spark: SparkSession,
    data_dir: str,
    snapshots=DEFAULT_SNAPSHOTS,
    dataset_end=DEFAULT_DATASET_END,
    mode: str = "instant",
) -> DataFrame:
    _, lookup, _ = backtest_rows(model(spark, data_dir), snapshots, dataset_end, mode)
    return lookup.groupBy("as_of_date", "cohort_strategy", "rate_level").agg(
        F.count(F.lit(1)).alias("cycle_count")
    )


def backtest_error_by_country(
    spark: SparkSession,
    data_dir: str,
    snapshots=DEFAULT_SNAPSHOTS,
    dataset_end=DEFAULT_DATASET_END,
) -> DataFrame:
    _, lookup, _ = backtest_rows(model(spark, data_dir), snapshots, dataset_end, "instant")
    return B.error_by_country(B.predictions(lookup, keep=("country_code",)))


def cohort_definition_search(
    spark: SparkSession,
    data_dir: str,
    snapshots=DEFAULT_SNAPSHOTS,
    dataset_end=DEFAULT_DATASET_END,
) -> DataFrame:
    """Pooled scores (instant mode) of all 16 choices of student attributes as the rate's cohort."""
    enriched = model(spark, data_dir).usage(snapshots, "instant")
    training = _training_cycles(enriched, snapshots, "instant").where(~F.col("student_missing"))
    return definition_scores(B.evaluable_cycles(enriched, snapshots, dataset_end, "instant"), training)


def backtest_mode_comparison(
    spark: SparkSession,
    data_dir: str,
    snapshots=DEFAULT_SNAPSHOTS,
    dataset_end=DEFAULT_DATASET_END,
) -> DataFrame:
    m = model(spark, data_dir)
    m.store_attributed()
    _, _, by_date = backtest_rows(m, snapshots, dataset_end, "date")
    _, _, by_instant = backtest_rows(m, snapshots, dataset_end, "instant")
    return B.mode_comparison(by_date, by_instant)


def calibrate_rate_scale(
    spark: SparkSession,
    data_dir: str,
    snapshots=DEFAULT_SNAPSHOTS,
    dataset_end=DEFAULT_DATASET_END,
) -> DataFrame:
    _, lookup, _ = backtest_rows(model(spark, data_dir), snapshots, dataset_end, "instant")
    return B.calibrate_scale(lookup)


def rate_scale_by_snapshot(
    spark: SparkSession,
    data_dir: str,
    snapshots=DEFAULT_SNAPSHOTS,
    dataset_end=DEFAULT_DATASET_END,
) -> DataFrame:
    """The calibrating factor on the global rate of each snapshot: below 1, its estimates ran high."""
    _, lookup, _ = backtest_rows(model(spark, data_dir), snapshots, dataset_end, "instant")
    return B.calibrate_scale(lookup, by_snapshot=True)


def published_estimate_accuracy(
    spark: SparkSession,
    data_dir: str,
    snapshots=DEFAULT_SNAPSHOTS,
    dataset_end=DEFAULT_DATASET_END,
) -> DataFrame:
    """Score each snapshot's estimates as they could be published: from rows loaded by that day."""
    raw = RawTables(spark, data_dir)
    ensure_checkpoint_folder(spark)
    dimension = S.student_dimension(raw.students)
    published = published_estimates(dimension, raw.payments, raw.lessons, snapshots)
    final = breakage_actual_of(BreakageModel(raw.students, raw.payments, raw.lessons), [dataset_end])
    return B.published_accuracy(published.select("as_of_date", "payment_id", "estimated_breakage_usd"), final)


def global_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The production rate as computed on every day of the data (date mode)."""
    m = model(spark, data_dir)
    training_all = (
        m.usage(shared=False)
        .where((F.col("hours_purchased") > 0) & F.col("cycle_end_ts").isNotNull())
        .withColumn(
            "pct_unbooked",
            pct_unbooked(F.col("hours_purchased"), F.col("hours_booked_in_cycle")),
        )
    )
    bounds = m.current_payments.agg(
        F.min(F.to_date("payment_ts")).alias("_lo"), F.max(F.to_date("payment_ts")).alias("_hi")
    )
    return P.global_rate_history(training_all, F.col("_lo"), F.col("_hi"), bounds)


# --- checks -----------------------------------------------------------------------------


def check_tables(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> dict:
    """Staged tables and the mart under the names the data checks declare."""
    raw = RawTables(spark, data_dir)
    return {
        "stg_students": S.stage_students(raw.students),
        "stg_payments": S.stage_payments(raw.payments),
        "stg_lessons": S.stage_lessons(raw.lessons),
        Q.MART: breakage_mart(spark, data_dir, as_of),
    }


def check_unique(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return Q.unique(check_tables(spark, data_dir, as_of))


def check_not_null(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return Q.not_null(check_tables(spark, data_dir, as_of))


def check_accepted_values(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return Q.accepted_values(breakage_mart(spark, data_dir, as_of))


def check_coverage(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = check_tables(spark, data_dir, as_of)
    return Q.coverage(t["stg_payments"], t[Q.MART])


def check_off_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.off_cycle(model(spark, data_dir).cycles_with_next)


def check_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return Q.orphans(m.current_payments, m.current_lessons, m.raw_students)


def check_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All thirteen assertions; the mart is checkpointed once since every check reads it."""
    t = check_tables(spark, data_dir, as_of)
    t[Q.MART] = cut_lineage(t[Q.MART])
    return Q.report(t)


def unattributed_lessons(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return Q.unattributed_lessons(m.current_lessons, m.attributed, m.cycles)


# --- profiles and reports ---------------------------------------------------------------


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return P.raw_profile(
        {
            "students": raw.students,
            "payments": raw.payments,
            "lessons": raw.lessons,
            "payment_csv_lines": raw.payment_csv_lines,
        }
    )


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return P.lateness_profile(raw.payments, raw.lessons)


def active_students_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return P.active_students_by_month(m.current_payments, m.current_lessons)


def approx_active_students_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return P.approx_active_students_by_month(m.current_payments, m.current_lessons)


def empty_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.empty_cycles(model(spark, data_dir).cycles_with_next)


def overbooked_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.overbooked_cycles(model(spark, data_dir).usage(shared=False))


def cycle_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.cycle_length_profile(model(spark, data_dir).cycles_with_next)


def breakage_rate_trend(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return P.breakage_rate_trend(_training(model(spark, data_dir), as_of, "date"))


def utilization_distribution(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF
) -> DataFrame:
    return P.utilization_distribution(_training(model(spark, data_dir), as_of, "date"))


def pace_curve(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    m = model(spark, data_dir)
    return P.pace_curve(_training(m, as_of, "date"), m.attributed)


def open_balance_by_month(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return P.open_balance_by_month(breakage_estimated(spark, data_dir, as_of))


def breakage_quantiles_by_country(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF
) -> DataFrame:
    return P.breakage_quantiles_by_country(breakage_actual(spark, data_dir, as_of))


def utilization_quantiles(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _training(model(spark, data_dir), as_of, "date").where(~F.col("student_missing"))
    return P.utilization_quantiles(t)


def breakage_by_cycle_end_month(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF
) -> DataFrame:
    return P.breakage_by_cycle_end_month(breakage_actual(spark, data_dir, as_of))


def student_breakage_summary(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF
) -> DataFrame:
    m = model(spark, data_dir)
    return P.student_breakage_summary(m.usage([as_of]), breakage_mart_of(m, [as_of]))


# --- payment exports ---------------------------------------------------------------


def load_payment_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.load_payment_csv(RawTables(spark, data_dir).payment_csv_lines)


def payment_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.payment_csv_rejects(RawTables(spark, data_dir).payment_csv_lines)


def merge_payment_sources(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Payments of both billing sources, merged into a stored table (in ``state_dir`` to keep it)."""
    merged = I.MergedPayments(spark, state_dir or new_job_folder(spark, "merge_payment_sources"))
    merged.merge(payments=model(spark, data_dir).current_payments)
    merged.merge(exported=X.load_payment_csv(RawTables(spark, data_dir).payment_csv_lines))
    return merged.rows()


def combined_source_mart(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The mart over both billing sources: payments of either end cycles and use up lessons."""
    raw = RawTables(spark, data_dir)
    merged = cut_lineage(merge_payment_sources(spark, data_dir))
    m = BreakageModel(raw.students, raw.payments, raw.lessons, current_payments=merged)
    return breakage_mart_of(m, [as_of]).join(merged.select("payment_id", "source"), on="payment_id")


def payment_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return X.payment_quarantine(m.current_payments, m.raw_students)


# --- incremental loads ------------------------------------------------------------------

INCREMENTAL_RUNS = 4


def incremental_payment_load(
    spark: SparkSession, data_dir: str, watermarks=None, state_dir: str | None = None
) -> DataFrame:
    """Current payments built by load-time runs (default: four even runs to the last load)."""
    raw = RawTables(spark, data_dir).payments
    marks = watermarks if watermarks is not None else I.even_watermarks([raw], INCREMENTAL_RUNS)
    root = state_dir or new_job_folder(spark, "incremental_payment_load")
    return I.load_current(spark, raw, "payment_id", marks, root)


def incremental_lesson_load(
    spark: SparkSession, data_dir: str, watermarks=None, state_dir: str | None = None
) -> DataFrame:
    """Current lessons built by load-time runs (default: four even runs to the last load)."""
    raw = RawTables(spark, data_dir).lessons
    marks = watermarks if watermarks is not None else I.even_watermarks([raw], INCREMENTAL_RUNS)
    root = state_dir or new_job_folder(spark, "incremental_lesson_load")
    return I.load_current(spark, raw, "lesson_id", marks, root)


def incremental_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of=DEFAULT_AS_OF,
    watermarks=None,
    state_dir: str | None = None,
) -> DataFrame:
    """The mart advanced run by run, recomputing only the students each run touches."""
    raw = RawTables(spark, data_dir)
    payments, lessons = raw.payments, raw.lessons
    marks = (
        watermarks
        if watermarks is not None
        else I.even_watermarks([payments, lessons], INCREMENTAL_RUNS)
    )
    root = state_dir or new_job_folder(spark, "incremental_mart_refresh")
    return I.refresh_mart(spark, raw.students, payments, lessons, marks, root, as_of)


LATE_AS_OF = dt.date(2026, 3, 31)
LATE_PUBLISHED_AT = dt.datetime(2026, 4, 1, 6, 0, tzinfo=dt.timezone.utc)


def late_restatements(
    spark: SparkSession, data_dir: str, as_of=LATE_AS_OF, published_at=LATE_PUBLISHED_AT
) -> DataFrame:
    """Mart rows at ``as_of`` that changed between the publish time and now."""
    raw = RawTables(spark, data_dir)
    loaded = F.col("loaded_at") <= F.lit(published_at)
    then = BreakageModel(raw.students, raw.payments.where(loaded), raw.lessons.where(loaded))
    now = BreakageModel(raw.students, raw.payments, raw.lessons)
    return K.restatements(breakage_mart_of(then, [as_of]), breakage_mart_of(now, [as_of]))


# --- estimation models ----------------------------------------------------------------


def _with_student_rates(m: BreakageModel, as_of):
    training = _training_cycles(m.usage([as_of]), [as_of], "date").where(~F.col("student_missing"))
    glob = _global_rates(training, [as_of], with_student_only=True)
    return training, glob


def shrunk_cohort_rates(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, k: float = M.DEFAULT_PRIOR_CYCLES
) -> DataFrame:
    training, glob = _with_student_rates(model(spark, data_dir), as_of)
    out = M.shrunk_cohort_rates(_cohort_rates(training), _country_rates(training), glob, k)
    return out.drop("as_of_date")


def student_shrunk_rates(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, k: float = M.DEFAULT_PRIOR_CYCLES
) -> DataFrame:
    training, glob = _with_student_rates(model(spark, data_dir), as_of)
    return M.student_shrunk_rates(training, glob, k).drop("as_of_date")


def student_level_estimate(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, k: float = M.DEFAULT_PRIOR_CYCLES
) -> DataFrame:
    m = model(spark, data_dir)
    training, glob = _with_student_rates(m, as_of)
    rates = M.student_shrunk_rates(training, glob, k)
    return M.student_level_estimate(breakage_estimated_of(m, [as_of]), rates, glob)


def pace_model_of(m: BreakageModel, open_rows: DataFrame, snapshots, mode: str) -> DataFrame:
    """Pace-model estimates for open rows keyed by ``as_of_date``, trained per snapshot."""
    # A few counts per day, band and persona: stored once, as each level of the estimate reads them.
    cells = cut_lineage(M.pace_cells(m.usage(snapshots, mode), m.attributed, snapshots, mode))
    return M.pace_predict(open_rows, cells)


def pace_model_estimate(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open-cycle breakage from booking pace, cycle day and persona, learned from closed cycles."""
    m = model(spark, data_dir)
    m.store_attributed()
    rows = pace_model_of(m, breakage_estimated_of(m, [as_of]).drop("estimated_unbooked_hours", "estimated_breakage_usd"), [as_of], "date")
    return rows.select("payment_id", "estimated_unbooked_hours", "estimated_breakage_usd")


def breakage_ranges(spark: SparkSession, data_dir: str, snapshots=HISTORY_SNAPSHOTS) -> DataFrame:
    """10 %, 50 % and 90 % quantiles of the final breakage of each cycle open at a snapshot."""
    m = model(spark, data_dir)
    m.store_attributed()
    observed = M.pace_observations(m.usage(snapshots, "date"), m.attributed, snapshots, "date")
    return R.breakage_ranges(breakage_estimated_of(m, snapshots), cut_lineage(R.share_counts(observed, snapshots)))


def pace_model_backtest(
    spark: SparkSession,
    data_dir: str,
    snapshots=DEFAULT_SNAPSHOTS,
    dataset_end=DEFAULT_DATASET_END,
) -> DataFrame:
    """Pooled scores of the pace model next to the three rate strategies (instant mode)."""
    m = model(spark, data_dir)
    m.store_attributed()
    ev, lookup, preds = backtest_rows(m, snapshots, dataset_end, "instant")
    return B.score_pooled(preds.unionByName(pace_predictions(m, ev, lookup, snapshots)))


def pace_predictions(m: BreakageModel, ev: DataFrame, lookup: DataFrame, snapshots) -> DataFrame:
    """The pace model's predictions at the snapshots that the rate strategies score (instant mode)."""
    scored = ev.join(lookup.select("as_of_date").distinct(), on="as_of_date", how="left_semi")
    pace = pace_model_of(m, scored, snapshots, "instant").select(
        "as_of_date",
        "payment_id",
        F.lit("pace_model").alias("cohort_strategy"),
        F.col("estimated_breakage_usd").alias("estimated_usd"),
        F.col("actual_breakage_usd").alias("actual_usd"),
    )
    err = F.col("estimated_usd") - F.col("actual_usd")
    return pace.withColumn("err", err).withColumn("abs_err", F.abs(err))


def with_student_rates(lookup: DataFrame, student_rates: DataFrame, name: str) -> DataFrame:
    """The global strategy's lookup rows with each student's own rate where there is one."""
    own = student_rates.select("as_of_date", "student_id", F.col("posterior_rate").alias("_own"))
    return (
        lookup.where(F.col("cohort_strategy") == "global_only")
        .join(own, on=["as_of_date", "student_id"], how="left")
        .withColumn("rate", F.coalesce("_own", "rate"))
        .withColumn("cohort_strategy", F.lit(name))
    )


def shrinkage_backtest(
    spark: SparkSession,
    data_dir: str,
    snapshots=DEFAULT_SNAPSHOTS,
    dataset_end=DEFAULT_DATASET_END,
    k: float = M.DEFAULT_PRIOR_CYCLES,
) -> DataFrame:
    """Pooled scores of shrunk rates next to the three strategies (instant mode).

    ``shrunk_hierarchy`` replaces a cycle's cohort rate by the cohort rate
    shrunk toward its country (else global) rate; ``student_shrunk`` uses the
    student's own rate shrunk toward the global rate, else the global rate.
    Both keep the fast-booker guard.  Run it for several ``k`` to choose one.
    """
    m = model(spark, data_dir)
    enriched = m.usage(snapshots, "instant")
    ev = B.evaluable_cycles(enriched, snapshots, dataset_end, "instant")
    training = _training_cycles(enriched, snapshots, "instant").where(~F.col("student_missing"))
    glob = _global_rates(training, snapshots, with_student_only=True)
    country, cohort = _country_rates(training), _cohort_rates(training)
    lookup = B.scored(B.rate_lookup(ev, (glob, country, cohort), "instant"), "instant")

    shrunk = M.shrunk_cohort_rates(cohort, country, glob, k).select(
        "as_of_date", *COHORT_KEYS, F.col("posterior_rate").alias("_shrunk")
    )
    by_cohort = (
        lookup.where(F.col("cohort_strategy") == "hierarchy")
        .join(shrunk, on=["as_of_date", *COHORT_KEYS], how="left")
        .withColumn("rate", F.coalesce("_shrunk", "rate"))
        .withColumn("cohort_strategy", F.lit("shrunk_hierarchy"))
    )
    by_student = with_student_rates(lookup, M.student_shrunk_rates(training, glob, k), "student_shrunk")
    preds = (
        B.predictions(lookup)
        .unionByName(B.predictions(by_cohort))
        .unionByName(B.predictions(by_student))
    )
    return B.score_pooled(preds)
