"""Materializing jobs: the nightly mart build, the backtest tables, the estimate
history and the export load.

Each rebuilds its tables in full (``write_table``) except the estimate history,
which replaces only the partitions of the snapshots it recomputes.  The mart
build runs the data checks on the written tables and fails when any fails,
after writing the offending rows of each failed check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unspent.functions.columns import (
    DEFAULT_AS_OF,
    DEFAULT_DATASET_END,
    DEFAULT_SNAPSHOTS,
    HISTORY_SNAPSHOTS,
)
from unspent.operators import backtest as B
from unspent.operators import breakage as K
from unspent.operators import checks as Q
from unspent.operators import staging as S
from unspent.plans import jobs
from unspent.plans.model import BreakageModel
from unspent.sources import payment_exports as X
from unspent.sources.sinks import replace_partitions, write_table
from unspent.sources.tables import RawTables

STAGING_DOCS = {
    "stg_students": (
        "Raw students as delivered, typed, with the UTC sign-up date; one row per delivered row.",
        {
            "join_date": "UTC calendar date of join_ts",
            "student_id": "Student key",
            "join_ts": "Sign-up instant (UTC)",
            "country_code": "Country as typed at sign-up",
            "acquisition_channel": "Marketing channel the student came from",
            "persona": "Learner segment",
            "first_subject": "Language the student signed up to learn",
        },
    ),
    "stg_payments": (
        "Raw payments as delivered, typed, with the UTC payment date; one row per delivered row.",
        {
            "payment_date": "UTC calendar date of payment_ts",
            "payment_id": "Payment key",
            "student_id": "Paying student",
            "payment_ts": "Instant of payment (UTC)",
            "hours": "Hours bought",
            "price_per_hour_usd": "Price of one hour in USD",
        },
    ),
    "stg_lessons": (
        "Raw lessons as delivered, typed, with the UTC booking date; one row per delivered row.",
        {
            "booking_date": "UTC calendar date of booking_ts",
            "lesson_id": "Lesson key",
            "student_id": "Booking student",
            "booking_ts": "Instant of the booking (UTC)",
            "hours_booked": "Length of the lesson in hours",
        },
    ),
}

MART_DOC = (
    "Breakage revenue per payment at the snapshot: actual breakage of closed cycles and "
    "predicted breakage of open ones, bucketed by payment date."
)
MART_COLUMN_DOCS = {
    "payment_id": "Payment key; one row per payment",
    "payment_date": "UTC date of the payment",
    "as_of_date": "Snapshot date",
    "payment_year": "First day of the payment's year",
    "payment_quarter": "First day of the payment's quarter",
    "payment_month": "First day of the payment's month",
    "type": "'actual' for closed cycles, 'predicted' for open ones",
    "revenue": "Breakage in USD: unbooked hours x price, or its estimate",
    "country_code": "Student country",
    "acquisition_channel": "Student acquisition channel",
    "persona": "Student persona",
    "subject_learned": "First subject of the student",
}


CYCLE_COLUMN_DOCS = {
    "payment_id": "Payment key; one row per payment",
    "student_id": "Paying student",
    "payment_date": "UTC date of the payment",
    "cycle_start_date": "UTC date on which the cycle starts",
    "cycle_end_date": "UTC date on which the cycle ends",
    "as_of_date": "Snapshot date",
    "days_into_cycle": "Days from the cycle's start to the snapshot",
    "days_remaining": "Days from the snapshot to the cycle's end",
    "hours_purchased": "Hours bought",
    "hours_booked_in_cycle": "Hours booked over the whole cycle",
    "hours_booked_to_date": "Hours booked up to the snapshot",
    "hours_unbooked": "Hours never booked",
    "hours_remaining": "Hours not booked yet at the snapshot",
    "price_per_hour_usd": "Price of one hour in USD",
    "breakage_usd": "Unbooked hours x price",
    "utilization_pct": "Share of the bought hours booked so far",
    "expected_booking_pct": "Share that students book on average: 1 - unbooked rate",
    "is_above_booking_pace": "Whether more than the expected share is booked already",
    "estimation_method": "'remaining_hours' above the pace, else 'global_rate'",
    "estimated_unbooked_hours": "Hours expected to stay unbooked",
    "estimated_breakage_usd": "Estimated unbooked hours x price",
    "country_code": "Student country",
    "acquisition_channel": "Student acquisition channel",
    "persona": "Student persona",
    "first_subject": "First subject of the student",
}


class ChecksFailed(RuntimeError):
    """Raised by ``build_mart`` when a data check finds offending rows."""


def build_mart(
    spark: SparkSession,
    data_dir: str,
    database: str = "breakage",
    as_of=DEFAULT_AS_OF,
    fail_on_checks: bool = True,
) -> DataFrame:
    """Stage, build the intermediate tables and the mart, then run the data checks.

    Returns the check report (one row per assertion).
    """
    raw = RawTables(spark, data_dir)
    # One listing of the input files for staging and mart alike, should new ones land meanwhile.
    m = BreakageModel(raw.students, raw.payments, raw.lessons)
    staged = {
        "stg_students": S.stage_students(m.raw_students),
        "stg_payments": S.stage_payments(m.raw_payments),
        "stg_lessons": S.stage_lessons(m.raw_lessons),
    }
    for name, df in staged.items():
        desc, docs = STAGING_DOCS[name]
        write_table(df, database, name, desc, docs)

    actual_name = write_table(
        jobs.breakage_actual_of(m, [as_of]),
        database,
        "int_breakage_actual",
        "Actual breakage of cycles closed at the snapshot (UTC end date <= as_of).",
        CYCLE_COLUMN_DOCS,
    )
    estimated_name = write_table(
        jobs.breakage_estimated_of(m, [as_of]),
        database,
        "int_breakage_estimated",
        "Estimated breakage of cycles open at the snapshot whose student is known.",
        CYCLE_COLUMN_DOCS,
    )
    mart = K.breakage_mart(spark.table(actual_name), spark.table(estimated_name))
    mart_name = write_table(mart, database, Q.MART, MART_DOC, MART_COLUMN_DOCS)

    tables = {name: spark.table(f"{database}.{name}") for name in staged}
    tables[Q.MART] = spark.table(mart_name)
    return run_checks(spark, tables, database, fail_on_checks)


def build_mart_report(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, database: str = "breakage"
) -> DataFrame:
    """Build and check all tables; failed checks show in the report and raise no error."""
    return build_mart(spark, data_dir, database, as_of, fail_on_checks=False)


def run_checks(
    spark: SparkSession, tables: dict[str, DataFrame], database: str, fail: bool = True
) -> DataFrame:
    """Run the assertions, keep the offending rows of each kind, and raise when asked.

    The tables of offending rows are rebuilt each time, so a passing check leaves an empty one.
    """
    report_name = write_table(Q.report(tables), database, "check_report", "Data checks after the build.")
    # One row per assertion, detached from the table, which the next build replaces.
    rows = spark.table(report_name).collect()
    offenders = {
        "unique": Q.unique(tables),
        "not_null": Q.null_rows(tables),
        "accepted_values": Q.accepted_values(tables[Q.MART]),
        "coverage": Q.coverage(tables["stg_payments"], tables[Q.MART]),
    }
    for kind, found in offenders.items():
        write_table(found, database, f"check_failures_{kind}", f"Offending rows of the {kind} checks.")
    failed = sorted(r.check_name for r in rows if not r.passed)
    if failed and fail:
        raise ChecksFailed(f"{len(failed)} data checks failed: {', '.join(failed)}")
    return spark.createDataFrame(rows, "check_name string, failures bigint, passed boolean")


def write_dashboard_cube(
    spark: SparkSession, data_dir: str, database: str = "breakage", as_of=DEFAULT_AS_OF, grain: str = "month"
) -> str:
    """Rebuild the dashboard's table of revenue under every filter."""
    return write_table(
        jobs.revenue_dashboard_cube(spark, data_dir, as_of, grain),
        database,
        "revenue_dashboard_cube",
        "Breakage revenue per period and type under every filter on student attributes.",
    )


def write_combined_mart(
    spark: SparkSession, data_dir: str, database: str = "breakage", as_of=DEFAULT_AS_OF
) -> str:
    """Rebuild the mart over both billing sources, setting rejected export lines aside."""
    load_payment_exports(spark, data_dir, database)
    return write_table(
        jobs.combined_source_mart(spark, data_dir, as_of),
        database,
        "mart_breakage_revenue_combined",
        "Breakage revenue per payment over both billing sources.",
        {**MART_COLUMN_DOCS, "source": "'payments' or 'export': where the payment came from"},
    )


def write_backtest(
    spark: SparkSession,
    data_dir: str,
    database: str = "breakage",
    snapshots=DEFAULT_SNAPSHOTS,
    dataset_end=DEFAULT_DATASET_END,
    mode: str = "instant",
) -> dict[str, str]:
    """Write prediction rows, per-snapshot scores and pooled scores."""
    m = jobs.model(spark, data_dir)
    _, _, preds = jobs.backtest_rows(m, snapshots, dataset_end, mode)
    pred_name = write_table(
        preds, database, "backtest_predictions", "Backtest predictions per snapshot, payment and strategy."
    )
    stored = spark.table(pred_name)
    return {
        "predictions": pred_name,
        "by_snapshot": write_table(
            B.score_by_snapshot(stored), database, "backtest_by_snapshot", "Scores per snapshot and strategy."
        ),
        "pooled": write_table(
            B.score_pooled(stored), database, "backtest_pooled", "Scores per strategy over all snapshots."
        ),
    }


def write_estimate_history(
    spark: SparkSession, data_dir: str, database: str = "breakage", snapshots=HISTORY_SNAPSHOTS
) -> str:
    """Write the mart of each snapshot into its own partition; other snapshots stay."""
    history = jobs.estimate_history(spark, data_dir, snapshots)
    return replace_partitions(
        history,
        database,
        "mart_breakage_revenue_history",
        ("as_of_date",),
        "The breakage mart as built at each snapshot date.",
    )


def load_payment_exports(spark: SparkSession, data_dir: str, database: str = "breakage") -> dict[str, str]:
    """Type the export lines into a payments table and quarantine the rejects."""
    lines = RawTables(spark, data_dir).payment_csv_lines
    classified = X.classify_lines(lines).persist()
    try:
        good, bad = X.good_lines(classified), X.rejected_lines(classified)
        return {
            "payments": write_table(good, database, "export_payments", "Typed payments from export files."),
            "quarantine": write_table(
                bad, database, "export_payment_rejects", "Export lines set aside, with the reason."
            ),
        }
    finally:
        classified.unpersist()


def write_merged_payments(spark: SparkSession, data_dir: str, database: str = "breakage") -> str:
    """Rebuild the merged payments table (main source wins, then the latest export line)."""
    return write_table(
        jobs.merge_payment_sources(spark, data_dir),
        database,
        "merged_payments",
        "Current payments merged with export payments, one row per payment_id.",
    )


def write_payment_quarantine(spark: SparkSession, data_dir: str, database: str = "breakage") -> str:
    """Rebuild the table of current payments set aside, with every reason."""
    return write_table(
        jobs.payment_quarantine(spark, data_dir),
        database,
        "payment_quarantine",
        "Current payments that would give NULL or misleading breakage, with reasons.",
    )
