"""The mart behind guardrails: every payment is counted once or set aside with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unspent.functions.columns import DEFAULT_AS_OF
from unspent.operators import breakage as K
from unspent.operators import cycles as C
from unspent.operators import staging as S
from unspent.operators.rates import with_students
from unspent.plans.build import MART_COLUMN_DOCS, ChecksFailed
from unspent.plans.model import BreakageModel, materialize
from unspent.sources import payment_exports as X
from unspent.sources.sinks import write_table


def guarded_mart_of(m: BreakageModel, aside: DataFrame, as_of) -> DataFrame:
    """The mart of the payments not in ``aside``, with conformed student attributes.

    Payments set aside still end cycles and use up bookings, but teach no rate.
    """
    usage = with_students(C.cycle_usage(m.cycles, m.attributed, [as_of]), S.conformed_students(m.raw_students))
    kept = materialize(usage.join(aside.select("payment_id"), "payment_id", "left_anti"))
    return K.breakage_mart(K.breakage_actual(kept, [as_of]), K.breakage_estimated(kept, [as_of]))


def misplaced_payments(current: DataFrame, mart: DataFrame, aside: DataFrame) -> DataFrame:
    """Payments that aren't in exactly one of ``mart`` and ``aside``, or are no current ones."""
    places = {"current": current, "counted": mart, "aside": aside}
    rows = None
    for name in places:
        ids = places[name].select("payment_id", *[F.lit(int(n == name)).alias(n) for n in places])
        rows = ids if rows is None else rows.unionByName(ids)
    found = rows.groupBy("payment_id").agg(*[F.sum(n).alias(n) for n in places])
    return found.where("current <> 1 or counted + aside <> 1")


def guarded_mart(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, database: str = "breakage") -> DataFrame:
    """Write the payments set aside and the guarded mart, check both, and return the mart.

    Raises ``ChecksFailed`` when a current payment is in neither table or in both.
    """
    m = BreakageModel.from_dir(spark, data_dir)
    quarantine = write_table(
        X.payment_quarantine(m.current_payments, m.raw_students),
        database,
        "guarded_payment_quarantine",
        "Current payments kept out of the guarded mart, with every reason.",
    )
    aside = spark.table(quarantine)
    mart = write_table(
        guarded_mart_of(m, aside, as_of),
        database,
        "guarded_breakage_revenue",
        "Breakage revenue per payment, without the payments set aside.",
        MART_COLUMN_DOCS,
    )
    wrong = misplaced_payments(m.current_payments, spark.table(mart), aside).count()
    if wrong:
        raise ChecksFailed(f"{wrong} payments are not in exactly one of {mart} and {quarantine}")
    return spark.table(mart)


GUARDED_MART_SQL = f"""WITH {C.CYCLE_MODEL_SQL_CTE},
aside AS ({X.PAYMENT_QUARANTINE_SQL}),
conformed AS ({S.CONFORMED_STUDENTS_SQL}),
kept AS (
    SELECT u.*, CAST(u.cycle_end_ts AS DATE) <= DATE '2026-04-17' AS closed,
           coalesce(b.booked, 0) AS booked, s.country_code, s.acquisition_channel, s.persona, s.first_subject
    FROM usage u JOIN conformed s USING (student_id)
    LEFT JOIN (SELECT payment_id, sum(hours_booked) AS booked FROM lesson_cycle_attribution
               WHERE CAST(booking_ts AS DATE) <= DATE '2026-04-17' GROUP BY payment_id) b USING (payment_id)
    WHERE payment_id NOT IN (SELECT payment_id FROM aside)
),
rate AS (
    SELECT avg(greatest(0, hours_purchased - hours_booked_in_cycle) / hours_purchased) AS r FROM kept WHERE closed
)
SELECT payment_id, payment_date, DATE '2026-04-17' AS as_of_date,
       date_trunc('year', payment_date)::DATE AS payment_year,
       date_trunc('quarter', payment_date)::DATE AS payment_quarter,
       date_trunc('month', payment_date)::DATE AS payment_month,
       CASE WHEN closed THEN 'actual' ELSE 'predicted' END AS type,
       CAST(CASE WHEN closed THEN greatest(0, hours_purchased - hours_booked_in_cycle)
                 WHEN booked / hours_purchased > 1 - r THEN greatest(0, hours_purchased - booked)
                 ELSE hours_purchased * r END AS DOUBLE) * CAST(price_per_hour_usd AS DOUBLE) AS revenue,
       country_code, acquisition_channel, persona, first_subject AS subject_learned
FROM kept CROSS JOIN rate"""
