"""Billing cycles and the attribution of lessons to them.

A payment opens a cycle ``[payment_ts, next payment_ts)`` of its student, in
``(payment_ts, payment_id)`` order with NULL instants first; with no next
payment the cycle lasts 672 hours.  Lessons carry no payment key, so each one
is attributed by time to the cycle of its student that contains it.

Both steps are ordered scans per student.  A single account can hold a large
share of all rows, so neither step partitions by student alone: rows are
partitioned by ``(student_id, hour)`` and the little state that crosses a
boundary (the first payment of the next slice, the last cycle opened in an
earlier slice) is computed from one-row-per-slice summaries, whose size per
student is bounded by the calendar rather than by the data volume.

Most students have few lessons an hour, so summaries of all students would be
as large as the lessons.  Callers that know which accounts are large
(``busy_accounts``) have only those cut into slices.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unspent.functions.columns import (
    date_lit,
    fallback_end,
    snapshot_array,
    unique_dates,
    within_cutoff,
)
from unspent.operators.staging import CURRENT_ROWS_SQL_CTE

CYCLE_COLUMNS = (
    "payment_id",
    "student_id",
    "payment_date",
    "payment_ts",
    "hours_purchased",
    "price_per_hour_usd",
    "cycle_start_ts",
    "cycle_end_ts",
)


SLICE_UNITS = ("DAY", "HOUR")


def time_slice(ts: Column, unit: str = "HOUR") -> Column:
    """The slice of an instant that partitions per-student ordered scans.

    One hour by default, so that no task sorts a whole day of an account that holds a large
    share of all rows; "DAY" keeps fewer slices.  Any width gives the same results.
    """
    if unit not in SLICE_UNITS:
        raise ValueError(f"slice unit must be one of {SLICE_UNITS}, got {unit!r}")
    return F.date_trunc(unit, ts)


#: Accounts are counted in this many groups, by a hash of the student.
ACCOUNT_GROUPS = 1 << 14
#: Rows of one group that a task sorts without trouble.
BUSY_ROWS = 100_000


def busy_accounts(*tables: DataFrame) -> list[int]:
    """Groups of students that hold far more rows of ``tables`` than others, few at most."""
    group = F.pmod(F.xxhash64("student_id"), F.lit(ACCOUNT_GROUPS)).alias("group")
    counts = reduce(DataFrame.unionAll, [t.select(group) for t in tables]).groupBy("group").count().collect()
    limit = max(BUSY_ROWS, 16 * sum(r["count"] for r in counts) // ACCOUNT_GROUPS)
    return sorted(r["group"] for r in counts if r["count"] > limit)


def is_busy(student: Column, busy: list[int] | None) -> Column:
    """Whether a student's rows are cut into slices: all are where ``busy`` isn't known."""
    return F.lit(True) if busy is None else F.pmod(F.xxhash64(student), F.lit(ACCOUNT_GROUPS)).isin(busy)


def _slice(ts: Column, unit: str, busy: list[int] | None, student: Column) -> Column:
    """The slice of a row; all rows of a student who isn't busy share one."""
    cut = time_slice(ts, unit)
    return cut if busy is None else F.when(is_busy(student, busy), cut).otherwise(F.timestamp_seconds(F.lit(0)))


def _next_payment(payments: DataFrame, unit: str = "HOUR", busy: list[int] | None = None) -> DataFrame:
    """Add ``_next`` = struct(payment_ts, payment_id) of the student's next payment.

    Within a (student, slice) the next payment comes from ``lead``; the last
    payment of a slice takes the first payment of the student's next
    non-empty slice.  NULL instants form their own slice, ordered first.
    """
    p = payments.withColumn("_day", _slice(F.col("payment_ts"), unit, busy, F.col("student_id")))
    in_day = Window.partitionBy("student_id", "_day").orderBy(
        F.col("payment_ts").asc_nulls_first(), F.col("payment_id").asc()
    )
    p = p.withColumn("_next", F.lead(F.struct("payment_ts", "payment_id")).over(in_day)).withColumn(
        "_pos", F.row_number().over(in_day)
    )
    # The first payment of each (student, slice), from the same window.
    firsts = p.where((F.col("_pos") == 1) & is_busy(F.col("student_id"), busy)).select(
        "student_id", "_day", F.struct("payment_ts", "payment_id").alias("_first")
    )
    by_day = Window.partitionBy("student_id").orderBy(F.col("_day").asc_nulls_first())
    following = firsts.select(
        F.col("student_id").alias("_sid"),
        F.col("_day").alias("_nday"),
        F.lead("_first").over(by_day).alias("_next_day"),
    )
    joined = p.join(
        following,
        on=[p["student_id"].eqNullSafe(following["_sid"]), p["_day"].eqNullSafe(following["_nday"])],
        how="left",
    )
    return joined.withColumn("_next", F.coalesce("_next", "_next_day")).drop(
        "_sid", "_nday", "_next_day", "_day", "_pos"
    )


def payment_cycles_with_next(
    current_payments: DataFrame, unit: str = "HOUR", busy: list[int] | None = None
) -> DataFrame:
    """Cycles plus ``next_payment_id`` (the payment whose instant ends the cycle)."""
    p = _next_payment(
        current_payments.select(
            "payment_id", "student_id", "payment_ts", "hours", "price_per_hour_usd"
        ),
        unit,
        busy,
    )
    end = F.when(F.col("_next").isNotNull(), F.col("_next.payment_ts")).otherwise(
        fallback_end(F.col("payment_ts"))
    )
    return p.select(
        "payment_id",
        "student_id",
        F.to_date("payment_ts").alias("payment_date"),
        "payment_ts",
        F.col("hours").alias("hours_purchased"),
        "price_per_hour_usd",
        F.col("payment_ts").alias("cycle_start_ts"),
        end.alias("cycle_end_ts"),
        F.col("_next.payment_id").alias("next_payment_id"),
    )


def payment_cycles(
    current_payments: DataFrame, unit: str = "HOUR", busy: list[int] | None = None
) -> DataFrame:
    return payment_cycles_with_next(current_payments, unit, busy).select(*CYCLE_COLUMNS)


def attribute_lessons(
    cycles: DataFrame,
    current_lessons: DataFrame,
    unit: str = "HOUR",
    busy: list[int] | None = None,
    bookings: DataFrame | None = None,
) -> DataFrame:
    """Pair each lesson with the cycle that contains it (an as-of join).

    A student's cycles never overlap, so a lesson belongs to the cycle with
    the latest ``(start, payment_id)`` at or before its instant, provided the
    lesson falls before that cycle's end.  Cycles and lessons are merged into
    one stream per (student, slice) -- an hour unless ``unit`` says otherwise
    -- and the open cycle is carried forward; a lesson whose slice has no
    earlier cycle start takes the last cycle opened in an earlier slice.  No pairs are formed, so a hot account costs a sort, not
    a product.

    ``busy`` are the accounts to cut into slices, all by default.  ``bookings`` has at least
    the students and instants of ``current_lessons``; slices are listed from there where it
    is cheaper to read.

    Returns lesson_id, payment_id, student_id, booking_ts, hours_booked and
    the cycle's ``cycle_start_ts`` and ``cycle_end_ts``.  Keys of payments and students may be
    of any type that both tables share.
    """
    payment_key = cycles.schema["payment_id"].dataType
    starts = cycles.where(
        F.col("student_id").isNotNull() & F.col("cycle_start_ts").isNotNull()
    ).select(
        "student_id",
        _slice(F.col("cycle_start_ts"), unit, busy, F.col("student_id")).alias("_day"),
        F.col("cycle_start_ts").alias("_ts"),
        F.lit(0).alias("_kind"),
        "payment_id",
        "cycle_end_ts",
        F.lit(None).cast("long").alias("lesson_id"),
        F.lit(None).cast("decimal(12,2)").alias("hours_booked"),
    )
    booked = F.col("student_id").isNotNull() & F.col("booking_ts").isNotNull()
    day = _slice(F.col("booking_ts"), unit, busy, F.col("student_id")).alias("_day")
    books = current_lessons.where(booked).select(
        "student_id",
        day,
        F.col("booking_ts").alias("_ts"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(payment_key).alias("payment_id"),
        F.lit(None).cast("timestamp").alias("cycle_end_ts"),
        "lesson_id",
        "hours_booked",
    )
    # At one instant a cycle start sorts before lessons (a lesson at a payment
    # instant belongs to the new cycle) and the higher payment_id wins.
    in_day = (
        Window.partitionBy("student_id", "_day")
        .orderBy("_ts", "_kind", "payment_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    open_cycle = F.when(
        F.col("_kind") == 0, F.struct("payment_id", F.col("_ts").alias("cycle_start_ts"), "cycle_end_ts")
    )
    merged = starts.unionByName(books).withColumn(
        "_cur", F.last(open_cycle, ignorenulls=True).over(in_day)
    )
    tagged = merged.where(F.col("_kind") == 1)

    # The last cycle opened on any earlier day, for each (student, lesson day),
    # from two small inputs that never pass through the lesson window: the
    # last cycle start of each (student, slice) and the distinct slices with lessons.
    latest_first = Window.partitionBy("student_id", "_day").orderBy(
        F.col("_ts").desc(), F.col("payment_id").desc()
    )
    day_last = (
        starts.where(is_busy(F.col("student_id"), busy))
        .withColumn("_r", F.row_number().over(latest_first))
        .where(F.col("_r") == 1)
        .select(
            "student_id",
            "_day",
            F.lit(1).alias("_k"),
            F.struct("payment_id", F.col("_ts").alias("cycle_start_ts"), "cycle_end_ts").alias("_c"),
        )
    )
    listed = current_lessons if bookings is None else bookings
    lesson_days = listed.where(booked & is_busy(F.col("student_id"), busy)).select("student_id", day).distinct()
    days = day_last.unionByName(
        lesson_days.select(
            "student_id",
            "_day",
            F.lit(0).alias("_k"),
            F.lit(None)
            .cast(f"struct<payment_id:{payment_key.simpleString()},cycle_start_ts:timestamp,cycle_end_ts:timestamp>")
            .alias("_c"),
        )
    )
    before = (
        Window.partitionBy("student_id")
        .orderBy("_day", "_k")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carry = (
        days.withColumn("_carry", F.last("_c", ignorenulls=True).over(before))
        .where(F.col("_k") == 0)
        .select("student_id", "_day", "_carry")
    )

    found = tagged.join(carry, on=["student_id", "_day"], how="left").withColumn(
        "_cyc", F.coalesce("_cur", "_carry")
    )
    return found.where(F.col("_ts") < F.col("_cyc.cycle_end_ts")).select(
        "lesson_id",
        F.col("_cyc.payment_id").alias("payment_id"),
        "student_id",
        F.col("_ts").alias("booking_ts"),
        "hours_booked",
        F.col("_cyc.cycle_start_ts").alias("cycle_start_ts"),
        F.col("_cyc.cycle_end_ts").alias("cycle_end_ts"),
    )


ATTRIBUTION_COLUMNS = ("lesson_id", "payment_id", "student_id", "booking_ts", "hours_booked")


def lesson_cycle_attribution(
    cycles: DataFrame, current_lessons: DataFrame, unit: str = "HOUR"
) -> DataFrame:
    return attribute_lessons(cycles, current_lessons, unit).select(*ATTRIBUTION_COLUMNS)


def cycle_usage(
    cycles: DataFrame, attributed: DataFrame, snapshots=(), mode: str = "date"
) -> DataFrame:
    """Every cycle with its whole-cycle bookings and its bookings to date at each snapshot.

    One aggregate over the attributed lessons (combined map-side) computes the
    whole-cycle sum, the lesson count and one conditional sum per snapshot,
    kept as the array ``_to_date`` aligned with the sorted distinct
    snapshots; then one left join back keeps cycles with no bookings (0.00).
    """
    snaps = unique_dates(snapshots)
    aggs = [
        F.sum("hours_booked").alias("_booked"),
        F.count(F.lit(1)).alias("_lessons"),
    ] + [
        F.sum(F.when(within_cutoff(F.col("booking_ts"), date_lit(s), mode), F.col("hours_booked"))).alias(
            f"_td{i}"
        )
        for i, s in enumerate(snaps)
    ]
    sums = attributed.groupBy("payment_id").agg(*aggs)
    zero = F.lit(0).cast("decimal(22,2)")

    def booked(c: str):
        return F.coalesce(F.col(c), zero).cast("decimal(22,2)")

    to_date = F.array(*[booked(f"_td{i}") for i in range(len(snaps))]).cast("array<decimal(22,2)>")
    out = cycles.join(sums, on="payment_id", how="left").select(
        *[F.col(c) for c in cycles.columns],
        booked("_booked").alias("hours_booked_in_cycle"),
        F.coalesce(F.col("_lessons"), F.lit(0)).cast("long").alias("lesson_count"),
        to_date.alias("_to_date"),
    )
    return out


def booked_to_date(snapshots) -> Column:
    """Bookings to date at the row's ``as_of_date``, from the ``_to_date`` array."""
    pos = F.array_position(snapshot_array(snapshots), F.col("as_of_date")).cast("int")
    return F.element_at(F.col("_to_date"), pos)


def hours_booked_in_cycle(usage: DataFrame) -> DataFrame:
    return usage.select("payment_id", "student_id", "hours_booked_in_cycle", "lesson_count")


def hours_booked_to_date(usage: DataFrame, as_of) -> DataFrame:
    """One row per cycle: bookings to date at ``as_of`` (usage built for that snapshot)."""
    rows = usage.withColumn("as_of_date", date_lit(as_of))
    return rows.select("payment_id", "as_of_date", booked_to_date([as_of]).alias("hours_booked_to_date"))


# Independent DuckDB statement of the cycle model: a plain window for the next
# payment and a range join for attribution (fine for a cross-check, quadratic
# for a hot account, which is why the DataFrame plans above avoid it).
CYCLE_MODEL_SQL_CTE = CURRENT_ROWS_SQL_CTE + """,
payment_cycles AS (
    SELECT payment_id, student_id, CAST(payment_ts AS DATE) AS payment_date, payment_ts,
           hours AS hours_purchased, price_per_hour_usd, payment_ts AS cycle_start_ts,
           CASE WHEN lead(payment_id) OVER w IS NULL THEN payment_ts + INTERVAL 672 HOUR
                ELSE lead(payment_ts) OVER w END AS cycle_end_ts
    FROM current_payments
    WINDOW w AS (PARTITION BY student_id ORDER BY payment_ts ASC NULLS FIRST, payment_id)
),
lesson_cycle_attribution AS (
    SELECT l.lesson_id, c.payment_id, l.student_id, l.booking_ts, l.hours_booked
    FROM current_lessons l
    JOIN payment_cycles c
      ON l.student_id = c.student_id
     AND l.booking_ts >= c.cycle_start_ts AND l.booking_ts < c.cycle_end_ts
),
usage AS (
    SELECT c.*, CAST(COALESCE(s.booked, 0) AS DECIMAL(22, 2)) AS hours_booked_in_cycle,
           COALESCE(s.n, 0) AS lesson_count
    FROM payment_cycles c
    LEFT JOIN (SELECT payment_id, SUM(hours_booked) AS booked, COUNT(*) AS n
               FROM lesson_cycle_attribution GROUP BY payment_id) s USING (payment_id)
)"""

PAYMENT_CYCLES_SQL = f"WITH {CYCLE_MODEL_SQL_CTE}\nSELECT * FROM payment_cycles"
LESSON_CYCLE_ATTRIBUTION_SQL = f"WITH {CYCLE_MODEL_SQL_CTE}\nSELECT * FROM lesson_cycle_attribution"
HOURS_BOOKED_IN_CYCLE_SQL = f"""WITH {CYCLE_MODEL_SQL_CTE}
SELECT payment_id, student_id, hours_booked_in_cycle, lesson_count FROM usage"""

CYCLE_STATUS_SQL = f"""WITH {CYCLE_MODEL_SQL_CTE}
SELECT payment_id, DATE '2026-04-17' AS as_of_date,
       CASE WHEN cycle_end_ts IS NULL THEN NULL
            WHEN CAST(cycle_end_ts AS DATE) <= DATE '2026-04-17' THEN 'closed'
            ELSE 'open' END AS status
FROM payment_cycles"""

HOURS_BOOKED_TO_DATE_SQL = f"""WITH {CYCLE_MODEL_SQL_CTE}
SELECT c.payment_id, DATE '2026-04-17' AS as_of_date,
       CAST(COALESCE(b.booked, 0) AS DECIMAL(22, 2)) AS hours_booked_to_date
FROM payment_cycles c
LEFT JOIN (SELECT payment_id, sum(hours_booked) AS booked FROM lesson_cycle_attribution
           WHERE CAST(booking_ts AS DATE) <= DATE '2026-04-17' GROUP BY payment_id) b
  USING (payment_id)"""
