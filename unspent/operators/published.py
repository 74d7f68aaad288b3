"""What could be published at past snapshots, from only the rows loaded by then.

Every version of a row was current from its load to the next one.  Each snapshot takes the
versions current on its day, and from there on it is part of the payment's and the student's
key: cycles, lessons and rates of all snapshots come out of one pass over the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unspent.functions.columns import snapshot_array, within_cutoff
from unspent.operators import cycles as C
from unspent.operators.breakage import estimate_open
from unspent.operators.rates import global_rates, pct_unbooked, with_students
from unspent.sources.checkpoints import stored


def current_at(raw: DataFrame, key: str, snapshots) -> DataFrame:
    """The rows of ``raw`` current at the end of each snapshot's UTC day, with ``as_of_date``."""
    loads = Window.partitionBy(key).orderBy("loaded_at")
    replaced = F.to_date(F.lead("loaded_at").over(loads))
    loaded = F.to_date("loaded_at")
    days = F.filter(snapshot_array(snapshots), lambda d: (loaded <= d) & (F.col("replaced").isNull() | (F.col("replaced") > d)))
    return raw.withColumn("replaced", replaced).select(*raw.columns, F.explode(days).alias("as_of_date"))


def published_estimates(students: DataFrame, payments: DataFrame, lessons: DataFrame, snapshots) -> DataFrame:
    """Estimates for the cycles open at each snapshot, as a build on that day would give them.

    ``students`` is the student dimension; ``payments`` and ``lessons`` are raw rows.
    """
    at = lambda column: F.struct("as_of_date", column).alias(column)
    paid = current_at(payments, "payment_id", snapshots)
    paid = paid.select(at("payment_id"), at("student_id"), "payment_ts", "hours", "price_per_hour_usd")
    # Bookings after the snapshot lie outside the cycles closed by then and don't count for open ones.
    booked = current_at(lessons, "lesson_id", snapshots).where(within_cutoff(F.col("booking_ts"), F.col("as_of_date"), "date"))
    booked = booked.where("student_id is not null").select("lesson_id", at("student_id"), "booking_ts", "hours_booked")

    # Accounts are told from all rows loaded by each snapshot, replaced ones too: no need to sort them out.
    loaded = F.filter(snapshot_array(snapshots), lambda d: F.to_date("loaded_at") <= d)
    accounts = lambda raw: raw.withColumn("as_of_date", F.explode(loaded)).withColumn("student_id", at("student_id"))
    bookings = accounts(lessons)
    busy = C.busy_accounts(accounts(payments), bookings)
    cycles = stored(C.payment_cycles(paid, busy=busy), "published-cycles")
    usage = C.cycle_usage(cycles, C.attribute_lessons(cycles, booked, busy=busy, bookings=bookings))
    usage = usage.withColumns({"as_of_date": F.col("payment_id.as_of_date"), "payment_id": F.col("payment_id.payment_id"), "student_id": F.col("student_id.student_id")})
    usage = stored(with_students(usage, students), "published-usage")
    closed = within_cutoff(F.col("cycle_end_ts"), F.col("as_of_date"), "date")
    hours = F.col("hours_purchased")
    taught = usage.where(closed & (hours > 0)).withColumn("pct_unbooked", pct_unbooked(hours, F.col("hours_booked_in_cycle")))
    rates = global_rates(taught, snapshots, with_student_only=False)
    open_ = usage.where(~closed & ~F.col("student_missing")).withColumn("hours_booked_to_date", F.col("hours_booked_in_cycle"))
    return estimate_open(open_, rates)
