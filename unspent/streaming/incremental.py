"""Incremental maintenance of current rows, cycle usage and the mart.

Raw rows arrive in batches (by load watermark, or as streaming micro-batches).
Each batch is merged into the committed state in one step:

1. payments and lessons: the batch is added; the newest ``loaded_at`` per key counts;
2. affected students: those named by a new row, or by an earlier version
   of a re-delivered row (a correction can move a row to another student);
3. usage (cycles with booked hours) is recomputed for affected students only
   -- the window over payments and the lesson attribution run on their rows
   alone -- and added under the step's number; a student's latest step counts, so
   cycles that no longer exist disappear;
4. the stored mart is changed by payment: rows of closed cycles in the divisions
   that the affected payments fall into, and all estimates, since they follow
   the global rate.  The rate comes from sums kept with the closed cycles.

A step writes what it changed and commits it together (``StateStore``), so a
stopped or repeated step leaves the same state as one clean step.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unspent.functions.columns import DEFAULT_AS_OF, as_date
from unspent.operators import breakage as K
from unspent.operators import cycles as C
from unspent.operators.rates import pct_unbooked, with_students
from unspent.operators.staging import newest_by_key, student_dimension
from unspent.streaming.divided import DividedTable
from unspent.streaming.state import StateStore, newer_than

KEYS = {"payments": "payment_id", "lessons": "lesson_id"}


def _newest(*key: str):
    """Combines the versions of each row of a keyed table."""
    return lambda rows: newest_by_key(rows, *key).select(*rows.columns)


def _touched_students(previous: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """student_id of new rows and of the earlier versions they replace (NULL kept)."""
    ids = batch.select("student_id")
    if previous is not None:
        replaced = previous.join(batch.select(key).distinct(), on=key, how="left_semi")
        ids = ids.unionByName(replaced.select("student_id"))
    return ids


def _of_students(df: DataFrame, students: DataFrame) -> DataFrame:
    """Rows whose student_id is in ``students`` (NULL matches NULL: one group)."""
    s = students.select(F.col("student_id").alias("_sid")).distinct()
    return df.join(s, on=df["student_id"].eqNullSafe(s["_sid"]), how="left_semi")


def _current_of(versions: DataFrame, key: str, students: DataFrame | None) -> DataFrame:
    """Current rows of some students, or of all; a row's newest version may have left them for another."""
    if students is None:
        return _newest(key)(versions)
    keys = _of_students(versions, students).select(key).distinct()
    return _of_students(_newest(key)(versions.join(keys, key, "left_semi").select(*versions.columns)), students)


def _latest_steps(affected: DataFrame) -> DataFrame:
    """(student_id, step): the last step that recomputed each student."""
    return affected.groupBy("student_id").agg(F.max("step").alias("step"))


def _latest_usage(usage: DataFrame, affected: DataFrame) -> DataFrame:
    """Usage rows of each student's latest step."""
    latest = _latest_steps(affected)
    same = usage["student_id"].eqNullSafe(latest["student_id"]) & (usage["step"] == latest["step"])
    return usage.join(latest, same, "left_semi")


class IncrementalBreakage:
    """Breakage state at a fixed snapshot ``as_of``, advanced batch by batch."""

    def __init__(self, spark: SparkSession, root: str, as_of=DEFAULT_AS_OF):
        self.spark = spark
        self.store = StateStore(spark, root)
        self._as_of = as_date(as_of)
        # Mart rows of closed cycles, with the unbooked fraction of those that teach the rate.
        fraction = F.col("pct_unbooked")
        self._actual = DividedTable(
            self.store,
            "actual",
            "payment_id",
            {"fractions": F.sum(fraction.cast("decimal(28,18)")), "taught": F.count(fraction)},
        )

    # -- state ------------------------------------------------------------------

    def last_commit(self) -> dict | None:
        return self.store.last_commit()

    def table(self, name: str) -> DataFrame | None:
        return self.store.table(name)

    # -- one step -----------------------------------------------------------------

    def apply(
        self,
        marker: dict,
        payments: DataFrame | None = None,
        lessons: DataFrame | None = None,
        students: DataFrame | None = None,
    ) -> dict:
        """Merge one batch of raw rows and commit the new state with ``marker``.

        ``marker`` identifies the batch (e.g. its watermark or micro-batch id)
        and is stored in the commit record.
        """
        store = self.store
        last = store.last_commit()
        step = last["seq"] + 1 if last else 1
        folders: dict[str, list[str]] = {}
        touched = []
        versions = {name: store.table(name) for name in KEYS}
        for name, batch in (("payments", payments), ("lessons", lessons)):
            if batch is None:
                continue
            touched.append(_touched_students(versions[name], batch, KEYS[name]))
            folders[name] = store.extended(name, batch, _newest(KEYS[name]))
            versions[name] = self.spark.read.parquet(*folders[name])
        if students is not None:
            touched.append(students.select("student_id"))
            folders["students"] = store.extended("students", students)

        if touched and versions["payments"] is not None:
            affected = touched[0]
            for t in touched[1:]:
                affected = affected.unionByName(t)
            path = store.write(affected.distinct().withColumn("step", F.lit(step)), "affected")
            affected = self.spark.read.parquet(path)
            # All rows of a first step are new, and so are all students affected.
            chosen = affected if last else None
            pay = _current_of(versions["payments"], "payment_id", chosen)
            les = (
                _current_of(versions["lessons"], "lesson_id", chosen)
                if versions["lessons"] is not None
                else self.spark.createDataFrame([], LESSONS_SCHEMA)
            )
            busy = C.busy_accounts(*[rows for rows in versions.values() if rows is not None])
            cyc = C.payment_cycles(pay, busy=busy)
            attributed = C.attribute_lessons(cyc, les, busy=busy, bookings=versions["lessons"])
            fresh = C.cycle_usage(cyc, attributed, [self._as_of], "date")
            fresh = self.spark.read.parquet(store.write(fresh, "fresh_usage"))
            folders |= self._changed_mart(fresh, affected, folders.get("students") or store.folders("students"))
            folders["affected"] = store.extended("affected", affected, _latest_steps)
            steps = self.spark.read.parquet(*folders["affected"])
            folders["usage"] = store.extended(
                "usage", fresh.withColumn("step", F.lit(step)), lambda rows: _latest_usage(rows, steps)
            )
        return store.commit(folders, marker)

    def _changed_mart(self, fresh: DataFrame, affected: DataFrame, students: list[str]) -> dict:
        """The mart's tables with the cycles of affected students as in ``fresh``.

        Payments of their earlier cycles leave the mart unless they are in ``fresh``.
        """
        store, at = self.store, [self._as_of]
        raw = self.spark.read.parquet(*students) if students else self.spark.createDataFrame([], STUDENTS_SCHEMA)
        enriched = with_students(fresh, student_dimension(raw))
        earlier = self.usage()
        gone = fresh.select("payment_id")
        if earlier is not None:
            gone = gone.unionByName(_of_students(earlier, affected).select("payment_id"))
        gone = self.spark.read.parquet(store.write(gone.distinct(), "changed_payments"))

        closed = K.breakage_actual(enriched, at)
        purchased = F.col("hours_purchased")
        fraction = F.when(purchased > 0, pct_unbooked(purchased, F.col("hours_booked_in_cycle")))
        fractions = closed.select("payment_id", fraction.alias("pct_unbooked"))
        actual = self._actual.merged(K.actual_revenue(closed).join(fractions, "payment_id"), gone)

        taught = int(self._actual.total("taught", actual))
        rate = float(self._actual.total("fractions", actual)) / taught if taught else None
        rates = self.spark.createDataFrame([(self._as_of, rate)], "as_of_date date, avg_pct_unbooked double")
        open_ = K.open_cycles(enriched, at)
        kept = self.table("open")
        if kept is not None:
            open_ = open_.unionByName(kept.join(gone, "payment_id", "left_anti"))
        path = store.write(open_, "open")
        estimated = K.estimate_open(self.spark.read.parquet(path), rates)
        return {"actual": actual, "open": [path], "predicted": [store.write(K.predicted_revenue(estimated), "predicted")]}

    # -- results --------------------------------------------------------------------

    def usage(self) -> DataFrame:
        """Cycles with booked hours of all students; None before the first payments."""
        usage = self.table("usage")
        return None if usage is None else _latest_usage(usage, self.table("affected")).drop("step")

    def mart(self) -> DataFrame:
        """breakage_mart at ``as_of`` over everything merged so far, as it is stored."""
        actual = self._actual.rows()
        if actual is None:
            raise RuntimeError("no payments merged yet")
        return actual.select(*K.MART_COLUMNS).unionByName(self.table("predicted"))


LESSONS_SCHEMA = (
    "lesson_id bigint, student_id bigint, booking_ts timestamp, "
    "hours_booked decimal(12,2), loaded_at timestamp"
)
STUDENTS_SCHEMA = (
    "student_id bigint, join_ts timestamp, country_code string, "
    "acquisition_channel string, persona string, first_subject string"
)


# --- watermark-driven loads --------------------------------------------------------


def parse_watermark(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


def pending_watermarks(watermarks, committed) -> list[dt.datetime]:
    """Watermarks after the last committed one, ascending."""
    ws = sorted(set(watermarks))
    return [w for w in ws if committed is None or w > committed]


def load_current(
    spark: SparkSession, raw: DataFrame, key: str, watermarks, root: str
) -> DataFrame:
    """Merge raw rows into a current table run by run: w(k-1) < loaded_at <= wk.

    Restarting resumes after the last committed watermark; a watermark at or
    before it is skipped, so a repeated run changes nothing.
    """
    store = StateStore(spark, root)
    current = DividedTable(store, "current", key)
    last = store.last_commit()
    low = parse_watermark(last["watermark"]) if last else None
    for w in pending_watermarks(watermarks, low):
        batch = newer_than(raw, "loaded_at", low, w)
        store.commit({"current": current.merged(batch, newest=_newest("division", key))}, {"watermark": w.isoformat()})
        low = w
    store.tidy()
    return current.rows() if store.last_commit() else raw.limit(0)


MERGED_COLUMNS = ("payment_id", "student_id", "payment_ts", "hours", "price_per_hour_usd", "source")


class MergedPayments:
    """Payments of both billing sources in one stored table, changed by payment.

    A payment of the main source counts before one from an export file, whichever comes first;
    within the main source the newest load counts, among export lines the last one of the last
    file.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.store = StateStore(spark, root)
        self._table = DividedTable(self.store, "merged", "payment_id")

    def merge(self, payments: DataFrame | None = None, exported: DataFrame | None = None) -> None:
        """Bring in new rows of either source; only their payments change."""
        given = []
        if payments is not None:
            given.append(payments.withColumns({"source": F.lit("payments"), "file_name": F.lit(None).cast("string"), "line_number": F.lit(None).cast("long")}))
        if exported is not None:
            given.append(exported.withColumns({"source": F.lit("export"), "loaded_at": F.lit(None).cast("timestamp")}))
        columns = [*MERGED_COLUMNS, "loaded_at", "file_name", "line_number"]
        rows = reduce(DataFrame.unionByName, [g.select(*columns) for g in given]).where("payment_id is not null")
        rank = F.struct(F.col("source") == "payments", "loaded_at", "file_name", "line_number")
        first = lambda versions: versions.groupBy("division", "payment_id").agg(F.max_by(F.struct(*columns), rank).alias("row")).select("row.*", "division")
        self.store.commit({"merged": self._table.merged(rows, newest=first)}, {})
        self.store.tidy()

    def rows(self) -> DataFrame | None:
        merged = self._table.rows()
        return None if merged is None else merged.select(*MERGED_COLUMNS)


def refresh_mart(
    spark: SparkSession,
    students: DataFrame,
    payments: DataFrame,
    lessons: DataFrame,
    watermarks,
    root: str,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Advance the mart run by run; only students touched by a run are recomputed.

    All student rows count from the first run on.
    """
    state = IncrementalBreakage(spark, root, as_of)
    last = state.last_commit()
    low = parse_watermark(last["watermark"]) if last else None
    for w in pending_watermarks(watermarks, low):
        state.apply(
            {"watermark": w.isoformat()},
            payments=newer_than(payments, "loaded_at", low, w),
            lessons=newer_than(lessons, "loaded_at", low, w),
            students=students if low is None else None,
        )
        low = w
    state.store.tidy()
    return state.mart()


EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def even_watermarks(raw_tables, runs: int) -> list[dt.datetime]:
    """``runs`` evenly spaced watermarks from the first to the last ``loaded_at``."""
    bounds = None
    for df in raw_tables:
        # Microseconds since the epoch: a collected timestamp would be in the driver's local time.
        row = df.agg(F.unix_micros(F.min("loaded_at")).alias("lo"), F.unix_micros(F.max("loaded_at")).alias("hi")).first()
        if row["lo"] is None:
            continue
        lo, hi = (EPOCH + dt.timedelta(microseconds=row[k]) for k in ("lo", "hi"))
        bounds = (lo, hi) if bounds is None else (min(bounds[0], lo), max(bounds[1], hi))
    if bounds is None:
        return []
    lo, hi = bounds
    step = (hi - lo) / runs
    return [lo + step * (i + 1) for i in range(runs - 1)] + [hi]
