"""The shared plan: raw tables -> current rows -> cycles -> usage.

``BreakageModel`` builds each intermediate once per instance.  The cycle
table and the usage table feed several branches of most jobs (actual rows,
training rates, open rows, backtest lookups); Catalyst would re-plan such a
shared subtree in every branch with different pruning, so both are stored in
the checkpoint folder and every branch reads the stored rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from unspent.functions.columns import check_mode, unique_dates
from unspent.operators import cycles as C
from unspent.operators import staging as S
from unspent.operators.rates import with_students
from unspent.sources.checkpoints import ensure_checkpoint_folder, stored
from unspent.sources.tables import RawTables


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several readers and store it in the checkpoint folder.

    Rows persisted in the session would be found again by later jobs over the same folder,
    even after new files have landed there; a checkpoint belongs to its own job.
    """
    ensure_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` and read it back without its lineage."""
    return materialize(df)


class BreakageModel:
    """Intermediates of the breakage model over one set of raw tables."""

    def __init__(
        self,
        students: DataFrame,
        payments: DataFrame,
        lessons: DataFrame,
        slice_unit: str = "HOUR",
        current_payments: DataFrame | None = None,
    ):
        """``current_payments`` takes the place of the newest loads of ``payments`` where given."""
        self._given_payments = current_payments
        self.slice_unit = slice_unit
        self.raw_students = students
        self.raw_payments = payments
        self.raw_lessons = lessons
        self._usage: dict = {}

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "BreakageModel":
        raw = RawTables(spark, data_dir)
        return cls(raw.students, raw.payments, raw.lessons)

    @property
    def spark(self) -> SparkSession:
        return self.raw_payments.sparkSession

    @cached_property
    def current_payments(self) -> DataFrame:
        if self._given_payments is not None:
            return self._given_payments
        return S.current_payments(self.raw_payments)

    @cached_property
    def current_lessons(self) -> DataFrame:
        return S.current_lessons(self.raw_lessons)

    @cached_property
    def students(self) -> DataFrame:
        return S.student_dimension(self.raw_students)

    @cached_property
    def busy(self) -> list[int]:
        """Accounts so large that their rows are cut into slices."""
        payments = self.raw_payments if self._given_payments is None else self._given_payments
        return C.busy_accounts(payments, self.raw_lessons)

    @cached_property
    def cycles_with_next(self) -> DataFrame:
        """Cycles plus next_payment_id, materialized: attribution and usage both read it."""
        return materialize(C.payment_cycles_with_next(self.current_payments, self.slice_unit, self.busy))

    @property
    def cycles(self) -> DataFrame:
        return self.cycles_with_next.select(*C.CYCLE_COLUMNS)

    @cached_property
    def attributed(self) -> DataFrame:
        return C.attribute_lessons(self.cycles, self.current_lessons, self.slice_unit, self.busy, self.raw_lessons)

    def store_attributed(self) -> None:
        """Store what usage and pace need of the attributed lessons, for jobs that read them several times."""
        needed = self.attributed.select("payment_id", "booking_ts", "hours_booked", "cycle_start_ts")
        self.attributed = stored(needed, "attributed")

    def usage(self, snapshots=(), mode: str = "date", shared: bool = True) -> DataFrame:
        """Cycles with bookings (whole cycle, and to date at each snapshot) and
        the student's attributes with ``student_missing``.

        ``shared`` materializes the table for jobs that read it in several
        branches; a job that reads it once passes False.
        """
        key = (tuple(unique_dates(snapshots)), check_mode(mode))
        if key in self._usage:
            return self._usage[key]
        usage = with_students(
            C.cycle_usage(self.cycles, self.attributed, snapshots, mode), self.students
        )
        if shared:
            usage = materialize(usage)
            self._usage[key] = usage
        return usage

    def enriched(self, snapshots=(), mode: str = "date") -> DataFrame:
        return self.usage(snapshots, mode)

    def release(self) -> None:
        """Forget the stored intermediates.

        Spark deletes their files once nothing refers to them, if the session was started with
        ``spark.cleaner.referenceTracking.cleanCheckpoints=true``.
        """
        self._usage.clear()
        self.__dict__.pop("cycles_with_next", None)
