"""Column builders shared by the operators.

All are plain built-in expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

CYCLE_HOURS = 672  # 28 days: the cycle length when no next payment follows
MODES = ("date", "instant")
STRATEGIES = ("hierarchy", "generic_only", "global_only")

# Snapshot defaults of the published models and backtests.
DEFAULT_AS_OF = dt.date(2026, 4, 17)
DEFAULT_BACKTEST_AS_OF = dt.date(2026, 2, 15)
DEFAULT_DATASET_END = dt.date(2026, 4, 17)
# The backtest notebook's nine snapshots, in its own (unsorted) order.
DEFAULT_SNAPSHOTS = (
    dt.date(2025, 9, 30),
    dt.date(2025, 10, 30),
    dt.date(2025, 11, 30),
    dt.date(2025, 12, 15),
    dt.date(2026, 1, 15),
    dt.date(2026, 3, 15),
    dt.date(2025, 12, 30),
    dt.date(2026, 1, 30),
    dt.date(2026, 2, 28),
)
# Snapshots kept by the estimate history: month ends and mid-months up to the
# production snapshot.
HISTORY_SNAPSHOTS = (
    dt.date(2025, 9, 30),
    dt.date(2025, 10, 30),
    dt.date(2025, 11, 30),
    dt.date(2025, 12, 15),
    dt.date(2025, 12, 30),
    dt.date(2026, 1, 15),
    dt.date(2026, 1, 30),
    dt.date(2026, 2, 28),
    dt.date(2026, 3, 15),
    dt.date(2026, 4, 17),
)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def unique_dates(values: Iterable) -> list[dt.date]:
    """Distinct snapshot dates, sorted; repeats count once."""
    return sorted({as_date(v) for v in values})


def check_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    return mode


def date_lit(value) -> Column:
    return F.lit(as_date(value))


def midnight(as_of: Column) -> Column:
    """00:00:00 UTC starting the snapshot day (session time zone is UTC)."""
    return as_of.cast("timestamp")


def within_cutoff(ts: Column, as_of: Column, mode: str) -> Column:
    """True when instant ``ts`` is on or before the snapshot.

    date mode: the UTC date of ``ts`` is on or before ``as_of``;
    instant mode: ``ts`` is at or before 00:00 UTC of ``as_of``.
    """
    check_mode(mode)
    if mode == "date":
        return F.to_date(ts) <= as_of
    return ts <= midnight(as_of)


def floor0(x: Column) -> Column:
    """max(0, x) that keeps NULL (Spark's greatest would skip it)."""
    return F.when(x.isNotNull(), F.greatest(F.lit(0), x))


def fallback_end(ts: Column) -> Column:
    return F.timestamp_add("HOUR", F.lit(CYCLE_HOURS), ts)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def snapshot_array(dates: Iterable) -> Column:
    return F.array(*[date_lit(d) for d in unique_dates(dates)])
