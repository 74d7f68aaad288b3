"""Row numbers for distributed tables, without a task that sees all rows of a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, key: str, buckets: int, group: list[str] | None = None, to: str = "row_number") -> DataFrame:
    """Number the rows of each group (of the table without ``group``) from 0, without gaps.

    Rows are dealt into hash buckets of their key, numbered by key inside their bucket and
    moved up by the sizes of the buckets before it.  The number depends on the keys alone,
    not on files or partitions.  Rows that share a key (or have none) take neighbouring
    numbers in any order.  Also adds ``n_rows``, the size of the group.  Callers keep columns
    of unknown names in a struct, where they can't clash with those made here.
    """
    group = group or []
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).alias("bucket")
    sizes = df.select(*group, bucket).groupBy(*group, "bucket").count()
    whole = Window.partitionBy(*(group or [F.lit(0)]))
    offsets = sizes.select(
        *group,
        "bucket",
        (F.sum("count").over(whole.orderBy("bucket")) - F.col("count")).alias("before"),
        F.sum("count").over(whole).alias("n_rows"),
    )
    inside = F.row_number().over(Window.partitionBy(*group, "bucket").orderBy(key))
    return (
        df.select("*", bucket)
        .withColumn("inside", inside)
        .join(offsets, [*group, "bucket"])
        .withColumn(to, F.col("before") + F.col("inside") - 1)
        .drop("bucket", "inside", "before")
    )
