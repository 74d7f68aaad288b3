"""Reproducible shuffle of a table into shards by a Feistel permutation of its row numbers.

Every row gets a global row number, the permutation maps that number to a position in the
shuffled order, and shard and slot follow from the position by arithmetic.  Nobody has to
sort by a random key, and the place of any row number can be computed without the data.

Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unspent.llm.numbering import numbered

#: Row numbers are given out bucket by bucket, each sorted by one task.
BUCKETS = 4096
ROUNDS = 6
#: Longest walk through positions outside the table; see ``permuted``.
WALK = 32


def permuted(x: Column, n: Column, seed: int) -> Column:
    """The image of ``x`` under a seeded permutation of 0 to n - 1.

    A number is written as (left, right) on a grid of about sqrt(n) by sqrt(n) cells; each
    round shifts one half by a hash of the other, which is a permutation of the grid.  The
    grid has less than sqrt(n) + 1 cells too many: a number that lands there is permuted
    again until it is inside.  Up to 1,024 rows the walk cannot be longer than ``WALK``
    steps; above, one that long has a chance below 2 ** -160 and would raise an error.
    """
    rows = F.ceil(F.sqrt(n.cast("double")))
    columns = F.ceil(n / rows)

    def round_(state: Column, i: Column) -> Column:
        left, right = state["left"], state["right"]
        shift = lambda half, size: F.pmod(F.xxhash64(F.lit(seed), i, half), size)
        return F.struct(
            F.when(i % 2 == 0, (left + shift(right, rows)) % rows).otherwise(left).alias("left"),
            F.when(i % 2 == 1, (right + shift(left, columns)) % columns).otherwise(right).alias("right"),
        )

    def mixed(value: Column) -> Column:
        right = value % columns
        start = F.struct(((value - right) / columns).cast("long").alias("left"), right.alias("right"))
        rounds = F.array(*[F.lit(i) for i in range(ROUNDS)])
        return F.aggregate(rounds, start, round_, lambda s: s["left"] * columns + s["right"])

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(WALK)),
        mixed(x),
        lambda y, _: F.when(y < n, y).otherwise(mixed(y)),
        lambda y: F.when(y < n, y).otherwise(F.raise_error(F.lit("the walk left the table for too long"))),
    )


def shuffled_shards(df: DataFrame, key: str, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (from 0, without gaps in each shard).

    Row counts of the shards differ by one at most.  With an unchanged set of keys every
    run gives the same places.  ``df`` should hold only the columns that the caller needs:
    they are shuffled once.  Columns of ``df`` named like the added ones are replaced; an
    empty table gives an empty result.
    """
    rows = numbered(df.drop("shard", "slot").select(F.struct("*").alias("row"), F.col(key).alias("key")), "key", BUCKETS)
    place = permuted(F.col("row_number"), F.col("n_rows"), seed)
    return (
        rows.withColumn("place", place)
        .withColumn("shard", (F.col("place") % shards).cast("int"))
        .withColumn("slot", ((F.col("place") - F.col("place") % shards) / shards).cast("long"))
        .select("row.*", "shard", "slot")
    )
