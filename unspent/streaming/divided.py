"""Stored tables with one row per key that are changed in place.

A table is divided by a hash of its key, and each division is a set of files.  A step
rewrites the divisions that its keys fall into; the commit record names the folder of every
division, so a step's changes to several tables come into force together and the other
divisions stay as they are.  Reading a table opens its files and computes nothing.

The record also keeps each division's row count and sums over it (``measures``).  Totals of
the whole table come from the record, without reading the table.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unspent.streaming.state import StateStore

#: Rows of a division.  A table with over twice as many on average gets more divisions.
ROWS = 2_000_000


class DividedTable:
    """A table of ``store`` under ``name``; keys are unique and not NULL."""

    def __init__(self, store: StateStore, name: str, key: str, measures: dict[str, Column] | None = None):
        self.store, self.name, self.key = store, name, key
        self.measures = measures or {}

    def record(self) -> dict | None:
        """The table's part of the newest commit, None before its first."""
        commit = self.store.last_commit()
        return commit["tables"].get(self.name) if commit else None

    def rows(self, record: dict | None = None, divisions: set[int] | None = None) -> DataFrame | None:
        """All rows, or those of some divisions; of the newest commit unless a record is given."""
        record = record or self.record()
        if record is None:
            return None
        schema = T.StructType.fromJson(json.loads(record["schema"]))
        paths = [f"{d['folder']}/division={n}" for n, d in record["divisions"].items() if divisions is None or int(n) in divisions]
        return self.store.spark.read.schema(schema).parquet(*paths) if paths else self.store.spark.createDataFrame([], schema)

    def total(self, measure: str, record: dict | None = None) -> Decimal:
        """A measure, or ``rows``, summed over the table."""
        record = record or self.record() or {"divisions": {}}
        return sum((Decimal(d[measure]) for d in record["divisions"].values()), Decimal(0))

    def merged(
        self, changes: DataFrame, gone: DataFrame | None = None, newest: Callable[[DataFrame], DataFrame] | None = None
    ) -> dict:
        """Write the divisions that ``changes`` touch; returns the table's record for a commit.

        Rows of ``changes`` take the place of those with their key.  Where ``newest`` is given,
        it picks the row that stays among the versions of each key, old and new; grouped by
        ``division`` and key, they are moved only once.  Keys in ``gone`` that don't come back
        in ``changes`` leave the table.
        """
        spark, schema = self.store.spark, changes.schema
        record = self.record() or {"count": 1, "divisions": {}}
        step = changes.withColumn("is_gone", F.lit(False))
        if gone is not None:
            step = step.unionByName(gone.select(self.key).distinct().withColumn("is_gone", F.lit(True)), allowMissingColumns=True)
        step = spark.read.parquet(self.store.write(step, f"{self.name}_changes"))
        count = record["count"]
        touched = {r["division"]: r["n"] for r in step.groupBy(self._division(count)).agg(F.count_if(~F.col("is_gone")).alias("n")).collect()}
        rows = int(self.total("rows", record)) + sum(touched.values())
        if rows > 2 * ROWS * count:
            while rows > ROWS * count:
                count *= 2
            touched = {int(n): 0 for n in record["divisions"]}
        present = {int(n) for n in record["divisions"]} & touched.keys()
        new = step.where(~F.col("is_gone")).select(*schema.names)
        if present:
            old = self.rows(record, present)
            new = new.unionByName(old if newest else old.join(step.select(self.key), self.key, "left_anti"))
        # More tasks than divisions, as a task that gets several needs the memory of all.
        new = new.withColumn("division", self._division(count)).repartition(4 * count, "division")
        folder = self.store.write(newest(new) if newest else new, self.name, by="division")
        written = spark.read.schema(T.StructType([*schema.fields, T.StructField("division", T.IntegerType())])).parquet(folder)
        sums = written.groupBy("division").agg(F.count("*").alias("rows"), *[c.alias(m) for m, c in self.measures.items()]).collect()
        divisions = {n: d for n, d in record["divisions"].items() if int(n) not in touched}
        for r in sums:
            divisions[str(r["division"])] = {"folder": folder, "rows": r["rows"], **{m: str(r[m] or 0) for m in self.measures}}
        return {"count": count, "schema": schema.json(), "divisions": divisions}

    def _division(self, count: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(count)).cast("int").alias("division")
