"""Records of large quoted CSV files, each file read by many tasks.

A line break inside quotes doesn't end a record, so a task that begins inside a file must
know whether it begins inside quotes.  That is so if the file has an odd number of quotes
before that place (a quote within quoted text is doubled).  A first pass counts the quotes of
every stretch of a file; their running parity tells each stretch how it begins.  The second
pass joins lines to records.  Pieces of a record that runs over several stretches, at most two
for each stretch, are put together last.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unspent.sources.checkpoints import ensure_checkpoint_folder

SPLITS = "spark.sql.files.minPartitionNum"
#: A record, the rest of one that began in an earlier stretch, and one that goes on in the next.
WHOLE, REST, BEGUN = range(3)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    """Batches cut where another stretch of a file begins."""
    for batch in batches:
        if not batch.num_rows:
            continue
        starts = batch["start"].to_numpy()
        files = batch["file"].dictionary_encode().indices.to_numpy()
        bounds = [0, *(np.flatnonzero((np.diff(starts) != 0) | (np.diff(files) != 0)) + 1).tolist(), batch.num_rows]
        for a, b in zip(bounds, bounds[1:]):
            yield (batch["file"][a].as_py(), int(starts[a])), batch["value"].slice(a, b - a)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(record) for every record but the header of each file under ``path``, blank lines left out.

    Quoting must follow RFC 4180; lines end in a line feed, with or without a carriage return.
    """
    folder = f"{ensure_checkpoint_folder(spark)}/csv-records-{uuid4().hex}"
    before = spark.conf.get(SPLITS, None)
    # Both passes must cut the files alike, also when executors come or go in between.
    spark.conf.set(SPLITS, before or str(spark.sparkContext.defaultParallelism))
    try:
        lines = spark.read.text(path, lineSep="\n").select(
            "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")
        )
        quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
        inside: dict[tuple[str, int], int] = {}
        file, parity = None, 0
        # One row for each stretch, as many as Spark's driver plans tasks for.
        for r in lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes")).orderBy("file", "start").collect():
            parity = parity if r["file"] == file else 0
            file = r["file"]
            inside[file, r["start"]] = parity
            parity = (parity + r["quotes"]) % 2
        shared = spark.sparkContext.broadcast(inside)

        def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            current, held, kind, parity, first = None, [], WHOLE, 0, False

            def rows(records: pa.Array | list[str], kinds: list[int] | int) -> pa.RecordBatch:
                n = len(records)
                kinds = [kinds] * n if isinstance(kinds, int) else kinds
                columns = [pa.array([current[0]] * n, pa.string()), pa.array([current[1]] * n, pa.int64()), pa.array(kinds, pa.int32())]
                return pa.RecordBatch.from_arrays([*columns, pa.array(records, pa.string())], names=["file", "start", "kind", "record"])

            for key, values in _stretches(batches):
                if key != current:
                    if held:
                        yield rows(["\n".join(held)], REST if kind == REST else BEGUN)
                    current, held, parity = key, [], shared.value[key]
                    kind, first = REST if parity else WHOLE, key[1] == 0
                after = (parity + np.cumsum(pc.count_substring(values, '"').to_numpy())) % 2
                begins = np.r_[parity, after[:-1]]
                single = (begins == 0) & (after == 0)
                joined, kinds = [], []
                for i in np.flatnonzero(~single).tolist():
                    held.append(values[i].as_py())
                    if not after[i]:
                        joined.append("\n".join(held))
                        kinds.append(kind)
                        held, kind = [], WHOLE
                if first:  # the header
                    if single[0]:
                        single[0], first = False, False
                    elif joined:
                        joined, kinds, first = joined[1:], kinds[1:], False
                parity = int(after[-1])
                yield rows(values.filter(pa.array(single)), WHOLE)
                yield rows(joined, kinds)
            if held:
                yield rows(["\n".join(held)], REST if kind == REST else BEGUN)

        lines.mapInArrow(join, "file string, start bigint, kind int, record string").write.parquet(folder)
    finally:
        spark.conf.unset(SPLITS) if before is None else spark.conf.set(SPLITS, before)
    stored = spark.read.parquet(folder)
    number = F.count_if(F.col("kind") == BEGUN).over(Window.partitionBy("file").orderBy("start", "kind"))
    pieces = stored.where(F.col("kind") != WHOLE).withColumn("number", number)
    ordered = F.array_sort(F.collect_list(F.struct("start", "kind", "record")))
    long = pieces.groupBy("file", "number").agg(F.array_join(F.transform(ordered, lambda p: p["record"]), "\n").alias("record"))
    records = stored.where(F.col("kind") == WHOLE).select("record").union(long.select("record"))
    return records.select(F.regexp_replace("record", r"\r$", "").alias("record")).where("record != ''")
