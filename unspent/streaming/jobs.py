"""Structured Streaming maintenance of usage, the mart and the export ingest.

Each job reads raw files as a stream and hands every micro-batch to
``foreachBatch``, which merges it into committed state (``StateStore``).  The
micro-batch id is stored in each commit: after a restart, a batch that was
already committed is skipped, and Spark's own checkpoint replays any batch
that was not, so each row counts exactly once.  Late rows need no watermark:
state is keyed by payment, lesson and file rather than by time windows, and
no row is ever dropped as too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unspent.functions.columns import DEFAULT_AS_OF
from unspent.sources import payment_exports as X
from unspent.sources.tables import LESSONS, PAYMENTS, STUDENTS, read_raw_stream
from unspent.streaming.incremental import IncrementalBreakage
from unspent.streaming.state import StateStore, new_job_folder

RAW_KINDS = {"students": STUDENTS, "payments": PAYMENTS, "lessons": LESSONS}


def _combined_schema(kinds) -> list[T.StructField]:
    fields: dict[str, T.StructField] = {}
    for kind in kinds:
        for f in RAW_KINDS[kind].fields:
            fields.setdefault(f.name, f)
    return list(fields.values())


def _raw_stream(spark: SparkSession, data_dir: str, kinds, files_per_trigger=None) -> DataFrame:
    """One stream over several raw tables, rows tagged with ``_kind``."""
    fields = _combined_schema(kinds)
    streams = []
    for kind in kinds:
        s = read_raw_stream(spark, data_dir, kind, files_per_trigger)
        present = set(s.columns)
        streams.append(
            s.select(
                F.lit(kind).alias("_kind"),
                *[
                    (F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType)).alias(
                        f.name
                    )
                    for f in fields
                ],
            )
        )
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def _part(batch: DataFrame, kind: str) -> DataFrame:
    return batch.where(F.col("_kind") == kind).select(*RAW_KINDS[kind].fieldNames())


def _run(stream: DataFrame, handle, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _already_done(state_commit: dict | None, batch_id: int) -> bool:
    return state_commit is not None and state_commit.get("batch", -1) >= batch_id


def maintain_breakage(
    spark: SparkSession,
    data_dir: str,
    root: str,
    kinds=("payments", "lessons"),
    as_of=DEFAULT_AS_OF,
    files_per_trigger: int | None = None,
) -> IncrementalBreakage:
    """Run the usage/mart maintenance stream until every available file is merged."""
    state = IncrementalBreakage(spark, root, as_of)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if _already_done(state.last_commit(), batch_id):
            return
        rows = batch.persist()
        parts = {k: _part(rows, k) for k in kinds}
        state.apply(
            {"batch": batch_id},
            payments=parts.get("payments"),
            lessons=parts.get("lessons"),
            students=parts.get("students"),
        )
        rows.unpersist()

    _run(_raw_stream(spark, data_dir, kinds, files_per_trigger), handle, f"{root}/_stream")
    state.store.tidy()
    return state


def stream_lesson_usage(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Booked hours per cycle, kept current as payments and lessons stream in."""
    root = state_dir or new_job_folder(spark, "stream_lesson_usage")
    state = maintain_breakage(spark, data_dir, root, ("payments", "lessons"))
    return state.usage().select("payment_id", "student_id", "hours_booked_in_cycle", "lesson_count")


def stream_breakage_mart(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, state_dir: str | None = None
) -> DataFrame:
    """The breakage mart, kept current as students, payments and lessons stream in."""
    root = state_dir or new_job_folder(spark, "stream_breakage_mart")
    state = maintain_breakage(spark, data_dir, root, ("students", "payments", "lessons"), as_of)
    return state.mart()


def ingest_payment_exports(
    spark: SparkSession, data_dir: str, root: str, files_per_trigger: int | None = None
) -> StateStore:
    """Type and quarantine export lines as they land; each line of a file counts once.

    Lines are known by (file_name, line_number), so a file delivered again adds nothing and
    one whose lines arrive in several micro-batches is loaded in full.  Lines that arrive
    before their file's header wait for it.
    """
    store = StateStore(spark, root)
    line_key = ["file_name", "line_number"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        if _already_done(store.last_commit(), batch_id):
            return
        lines = batch.dropDuplicates(line_key)
        seen, waiting = (store.table(t) for t in ("lines", "waiting"))
        if seen is not None:
            lines = lines.join(seen, on=line_key, how="left_anti")
        fresh = spark.read.parquet(store.write(lines, "new_lines"))
        folders = {
            "lines": store.extended("lines", fresh.select(*line_key)),
            "headers": store.extended("headers", fresh.where(F.col("line_number") == 1)),
        }
        headers = spark.read.parquet(*folders["headers"])
        pending = fresh if waiting is None else fresh.unionByName(waiting)
        ready = pending.join(headers.select("file_name"), on="file_name", how="left_semi")
        classified = X.classify_lines(ready, headers)
        folders["payments"] = store.extended("payments", X.good_lines(classified))
        folders["rejects"] = store.extended("rejects", X.rejected_lines(classified))
        held = pending.join(headers.select("file_name"), on="file_name", how="left_anti")
        folders["waiting"] = [store.write(held, "waiting")]
        store.commit(folders, {"batch": batch_id})

    stream = read_raw_stream(spark, data_dir, "payment_csv_lines", files_per_trigger)
    _run(stream, handle, f"{root}/_stream")
    store.tidy()
    return store


def ingested_rejects(store: StateStore) -> DataFrame | None:
    """The quarantine of an ingest; lines still without a header count as ``bad_header``."""
    rejects = store.table("rejects")
    if rejects is None:
        return None
    return rejects.unionByName(X.payment_csv_rejects(store.table("waiting")))


def stream_payment_csv_ingest(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Typed payments of all export files that have landed, equal to a load of them at once."""
    root = state_dir or new_job_folder(spark, "stream_payment_csv_ingest")
    store = ingest_payment_exports(spark, data_dir, root)
    typed = store.table("payments")
    if typed is None:
        return X.load_payment_csv(spark.createDataFrame([], X.LINES_SCHEMA))
    return typed
