"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(labelled: DataFrame, docs: DataFrame, per_label: int, passage: int) -> list[tuple[str, str]]:
    """Up to ``per_label`` passages of each label, as (label, text) in a stable, shuffled order.

    ``labelled`` has (doc_id, label); NULL labels are left out.  Each label's rows are dealt
    into ``per_label`` slots by a hash of the id and the smallest hash of a slot wins, so
    choosing reads no text and any number of rows reduces to a bounded table.  Only
    ``passage`` characters of each chosen row come to Spark's driver, from a place in its text
    that a hash of the id picks.
    """
    spread = F.xxhash64(F.lit("sample"), F.col("doc_id"))
    chosen = (
        labelled.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("label").cast("string").alias("label"), spread.alias("spread"))
        .groupBy("label", F.pmod("spread", F.lit(per_label)).alias("slot"))
        .agg(F.min_by("doc_id", "spread").alias("doc_id"), F.min("spread").alias("spread"))
        .select("doc_id", "label", "spread")
    )
    starts = F.greatest(F.length("text") - passage, F.lit(0)) + 1
    place = F.pmod(F.xxhash64(F.lit("place"), F.col("doc_id")), starts).cast("int") + 1
    texts = docs.select("doc_id", F.substr("text", place, F.lit(passage)).alias("passage")).where("passage is not null")
    rows = texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id", "label"]).collect()
    return [(r["label"], r["passage"]) for r in sorted(rows, key=lambda r: (r["label"], r["spread"], r["doc_id"]))]
