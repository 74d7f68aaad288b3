"""Training-data jobs over odd rows made up for these tests: nulls, copies, clashing columns, empty tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from unspent.llm import packing, queries, sharding

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, count long, bucket string, id string, line int"
EMBEDDINGS = "vec_id long, embedding array<float>, label int, filter string, copies int"
LABELS = "doc_id long, quality int, toxic int"

SENTENCES = [
    "the river walks under seven old bridges and turns to the quiet sea",
    "der alte fluss geht unter sieben bruecken und wendet sich zum meer",
]
TEXTS = [
    None,
    "",
    " \n\t\n",
    "12 !?",
    *[f"{s}\nnumber {i} of many lines about {i * i} stones" for i in range(12) for s in SENTENCES],
    "long words " * 40_000,
    "x" * 300_000,
    "퟿￿ é 日本 🎉",
]
token_jobs = [queries.document_tokens, queries.document_sequences, queries.document_alignments]
needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def documents():
    rows = [(i, t, ["en", "de", None][i % 3], None, len(t or ""), 7, "b", "x", 1) for i, t in enumerate(TEXTS)]
    nameless = [(None, t, None, None, None, None, None, None, None) for t in (TEXTS[4], TEXTS[4], None)]
    return [*rows, rows[5], rows[5], *nameless]


def write(spark, folder, docs, vectors, labels):
    for name, rows, schema in (("documents", docs, DOCUMENTS), ("embeddings", vectors, EMBEDDINGS), ("labels", labels, LABELS)):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    nan, far = float("nan"), float("inf")
    x = [[1.0, 0.0, 0.5], [1.0, 0.0, 0.5], [0.0, 1.0, 0.0], [2.0, 0.1, 1.0], None, [], [None, 1.0, 1.0], [nan, 1.0, 1.0], [far, 0.0, 1.0], [0.0, 0.0, 0.0], [1.0]]
    vectors = [(i * 50, v, None, "f", 3) for i, v in enumerate(x)]
    labels = [(i, i % 2, None) for i in range(20)] + [(None, 1, 0), (3, None, None), (5, 1, 0), (5, 1, 0)]
    return write(spark, tmp_path_factory.mktemp("odd"), documents(), [*vectors, vectors[0], vectors[3], (None, x[0], 1, None, None)], labels)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("empty"), [], [], [])


@pytest.mark.parametrize("job", [queries.vector_groups, queries.vector_neighbours])
def test_empty_tables_give_empty_results(spark, empty, job):
    assert job(spark, empty).collect() == []


def test_best_products_count_copies_once_and_skip_unusable_vectors(spark, odd):
    found = queries.vector_neighbours(spark, odd).where("query_id = 0").orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [
        (150, 2048 * 1024 + 1024 * 512), (50, 1024 * 1024 + 512 * 512), (500, 1024 * 1024), (100, 0), (250, 0), (450, 0)
    ]


def test_vectors_without_direction_or_id_link_with_nothing(spark, odd):
    found = [(r["vec_id"], r["n_links"], r["component_id"]) for r in queries.vector_groups(spark, odd).collect()]
    # Rows 0 and 150 exist twice: each counts its own copy and those of the other.
    near = {(0, 4, 0), (50, 4, 0), (150, 4, 0)}
    alone = {(i, 0, i) for i in (100, 200, 250, 300, 350, 400, 450, 500)}
    assert set(found) == near | alone | {(None, 0, None)} and len(found) == 14


def test_columns_of_the_caller_stay(spark):
    names = ["bucket", "inside", "before", "count", "place", "number", "row_number", "n_rows", "row", "key"]
    rows = spark.range(30).select(F.col("id").alias("doc_id"), (F.col("id") % 5 + 1).alias("length"), *[F.lit(n).alias(n) for n in names])
    for found in (sharding.shuffled_shards(rows, "doc_id", 4), packing.packed(rows, "doc_id", "length", 10)):
        assert found.columns[:-2] == rows.columns
        assert all(r[n] == n for r in found.collect() for n in names) and found.count() == 30
