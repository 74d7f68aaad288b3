"""Exact search for the largest inner products.

Vectors are rotated so that their first components carry most of the length, and each task
goes through its candidates from the longest to the shortest.  The inner product of a few
leading components plus the product of the remaining lengths bounds the whole from above
(Cauchy-Schwarz); only pairs whose bound reaches the query's k-th best score so far are
computed.  When even the product of the whole lengths stays below it, the rest is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unspent.llm.batches import runs, vectors

#: Queries that a task holds.
QUERIES = 65_536
#: Stripes of candidates, each a task's way through all lengths.
STRIPES = 64
#: Pairs of a query and a candidate that are bounded at once.
PAIRS = 2_000_000


def usable(vector: Column) -> Column:
    """Whether a vector exists and has only finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def rotation(rows: DataFrame, size: int) -> np.ndarray:
    """Right singular vectors of all vectors, from the sums of their products.

    Tasks add up a matrix of ``size`` squared each, and Spark adds those.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = vectors(batch["vector"])
            if len(x):
                total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.reshape(-1))], names=["cell", "total"])

    cells = rows.select("vector").mapInArrow(products, "cell bigint, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    matrix = np.zeros(size * size)
    for r in cells.collect():
        matrix[r["cell"]] = r["total"]
    return np.linalg.eigh(matrix.reshape(size, size))[1][:, ::-1]


class Best:
    """The k best candidates of each query so far: highest score, then smallest id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, turn: np.ndarray, lead: int, k: int):
        self.ids, self.queries, self.k, self.lead = ids, queries, k, lead
        turned = queries @ turn
        self.front = turned[:, :lead]
        self.rest = np.linalg.norm(turned[:, lead:], axis=1)
        self.length = np.linalg.norm(queries, axis=1)
        self.turn = turn
        self.found = np.zeros((0, 2))  # query and score
        self.names = np.zeros(0, np.int64)
        self.bar = np.full(len(ids), -np.inf)

    def offer(self, ids: np.ndarray, candidates: np.ndarray) -> bool:
        """Take candidates in descending length; False when no later one can matter."""
        lengths = np.linalg.norm(candidates, axis=1)
        slack = 1e-6 * self.length * (lengths[0] if len(lengths) else 0)
        open_ = np.flatnonzero(self.length * lengths[0] + slack >= self.bar)
        if not len(open_):
            return False
        turned = candidates @ self.turn
        bound = self.front[open_] @ turned[:, : self.lead].T
        bound += np.multiply.outer(self.rest[open_], np.linalg.norm(turned[:, self.lead :], axis=1))
        q, c = np.nonzero(bound + slack[open_, None] >= self.bar[open_, None])
        q = open_[q]
        other = self.ids[q] != ids[c]
        q, c = q[other], c[other]
        score = np.einsum("ij,ij->i", self.queries[q], candidates[c])
        near = score >= self.bar[q]
        rows = np.concatenate([self.found, np.column_stack([q[near], score[near]])])
        names = np.concatenate([self.names, ids[c[near]]])
        order = np.lexsort([names, -rows[:, 1], rows[:, 0]])
        rows, names = rows[order], names[order]
        starts = np.searchsorted(rows[:, 0], rows[:, 0])
        rank = np.arange(len(rows)) - starts
        keep = rank < self.k
        last = rank == self.k - 1
        self.bar[rows[last, 0].astype(np.int64)] = rows[last, 1]
        self.found, self.names = rows[keep], names[keep]
        return True


def top_inner_products(rows: DataFrame, is_query: Column, k: int = 10, lead: int = 16) -> DataFrame:
    """(query_id, rank, id, score): each query's ``k`` best among all other rows.

    ``rows`` has (id bigint, vector array<double>) with usable vectors only; shorter vectors
    count as ending in zeros.  Equal scores rank by id.  Rows without an id take no part, and
    copies of a row count once.  Sums of whole numbers are exact up to 2 ** 53.
    """
    rows = rows.where("id is not null")
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("vector")))
    rows = rows.select("id", padded.alias("vector"), is_query.alias("is_query"))
    turn = rotation(rows, size)
    blocks = max(1, -(-rows.where("is_query").count() // QUERIES))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = rows.where("is_query").select(
        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), every(STRIPES).alias("stripe"), F.lit(True).alias("is_query"), F.lit(0.0).alias("length"), "id", "vector"
    )
    candidates = rows.select(
        every(blocks).alias("block"), F.pmod(F.xxhash64("id"), F.lit(STRIPES)).cast("int").alias("stripe"), F.lit(False).alias("is_query"), length.alias("length"), "id", "vector"
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, pieces in groupby(runs(batches, ["block", "stripe"]), key=lambda r: r[0]):
            asked: list[pa.RecordBatch] = []
            best, last = None, None
            for (is_query,), piece in runs((p for _, p in pieces), ["is_query"]):
                if is_query:
                    asked.append(piece)
                    continue
                if not asked:
                    break
                if best is None:
                    table = pa.Table.from_batches(asked).combine_chunks().to_batches()[0]
                    names, at = np.unique(table["id"].to_numpy(), return_index=True)
                    best = Best(names, vectors(table["vector"])[at], turn, min(lead, size), k)
                ids, found = piece["id"].to_numpy(), vectors(piece["vector"])
                new = np.r_[ids[0] != last, ids[1:] != ids[:-1]]  # copies follow each other
                last = ids[-1]
                if not new.all():
                    ids, found = ids[new], found[new]
                step = max(1, PAIRS // len(best.ids))
                if not all(best.offer(ids[i : i + step], found[i : i + step]) for i in range(0, len(ids), step)):
                    break
            if best is not None:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(best.ids[best.found[:, 0].astype(np.int64)]), pa.array(best.names), pa.array(best.found[:, 1])],
                    names=["query_id", "id", "score"],
                )

    keys = ["block", "stripe"]
    dealt = queries.union(candidates).repartition(*keys)
    found = dealt.sortWithinPartitions(*keys, F.desc("is_query"), F.desc("length"), "id").mapInArrow(search, "query_id bigint, id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
