"""Groups of vectors at a small angle, found by spherical-cap filters.

A filter is a direction; a vector passes when it lies within a cap around it.  Two vectors
at a small angle are likely to pass a filter together, two others are not.  The directions
are a product code: each joins one codeword for every block of components, so a vector finds
all filters that it passes by extending partial sums, without trying each one.  Vectors that
share a filter are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unspent.llm.batches import runs, vectors
from unspent.llm.components import components, forest

#: Filters that a pair at the limit of similarity shares on average.
SHARED = 16
#: Vectors that pass a filter by chance, on average.
CROWD = 256
#: Vectors of a filter that are compared in one task at a time.
PART = 2_000
#: Blocks of components of a product code, and the number of codes.  Directions of one code
#: share codewords, so a pair that misses one of them is likely to miss more; those of
#: differently rotated codes are independent.
BLOCKS, CODES = 2, 8


def cap(n: int, size: int, similarity: float) -> tuple[float, int]:
    """Least inner product with a passed filter's direction, and the number of filters.

    The height gives ``CROWD`` of n random vectors in a cap; the number follows from how
    often two vectors at the given similarity share one.  Both integrals run over the exact
    distribution of a component of a random unit vector.
    """
    t = np.linspace(-1, 1, 4001)
    density = lambda d: (w := np.maximum(1 - t * t, 0) ** ((d - 3) / 2)) / w.sum()
    one, rest = density(max(size, 3)), density(max(size - 1, 3))
    above = np.cumsum(one[::-1])[::-1]
    share = min(0.25, CROWD / max(n, 1))
    at = int(np.searchsorted(-above, -share))
    height = t[at]
    tail = np.cumsum(rest[::-1])[::-1]
    needed = (height - similarity * t[at:]) / np.sqrt((1 - similarity**2) * np.maximum(1 - t[at:] ** 2, 1e-12))
    both = float((one[at:] * np.interp(needed, t, tail, left=1.0, right=0.0)).sum())
    return float(height), ceil(SHARED / max(both, 1e-12))


class Filters:
    """Random product codes for vectors of ``size`` components."""

    def __init__(self, size: int, height: float, count: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        blocks = min(BLOCKS, size)
        self.words = ceil((count / CODES) ** (1 / blocks))
        self.height = height
        self.parts = np.array_split(np.arange(size), blocks)
        self.codes = [(np.linalg.qr(rng.normal(size=(size, size)))[0], [self._words(rng, len(p), size) for p in self.parts]) for _ in range(CODES)]

    def _words(self, rng: np.random.Generator, part: int, size: int) -> np.ndarray:
        """Codewords as long as a block of a random unit vector."""
        words = rng.normal(size=(self.words, part))
        return words / np.linalg.norm(words, axis=1, keepdims=True) * np.sqrt(part / size)

    def passed(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and filter for every filter that the rows of ``x`` (unit vectors) pass."""
        found = [self._decode(x @ turn, code, i) for i, (turn, code) in enumerate(self.codes)]
        rows, names = zip(*found, strict=True)
        return np.concatenate(rows), np.concatenate(names)

    def _decode(self, turned: np.ndarray, code: list[np.ndarray], first: int) -> tuple[np.ndarray, np.ndarray]:
        """Extend partial sums block by block while the height can still be reached."""
        scores = [turned[:, p] @ c.T for p, c in zip(self.parts, code, strict=True)]
        reach = np.cumsum([s.max(axis=1) for s in scores][::-1], axis=0)[::-1]
        n = len(turned)
        rows, total, name = np.arange(n), np.zeros(n), np.full(n, first, np.int64)
        for i, s in enumerate(scores):
            later = reach[i + 1] if i + 1 < len(scores) else np.zeros(n)
            sums = total[:, None] + s[rows]
            at, word = np.nonzero(sums + later[rows, None] >= self.height)
            rows, total, name = rows[at], sums[at, word], name[at] * self.words + word
        return rows, name


def compare(x: np.ndarray, copies: np.ndarray, left: np.ndarray, filters: list[np.ndarray], this: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector that belong to this filter, and the smallest row each connects to.

    A pair belongs to the first filter that both pass.  ``left`` tells the part of each row;
    with two parts, only pairs across them count.
    """
    close = x @ x.T >= similarity
    np.fill_diagonal(close, False)
    if left.any() and not left.all():
        close &= left[:, None] != left[None, :]
    busy = np.flatnonzero(close.any(axis=1))
    links = np.zeros(len(x), np.int64)
    root = np.arange(len(x))
    if len(busy):
        close = close[np.ix_(busy, busy)]
        earlier = [f[f < this] for f in (filters[i] for i in busy)]
        names, at = np.unique(np.concatenate(earlier), return_inverse=True)
        passes = np.zeros((len(busy), len(names)), np.float32)
        passes[np.repeat(np.arange(len(busy)), [len(e) for e in earlier]), at] = 1
        close &= passes @ passes.T == 0
        links[busy] = close @ copies[busy]
        a, b = np.nonzero(close)
        root = forest(busy[a], busy[b], len(x))
    return links, root


def near_groups(rows: DataFrame, similarity: float = 0.9) -> DataFrame:
    """(id, n_links, component_id) for every row of (id, vector array<double>).

    Rows link when the cosine of their vectors is at least ``similarity``.  ``n_links``
    counts linked rows, copies of the row itself among them; ``component_id`` is the smallest
    id reachable over links.  A NULL or zero vector and a row without an id link with nothing.
    Shorter vectors count as ending in zeros.  Equal vectors are compared as one.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    whole = rows.select("id", "vector", norm.alias("norm"))
    distinct = (
        whole.where("id is not null and norm > 0 and norm < double('infinity')")
        .groupBy(F.transform("vector", lambda x: x + 0.0).alias("vector"))
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.first("norm").alias("norm"))
        .select("first", "copies", F.transform("vector", lambda x: x / F.col("norm")).alias("unit"), "vector")
        .checkpoint()
    )
    n, size = distinct.agg(F.count("*"), F.max(F.size("unit"))).first()
    size = size or 1
    filters = Filters(size, *cap(n, size, similarity))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                x = vectors(part["unit"])
                at, name = filters.passed(x)
                order = np.lexsort([name, at])
                offsets = np.r_[0, np.cumsum(np.bincount(at, minlength=len(x)))].astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(name[order]))
                yield pa.RecordBatch.from_arrays([part["first"], part["copies"], part["unit"], lists], names=["id", "copies", "unit", "filters"])

    padded = F.concat("unit", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("unit")))
    passed = distinct.select("first", "copies", padded.alias("unit")).mapInArrow(assign, "id bigint, copies bigint, unit array<double>, filters array<bigint>")
    passed = passed.persist()
    entries = passed.select("id", "copies", "unit", "filters", F.explode("filters").alias("filter"))
    sizes = passed.select(F.explode("filters").alias("filter")).groupBy("filter").count().where("count > 1")
    parts = F.ceil(F.col("count") / PART).cast("int")
    own = F.pmod(F.xxhash64("id"), parts).cast("int")
    dealt = entries.join(sizes, "filter").select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    keys = ["filter", "left", "right"]
    dealt = dealt.select("filter", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "own", "id", "copies", "unit", "filters")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (this, left, right), pieces in groupby(runs(batches, keys), key=lambda r: r[0]):
            group = pa.Table.from_batches([p for _, p in pieces]).combine_chunks().to_batches()[0]
            ids, first = group["id"].to_numpy(), group["own"].to_numpy() == left
            if left != right and (first.all() or not first.any()):
                continue
            side = first if left != right else np.zeros(len(ids), bool)
            lists = np.split(group["filters"].flatten().to_numpy(), group["filters"].offsets.to_numpy()[1:-1] - group["filters"].offsets[0].as_py())
            links, root = compare(vectors(group["unit"]), group["copies"].to_numpy(), side, lists, this, similarity)
            busy = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids[busy], links[busy], ids[root[busy]])], names=["id", "links", "root"])

    found = dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(join, "id bigint, links bigint, root bigint").checkpoint()
    passed.unpersist()
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = (
        distinct.withColumnRenamed("first", "id").join(counts, "id", "left").join(groups, "id", "left")
        .select(F.col("vector").alias("same"), F.coalesce("links", F.lit(0)).alias("links"), "copies", F.coalesce("component", "id").alias("component"))
    )
    plain = whole.withColumn("same", F.when(F.col("id").isNotNull(), F.transform("vector", lambda x: x + 0.0)))
    return plain.join(classes, "same", "left").select(
        "id", F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
