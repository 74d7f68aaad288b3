"""Packing of token sequences into bins of fixed capacity.

Only the number of items of each length matters to a packing, and there are no more lengths
than the capacity.  So Spark counts lengths, a plan is made for the counts, and every item
looks up its place by its length and its number among the items of that length.  The plan
does not grow with the number of items.

The plan follows the linear grouping scheme.  Large lengths are sorted and split into groups
of equal numbers; each group counts as its longest member.  For these few sizes a linear
program finds how often to use which configuration (sizes that fit a bin together).  The
real lengths then take the places of their group, and all other items, longest first, go to
the bins they fit best.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unspent.llm.byte_bpe import Encoder
from unspent.llm.numbering import numbered

#: Groups of large lengths in the linear program.
GROUPS = 96
#: Lengths above this part of a bin are large, so that a bin holds three of them at most.
LARGE = 4
BUCKETS = 256


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Configurations (a column each) and how often to use them, in the fewest bins.

    Column generation: simplex steps on a basis of as many configurations as sizes; each
    step adds the configuration worth most at the current prices, until none is worth more
    than the bin it takes.  Every basis on the way is a valid packing.  Needs
    ``sizes > capacity / 4``.
    """
    k = len(sizes)
    basis = np.diag((capacity // sizes).astype(float))
    use = demand / np.diag(basis)
    fits = np.add.outer(sizes, sizes)
    for _ in range(40 * k):
        prices = np.linalg.solve(basis.T, np.ones(k))
        # the best single size for each room, then the best pair with its rest filled
        best = np.zeros(capacity + 1)
        which = np.full(capacity + 1, -1)
        for g in np.argsort(sizes, kind="stable"):
            if prices[g] > best[sizes[g]]:
                best[sizes[g] :], which[sizes[g] :] = prices[g], g
        rest = np.maximum(capacity - fits, 0)
        pair = np.where(fits <= capacity, np.add.outer(prices, prices) + best[rest], -1)
        a, b = np.unravel_index(np.argmax(pair), pair.shape)
        members = [int(a), int(b), int(which[rest[a, b]])] if pair[a, b] > best[capacity] else [int(which[capacity])]
        worth = max(pair[a, b], best[capacity])
        if worth <= 1 + 1e-7:
            break
        column = np.bincount([m for m in members if m >= 0], minlength=k).astype(float)
        direction = np.linalg.solve(basis, column)
        steps = np.where(direction > 1e-9, use / np.maximum(direction, 1e-9), np.inf)
        leaving = int(np.argmin(steps))
        step = steps[leaving]
        use = np.maximum(use - step * direction, 0)
        use[leaving] = step
        basis[:, leaving] = column
    return basis.astype(int), use


@dataclass
class Plan:
    """Where the items of each length go.

    ``segments[length]`` lists (first item number, first bin, offset): items from that number
    on go to consecutive bins at that offset, until the next segment starts.
    """

    capacity: int
    bins: int = 0
    segments: dict[int, list[tuple[int, int, int]]] = field(default_factory=dict)
    _given: dict[int, int] = field(default_factory=dict)
    _rooms: dict[int, list[tuple[int, int]]] = field(default_factory=dict)

    def put(self, length: int, first: int, count: int, room: int) -> None:
        """One item of this length into each of ``count`` bins that have ``room`` left."""
        number = self._given.get(length, 0)
        self.segments.setdefault(length, []).append((number, first, self.capacity - room))
        self._given[length] = number + count

    def open(self, count: int) -> int:
        self.bins += count
        return self.bins - count

    def keep(self, first: int, count: int, room: int) -> None:
        if count and room:
            self._rooms.setdefault(room, []).append((first, count))

    def fill(self, configuration: list[int], times: int, groups: list[list[list[int]]]) -> None:
        """Use a configuration: each place takes the next items of its group, largest first."""
        runs = [(self.open(times), times, self.capacity)]
        for group in configuration:
            items, after = groups[group], []
            for first, count, room in runs:
                while count and items:
                    length, left = items[0]
                    n = min(count, left)
                    self.put(length, first, n, room)
                    after.append((first, n, room - length))
                    first, count = first + n, count - n
                    items[0][1] -= n
                    if not items[0][1]:
                        items.pop(0)
                if count:
                    after.append((first, count, room))
            runs = after
        for run in runs:
            self.keep(*run)

    def best_fit(self, length: int, count: int) -> None:
        """Items into the bins with the least room that holds them; new bins when none does."""
        while count:
            room = min((r for r in self._rooms if r >= length), default=0)
            each = (room or self.capacity) // length
            if not room:
                n = -(-count // each)
                self.keep(self.open(n), n, self.capacity)
                continue
            first, n = self._rooms[room].pop()
            each = min(each, count)
            used = min(n, count // each)
            for i in range(each):
                self.put(length, first, used, room - i * length)
            self.keep(first, used, room - each * length)
            self.keep(first + used, n - used, room)
            if not self._rooms[room]:
                del self._rooms[room]
            count -= each * used


def planned(counts: dict[int, int], capacity: int) -> Plan:
    """A packing of ``counts[length]`` items of each length from 1 to ``capacity``."""
    plan = Plan(capacity)
    left = dict(counts)
    large = sorted((length for length in counts if capacity // LARGE < length < capacity), reverse=True)
    total = sum(counts[length] for length in large)
    if total:
        quota = -(-total // GROUPS)
        groups: list[list[list[int]]] = [[]]
        room = quota
        for length in large:
            n = counts[length]
            while n:
                if not room:
                    groups.append([])
                    room = quota
                take = min(n, room)
                groups[-1].append([length, take])
                n, room = n - take, room - take
        sizes = np.array([g[0][0] for g in groups])
        demand = np.array([sum(n for _, n in g) for g in groups], dtype=float)
        columns, use = configurations(sizes, demand, capacity)
        for column, times in zip(columns.T, np.floor(use + 1e-6).astype(int), strict=True):
            if times:
                plan.fill([g for g, n in enumerate(column) for _ in range(n)], int(times), groups)
        left |= {length: counts[length] - plan._given.get(length, 0) for length in large}
    for length in sorted(left, reverse=True):
        plan.best_fit(length, left[length])
    return plan


def packed(items: DataFrame, key: str, length: str, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to items whose length is from 1 to ``capacity``.

    ``items`` is read twice and must not change in between: pass stored rows.  Bins are
    filled from offset 0 without gaps.  Columns of ``items`` named like the added ones are
    replaced.
    """
    counts = {r[length]: r["count"] for r in items.groupBy(length).count().collect()}
    plan = planned(counts, capacity)
    shared = items.sparkSession.sparkContext.broadcast(
        {n: np.array(segments, np.int64) for n, segments in plan.segments.items()}
    )

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        lengths, numbers = lengths.to_numpy(zero_copy_only=False), numbers.to_numpy(zero_copy_only=False)
        out = np.zeros((2, len(lengths)), np.int64)
        for n in np.unique(lengths):
            rows = np.flatnonzero(lengths == n)
            segments = shared.value[int(n)]
            found = segments[np.searchsorted(segments[:, 0], numbers[rows], side="right") - 1]
            out[0, rows] = found[:, 1] + numbers[rows] - found[:, 0]
            out[1, rows] = found[:, 2]
        return pa.StructArray.from_arrays([pa.array(out[0]), pa.array(out[1])], names=["sequence_id", "offset"])

    rows = items.drop("sequence_id", "offset").select(F.struct("*").alias("item"), F.col(key).alias("key"), F.col(length).alias("length"))
    rows = numbered(rows, "key", BUCKETS, group=["length"], to="number")
    return rows.withColumn("place", place("length", "number")).select("item.*", "place.sequence_id", "place.offset")


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """Kept by a Python worker from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True

    def merge(new: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(new, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    return Encoder(merge)


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer definition, by default the byte-level one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def token_ids(spark: SparkSession, definition: str, text: Column) -> Column:
    """Token ids of whole texts as binary little-endian 32-bit integers; NULL counts as empty.

    For byte-level BPE tokenizers, whose pieces can be tokenized one by one.  Names of special
    tokens inside a text are plain text.
    """
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(shared.value)
        for batch in batches:
            yield pa.array([encoder(t.as_py()) for t in batch], pa.binary())

    return encode(text)


def cut(docs: DataFrame, key: str, ids: str, capacity: int, end: int = 0) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens, each document closed by ``end``.

    Only longer documents are cut; their first piece takes what the full ones leave.  Gives
    (key, piece, start, length, ids).
    """
    closed = F.concat(F.col(ids), F.lit(end.to_bytes(4, "little")))
    total = (F.length("closed") / 4).cast("long")
    first = (total - 1) % capacity + 1
    pieces = docs.select(key, closed.alias("closed")).select(
        key, "closed", first.alias("first"), F.posexplode(F.sequence(F.lit(0), total - first, F.lit(capacity))).alias("piece", "full")
    )
    start = F.when(F.col("piece") == 0, 0).otherwise(F.col("full") - capacity + F.col("first"))
    length = F.when(F.col("piece") == 0, F.col("first")).otherwise(F.lit(capacity))
    return pieces.select(key, "piece", start.cast("long").alias("start"), length.cast("long").alias("length"), "closed").select(
        key, "piece", "start", "length",
        F.substring("closed", F.col("start").cast("int") * 4 + 1, F.col("length").cast("int") * 4).alias("ids"),
    )
