"""Near-duplicate texts by SimHash fingerprints and a self-join of their binary trie.

Two fingerprints are linked when they differ in few bits.  The join walks pairs of trie
nodes together, adds up the bits in which their paths differ, and drops a pair as soon as
the sum exceeds the budget.

To begin below the root, fingerprints are also entered with their bits rotated: when k bits
may differ, one of k + 1 equal blocks of bits agrees in any linked pair, so in one rotation
both lie under the same node of that depth.  Those nodes are dealt out over the cluster.
Where one holds too many fingerprints for a task, it is opened into pairs of nodes further
down, which are dealt out again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unspent.llm.components import components, forest

BITS = 64
#: Bits by which a crowded pair of nodes is opened at a time.
STEP = 8
#: Fingerprints that a task joins at once.
CROWD = 100_000
#: Node pairs that a task walks at once.
WALK = 1_000_000


def fingerprint(text: str | None, shingle: int, step: int = 1 << 16) -> int:
    """Bit i is set when it is set in over half of the hashes of the text's word shingles.

    Words are separated by ASCII white space and A-Z counts as a-z.  A shorter text is one
    shingle; a text without words has the fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts, ends = (ends - np.fromiter(map(len, words), np.int64, len(words)) - 1), ends - 1
    n = max(1, len(words) - shingle + 1)
    slices = map(slice, starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, slices), repeat(42)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, step):
        ones += np.unpackbits(hashes[i : i + step].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprinted(text: Column, shingle: int) -> Column:
    """Fingerprints of whole texts as signed 64-bit integers."""

    @F.arrow_udf("bigint")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.array([fingerprint(t.as_py(), shingle) for t in batch], np.uint64).view(np.int64))

    return compute(text)


def trie_links(bits: np.ndarray, groups: np.ndarray, side: np.ndarray, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of linked fingerprints within each group, some links at a time.

    Rows are sorted by group, side and bits.  Rows on side 0 are joined with each other, rows
    on side 1 with those on side 2 of their group.  A trie node is a range of rows; the rows with
    the next bit unset come first in it, so counting set bits finds where it splits.
    """
    n = len(bits)
    ones = np.zeros((BITS, n + 1), np.int32)
    for i in range(BITS):
        np.cumsum((bits >> np.uint64(BITS - 1 - i)) & np.uint64(1), out=ones[i, 1:])
    if not n:
        return
    starts = np.flatnonzero(np.r_[True, (groups[1:] != groups[:-1]) | (side[1:] != side[:-1])])
    ends = np.r_[starts[1:], n]
    own = np.flatnonzero(side[starts] == 0)
    pair = np.flatnonzero((side[starts[:-1]] == 1) & (groups[starts[1:]] == groups[starts[:-1]]))
    a, b = np.r_[own, pair], np.r_[own, pair + 1]
    # columns: range of the first node, range of the second node, differing bits so far
    stack = [(0, np.stack([starts[a], ends[a], starts[b], ends[b], np.zeros(len(a), int)]))]
    while stack:
        level, nodes = stack.pop()
        if nodes.shape[1] > WALK:
            half = nodes.shape[1] // 2
            stack += [(level, nodes[:, :half]), (level, nodes[:, half:])]
            continue
        a0, a1, b0, b1, differ = nodes
        same = a0 == b0
        leaves = (a1 - a0 == 1) & (b1 - b0 == 1)
        if level == BITS:
            leaves[:] = True
        x, y = a0[leaves & ~same], b0[leaves & ~same]
        near = np.bitwise_count(bits[x] ^ bits[y]) <= budget
        if near.any():
            yield x[near], y[near]
        a0, a1, b0, b1, differ = nodes[:, ~leaves]
        if not len(a0):
            continue
        same = a0 == b0
        count = ones[level]
        am, bm = a1 - (count[a1] - count[a0]), b1 - (count[b1] - count[b0])
        children = [
            np.stack([a0, am, b0, bm, differ]),
            np.stack([am, a1, bm, b1, differ]),
            np.stack([a0, am, bm, b1, differ + 1]),
            np.stack([am, a1, b0, bm, differ + 1])[:, ~same],
        ]
        below = np.concatenate(children, axis=1)
        below = below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= budget)]
        stack.append((level + 1, below))


def node_pairs(distinct: DataFrame, budget: int) -> DataFrame:
    """Fingerprints under every pair of trie nodes to be joined: (rotation, a, b, side, bits, id).

    ``a`` and ``b`` are the paths of the two nodes; for one node joined with itself they are
    equal and ``side`` is 0, otherwise it is 1 or 2.
    """
    block = BITS // (budget + 1)
    masks = [m for m in range(1 << STEP) if m.bit_count() <= budget]
    rotated = lambda r: F.col("bits") if not r else F.shiftleft("bits", r).bitwiseOR(F.shiftrightunsigned("bits", BITS - r))
    entries = F.array(*[F.struct(F.lit(i).alias("rotation"), rotated(i * block).alias("bits")) for i in range(budget + 1)])
    rows = distinct.select("id", F.explode(entries).alias("e")).select("id", "e.*")
    path = F.shiftrightunsigned("bits", BITS - block)
    rows = rows.select("rotation", path.alias("a"), path.alias("b"), F.lit(0).alias("side"), "bits", "id")
    done: DataFrame | None = None
    depth = block
    nodes = ["rotation", "a", "b"]
    while True:
        crowded = rows.groupBy(*nodes).count().where(F.col("count") > CROWD).select(*nodes).checkpoint()
        if depth + STEP > BITS or crowded.isEmpty():
            return rows if done is None else done.union(rows)
        fits = rows.join(crowded, nodes, "left_anti")
        done = fits if done is None else done.union(fits)
        child = F.shiftrightunsigned("bits", BITS - depth - STEP).bitwiseAND((1 << STEP) - 1)
        own = rows.join(crowded, nodes).select("*", child.alias("child"), F.explode(F.array(*map(F.lit, masks))).alias("mask"))
        other = F.col("child").bitwiseXOR(F.col("mask"))
        # Within one node a pair of children is met from both ends and kept in one order.
        second = F.when(F.col("side") == 0, F.col("child") > other).otherwise(F.col("side") == 2)
        down = lambda node, c: F.shiftleft(node, STEP).bitwiseOR(c)
        rows = own.select(
            "rotation",
            down(F.col("a"), F.when(second, other).otherwise(F.col("child"))).alias("a"),
            down(F.col("b"), F.when(second, F.col("child")).otherwise(other)).alias("b"),
            F.when((F.col("side") == 0) & (F.col("mask") == 0), 0).when(second, 2).otherwise(1).alias("side"),
            "bits",
            "id",
        ).where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= budget)
        rows = rows.checkpoint()
        depth += STEP


def linked(distinct: DataFrame, budget: int) -> DataFrame:
    """Links (a, b) that connect the same fingerprints as all pairs within ``budget`` bits.

    ``distinct`` has (bits, id), each fingerprint once.  Many fingerprints close to each
    other have far more pairs than needed; each task returns a spanning forest.
    """
    nodes = ["rotation", "a", "b"]
    unsigned = F.col("bits").bitwiseXOR(F.lit(-(1 << (BITS - 1))))
    rows = node_pairs(distinct, budget).repartition(*nodes).sortWithinPartitions(*nodes, "side", unsigned)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(part: pa.Table) -> pa.RecordBatch:
            bits = part["bits"].to_numpy().view(np.uint64)
            keys = [part[k].to_numpy() for k in nodes]
            change = np.zeros(len(bits), np.int64)
            for k in keys:
                change[1:] |= k[1:] != k[:-1]
            ids = part["id"].to_numpy()
            root = np.arange(len(bits))
            for x, y in trie_links(bits, np.cumsum(change), part["side"].to_numpy(), budget):
                parents = np.flatnonzero(root != np.arange(len(bits)))
                root = forest(np.r_[x, parents], np.r_[y, root[parents]], len(bits))
            moved = np.flatnonzero(root != np.arange(len(bits)))
            return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], names=["a", "b"])

        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            size += batch.num_rows
            if size < CROWD:
                continue
            # The last pair of nodes may go on in the next batch.
            part = pa.Table.from_batches(held)
            last = np.ones(size, bool)
            for k in nodes:
                column = part[k].to_numpy()
                last &= column == column[-1]
            cut = size - int(last.sum())
            if cut:
                yield links(part.slice(0, cut))
                held, size = part.slice(cut).to_batches(), size - cut
        if held:
            yield links(pa.Table.from_batches(held))

    return rows.mapInArrow(join, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, key: str, text: str, shingle: int = 3, budget: int = 3) -> DataFrame:
    """(key, bits, component_id): fingerprints, and the smallest key reachable over links.

    Every row of ``docs`` is in the result once.  Equal fingerprints are linked, those of
    texts without words too, and are joined as one.  Rows with a NULL key are
    members of their texts' components, but name none.
    """
    found = docs.select(F.col(key).alias("id"), fingerprinted(F.col(text), shingle).alias("bits")).checkpoint()
    distinct = found.groupBy("bits").agg(F.min("id").alias("id")).where("id is not null").checkpoint()
    groups = components(linked(distinct, budget))
    names = distinct.join(groups, "id", "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    return found.join(names, "bits", "left").select(F.col("id").alias(key), "bits", "component_id")
