"""Byte-level BPE over whole texts, and the way back.

Texts are cut into pieces without regular expressions: code points are looked up in a table
of classes, and array operations find the boundaries.  A piece is merged once while a
Python worker remembers it.  The byte offset of each token is known from the lengths
of the vocabulary's entries; decoding copies each token's bytes to its offset.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from unspent.llm.memo import Memo

OTHER, LETTER, NUMBER, SPACE = range(4)
#: Bytes of pieces that a worker remembers.
REMEMBERED = 128 << 20


@cache
def classes() -> np.ndarray:
    """The class of every code point, as the tokenizer library's own Unicode tables have it.

    The library leaves out what a pattern doesn't match, so encoding all characters byte by
    byte returns those of a class.
    """
    from tiktoken import Encoding

    table = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([b]): b for b in range(256)}
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        found = bytes(Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={}).encode_ordinary(every))
        table[np.frombuffer(found.decode().encode("utf-32-le"), "<u4")] = kind
    return table


def boundaries(text: str) -> np.ndarray:
    """Where the pieces of a text start, in code points.

    A piece is a contraction ('s 't 're 've 'm 'll 'd), a run of letters, of numbers or of
    other visible characters, each with one blank before it if there is one, or a run of
    white space.  A run of white space before something visible gives up its last
    character, which becomes that one blank or a piece of its own.

    Each character either opens a piece whatever came before (a constant transition) or
    leaves the open piece as it is (the identity).  Such transitions compose associatively,
    and a running maximum of opening positions composes all prefixes at once.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    kind = classes()[points]
    opens = np.ones(n, bool)
    opens[1:] = kind[1:] != kind[:-1]
    last_space = np.zeros(n, bool)
    last_space[:-1] = (kind[:-1] == SPACE) & (kind[1:] != SPACE)
    opens |= last_space
    opens[1:] &= ~(last_space & (points == 0x20))[:-1]
    quotes = np.flatnonzero(points[:-1] == ord("'"))
    if len(quotes):
        positions = np.arange(n)
        piece = np.maximum.accumulate(np.where(opens, positions, 0))
        quotes = quotes[piece[quotes] == quotes]
        after = points[quotes + 1]
        second = np.where(quotes + 2 < n, points[np.minimum(quotes + 2, n - 1)], 0)
        short = np.isin(after, [ord(c) for c in "stmd"])
        long = np.zeros(len(quotes), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (after == ord(a)) & (second == ord(b))
        opens[quotes[short | long] + 1] = False
        ends = np.concatenate([quotes[short] + 2, quotes[long] + 3])
        opens[ends[ends < n]] = True
    return np.flatnonzero(opens)


def pieces(text: str) -> list[str]:
    bounds = [*boundaries(text).tolist(), len(text)]
    return [text[a:b] for a, b in pairwise(bounds)]


class Encoder:
    """Token ids of texts as little-endian 32-bit integers, one remembered piece at a time.

    ``merge`` turns pieces that are new into their ids.
    """

    def __init__(self, merge: Callable[[list[str]], list[bytes]]):
        self._known: Memo[bytes] = Memo(merge, REMEMBERED)

    def __call__(self, text: str | None) -> bytes:
        return b"".join(self._known(pieces(text or "")))


class Vocabulary:
    """Ranks of byte sequences: which pairs merge first, and the ids of the results."""

    def __init__(self, lines: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
        self._flat = np.frombuffer(b"".join(sorted(self.ranks, key=self.ranks.__getitem__)), np.uint8)
        sizes = np.zeros(max(self.ranks.values(), default=-1) + 1, np.int64)
        for token, rank in self.ranks.items():
            sizes[rank] = len(token)
        self._sizes = sizes
        self._starts = np.cumsum(sizes) - sizes

    def merge(self, piece: bytes) -> list[int]:
        """Join the neighbours of lowest rank, the first of equals, until none have a rank."""
        ranks = self.ranks
        whole = ranks.get(piece)
        if whole is not None:
            return [whole]
        if len(piece) > 200:
            return self._merge_long(piece)
        parts = [piece[i : i + 1] for i in range(len(piece))]
        none = len(ranks) + 1
        pairs = [ranks.get(a + b, none) for a, b in pairwise(parts)]
        while pairs:
            best = min(pairs)
            if best == none:
                break
            i = pairs.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
        return [ranks[p] for p in parts]

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same with a heap and linked neighbours, for pieces of any length."""
        import heapq

        ranks, n = self.ranks, len(piece)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pair = lambda i: ranks.get(piece[i : end[end[i]]]) if end[i] < n else None
        heap = [(r, i, end[i], i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, middle, last = heapq.heappop(heap)
            if end[i] != middle or middle >= n or end[middle] != last:
                continue
            end[i], end[middle] = last, -1
            if last < n:
                before[last] = i
            for j in (before[i], i):
                if j >= 0 and (r := pair(j)) is not None:
                    heapq.heappush(heap, (r, j, end[j], end[end[j]]))
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i : end[i]]])
            i = end[i]
        return out

    def merge_all(self, new: list[str]) -> list[bytes]:
        return [np.array(self.merge(p.encode("utf-8", "replace")), "<u4").tobytes() for p in new]

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """The byte at which each token starts, and the length of the whole."""
        return np.concatenate([[0], np.cumsum(self._sizes[ids])])

    def decode(self, ids: np.ndarray, step: int = 1 << 18) -> bytes:
        out = []
        for i in range(0, len(ids), step):
            part = ids[i : i + step]
            offsets = self.offsets(part)
            source = np.repeat(self._starts[part] - offsets[:-1], self._sizes[part]) + np.arange(offsets[-1])
            out.append(self._flat[source].tobytes())
        return b"".join(out)


@lru_cache(maxsize=1)
def _encoder(lines: bytes) -> tuple[Vocabulary, Encoder]:
    """Kept by a Python worker from task to task."""
    vocabulary = Vocabulary(lines)
    return vocabulary, Encoder(vocabulary.merge_all)


def read_vocabulary(path: str | None = None) -> bytes:
    """A rank file, by default that of the folder in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def encoded(spark: SparkSession, lines: bytes, text: Column) -> Column:
    """Token ids of whole texts, as binary little-endian 32-bit integers; NULL counts as empty."""
    shared = spark.sparkContext.broadcast(lines)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _, encoder = _encoder(shared.value)
        for batch in batches:
            yield pa.array([encoder(t.as_py()) for t in batch], pa.binary())

    return encode(text)


def decoded(spark: SparkSession, lines: bytes, ids: Column) -> Column:
    """The bytes that token ids stand for; the inverse of ``encoded``."""
    shared = spark.sparkContext.broadcast(lines)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary, _ = _encoder(shared.value)
        for batch in batches:
            yield pa.array([vocabulary.decode(np.frombuffer(t.as_py() or b"", "<u4")) for t in batch], pa.binary())

    return decode(ids)


def round_trip(spark: SparkSession, lines: bytes, text: Column) -> Column:
    """Token ids and the bytes they decode to, as (ids, decoded), with one vocabulary in memory."""
    shared = spark.sparkContext.broadcast(lines)

    @F.arrow_udf("ids binary, decoded binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary, encoder = _encoder(shared.value)
        for batch in batches:
            ids = pa.array([encoder(t.as_py()) for t in batch], pa.binary())
            decoded = pa.array([vocabulary.decode(np.frombuffer(i.as_buffer(), "<u4")) for i in ids], pa.binary())
            yield pa.StructArray.from_arrays([ids, decoded], names=["ids", "decoded"])

    return encode(text)
