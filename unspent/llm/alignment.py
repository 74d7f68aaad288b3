"""Which tokens of two tokenizers stand for the same bytes of a text.

One tokenizer is byte-level BPE, the other splits into word pieces and falls back to single
bytes.  Both report the characters that each token covers; where tokens of both end at the
same character, the text is cut.  A character may be spread over several tokens, so inside
such a stretch the decoded bytes of the tokens are laid side by side and cut again wherever
both sides end at the same byte.  The groups between cuts link their tokens.

Neither tokenizer joins a blank to what stands before it.  So texts are taken apart at single
blanks, and of many texts at a time each different part is tokenized once.

How many documents link a pair of tokens is a matter of the whole corpus.  Documents are
handled in chunks of a bounded number of links.  A chunk lists its different pairs once;
Spark adds up the lists, and each chunk gets back the totals of its own pairs.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import chain, groupby, islice, pairwise
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unspent.llm.batches import text_blocks
from unspent.sources.checkpoints import ensure_checkpoint_folder

#: Linked pairs, counted once a document, after which a chunk is closed.
CHUNK = 2_000_000
#: Characters of text whose different parts are tokenized at once.
STEP = 1 << 23
#: Parts that are handed to a tokenizer at once.
TEXTS = 10_000
#: Parts that are laid side by side at once.
PARTS = 200_000
#: Links of a group above which its pairs are counted before they are laid out.
LONG = 1_000
#: A blank that follows something visible and isn't the end of the text.
CUT = re.compile(r" (?<=\S )(?=.)", re.DOTALL)


class Tokenizers(NamedTuple):
    """A byte-level BPE definition (JSON) and a piece model with byte fallback."""

    bytes_level: str
    pieces: bytes


def read_tokenizers(folder: str | None = None) -> Tokenizers:
    """Both files from a folder, by default that in ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return Tokenizers(a.read(), b.read())


@cache
def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes take U+0100 and on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Side(NamedTuple):
    """One tokenizer's ids for many parts of texts, laid end to end.

    ``ends`` are bytes from the start of each token's part; part i has the tokens from
    ``stops[i]`` up to ``stops[i + 1]``.
    """

    ids: np.ndarray
    ends: np.ndarray
    stops: np.ndarray

    def of(self, parts: np.ndarray) -> Side:
        """The same for a sequence of these parts, as one text."""
        first, counts = self.stops[parts], np.diff(self.stops)[parts]
        stops = np.r_[0, np.cumsum(counts)]
        at = np.arange(stops[-1]) + np.repeat(first - stops[:-1], counts)
        lengths = self.ends[first + counts - 1]
        return Side(self.ids[at], self.ends[at] + np.repeat(np.cumsum(lengths) - lengths, counts), stops)

    @staticmethod
    def joined(sides: list[Side]) -> Side:
        ids, ends, stops = zip(*sides, strict=True)
        return Side(np.concatenate(ids), np.concatenate(ends), np.r_[0, np.cumsum(np.concatenate([np.diff(s) for s in stops]))])


class Document(NamedTuple):
    """Numbers of tokens (left, right), groups and links; the groups as text; the different
    linked pairs, in order, and how often each is linked."""

    sizes: tuple[int, int, int, int]
    groups: str
    pairs: np.ndarray
    times: np.ndarray


NOTHING = Document((0, 0, 0, 0), "", np.zeros(0, np.int64), np.zeros(0, np.int64))


def byte_ends(spans: np.ndarray, own: np.ndarray, starts: np.ndarray, bytes_before: np.ndarray, decoded: np.ndarray) -> np.ndarray:
    """The byte of its text at which each token ends.

    ``spans`` are the characters that tokens of the text ``own`` cover, ``starts`` the first
    characters of the texts among all of them and ``bytes_before`` the bytes before each
    character.  Where a token ends with a character, its span tells the byte.  Of tokens inside
    a character, all report it or all but the last report nothing; there ``decoded`` counts,
    the bytes that the text's tokens decode to so far.
    """
    begin, end = spans.T + starts[own]
    after = np.r_[begin[1:], end[-1:]]
    return np.where((begin < end) & (end <= after), bytes_before[end] - bytes_before[starts[own]], decoded)


class Aligner:
    def __init__(self, tokenizers: Tokenizers):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on each core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._left = Tokenizer.from_str(tokenizers.bytes_level)
        self._left.encode_special_tokens = True
        self._right = SentencePieceProcessor(model_proto=tokenizers.pieces)
        letters = byte_letters()
        names = self._left.get_vocab(with_added_tokens=False)
        self.left_bytes = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            self.left_bytes[i] = bytes(map(letters.__getitem__, name))
        self.right_bytes = [self._piece_bytes(i) for i in range(self._right.get_piece_size())]
        # Each id as text, followed by what can stand behind it.
        self._written = [f"{i}{mark}" for i in range(max(len(self.left_bytes), len(self.right_bytes))) for mark in ",|;"]

    def _piece_bytes(self, i: int) -> bytes:
        piece = self._right.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._right.is_byte(i) else piece.replace("▁", " ").encode()

    def ids(self, text: str) -> tuple[list[int], list[int]]:
        """The ids of both tokenizers for a text behind a blank."""
        return self._left.encode(" " + text, add_special_tokens=False).ids, self._right.encode(text)

    def _ids_and_spans(self, texts: list[str], spaced: list[str]) -> Iterator[tuple[list[list[int]], np.ndarray | None]]:
        """Each tokenizer's ids for each text, and the characters that every token covers.

        In ASCII texts a token covers as many characters as it has bytes, so spans aren't asked for.
        """
        if spaced[0].isascii():
            yield [e.ids for e in self._left.encode_batch_fast(spaced, add_special_tokens=False)], None
            yield self._right.encode(texts, num_threads=1), None
            return
        flat = lambda spans: np.fromiter(chain.from_iterable(chain.from_iterable(spans)), np.int64).reshape(-1, 2)
        left = self._left.encode_batch(spaced, add_special_tokens=False)
        yield [e.ids for e in left], flat(e.offsets for e in left)
        right = self._right.encode(texts, return_type="offset_mapping", num_threads=1)  # puts the blank there itself
        yield [e["ids"] for e in right], flat(e["offsets"] for e in right) + 1

    def _tokenized(self, parts: list[str], together: int = 100) -> tuple[Side, Side, np.ndarray]:
        """Both sides of parts behind a blank, and whether both tokenizers keep each part as it is.

        The parts are all ASCII or all not.  Tokenizers get some ``together``, as they would
        stand in a text.
        """
        lines: list[list[str]] = []
        for part in parts:
            if not lines or len(lines[-1]) == together or lines[-1][-1][-1].isspace():
                lines.append([])
            lines[-1].append(part)
        texts = [" ".join(line) for line in lines]
        spaced = [" " + t for t in texts]
        whole = "".join(spaced)
        points = np.frombuffer(whole.encode("utf-32-le", "replace"), "<u4")
        bytes_before = np.r_[0, np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))]
        starts = np.r_[0, np.cumsum([len(t) for t in spaced])]
        edges = bytes_before[starts]
        part_edges = bytes_before[np.r_[0, np.cumsum([len(p) + 1 for p in parts])]]
        raw = whole.encode("utf-8", "replace")
        sides, same = [], np.ones(len(texts), bool)
        for (ids, spans), decoded in zip(self._ids_and_spans(texts, spaced), (self.left_bytes, self.right_bytes), strict=True):
            stops = np.r_[0, np.cumsum([len(i) for i in ids])]
            flat = list(chain.from_iterable(ids))
            tokens = [decoded[i] for i in flat]
            if b"".join(tokens) != raw:
                same &= [b"".join(tokens[a:b]) == raw[c:d] for a, b, c, d in zip(stops, stops[1:], edges, edges[1:])]
                if together > 1 and not same.all():
                    return self._tokenized(parts, 1)  # to tell which part it is
            ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)))
            own = np.repeat(np.arange(len(texts)), np.diff(stops))
            ends -= np.r_[0, ends][stops[own]]
            if spans is not None:
                ends = byte_ends(spans, own, starts, bytes_before, ends)
            if together > 1:
                ends += edges[own]
                stops = np.searchsorted(ends, part_edges, side="right")
                ends -= np.repeat(part_edges[:-1], np.diff(stops))
            sides.append(Side(np.array(flat, np.int64), ends, stops))
        return *sides, np.repeat(same, [len(line) for line in lines])

    def _tokenized_all(self, texts: list[str]) -> tuple[Side, Side, np.ndarray]:
        """The same for texts of which those in ASCII come last, a bounded number at a time."""
        found = []
        for _, group in groupby(texts, key=str.isascii):
            while some := list(islice(group, TEXTS)):
                found.append(self._tokenized(some))
        left, right, same = zip(*found, strict=True)
        return Side.joined(left), Side.joined(right), np.concatenate(same)

    def __call__(self, texts: list[str | None]) -> Iterator[Document]:
        """Aligned texts; NULL, an empty text and one that a tokenizer changes have no tokens."""
        cut = [CUT.split(t) if t else [] for t in texts]
        numbers = {part: i for i, part in enumerate(sorted(set(chain.from_iterable(cut)), key=str.isascii))}
        if not numbers:
            yield from (NOTHING for _ in texts)
            return
        left, right, same = self._tokenized_all(list(numbers))
        parts = [np.fromiter(map(numbers.__getitem__, c), np.int64, len(c)) for c in cut]
        parts = [p if same[p].all() else p[:0] for p in parts]
        sizes = np.cumsum([len(p) for p in parts])
        for block in np.split(np.arange(len(parts)), np.flatnonzero(np.diff(sizes // PARTS)) + 1):
            yield from self._aligned(left, right, [parts[i] for i in block])

    def _aligned(self, left: Side, right: Side, texts: list[np.ndarray]) -> Iterator[Document]:
        """Documents from the numbers of their parts."""
        sizes = np.cumsum([len(t) for t in texts])
        if not sizes[-1]:
            yield from (NOTHING for _ in texts)
            return
        parts = np.concatenate(texts)
        a, a_ends, a_stops = left.of(parts)
        b, b_ends, _ = right.of(parts)
        # Groups end where tokens of both sides do.
        at = np.searchsorted(b_ends, a_ends)
        shared = np.flatnonzero(b_ends[at] == a_ends)
        p, q = np.r_[0, shared + 1], np.r_[0, at[shared] + 1]
        of_text = np.r_[0, np.searchsorted(p, a_stops[sizes])]
        links = np.r_[0, np.cumsum(np.diff(p) * np.diff(q))]
        text = self._text(a, b, p, q)
        for g, h in pairwise(of_text):
            pairs, times = linked(a, b, p[g : h + 1], q[g : h + 1])
            groups = "".join(map(self._written.__getitem__, text[p[g] + q[g] : p[h] + q[h]].tolist()))
            yield Document((p[h] - p[g], q[h] - q[g], h - g, links[h] - links[g]), groups[:-1], pairs, times)

    @staticmethod
    def _text(a: np.ndarray, b: np.ndarray, p: np.ndarray, q: np.ndarray) -> np.ndarray:
        """For both sides' ids, group by group, where they stand in ``_written``."""
        out = np.empty(len(a) + len(b), np.int64)
        x = np.arange(len(a)) + np.repeat(q[:-1], np.diff(p))
        y = np.arange(len(b)) + np.repeat(p[1:], np.diff(q))
        out[x], out[y] = a * 3, b * 3
        out[x[p[1:] - 1]] += 1
        out[y[q[1:] - 1]] += 2
        return out


def linked(a: np.ndarray, b: np.ndarray, p: np.ndarray, q: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different pairs that groups link, in order, and how often.

    Group i holds ``a[p[i]:p[i + 1]]`` and ``b[q[i]:q[i + 1]]``.  A pair is one integer with
    the left id in its upper half.
    """
    m, n = np.diff(p), np.diff(q)
    links = m * n
    # A long group repeats few pairs, so those are counted before they are laid out.
    long = np.flatnonzero(links > LONG)
    links[long] = 0
    group = np.repeat(np.arange(len(links)), links)
    number = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
    pairs = [a[p[group] + number // n[group]] << 32 | b[q[group] + number % n[group]]]
    times = [np.ones(len(group), np.int64)]
    for g in long:
        (x, i), (y, j) = (np.unique(ids, return_counts=True) for ids in (a[p[g] : p[g + 1]], b[q[g] : q[g + 1]]))
        pairs.append((x[:, None] << 32 | y).reshape(-1))
        times.append(np.multiply.outer(i, j).reshape(-1))
    every, number = np.concatenate(pairs), np.concatenate(times)
    order = np.argsort(every)
    every = every[order]
    starts = np.flatnonzero(np.diff(every, prepend=-1))
    return every[starts], np.add.reduceat(number[order], starts) if len(starts) else number


@lru_cache(maxsize=1)
def _aligner(tokenizers: Tokenizers) -> Aligner:
    """Kept by a Python worker from task to task."""
    return Aligner(tokenizers)


def token_groups(spark: SparkSession, tokenizers: Tokenizers, text: Column) -> Column:
    """The groups of whole texts as text: ``a1,a2|b1;a3|b2,b3`` lists the ids of each side.

    Empty for texts that are NULL or empty or that a tokenizer changes.
    """
    shared = spark.sparkContext.broadcast(tokenizers)

    @F.arrow_udf("string")
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = _aligner(shared.value)
        for batch in batches:
            yield pa.array([groups for texts in text_blocks(batch, STEP) for _, groups, _, _ in aligner(texts)], pa.string())

    return align(text)


DOCUMENT = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"


def chunks(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Aligned documents of (id, text), many to a row.

    ``pairs`` are the chunk's different pairs and ``documents`` how many of its documents
    link each.  ``links`` packs the number of pairs of each document, their positions in
    ``pairs`` and how often each is linked.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)
    id_type = docs.schema["id"].dataType.simpleString()

    def close(number: int, rows: list[tuple]) -> pa.RecordBatch:
        ids, sizes, digests, pairs, times = zip(*rows, strict=True)
        names, at, held = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
        packed = np.concatenate([[len(rows)], [len(p) for p in pairs], at, *times]).astype(np.int64)
        columns = [*np.array(sizes).T, pa.array(digests, pa.string())]
        described = pa.StructArray.from_arrays([pa.array(ids), *map(pa.array, columns)], names=["id", *[c.split()[0] for c in DOCUMENT.split(", ")]])
        # Bytes of equal weight lie together, most of them zero.
        compressed = zstandard.ZstdCompressor(level=3).compress(packed.view(np.uint8).reshape(-1, 8).T.tobytes())
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), one(pa.array(names)), one(pa.array(held)), one(described), pa.array([compressed], pa.binary())],
            names=["chunk", "pairs", "documents", "docs", "links"],
        )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(shared.value)
        number = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []
        size = 0
        for batch in batches:
            found = chain.from_iterable(map(aligner, text_blocks(batch["text"], STEP)))
            for key, (sizes, groups, pairs, times) in zip(batch["id"], found, strict=True):
                digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
                rows.append((key, sizes, digest, pairs, times))
                size += len(pairs) + 1
                if size > CHUNK:
                    yield close(number, rows)
                    number, rows, size = number + 1, [], 0
        if rows:
            yield close(number, rows)

    schema = f"chunk bigint, pairs array<bigint>, documents array<bigint>, docs array<struct<id {id_type}, {DOCUMENT}>>, links binary"
    return docs.select("id", "text").mapInArrow(align, schema)


def unpacked(links: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ends of each document's pairs, the pairs' positions and how often each is linked."""
    flat = np.frombuffer(zstandard.ZstdDecompressor().decompress(links), np.uint8)
    flat = np.ascontiguousarray(flat.reshape(8, -1).T).reshape(-1).view(np.int64)
    n = flat[0]
    at, times = np.split(flat[n + 1 :], 2)
    return np.cumsum(flat[1 : n + 1]), at, times


def aligned(docs: DataFrame, tokenizers: Tokenizers, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, and how usual that is.

    Gives (key, n_a, n_b, n_groups, n_links, groups_sha256, n_best, count_sum).  A pair's count
    is the number of documents that link it.  ``count_sum`` adds up the counts of a document's
    links; ``n_best`` counts links whose pair is the most frequent one of its left token, ties
    included.  Texts that are NULL or empty or that a tokenizer changes have no tokens.
    Every row of ``docs`` is in the result once.
    """
    spark = docs.sparkSession
    folder = f"{ensure_checkpoint_folder(spark)}/alignment-{uuid4().hex}"
    chunks(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), tokenizers).write.parquet(folder)
    stored = spark.read.parquet(folder)
    held = stored.select("chunk", F.explode(F.arrays_zip("pairs", "documents")).alias("held")).select("chunk", F.col("held.pairs").alias("pair"), "held.documents")
    counts = held.groupBy("pair").agg(F.sum("documents").alias("count"))
    usual = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = counts.select("pair", "count", (F.col("count") == usual).alias("best"))
    known = held.select("chunk", "pair").join(counts, "pair")

    def weigh(documents: pa.Table, known: pa.Table) -> pa.Table:
        rows = documents.combine_chunks()
        stops, at, times = unpacked(rows["links"][0].as_py())
        order = np.argsort(known["pair"].to_numpy())
        described = rows["docs"].chunk(0).flatten()
        columns = dict(zip([f.name for f in described.type], described.flatten(), strict=True))
        for name, of in (("n_best", "best"), ("count_sum", "count")):
            total = np.r_[0, np.cumsum(known[of].to_numpy()[order][at] * times)]
            columns[name] = pa.array(total[stops] - total[np.r_[0, stops[:-1]]], pa.int64())
        return pa.table(columns)

    id_type = docs.schema[key].dataType.simpleString()
    found = stored.select(F.col("chunk").alias("number"), "docs", "links").groupBy("number").cogroup(known.groupBy("chunk"))
    return found.applyInArrow(weigh, f"id {id_type}, {DOCUMENT}, n_best bigint, count_sum bigint").withColumnRenamed("id", key)
