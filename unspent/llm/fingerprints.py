"""Fingerprints of texts that tell how much two texts have in common.

A text is parsed into phrases, these into phrases of phrases, and so on.  Where a phrase
starts is decided by deterministic coin tossing on a few neighbours, so a passage is parsed
the same way wherever it stands, but for its edges (locally consistent parsing).  A phrase's
name is a hash of the names in it; equal passages share the names inside them.

The fingerprint keeps, for each of ``CELLS`` hash functions, one byte made of the smallest hash
of a text's names.  Two texts agree in a cell about as often as a name of either is a name of
both.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from unspent.llm.batches import text_blocks

CELLS = 128
#: Names count from this level of phrases on; those below are too short to tell texts apart.
LEVEL = 2
#: Characters that are parsed at once.
STEP = 1 << 17

MIX = np.uint32(0x9E3779B1)
#: An odd number for each place in a phrase and for each cell.
PLACES, MULTIPLIERS = np.random.default_rng(1).integers(0, 2**31, (2, CELLS), np.uint32) * np.uint32(2) + np.uint32(1)


def toss(left: np.ndarray, own: np.ndarray) -> np.ndarray:
    """A small number for each name: the lowest bit in which it differs from its left neighbour,
    and that bit's value.  Where neighbours differ, so do their numbers."""
    differ = left ^ own
    lowest = differ & -differ
    return (np.bitwise_count(lowest - differ.dtype.type(1)) << np.uint8(1)) | ((own & lowest) != 0)


#: The toss for all pairs of numbers that tossing names can give: 64 for names of 32 bits.
AGAIN = toss(*np.mgrid[0:64, 0:64].astype(np.uint8)).reshape(-1)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint32(16))) * MIX
    x ^= x >> np.uint32(15)
    return x


def phrases(names: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The next level: names of phrases, and where each text starts among them.

    Repeats of one name are joined first, so that neighbours differ.  A phrase starts at each
    text's start and where a tossed number is larger than both neighbours'.
    """
    new = np.ones(len(names), bool)
    np.not_equal(names[1:], names[:-1], out=new[1:])
    new[starts] = True
    at = np.flatnonzero(new)
    if len(at) < len(names):
        repeats = np.diff(at, append=len(names)).astype(np.uint32) - np.uint32(1)
        starts = np.searchsorted(at, starts)
        names = names[at] + repeats * MIX
    coins = np.zeros(len(names), np.uint8)
    coins[1:] = toss(names[:-1], names[1:])
    # The first name of a text has no left neighbour; nothing may depend on the text before.
    for _ in range(2):
        coins[starts] = 0
        coins[1:] = AGAIN[coins[:-1].astype(np.int16) * np.int16(64) + coins[1:]]
    coins[starts] = 0
    higher = coins[1:] > coins[:-1]
    peak = np.zeros(len(names), bool)
    peak[1:-1] = higher[:-1] & (coins[1:-1] > coins[2:])
    peak[starts[1:] - 1] = False
    peak[starts] = True
    at = np.flatnonzero(peak)
    place = np.arange(len(names)) - np.repeat(at, np.diff(at, append=len(names)))
    joined = np.add.reduceat(mixed(names) * PLACES[place % CELLS], at, dtype=np.uint32)
    return mixed(joined), np.searchsorted(at, starts)


def fingerprints(texts: list[str]) -> np.ndarray:
    """A row of ``CELLS`` bytes for each text, those of an empty one being zero."""
    out = np.zeros((len(texts), CELLS), np.uint8)
    lengths = np.array([len(t) for t in texts])
    left = np.flatnonzero(lengths)
    lengths = lengths[left]
    names = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    found, owners = [], []
    level = 0
    while len(left):
        names, starts = phrases(names, np.cumsum(lengths) - lengths)
        level += 1
        lengths = np.diff(starts, append=len(names))
        going = lengths > 1
        # Below the first level that counts, only texts that are a single phrase already have a name.
        counted = np.full(len(left), True) if level >= LEVEL else ~going
        found.append(names[np.repeat(counted, lengths)])
        owners.append(np.repeat(left[counted], lengths[counted]))
        if not going.all():
            names = names[np.repeat(going, lengths)]
            left, lengths = left[going], lengths[going]
    if found:
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        owner, hashes = owner[order], np.concatenate(found)[order]
        at = np.flatnonzero(np.diff(owner, prepend=-1))
        for cell in range(CELLS):
            out[owner[at], cell] = np.minimum.reduceat(hashes * MULTIPLIERS[cell], at) * MIX >> np.uint32(24)
    return out


def fingerprinted(text: Column) -> Column:
    """Fingerprints of whole texts as binary; NULL counts as empty, whose fingerprint has no bytes."""

    @F.arrow_udf("binary")
    def compute(column: pa.Array) -> pa.Array:
        found: list[bytes] = []
        for texts in text_blocks(column, STEP):
            texts = [t or "" for t in texts]
            found += [row.tobytes() if text else b"" for row, text in zip(fingerprints(texts), texts, strict=True)]
        return pa.array(found, pa.binary())

    return compute(text)


def likeness(a: Column, b: Column) -> Column:
    """How much of two fingerprinted texts is common to both, from 0 to 1.

    ``a`` and ``b`` are columns that hold fingerprints, not calls that make them.  Equal
    fingerprints give 1.  An empty text has nothing in common with others.
    """
    cells = F.sequence(F.lit(1), F.lit(CELLS))
    same = F.size(F.filter(cells, lambda i: F.substr(a, i, F.lit(1)) == F.substr(b, i, F.lit(1)))) / CELLS
    # Bytes also agree by chance.
    corrected = F.greatest((same - 1 / 256) / (1 - 1 / 256), F.lit(0.0))
    return F.when(a == b, 1.0).when((F.length(a) == 0) | (F.length(b) == 0), 0.0).otherwise(corrected)
