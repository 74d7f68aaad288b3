"""Arrow batches in the pieces that operators work on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def vectors(column: pa.Array) -> np.ndarray:
    """A matrix from a column of lists of equal length."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Cut batches where a key changes; a key that spans batches comes in several pieces."""
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows - 1, bool)
        for c in columns:
            change |= c[1:] != c[:-1]
        bounds = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for a, b in zip(bounds, bounds[1:]):
            yield tuple(c[a].item() for c in columns), batch.slice(a, b - a)


def text_blocks(texts: pa.Array, size: int) -> Iterator[list[str | None]]:
    """Texts in lists that hold little more than ``size`` characters, or one text of any length."""
    held: list[str | None] = []
    total = 0
    for text in texts:
        held.append(text.as_py())
        total += len(held[-1] or "")
        if total > size:
            yield held
            held, total = [], 0
    if held:
        yield held
