"""Texts measured by how small zstandard makes them with the help of a dictionary.

A dictionary of sample text shortens what resembles it, so the compressed size says how
well a text fits the sample.  Long texts are cut into slices that each start from the
dictionary alone; otherwise a long text would soon help itself and the dictionary's share
of the result would fade.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import zstandard

#: Level 6 is the lowest that searches matches short enough for word parts.
LEVEL = 6
#: Makes every slice compressible, so that zstandard never stores a short text as it is.
PADDING = b"\0" * 64


def shared_lines(passages: Iterable[str]) -> set[str]:
    """Lines that several passages have: notices and banners, which tell nothing about a class."""
    seen = Counter(line for p in passages for line in set(p.split("\n")))
    return {line for line, n in seen.items() if n > 1}


def dictionary(passages: list[str], without: set[str]) -> bytes:
    """All passages joined, leaving out the lines in ``without``."""
    own = ("\n".join(line for line in p.split("\n") if line not in without) for p in passages)
    return "\n".join(filter(None, own)).encode("utf-8", "replace")


class Measure:
    """Compressed sizes of texts under one raw-content dictionary."""

    def __init__(self, content: bytes, slice_bytes: int):
        # zstandard takes no raw content below eight bytes
        data = zstandard.ZstdCompressionDict(content.ljust(8, b"\0"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=LEVEL)
        self._compress = zstandard.ZstdCompressor(dict_data=data, write_content_size=False).compress
        self._step = slice_bytes

    def size(self, data: bytes) -> int:
        return sum(
            len(self._compress(PADDING + data[i : i + self._step])) for i in range(0, len(data) or 1, self._step)
        )
