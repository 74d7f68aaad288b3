"""Results that a Python worker remembers, within a bound on their memory."""

from __future__ import annotations

from collections.abc import Callable
from typing import Generic, TypeVar

V = TypeVar("V")

#: Bytes that an entry takes beside the contents of its key and value.
ENTRY = 200


class Memo(Generic[V]):
    """A function of many strings at a time, computed once for each string while it is remembered.

    When the entries of a generation reach half of ``limit`` bytes, the generation before it
    is forgotten; strings that come up again move to the current one.  So frequent strings
    stay, and memory is bounded whatever the texts hold.
    """

    def __init__(self, compute: Callable[[list[str]], list[V]], limit: int = 64 << 20, size: Callable[[V], int] = len):
        self._compute, self._limit, self._bytes = compute, limit // 2, size
        self._young: dict[str, V] = {}
        self._old: dict[str, V] = {}
        self._size = 0

    def __call__(self, keys: list[str]) -> list[V]:
        absent = set(keys).difference(self._young)
        if absent:
            if self._size > self._limit:
                self._young, self._old, self._size = {}, self._young, 0
                absent = set(keys)
            found = {k: self._old[k] for k in absent if k in self._old}
            new = [k for k in absent if k not in found]
            if new:
                found.update(zip(new, self._compute(new), strict=True))
            self._young.update(found)
            self._size += sum(ENTRY + len(k) + self._bytes(v) for k, v in found.items())
        return list(map(self._young.__getitem__, keys))
