"""Licence detection in texts by ordered signature rules.

A text is reduced to its words.  A rule runs only where all plain words of its expression
occur in the text.  A match whose interval lies inside that of another match of the same or
a stronger kind is suppressed, so "licensed under the mit license" counts once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from unspent.llm.license_rules import KINDS

#: ASCII bytes other than letters and digits separate words; all other bytes belong to them.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
TO_BLANKS = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))

MATCH = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
RESULT = pa.struct([("n_words", pa.int64()), ("phrases", pa.list_(MATCH)), ("licenses", pa.list_(MATCH))])
RESULT_DDL = """n_words bigint,
    phrases array<struct<label string, start bigint, end bigint, score double>>,
    licenses array<struct<label string, start bigint, end bigint, score double>>"""


@dataclass(frozen=True)
class Rule:
    label: str
    kind: int
    score: float
    words: frozenset[bytes]
    expression: re.Pattern[bytes]


#: Start, end and rule; positions count bytes of the joined words.
Match = tuple[int, int, Rule]

def rule(label: str, expression: str, kind: int, score: float) -> Rule:
    """Compile a rule; its plain words are those outside groups and without operators."""
    plain = re.sub(r"\w* \?\w*", " ", expression)
    plain = re.sub(r"\(\?: [^()]*\)\??(?= |$)", " ", plain)
    while "(" in plain:
        plain = re.sub(r"\w*\([^()]*\)\S*", " ", plain)
    words = frozenset(w.encode() for w in plain.split() if w.isalnum())
    return Rule(label, kind, score, words, re.compile(rb"(?<![^ ])(?:%b)(?![^ ])" % expression.encode()))


@cache
def rules() -> list[Rule]:
    return [
        rule(*line.split(": ", 1), kind, score)
        for kind, (text, score) in enumerate(KINDS)
        for line in text.strip().splitlines()
    ]


def uncontained(matches: list[Match]) -> list[Match]:
    """Matches by position, without those inside a match of the same or a stronger kind.

    With outer intervals first, whatever contains a match has been seen before it.
    """
    kept: list[Match] = []
    around: list[Match] = []
    for m in sorted(matches, key=lambda m: (m[0], -m[1], m[2].kind)):
        around = [a for a in around if a[1] > m[0]]
        if not any(a[1] >= m[1] and a[2].kind <= m[2].kind for a in around):
            kept.append(m)
        around.append(m)
    return kept


class Scanner:
    """Finds phrases and licences in texts; ``phrases`` maps word sequences to labels."""

    def __init__(self, phrases: dict[str, str]):
        self.phrases = [rule(label, re.escape(p).replace(r"\ ", " "), -1, 1.0) for p, label in phrases.items()]
        self.gate = frozenset(w for r in [*rules(), *self.phrases] for w in r.words)

    def __call__(self, text: str | None) -> dict:
        words = (text or "").encode("utf-8", "replace").lower().translate(TO_BLANKS).split()
        present = self.gate.intersection(words)
        run = lambda group: [r for r in group if r.words <= present]
        phrases, licenses = (run(self.phrases), run(rules())) if present else ([], [])
        joined = b" ".join(words) if phrases or licenses else b""
        matches = lambda group: [(m.start(), m.end(), r) for r in group for m in r.expression.finditer(joined)]
        return {
            "n_words": len(words),
            "phrases": located(joined, sorted(matches(phrases), key=lambda m: m[:2])),
            "licenses": located(joined, uncontained(matches(licenses))),
        }


def located(joined: bytes, matches: list[Match]) -> list[dict]:
    """Matches by word number, from byte positions in ascending order."""
    out, at, word = [], 0, 0
    for start, end, found in matches:
        word += joined.count(b" ", at, start)
        at = start
        out.append({"label": found.label, "start": word, "end": word + 1 + joined.count(b" ", start, end), "score": found.score})
    return out


def scanned(text: Column, phrases: dict[str, str]) -> Column:
    """A struct (n_words, phrases, licenses) for each whole text; NULL counts as empty.

    Both lists hold (label, start, end, score) with word numbers from 0 and the end not
    included.  ``phrases`` has every place where the words of a phrase follow each other;
    ``licenses`` what the signature rules find.
    """

    @F.arrow_udf(RESULT_DDL)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(phrases)
        for batch in batches:
            yield pa.array([scanner(t.as_py()) for t in batch], RESULT)

    return scan(text)
