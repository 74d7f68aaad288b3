"""Language identification by compression.

Each language has a zstandard dictionary of sample text.  A text is compressed with every
dictionary and gets the language that makes it smallest; when the runner-up is almost as
good, the answer is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unspent.llm.compression import Measure, dictionary, shared_lines
from unspent.llm.samples import labelled_sample

UNKNOWN = "und"
#: The least a language must save over the runner-up, as a share of the compressed text.  Of labelled
#: documents kept out of learning about 1 % save less; of those in a language never learned, 97 %.
MARGIN = 0.05
RESULT = "language string, score double, rejected boolean"


@dataclass(frozen=True)
class LanguageModel:
    """Dictionary content by language."""

    content: dict[str, bytes]
    slice_bytes: int = 4096


def fit(labelled: DataFrame, docs: DataFrame, per_language: int = 512) -> LanguageModel:
    """Learn from (doc_id, label) rows and the texts of ``docs``.

    The sample is bounded: ``per_language`` passages of at most 1,024 characters.  Case carries
    no information here and is removed.
    """
    passages: dict[str, list[str]] = {}
    for label, text in labelled_sample(labelled, docs, per_language, passage=1024):
        passages.setdefault(label, []).append(f" {text.lower()}")
    shared = shared_lines(text for texts in passages.values() for text in texts)
    return LanguageModel({label: dictionary(texts, shared) for label, texts in sorted(passages.items())})


class Classifier:
    def __init__(self, model: LanguageModel):
        self.measures = {label: Measure(data, model.slice_bytes) for label, data in model.content.items()}

    def __call__(self, text: str | None, margin: float) -> tuple[str, float, bool]:
        """Language, score and whether it is rejected.

        The score is the share of the best language when each byte saved makes a language
        twice as likely: 1 / number of languages for a draw, near 1 for a clear answer.  On long
        texts chance alone saves many bytes, so what counts for rejection is also the share saved.
        Draws go to the language that comes first in the alphabet.
        """
        if not self.measures or text is None or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        data = f" {text.lower()}".encode("utf-8", "replace")
        sizes = {label: m.size(data) for label, m in self.measures.items()}
        best = min(sizes, key=sizes.__getitem__)
        score = 1 / sum(2.0 ** max(sizes[best] - s, -1000) for s in sizes.values())
        second = min((s for label, s in sizes.items() if label != best), default=None)
        close = second is not None and second - sizes[best] < margin * sizes[best]
        return best, score, close or score < 0.5


def identified(model: LanguageModel, text: Column, margin: float = MARGIN) -> Column:
    """A struct (language, score, rejected) for each whole text.

    ``rejected`` marks texts that the best language makes smaller than the runner-up by less
    than the share ``margin``, as with texts in none of the languages, and those for which all
    other languages together are likelier than the best one (a score below one half).  NULL texts and texts
    without a letter get the language ``und``, score 0, and are rejected.
    """

    @F.arrow_udf(RESULT)
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = Classifier(model)
        for batch in batches:
            found = [classifier(t.as_py(), margin) for t in batch]
            languages, scores, rejected = zip(*found, strict=True) if found else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                names=["language", "score", "rejected"],
            )

    return classify(text)
