"""Text quality by compression with dictionaries of good and of bad text.

The difference between the two compressed sizes, relative to the length of the text, says
which sample the text resembles.  A logistic curve fitted on labelled texts turns it into a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unspent.llm.compression import Measure, dictionary, shared_lines
from unspent.llm.samples import labelled_sample

#: Bytes of average text that every text is taken to start with, so that a few words decide little.
PRIOR_BYTES = 64


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    average: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0
    slice_bytes: int = 1024


class Differences:
    """How many bytes per byte of text the good dictionary saves over the bad one."""

    def __init__(self, model: QualityModel):
        self.good, self.bad = (Measure(data, model.slice_bytes) for data in (model.good, model.bad))
        self.average = model.average

    def __call__(self, text: str | None) -> float:
        data = f" {text or ''}".encode("utf-8", "replace")
        saved = self.bad.size(data) - self.good.size(data) if text else 0
        return (saved + self.average * PRIOR_BYTES) / (len(data) - 1 + PRIOR_BYTES)


def logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, by Newton steps with a light penalty on the slope."""
    scale = float(x.std()) or 1.0
    design = np.column_stack([x / scale, np.ones_like(x)])
    weights = np.zeros(2)
    penalty = np.diag([1e-2, 1e-6])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (y - p) - penalty @ weights
        curve = design.T @ (design * (p * (1 - p))[:, None]) + penalty
        step = np.linalg.solve(curve, slope)
        weights = weights + np.clip(step, -2, 2)
    return float(weights[0] / scale), float(weights[1])


def fit(labelled: DataFrame, docs: DataFrame, per_label: int = 1500) -> QualityModel:
    """Learn from (doc_id, label) rows, label 1 good and 0 bad, and the texts of ``docs``.

    The sample is bounded: ``per_label`` passages of each label.  Two thirds fill the
    dictionaries, the rest fit the curve.  Without rows of both labels there is nothing to
    tell apart and every text scores the share of good rows (one half with no rows).
    """
    sample: dict[str, list[str]] = {"0": [], "1": []}
    for label, text in labelled_sample(labelled, docs, per_label, passage=1024):
        sample.setdefault(label, []).append(text)
    learn = {label: [t for i, t in enumerate(texts) if i % 3] for label, texts in sample.items()}
    shared = shared_lines(t for texts in sample.values() for t in texts)
    model = QualityModel(*(dictionary(learn[k], shared) for k in ("1", "0")))
    held = [(t, int(label)) for label in ("0", "1") for t in sample[label][::3]]
    if not sample["0"] or not sample["1"]:
        odds = np.log((len(sample["1"]) + 1) / (len(sample["0"]) + 1))
        return QualityModel(b"", b"", intercept=float(odds))
    measure = Differences(model)
    average = float(np.median([measure(t) for t, y in held if y]))
    model = QualityModel(model.good, model.bad, average)
    measure = Differences(model)
    slope, intercept = logistic(np.array([measure(t) for t, _ in held]), np.array([y for _, y in held], dtype=float))
    return QualityModel(model.good, model.bad, average, slope, intercept)


def scored(model: QualityModel, text: Column) -> Column:
    """The probability that each whole text is good, from 0 to 1; NULL counts as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        measure = Differences(model)
        for batch in batches:
            x = np.array([measure(t.as_py()) for t in batch], dtype=float)
            yield pa.array(1 / (1 + np.exp(-np.clip(model.slope * x + model.intercept, -700, 700))), pa.float64())

    return score(text)
