"""Grading text quality: ordinal regression on hashed text features.

One weight for each hashed n-gram gives a document its position on a single scale;
ordered thresholds cut that scale into the grades of the ratings (a cumulative-link
model). From it follow the expected grade and the chance of at least a given grade.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from ledgerlens.llm.text import hashed_grams, with_text_columns

GRAM = 4
BITS = 16


class QualityModel(NamedTuple):
    """``grades`` in ascending order, one threshold between each two, and a weight for each hash slot."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray


def features(text: str | None) -> np.ndarray:
    """The distinct hash slots of a text: its n-grams, letter case kept, and how much they repeat."""
    slots, counts = np.unique(hashed_grams((text or "").encode(), GRAM, BITS), return_counts=True)
    repeats = int(8 * np.log2(1 + counts.sum()) / np.log2(2 + len(slots))) if len(slots) else 0
    return np.append(slots[slots >= 64], min(repeats, 63))


def _tails(position: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """The chance that the grade is above each threshold, one row for each position."""
    return 1 / (1 + np.exp(-np.clip(position[:, None] - thresholds, -30, 30)))


def fit(rated: DataFrame, steps: int = 80, ridge: float = 1e-5) -> QualityModel:
    """Learn from rated texts: columns ``text`` and a whole-number ``grade`` (null grades are ignored).

    The texts' hash slots, and nothing else, go to the driver, where the weights are
    fitted; bound the texts with :func:`ledgerlens.llm.text.rated_texts`. Ratings that
    are all equal, or missing, give a model with that one grade (or grade 0).
    """
    rated = rated.where("grade is not null").select("text", F.col("grade").cast("int").alias("grade"))

    def prepare(frames):
        for frame in frames:
            yield pd.DataFrame({"grade": frame["grade"], "slots": [features(text).astype(np.uint16).tobytes() for text in frame["text"]]})

    seen = rated.mapInPandas(prepare, "grade int, slots binary").toPandas()
    grades = np.unique(seen["grade"].to_numpy(int)) if len(seen) else np.zeros(1, int)
    rows = [np.frombuffer(slots, np.uint16) for slots in seen["slots"]]
    return fit_weights(rows, seen["grade"].to_numpy(int), grades, steps, ridge)


def fit_weights(rows: list[np.ndarray], grade: np.ndarray, grades: np.ndarray, steps: int, ridge: float) -> QualityModel:
    """Maximise the ordinal likelihood by gradient steps with momentum and a scale for each weight."""
    weights = np.zeros(1 << BITS)
    above = grade[:, None] > grades[:-1]
    if len(grades) < 2:
        return QualityModel(grades, np.zeros(0), weights)
    share = above.mean(axis=0)
    thresholds = np.log((1 - share) / share)
    size = np.array([len(row) for row in rows])
    slots, starts = np.concatenate(rows).astype(np.int64), np.concatenate([[0], np.cumsum(size)[:-1]])
    scale = 1 / np.sqrt(size)
    values = np.concatenate([weights, thresholds])
    mean, square = np.zeros(len(values)), np.zeros(len(values))
    for step in range(1, steps + 1):
        position = np.add.reduceat(values[slots], starts) * scale
        tail = _tails(position, values[1 << BITS:])
        # Likelihood of grade k: tail before it minus tail after it.
        edges = np.hstack([np.ones((len(rows), 1)), tail, np.zeros((len(rows), 1))])
        at = np.searchsorted(grades, grade)
        index = np.arange(len(rows))
        upper, lower = edges[index, at], edges[index, at + 1]
        chance = np.maximum(upper - lower, 1e-9)
        pull_up, pull_down = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        slope = (pull_down - pull_up) / len(rows)
        cuts = np.zeros(len(grades) + 1)
        np.add.at(cuts, at, pull_up / len(rows))
        np.add.at(cuts, at + 1, -pull_down / len(rows))
        gradient = np.concatenate([np.bincount(slots, np.repeat(slope * scale, size), 1 << BITS) + ridge * values[:1 << BITS], cuts[1:-1]])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        values -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        values[1 << BITS:] = np.maximum.accumulate(values[1 << BITS:])
    return QualityModel(grades, values[1 << BITS:], values[:1 << BITS])


def grade(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``expected_grade`` and ``grade_tails``: the chance of each grade above the lowest, or a higher one.

    A null text is graded like an empty one.
    """
    def compute(texts):
        rows = [features(text) for text in texts]
        position = np.array([model.weights[row].sum() / np.sqrt(len(row)) for row in rows])
        tails = _tails(position, model.thresholds)
        return [(model.grades[0] + tails @ np.diff(model.grades)).tolist(), tails.tolist()]

    new = StructType([StructField("expected_grade", DoubleType()), StructField("grade_tails", ArrayType(DoubleType()))])
    return with_text_columns(docs, new, compute)
