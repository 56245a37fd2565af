"""Finding toxic passages: maximum-scoring segments over token log-odds.

Tokens are overlapping byte n-grams of words, so unseen forms of a known insult still
count. Each token's score is its log-odds between toxic and other rated texts, shrunk
by a Dirichlet prior in proportion to the whole rated corpus. Passages are the maximal
segments of a document whose summed score is highest; extreme-value statistics turn a
segment's score and the document's length into the chance of seeing it in clean text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from ledgerlens.llm.text import hashed_grams, with_text_columns

GRAM = 6
BITS = 19
PASSAGE = StructType([StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("score", DoubleType())])


class ToxicityModel(NamedTuple):
    """Token scores by hash slot, extreme-value parameters, and the weights of the final logistic link."""

    scores: np.ndarray
    decay: float
    location: float
    link: tuple[float, float]


def tokens(text: str | None) -> np.ndarray:
    """Hash slots of a text's tokens, one for each byte of its UTF-8 form, with A-Z in lower case."""
    return hashed_grams((text or "").encode().lower(), GRAM, BITS)


def best_segment(scores: np.ndarray) -> float:
    """The highest sum of consecutive scores, zero for none."""
    total = np.concatenate([[0.0], np.cumsum(scores)])
    return float((total - np.minimum.accumulate(total)).max())


def segments(scores: np.ndarray, least: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) of at least ``least``, in one pass over runs of equal sign.

    A segment is maximal when no part of it and nothing around it scores more; the
    segments don't overlap. Each candidate keeps the running totals at its ends and
    merges with the last earlier one that starts lower, as long as it ends higher.
    """
    if not len(scores):
        return []
    turns = np.flatnonzero((scores[1:] > 0) != (scores[:-1] > 0)) + 1
    starts = np.concatenate([[0], turns])
    ends = np.concatenate([turns, [len(scores)]])
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []  # start, end, total before, total after, previous lower one
    for start, end in zip(starts[scores[starts] > 0].tolist(), ends[scores[starts] > 0].tolist()):
        low, high = float(total[start]), float(total[end])
        while True:
            at = len(found) - 1
            while at >= 0 and found[at][2] >= low:
                at = found[at][4]
            if at < 0 or found[at][3] >= high:
                found.append((start, end, low, high, at))
                break
            start, low = found[at][0], found[at][2]
            del found[at:]
    return [(start, end, high - low) for start, end, low, high, _ in found if high - low >= least]


def _surprise(model: ToxicityModel, best: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Minus the log10 chance that a clean text of this length has a segment that scores as high."""
    expected = np.exp(-model.decay * (best - model.location)) * np.maximum(length, 1)
    return -np.log10(np.maximum(-np.expm1(-expected), 1e-300))


def _probability(model: ToxicityModel, best: np.ndarray, length: np.ndarray) -> np.ndarray:
    weight, bias = model.link
    return 1 / (1 + np.exp(-np.clip(weight * np.log1p(_surprise(model, best, length)) + bias, -30, 30)))


def fit(rated: DataFrame, prior: float = 2000.0, drift: float = 0.2) -> ToxicityModel:
    """Learn from rated texts: columns ``doc_id``, ``text`` and ``toxic`` (1 or 0; other rows are ignored).

    Two thirds of the texts, by a hash of the id, serve to score tokens, the rest to
    calibrate. ``prior`` is the weight of the Dirichlet prior, in tokens. Each score is lowered by ``drift`` times the highest one, so that
    clean text falls below zero on average and segments end. Counts are summed on the
    executors; the driver gets 2^19 sums and three numbers for each calibration text, so
    bound the texts with :func:`ledgerlens.llm.text.rated_texts`.
    """
    rated = rated.where("toxic in (0, 1)").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(3))

    def count(frames):
        counts = np.zeros((2, 1 << BITS))
        for frame in frames:
            for text, toxic in zip(frame["text"], frame["toxic"]):
                counts[toxic, np.unique(tokens(text))] += 1  # a text that repeats itself is no stronger evidence
        slots = np.flatnonzero(counts.any(axis=0))
        yield pd.DataFrame({"slot": slots, "clean": counts[0, slots], "toxic": counts[1, slots]})

    sums = (
        rated.where(place > 0).mapInPandas(count, "slot int, clean double, toxic double")
        .groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    )
    counts = np.zeros((2, 1 << BITS))
    counts[:, sums["slot"].to_numpy(int)] = sums[["clean", "toxic"]].to_numpy(float).T
    expected = (counts.sum(axis=0) + 0.01) / (counts.sum() + 0.01 * (1 << BITS)) * prior
    odds = np.log((counts + expected) / (counts.sum(axis=1, keepdims=True) + prior - counts - expected))
    scores = odds[1] - odds[0]
    scores = (scores - drift * np.abs(scores).max()).astype(np.float32)

    def measure(frames):
        for frame in frames:
            slots = [tokens(text) for text in frame["text"]]
            yield pd.DataFrame({"toxic": frame["toxic"], "best": [best_segment(scores[s]) for s in slots], "length": [len(s) for s in slots]})

    seen = rated.where(place == 0).mapInPandas(measure, "toxic int, best double, length long").toPandas()
    return calibrate(scores, *(seen[c].to_numpy(float) for c in ("toxic", "best", "length")))


def calibrate(scores: np.ndarray, toxic: np.ndarray, best: np.ndarray, length: np.ndarray) -> ToxicityModel:
    """Fit the extreme-value law to the clean texts by moments, then a logistic link from surprise to label."""
    clean = toxic == 0
    spread, middle = (best[clean].std(), best[clean].mean()) if clean.any() else (1.0, 0.0)
    decay = np.pi / np.sqrt(6) / max(float(spread), 1e-3)
    size = float(np.log(np.maximum(length[clean], 1)).mean()) if clean.any() else 0.0
    model = ToxicityModel(scores, decay, float(middle) - (0.5772 + size) / decay, (1.0, 0.0))
    x = np.stack([np.log1p(_surprise(model, best, length)), np.ones(len(best))])
    link = np.zeros(2)
    for _ in range(50):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-np.clip(link @ x, -30, 30)))
        link -= np.linalg.solve((x * (p * (1 - p) + 1e-9)) @ x.T + 0.01 * np.eye(2), x @ (p - toxic) + 0.01 * link)
    return model._replace(link=(float(max(link[0], 0.0)), float(link[1])))


def score(docs: DataFrame, model: ToxicityModel, chance: float = 0.01) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1, the chance of label 1) and ``toxic_passages``.

    Passages are the segments that a clean text of the same length would show with a
    probability below ``chance``, as byte offsets into the UTF-8 text with their scores.
    A null or empty text has no passage and a low toxicity, as a clean one has.
    """
    def compute(texts):
        scores = [model.scores[tokens(text)].astype(float) for text in texts]
        best, length = np.array([best_segment(s) for s in scores]), np.array([len(s) for s in scores])
        least = model.location + np.log(np.maximum(length, 1) / -np.log1p(-chance)) / model.decay
        passages = [
            [{"start": max(0, start - GRAM + 1), "end": end, "score": value} for start, end, value in segments(s, low)]
            if high >= low > 0 else [] for s, high, low in zip(scores, best, least)
        ]
        return [_probability(model, best, length).tolist(), passages]

    new = StructType([StructField("toxicity", DoubleType()), StructField("toxic_passages", ArrayType(PASSAGE))])
    return with_text_columns(docs, new, compute)
