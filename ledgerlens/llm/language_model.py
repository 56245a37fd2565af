"""Scoring text by prediction by partial matching (PPM) over byte contexts.

The model is a trie of byte contexts, kept as one sorted table for each depth. A byte
is predicted from the longest context seen in training; where it never followed that
context, the model escapes to the next shorter one, leaving out the bytes it has just
ruled out. The trie holds every context of the training text and grows with it, so it is
split by the contexts' last bytes: a task builds one part and needs no other. As a byte's
probability depends on the few bytes before it only, each distinct run is computed once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import job_dir, run_id

ORDER = 5
SHARED = 3
SLOTS = 22
END = b"\n"


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case, in UTF-8."""
    return (text or "").encode().lower().split()


def runs(texts: list[bytes], order: int) -> np.ndarray:
    """For every byte of the texts, the number made of it and the ``order`` bytes before; line feeds precede a text."""
    data = np.frombuffer(b"".join(END * order + text for text in texts), np.uint8).astype(np.uint64)
    code = np.zeros(len(data), np.uint64)
    for back in range(order + 1):
        code[back:] |= data[:len(data) - back] << np.uint64(8 * back)
    starts = np.cumsum([0] + [order + len(text) for text in texts[:-1]])
    keep = np.ones(len(data), bool)
    keep[(starts[:, None] + np.arange(order)).ravel()] = False
    return code[keep]


class Level(NamedTuple):
    """The trie at one depth: runs with their counts, and for each context its totals.

    ``total`` and ``kinds`` count what followed the context; ``shadow`` is how often those
    same bytes followed the next shorter context, which is what exclusion takes away there.
    """

    runs: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    kinds: np.ndarray
    shadow: np.ndarray


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


def build_trie(codes: np.ndarray, counts: np.ndarray, order: int, shallow: Sequence[Level] = ()) -> list[Level]:
    """The levels from depth ``order`` down to 0, from the counted runs of ``order`` + 1 bytes.

    The last levels can be given as ``shallow``. The runs may then be a part of all, as long
    as it holds every run whose context ends in the same ``len(shallow)`` bytes.
    """
    levels: list[Level] = []
    for depth in range(order, len(shallow) - 1, -1):
        kept, back = np.unique(codes & np.uint64((1 << 8 * (depth + 1)) - 1), return_inverse=True)
        sums = np.bincount(back, counts, len(kept))
        contexts, starts, kinds = np.unique(kept >> np.uint64(8), return_index=True, return_counts=True)
        total = np.add.reduceat(sums, starts) if len(starts) else sums
        levels.append(Level(kept, sums, contexts, total, kinds, np.zeros(len(contexts))))
        codes, counts = kept, sums
    shorter = [*levels, *shallow][1:]
    return [
        level._replace(shadow=_shadow(level, shorter[i], order - i - 1)) if i < order and len(level.runs) else level
        for i, level in enumerate(levels)
    ] + list(shallow)


def _shadow(level: Level, shorter: Level, depth: int) -> np.ndarray:
    at, _ = _find(shorter.runs, level.runs & np.uint64((1 << 8 * (depth + 1)) - 1))
    return np.add.reduceat(shorter.counts[at], np.searchsorted(level.runs >> np.uint64(8), level.contexts))


def log_probability(trie: list[Level], codes: np.ndarray) -> np.ndarray:
    """log10 of each run's last byte given the bytes before it."""
    out = np.zeros(len(codes))
    open_ = np.arange(len(codes))
    shadow, ruled_out = np.zeros(len(codes)), np.zeros(len(codes))
    for i, level in enumerate(trie):
        if not len(open_) or not len(level.runs):
            continue
        code = codes[open_] & np.uint64((1 << 8 * (len(trie) - i)) - 1)
        context, known = _find(level.contexts, code >> np.uint64(8))
        total, kinds = level.total[context] - shadow[open_], level.kinds[context] - ruled_out[open_]
        run, seen = _find(level.runs, code)
        whole = np.maximum(total + kinds, 1)
        step = np.where(seen, level.counts[run] / whole, np.where(known & (kinds > 0), kinds / whole, 1.0))
        out[open_] += np.log10(step)
        shadow[open_], ruled_out[open_] = np.where(known, level.shadow[context], 0), np.where(known, level.kinds[context], 0)
        open_ = open_[~seen]
    out[open_] -= np.log10(np.maximum(256 - ruled_out[open_], 1))
    return out


class CommonRuns:
    """The log-probabilities of the runs met most, in a table that finds them at once."""

    def __init__(self, codes: np.ndarray, chances: np.ndarray):
        """Of runs that share a slot the last one stays, so give the most frequent ones last."""
        self.keys, self.values = np.full(1 << SLOTS, np.iinfo(np.uint64).max, np.uint64), np.zeros(1 << SLOTS, np.float32)
        slot = self._slot(codes)
        self.keys[slot], self.values[slot] = codes, chances

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOTS)).astype(np.int64)

    def score(self, texts: list[bytes], order: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """For each text, the sum over the runs in the table, and the other runs."""
        codes = runs(texts, order)
        slot = self._slot(codes)
        known = self.keys[slot] == codes
        starts = np.cumsum([0] + [len(text) for text in texts[:-1]])
        others = np.flatnonzero(~known)
        return (
            np.add.reduceat(np.where(known, self.values[slot], 0.0), starts),
            np.split(codes[others].view(np.int64), np.searchsorted(others, starts[1:])),
        )


def _parts(texts: list[str | None], size: int = 1 << 20):
    """The texts' words in lists of about ``size`` bytes, so that arrays over them stay small."""
    part, room = [], size
    for text in texts:
        part.append(words(text))
        room -= len(text or "")
        if room < 0:
            yield part
            part, room = [], size
    if part:
        yield part


def run_chances(docs: DataFrame, order: int = ORDER, shard_runs: int = 250_000) -> DataFrame:
    """(run, times, chance) for every distinct run of ``order`` + 1 bytes in ``docs`` (text, learn).

    ``times`` counts the run in the texts to learn from, and ``chance`` is the log10
    probability of its last byte under the trie of those texts. ``order`` is 3 or more.
    A task computes all runs whose contexts end in the same three bytes, at most 2^24
    for the default order. The levels for shorter contexts are sent to every task; they
    too have at most 2^24 runs whatever the input, and far fewer in UTF-8.
    """
    def count(frames):
        seen, times = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for frame in frames:
            for learn, group in frame.groupby("learn"):
                for part in _parts(group["text"].tolist()):
                    new, n = np.unique(runs([b" ".join(text) + END for text in part], order), return_counts=True)
                    both, back = np.unique(np.concatenate([seen, new]), return_inverse=True)
                    seen, times = both, np.bincount(back, np.concatenate([times, n * int(learn)])).astype(np.int64)
                    if len(seen) > 2_000_000:
                        yield pd.DataFrame({"run": seen.view(np.int64), "times": times})
                        seen, times = seen[:0], times[:0]
        yield pd.DataFrame({"run": seen.view(np.int64), "times": times})

    counted = docs.select("text", "learn").mapInPandas(count, "run long, times long").groupBy("run").agg(F.sum("times").alias("times"))
    counted = _written(counted, "runs")
    short = F.col("run").bitwiseAND(F.lit((1 << 8 * SHARED) - 1))
    ends = counted.where("times > 0").groupBy(short.alias("run")).agg(F.sum("times").alias("times")).toArrow()
    shallow = build_trie(ends["run"].to_numpy().astype(np.uint64), ends["times"].to_numpy().astype(float), SHARED - 1)
    sent = docs.sparkSession.sparkContext.broadcast([tuple(level) for level in shallow])

    def predict(part: pd.DataFrame) -> pd.DataFrame:
        codes, times = part["run"].to_numpy(np.int64).view(np.uint64), part["times"].to_numpy(float)
        trie = build_trie(codes[times > 0], times[times > 0], order, [Level(*level) for level in sent.value])
        return part.assign(chance=log_probability(trie, codes))[["run", "times", "chance"]]

    context_end = F.shiftright("run", 8).bitwiseAND(F.lit((1 << 8 * SHARED) - 1))
    shards = max(1, -(-counted.count() // shard_runs))
    split = counted.groupBy(F.pmod(F.xxhash64(context_end), F.lit(shards)))
    return _written(split.applyInPandas(predict, "run long, times long, chance double"), "chances")


def _commonest(chances: DataFrame, room: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``room`` runs and their chances, the most frequent last."""
    step = F.floor(8 * F.log2(F.col("times") + 1)).cast("int")
    least = 512  # more than any count has
    for row in chances.groupBy(step.alias("step")).agg(F.count("run").alias("n")).orderBy(F.desc("step")).collect():
        room -= row.n
        if room < 0:
            break
        least = row.step
    kept = chances.where(step >= least).toArrow().sort_by("times")
    return kept["run"].to_numpy().view(np.uint64), kept["chance"].to_numpy()


def _written(table: DataFrame, name: str) -> DataFrame:
    path = job_dir(table.sparkSession, "language-model", run_id(), name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, times): how often each word occurs in ``docs``; the empty word counts the ends of texts."""
    def count(frames):
        for frame in frames:
            seen = Counter({b"": len(frame)})
            for text in frame["text"]:
                seen.update(words(text))
            yield pd.DataFrame({"word": list(seen.keys()), "times": list(seen.values())})

    return docs.select("text").mapInPandas(count, "word binary, times long").groupBy("word").agg(F.sum("times").alias("times"))


def score(docs: DataFrame, learn: Column, frequent: int = 100_000, frequent_runs: int = 600_000) -> DataFrame:
    """One row for each row of ``docs``: its log10 probability under PPM, and under single word counts.

    Both models learn from all texts of the rows where ``learn`` holds. Columns: doc_id,
    n_tokens (words and one end), n_known (tokens seen in training), train_tokens,
    base_score (word counts with one added to each, and to one unseen word) and score (PPM
    over the words with single spaces between them, and the end). A null text is an empty one.

    The ``frequent`` commonest words and ``frequent_runs`` commonest byte runs are scored
    where the texts are; only the others are joined with the tables of the models, so
    nothing common gathers in one task. Both numbers change the speed, not the scores.
    """
    context = docs.sparkSession.sparkContext
    learn = F.coalesce(learn, F.lit(False))
    chances = run_chances(docs.select("text", learn.alias("learn")))
    runs_sent = context.broadcast(_commonest(chances, frequent_runs))
    counts = _written(word_counts(docs.where(learn)), "words")
    train_tokens, kinds = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("word")).first()
    common = {bytes(row.word): row.times for row in counts.orderBy(F.desc("times"), "word").limit(frequent).toLocalIterator()}
    words_sent = context.broadcast({word: float(np.log10(times + 1)) for word, times in common.items()})

    def measure(frames):
        model, known = CommonRuns(*runs_sent.value), words_sent.value
        for frame in frames:
            at = 0
            for part in _parts(frame["text"].tolist()):
                split = [[known.get(word, word) for word in [*text, b""]] for text in part]
                sums, others = model.score([b" ".join(text) + END for text in part], ORDER)
                yield pd.DataFrame({
                    "row": frame["row"].iloc[at:at + len(part)].to_numpy(), "doc_id": frame["doc_id"].iloc[at:at + len(part)].to_numpy(),
                    "n_tokens": [len(text) for text in split],
                    "common": [sum(x for x in text if type(x) is float) for text in split],
                    "rare": [[x for x in text if type(x) is bytes] for text in split],
                    "common_runs": sums, "rare_runs": others,
                })
                at += len(part)

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string"), "text")
    schema = "row long, doc_id string, n_tokens long, common double, rare array<binary>, common_runs double, rare_runs array<long>"
    measured = _written(numbered.mapInPandas(measure, schema), "scores")
    looked_up = (
        measured.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("n"))
        .join(counts, "word").groupBy("row")
        .agg(F.sum("n").alias("found"), F.sum(F.col("n") * F.log10(F.col("times") + 1)).alias("more"))
    )
    rest = measured.select("row", F.explode("rare_runs").alias("run")).join(chances, "run").groupBy("row").agg(F.sum("chance").alias("rest"))
    whole = float(np.log10(train_tokens + kinds + 1))
    return measured.join(looked_up, "row", "left").join(rest, "row", "left").select(
        F.col("doc_id").cast("long").alias("doc_id"), "n_tokens",
        (F.col("n_tokens") - F.size("rare") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("common") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("common_runs") + F.coalesce("rest", F.lit(0.0))).alias("score"),
    )
