"""Hard negatives for contrastive training, by an inverted multi-index.

Every shard of the vectors has two codebooks, one for each half of the components. A pair
of codewords is a cell. An anchor's score with any member of a cell is at most the sum of
two half-scores: those of the codewords, each plus its radius times the length of the
anchor's half. A heap runs through the cells by falling bounds, and stops as soon as no
cell left can change what has been found in the windows of scores that are asked for. So
results are those of comparing everything.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.text import usable_vector

SHARD = ["block", "group", "part"]
FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def codebook(points: np.ndarray, size: int, rounds: int = 6, sample: int = 4096) -> np.ndarray:
    """``size`` centres by k-means on at most ``sample`` evenly spaced points. They steer the search, not its result."""
    points = points[:: -(-len(points) // sample)]
    centres = points[np.linspace(0, len(points) - 1, size).astype(int)]
    for _ in range(rounds):
        own = nearest(points, centres)
        rows = np.bincount(own, minlength=size)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres = np.where(rows[:, None] > 0, sums / np.maximum(rows, 1)[:, None], centres)
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


class MultiIndex:
    """Vectors (rows of whole numbers) with their ids and labels, in cells of about ``cell_rows``."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, cell_rows: int = 128):
        self.size = min(64, max(1, int((len(ids) / cell_rows) ** 0.5)))
        self.half = vectors.shape[1] // 2
        self.centres, self.radii, cells = [], [], np.zeros(len(ids), int)
        for points in (vectors[:, :self.half], vectors[:, self.half:]):
            centres = codebook(points, self.size)
            own = nearest(points, centres)
            radii = np.zeros(self.size)
            np.maximum.at(radii, own, np.linalg.norm(points - centres[own], axis=1))
            self.centres.append(centres)
            self.radii.append(radii)
            cells = cells * self.size + own
        order = np.argsort(cells, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cells[order], np.arange(self.size**2 + 1)).tolist()

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """(bound of the scores, first row, end) of every cell with members, by falling bound."""
        halves = (query[:self.half], query[self.half:])
        bounds = [c @ h + r * np.linalg.norm(h) for c, r, h in zip(self.centres, self.radii, halves)]
        first, second = (np.argsort(-b) for b in bounds)
        left, right = bounds[0][first].tolist(), bounds[1][second].tolist()
        heap = [(-left[0] - right[0], 0, 0)]
        while heap:
            bound, i, j = heappop(heap)
            cell = first[i] * self.size + second[j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield -bound, self.starts[cell], self.starts[cell + 1]
            if j + 1 < self.size:
                heappush(heap, (-left[i] - right[j + 1], i, j + 1))
            if j == 0 and i + 1 < self.size:
                heappush(heap, (-left[i + 1] - right[0], i + 1, 0))

    def best(self, anchor: int, label: int, query: np.ndarray, same: bool, windows: np.ndarray, top: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (lowest and highest score) the ids and scores of its ``top`` best rows.

        Only rows of the anchor's label count if ``same``, else only those of other labels;
        never the anchor itself. Higher scores come first, then smaller ids.
        """
        found = [(np.zeros(0, np.int64), np.zeros(0))] * len(windows)
        # Below these scores a window has all it needs.
        least, highest = windows[:, 0].copy(), windows[:, 1].max()
        slack = 1 + 1e-9 * np.abs(query).sum()  # for rounding; scores are whole numbers
        for bound, lo, hi in self.cells(query):
            if bound + slack < least.min():
                break
            scores = self.vectors[lo:hi] @ query
            hit = np.flatnonzero(
                (scores >= least.min()) & (scores <= highest) & ((self.labels[lo:hi] == label) == same) & (self.ids[lo:hi] != anchor)
            )
            if not len(hit):
                continue
            ids, scores = self.ids[lo:hi][hit], scores[hit]
            for i, (_, high) in enumerate(windows):
                inside = (scores >= least[i]) & (scores <= high)
                if inside.any():
                    all_ids, all_scores = np.concatenate([found[i][0], ids[inside]]), np.concatenate([found[i][1], scores[inside]])
                    order = np.lexsort((all_ids, -all_scores))[:top]
                    found[i] = all_ids[order], all_scores[order]
                    if len(order) == top:
                        least[i] = all_scores[order[-1]]
        return found


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, int, pa.RecordBatch]]:
    """Slices of sorted batches: those of one shard and vector length that are all members (0) or all anchors (1)."""
    for batch in batches:
        keys = np.stack([batch.column(name).to_numpy() for name in [*SHARD, "size", "kind"]], axis=1)
        ends = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for lo, hi in zip([0, *ends], [*ends, len(keys)]) if len(keys) else []:
            yield tuple(keys[lo, :-1]), keys[lo, -1], batch.slice(lo, hi - lo)


def _numbers(rows: pa.RecordBatch, scale: int) -> np.ndarray:
    return np.floor(scale * rows.column("vector").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(rows.num_rows, -1))


def _search(members: DataFrame, anchors: DataFrame, same: bool, top: int, scale: int, window: tuple[int, int]) -> DataFrame:
    """The ``top`` best rows that each shard has for each of an anchor's ``positives``, or over all scores where those are null."""
    def search(batches):
        current, held, index = None, [], None
        for shard, kind, rows in _runs(batches):
            if shard != current:
                current, held, index = shard, [], None
            if kind == 0:
                held.append(rows)
                continue
            if not held:
                continue
            if index is None:
                names, labels = np.unique(np.concatenate([m.column("label").to_numpy(zero_copy_only=False) for m in held]).astype(str), return_inverse=True)
                index = MultiIndex(np.concatenate([m.column("vec_id").to_numpy() for m in held]), labels, np.vstack([_numbers(m, scale) for m in held]))
                number = {name: i for i, name in enumerate(names.tolist())}
            out = []
            for anchor, label, query, positives in zip(
                rows.column("vec_id").to_pylist(), rows.column("label").to_pylist(), _numbers(rows, scale), rows.column("positives").to_pylist()
            ):
                positives = positives or [{"id": None, "score": None}]
                ranges = np.array([
                    (-np.inf, np.inf) if p["id"] is None else (-(-window[0] * p["score"] // 100), window[1] * p["score"] // 100) for p in positives
                ], float)
                for p, (ids, scores) in zip(positives, index.best(anchor, number.get(label, -1), query, same, ranges, top)):
                    out += [(anchor, p["id"], p["score"], i, s) for i, s in zip(ids.tolist(), np.clip(scores, -2.0**62, 2.0**62).astype(int).tolist())]
            columns = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "positive_id", "positive_score", "found_id", "score"])

    partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = members.withColumn("kind", F.lit(0)).unionByName(anchors.withColumn("kind", F.lit(1)), allowMissingColumns=True)
    met = met.repartition(partitions, *SHARD).sortWithinPartitions(*SHARD, "size", "kind")
    return met.select(*SHARD, "size", "kind", "vec_id", "label", "vector", "positives").mapInArrow(search, FOUND)


def _first(found: DataFrame, per: list[str], top: int) -> DataFrame:
    order = Window.partitionBy(*per).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def mine(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
    scale: int = 256, groups: int = 64, shard_rows: int = 1 << 16, block_rows: int = 1 << 17,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows of ``vectors`` where ``anchor`` holds.

    ``vectors`` has vec_id, embedding and label. A score is the inner product of two
    embeddings whose components are multiplied by ``scale`` and rounded down; it is exact
    below 2^53. An anchor's positives are the ``positives`` best other rows of its label.
    The negatives of a positive are the ``negatives`` best rows of other labels whose score
    is between ``window`` per cent of the positive's. Equal scores go by smaller vec_id.

    Rows take no part if vec_id or label is null, or the embedding is null, empty or holds a
    null or non-finite number. Embeddings of different lengths never meet. Of rows that
    repeat a vec_id, the least by label and embedding counts.

    All anchors are compared with all shards, so the work grows with their number times
    that of the rows. Shards hold ``shard_rows`` vectors and meet ``block_rows`` anchors at a
    time, about, which bounds a task however frequent a label is.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable_vector("embedding"))
    once = usable.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("string").alias("label"), F.col("embedding").alias("vector"))).alias("r"), F.max(anchor).alias("anchor"))
    group = F.pmod(F.xxhash64("r.label"), F.lit(groups)).cast("int")
    table = once.select(F.col("vec_id").cast("long"), "r.*", F.size("r.vector").alias("size"), group.alias("group"), "anchor").checkpoint()
    # At most ``groups`` rows: safe to broadcast.
    parts = F.broadcast(table.groupBy("group").agg(F.ceil(F.count("vec_id") / shard_rows).cast("int").alias("parts")))
    asked = table.where("anchor").drop("anchor")
    blocks = max(1, -(-asked.count() // block_rows))
    block = F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks)).cast("int")
    members = table.drop("anchor").join(parts, "group").select(
        "vec_id", "label", "vector", "size", "group", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
    )
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    columns = ["vec_id", "label", "vector", "size", block.alias("block")]

    at_home = asked.join(parts, "group").select(*columns, "group", every_part, F.lit(None).cast("array<struct<id:long,score:long>>").alias("positives"))
    near = _first(_search(members, at_home, True, positives, scale, window), ["anchor_id"], positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("found_id").alias("id"), "score")).alias("positives"))
    asked = asked.drop("group").join(near.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    everywhere = F.explode(F.array(*[F.lit(i) for i in range(groups)])).alias("group")
    away = asked.select(*columns, "positives", everywhere).join(parts, "group").select("vec_id", "label", "vector", "size", "block", "positives", "group", every_part)
    far = _first(_search(members, away, False, negatives, scale, window), ["anchor_id", "positive_id"], negatives)
    return far.select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
