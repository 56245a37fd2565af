"""Removing lines that many documents share, reversibly.

The exact table of how many documents hold each line key is the truth. Beside it,
every shard of keys has a cuckoo filter of the shared ones, and a short list of the
other keys that the filter would wrongly report, so filter and list together answer
exactly. That pair is small enough to travel to the documents: texts are never
shuffled. Adding or withdrawing documents moves the counts, and only keys that cross
the threshold enter or leave the filter, so a withdrawal restores the former state.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlens.session import job_dir, run_id

SLOTS = 4


class LineIndex(NamedTuple):
    """``counts``: key_hi, key_lo, n_docs. ``shards``: shard, n_shards, n_shared, filter, exceptions."""

    counts: DataFrame
    shards: DataFrame


def line_keys(text: str | None, min_chars: int) -> list[bytes]:
    """A 128-bit digest of each line's key, empty for keys under ``min_chars`` code points.

    The key is the line without ASCII white space at its ends and with A-Z in lower case.
    """
    keys = (line.strip() for line in (text or "").encode().lower().split(b"\n"))
    return [
        xxhash.xxh3_128_digest(key) if len(key) >= min_chars and len(key.decode()) >= min_chars else b"" for key in keys
    ]


def _halves(digests: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def document_counts(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """(key_hi, key_lo, n_docs): in how many rows of ``docs`` each line key occurs."""
    def keys(frames):
        for frame in frames:
            digests = [key for text in frame["text"] for key in {*line_keys(text, min_chars)} - {b""}]
            hi, lo = _halves(digests)
            yield pd.DataFrame({"key_hi": hi, "key_lo": lo})

    found = docs.select("text").mapInPandas(keys, "key_hi long, key_lo long")
    return found.groupBy("key_hi", "key_lo").agg(F.count(F.lit(1)).alias("n_docs"))


# --- cuckoo filter: a table of 16-bit tags, four to a bucket, zero where free ---

def _tags(lo: np.ndarray) -> np.ndarray:
    return np.maximum(lo.view(np.uint64) >> np.uint64(48), 1).astype(np.uint16)


def _first(lo: np.ndarray, table: np.ndarray) -> np.ndarray:
    return lo & (len(table) - 1)


def _other(bucket: np.ndarray, tags: np.ndarray, table: np.ndarray) -> np.ndarray:
    return bucket ^ (tags.astype(np.int64) * 0x5BD1E995 & (len(table) - 1))


def new_filter(keys: int) -> np.ndarray:
    """An empty filter with room for ``keys`` keys at a load of three quarters."""
    return np.zeros((1 << max(1, int(np.ceil(np.log2(max(1, keys) / (0.75 * SLOTS))))), SLOTS), np.uint16)


def insert(table: np.ndarray, lo: np.ndarray) -> None:
    """Add keys, moving earlier tags to their other bucket where both buckets are full."""
    tags = _tags(lo)
    bucket = _first(lo, table)
    for turn in range(10_000):
        if not len(tags):
            return
        order = np.argsort(bucket, kind="stable")
        tags, bucket = tags[order], bucket[order]
        rank = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
        taken = table[bucket] != 0
        free = SLOTS - taken.sum(axis=1)
        fits = rank < free
        slot = np.argsort(taken, axis=1, kind="stable")[np.arange(len(rank)), np.minimum(rank, SLOTS - 1)]
        table[bucket[fits], slot[fits]] = tags[fits]
        # One waiting key of each full bucket takes a place there; the key it moves out goes on.
        kicks = np.flatnonzero((rank == free) & (turn > 0))
        place = (turn + bucket[kicks]) % SLOTS
        moved = table[bucket[kicks], place]
        table[bucket[kicks], place] = tags[kicks]
        tags[kicks] = moved
        tags, bucket = tags[~fits], bucket[~fits]
        bucket = _other(bucket, tags, table)
    raise RuntimeError("the cuckoo filter is too full")


def delete(table: np.ndarray, lo: np.ndarray) -> None:
    """Take out keys that were inserted before."""
    tags, first = _tags(lo), _first(lo, table)
    for tag, a, b in zip(tags, first, _other(first, tags, table)):
        at = a if (table[a] == tag).any() else b
        table[at, np.argmax(table[at] == tag)] = 0


def contains(table: np.ndarray, lo: np.ndarray) -> np.ndarray:
    """True for every inserted key, and for about one in ten thousand others."""
    tags, first = _tags(lo), _first(lo, table)
    other = _other(first, tags, table)
    return (table[first] == tags[:, None]).any(axis=1) | (table[other] == tags[:, None]).any(axis=1)


# --- the index ---

def revise(
    index: LineIndex | None, docs: DataFrame, add: bool = True, min_docs: int = 10, min_chars: int = 1,
    shard_keys: int = 1_000_000,
) -> LineIndex:
    """The index after ``docs`` were added to it or, with ``add=False``, withdrawn from it.

    Lines are shared when at least ``min_docs`` documents hold them. The new version
    is written below the session's shared folder; the former one stays as it was.
    ``index`` None starts a new one. Use the same thresholds in all revisions.
    """
    spark = docs.sparkSession
    folder = job_dir(spark, "line-index", run_id())
    changes = document_counts(docs, min_chars).select("key_hi", "key_lo", F.lit(0).alias("before"), (F.col("n_docs") * (1 if add else -1)).alias("change"))
    if index:
        old = index.counts.select("key_hi", "key_lo", F.col("n_docs").alias("before"), F.lit(0).alias("change"))
        changes = old.unionByName(changes).groupBy("key_hi", "key_lo").agg(F.sum("before").alias("before"), F.sum("change").alias("change"))
    changes.withColumn("n_docs", F.col("before") + F.col("change")).write.parquet(f"{folder}/changes")
    changed = spark.read.parquet(f"{folder}/changes")
    if changed.where("n_docs < 0").limit(1).count():
        raise ValueError("documents were withdrawn that the index doesn't hold")

    n_shards = 1 << max(0, int(np.ceil(np.log2(max(1, changed.count()) / shard_keys))))
    keyed = changed.select(
        F.pmod("key_hi", F.lit(n_shards)).cast("int").alias("shard"), "key_hi", "key_lo",
        (F.col("before") >= min_docs).alias("was"), (F.col("n_docs") >= min_docs).alias("is"),
        F.lit(None).cast("binary").alias("filter"),
    )
    # The filter itself comes first, then shared keys (now or before), then the others.
    rows = keyed.withColumn("part", F.when(F.col("was") | F.col("is"), 1).otherwise(2))
    sizes = rows.groupBy("shard").agg(F.count_if("is").alias("n_shared"))
    rows = rows.join(F.broadcast(sizes), "shard")  # one row for each shard_keys keys
    if index:
        kept = index.shards.where(F.col("n_shards") == n_shards).join(sizes.withColumnRenamed("n_shared", "now"), "shard")
        rows = rows.unionByName(kept.select(
            "shard", F.lit(0).cast("long").alias("key_hi"), F.lit(0).cast("long").alias("key_lo"), F.lit(True).alias("was"),
            F.lit(True).alias("is"), "filter", F.lit(0).alias("part"), F.col("now").alias("n_shared"),
        ))

    def build(frames):
        shard, table, wrong, size, fresh = None, None, [], 0, True

        def done():
            return pd.DataFrame({"shard": [shard], "n_shards": [n_shards], "n_shared": [size], "filter": [table.tobytes()], "exceptions": [b"".join(wrong)]})

        for frame in frames:
            for (number, part), group in frame.groupby(["shard", "part"], sort=False):
                if number != shard:
                    if shard is not None:
                        yield done()
                    shard, wrong, size = number, [], int(group["n_shared"].iloc[0])
                    table, fresh = new_filter(size), True
                if part == 0:
                    former = np.frombuffer(group["filter"].iloc[0], np.uint16).reshape(-1, SLOTS)
                    if len(former) == len(table):
                        table, fresh = former.copy(), False
                    continue
                lo, was, now = group["key_lo"].to_numpy(), group["was"].to_numpy(bool), group["is"].to_numpy(bool)
                if part == 1:
                    if not fresh:
                        delete(table, lo[was & ~now])
                        now = now & ~was
                    insert(table, lo[now])
                rare = group[~group["is"].to_numpy(bool)]
                if part == 2:
                    rare = rare[contains(table, rare["key_lo"].to_numpy())]
                # Keys that just left the filter are listed untested: later ones may still enter it.
                wrong.append(rare[["key_hi", "key_lo"]].to_numpy(np.int64).tobytes())
        if shard is not None:
            yield done()

    shards = rows.repartition("shard").sortWithinPartitions("shard", "part", "is", "key_lo").mapInPandas(
        build, "shard int, n_shards int, n_shared long, filter binary, exceptions binary"
    )
    shards.write.parquet(f"{folder}/shards")
    counts = changed.where("n_docs > 0").select("key_hi", "key_lo", "n_docs")
    return LineIndex(counts, spark.read.parquet(f"{folder}/shards"))


def _passes(shards: DataFrame, limit: int) -> list[list[int]]:
    """Shard numbers in groups whose filters take at most ``limit`` bytes together."""
    groups, room = [], 0
    sizes = shards.select("shard", (F.length("filter") + F.length("exceptions")).alias("bytes")).orderBy("shard")
    for shard, size in sizes.toLocalIterator():
        if not groups or size > room:
            groups.append([])
            room = limit
        groups[-1].append(shard)
        room -= size
    return groups


def drop_shared_lines(docs: DataFrame, index: LineIndex, min_chars: int = 1, broadcast_bytes: int = 64 << 20) -> DataFrame:
    """``docs`` without its shared lines, with long columns n_lines (before) and n_dropped.

    The remaining lines keep their exact text and are joined by line feeds. A null text
    stays null and counts as one empty line, like an empty text; a text that loses all
    its lines becomes empty. At most ``broadcast_bytes`` of filters are sent out at a
    time; a larger index takes several passes over the documents, with equal results.
    Columns of ``docs`` named n_lines or n_dropped are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped")
    out = docs.select("*", F.lit(None).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped"))
    schema = StructType([*docs.schema, StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    groups = _passes(index.shards, broadcast_bytes) or [[]]
    for number, group in enumerate(groups):
        filters = {
            row.shard: (row.n_shards, bytes(row.filter), bytes(row.exceptions))
            for row in index.shards.where(F.col("shard").isin(group)).toLocalIterator()
        } if group else {}
        sent = spark.sparkContext.broadcast(filters)

        def drop(batches, sent=sent):
            ready = {
                shard: (np.frombuffer(table, np.uint16).reshape(-1, SLOTS), {wrong[i:i + 16] for i in range(0, len(wrong), 16)})
                for shard, (_, table, wrong) in sent.value.items()
            }
            n_shards = next((n for n, _, _ in sent.value.values()), 1)
            for batch in batches:
                texts, total, dropped = batch.column("text").to_pylist(), batch.column("n_lines").to_pylist(), batch.column("n_dropped").to_pylist()
                keys = [line_keys(text, min_chars) for text in texts]
                flat = [key for doc in keys for key in doc if key]
                hi, lo = _halves(flat)
                shared = set()
                for shard, (table, wrong) in ready.items():
                    here = np.flatnonzero(hi % n_shards == shard)
                    shared.update({flat[i] for i in here[contains(table, lo[here])]} - wrong)
                for i, doc in enumerate(keys):
                    total[i] = len(doc) if total[i] is None else total[i]
                    if not shared.isdisjoint(doc):
                        kept = [line for line, key in zip(texts[i].split("\n"), doc) if key not in shared]
                        dropped[i] += len(doc) - len(kept)
                        texts[i] = "\n".join(kept)
                new = {"text": pa.array(texts, batch.schema.field("text").type), "n_lines": pa.array(total, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())}
                yield pa.RecordBatch.from_arrays([new.get(c, batch.column(i)) for i, c in enumerate(batch.schema.names)], schema=batch.schema)

        out = out.mapInArrow(drop, schema)
        if number + 1 < len(groups):
            out = out.checkpoint()
    return out
