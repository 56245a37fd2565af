"""Near-duplicate documents by SimHash: tiled exact comparison of 64-bit fingerprints.

Distinct fingerprints are laid out in tiles by the population counts of their four
16-bit quarters. Two fingerprints that differ in at most r bits have counts that
differ by at most r in total, so a tile is compared only with tiles that near; all
other tile pairs are skipped without losing a link. Inside a pair of tiles every
fingerprint meets every other by exclusive-or and bit count.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components, local_forest

SEED = 42
QUARTERS = [0xFFFF << shift for shift in (0, 16, 32, 48)]


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a text, unsigned (see :func:`fingerprints`)."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    count = max(1, len(words) - shingle + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(gram, SEED) for gram in grams), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):  # in slices, as a bit takes a byte here
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, version, fingerprint long) for every row: the majority bits of the XXH64 hashes of its word shingles.

    Words are what ASCII white space separates, with A-Z in lower case. A text of
    fewer words than a shingle counts as one shingle; a null or blank text has
    fingerprint zero. Repeated shingles count as often as they occur. ``version`` is a
    hash that tells the texts of a repeated doc_id apart.
    """
    own = F.pandas_udf(lambda texts: pd.Series([fingerprint(text, shingle) for text in texts], dtype="uint64").astype("int64"), "long")
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), own("text").alias("fingerprint"))


def _near(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    rows = max(1, 2_000_000 // max(1, len(b)))
    found = [np.nonzero(np.bitwise_count(a[i:i + rows, None] ^ b) <= radius) for i in range(0, len(a), rows)]
    return (
        np.concatenate([left + i * rows for i, (left, _) in enumerate(found)] or [np.empty(0, int)]),
        np.concatenate([right for _, right in found] or [np.empty(0, int)]),
    )


def near_links(classes: DataFrame, radius: int = 2, tile_rows: int = 16384) -> DataFrame:
    """Links (a, b) that connect all ids whose fingerprints differ in at most ``radius`` bits.

    ``classes`` has one row per distinct fingerprint: ``fingerprint`` and ``id``. No
    link between different fingerprints is lost, but each task sends a spanning
    forest of its links. A tile holds about ``tile_rows`` fingerprints at most:
    larger ones are dealt out, and the others pass by them in batches.
    """
    counts = [F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(q if q < 1 << 63 else q - (1 << 64)))) for q in QUARTERS]
    cells = classes.select("id", "fingerprint", F.array(*[c.cast("int") for c in counts]).alias("cell"))
    # At most 17^4 rows, whatever the input: safe to broadcast.
    sizes = F.broadcast(cells.groupBy("cell").agg(F.ceil(F.count("id") / tile_rows).cast("int").alias("tiles")))
    # Each unordered pair of cells once: steps whose first non-zero part is positive.
    steps = [s for s in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius and s > (0,) * 4]
    slot = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    own = cells.join(sizes, "cell").select("id", "fingerprint", "cell", "tiles", slot.alias("slot"))
    resident = own.select("id", "fingerprint", "cell", "slot", F.lit(0).alias("visits"))
    later = own.where("slot + 1 < tiles").select(
        "id", "fingerprint", "cell", F.explode(F.expr("sequence(slot + 1, tiles - 1)")).alias("slot"), F.lit(1).alias("visits")
    )
    step = F.explode(F.array(*[F.array(*map(F.lit, s)) for s in steps]))
    others = (
        cells.select("id", "fingerprint", "cell", step.alias("step"))
        .select("id", "fingerprint", F.zip_with("cell", "step", lambda a, b: a + b).alias("cell"))
        .join(sizes, "cell")
        .select("id", "fingerprint", "cell", F.explode(F.expr("sequence(0, tiles - 1)")).alias("slot"), F.lit(1).alias("visits"))
    )

    def compare(frames):
        tile, fps, ids = None, np.empty(0, np.uint64), np.empty(0, np.int64)
        for frame in frames:
            key, new_ids = frame["tile"].to_numpy(), frame["id"].to_numpy()
            # Unsigned, as numpy counts the bits of a signed number's absolute value.
            new, visits = frame["fingerprint"].to_numpy().astype(np.int64).view(np.uint64), frame["visits"].to_numpy()
            ends = np.flatnonzero((key[1:] != key[:-1]) | (visits[1:] != visits[:-1])) + 1
            links = []
            for lo, hi in zip([0, *ends], [*ends, len(key)]) if len(key) else []:
                if key[lo] != tile:
                    tile, fps, ids = key[lo], new[:0], new_ids[:0]
                if not visits[lo]:
                    fps, ids = np.concatenate([fps, new[lo:hi]]), np.concatenate([ids, new_ids[lo:hi]])
                left, right = _near(new[lo:hi], fps, radius)
                if len(left):
                    links.append(local_forest(new_ids[lo:hi][left], ids[right]))
            if links:
                a, b = local_forest(*map(np.concatenate, zip(*links)))
                yield pd.DataFrame({"a": a, "b": b})

    tile = F.concat_ws(".", F.concat_ws(".", F.col("cell").cast("array<string>")), F.col("slot").cast("string"))
    met = resident.unionByName(later).unionByName(others).select(F.xxhash64(tile).alias("tile"), "visits", "id", "fingerprint")
    return met.repartition("tile").sortWithinPartitions("tile", "visits").mapInPandas(compare, "a long, b long")


def _groups(prints: DataFrame, radius: int) -> DataFrame:
    """(fingerprint, group): for each distinct fingerprint, the smallest one it is linked to."""
    classes = prints.select("fingerprint").distinct()
    components = connected_components(near_links(classes.withColumn("id", F.col("fingerprint")), radius))
    linked = components.select(F.col("id").alias("fingerprint"), F.col("component").alias("group"))
    return classes.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("group", "fingerprint").alias("group"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id): each document's fingerprint and the smallest doc_id it is linked to.

    Documents are linked when their fingerprints differ in at most ``radius`` bits;
    components follow links of links. Equal fingerprints are compared once, however
    many documents share them. Every input row gives one output row, also where ids
    repeat. A null doc_id belongs to its group but never names it.
    """
    prints = fingerprints(docs, shingle).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).join(_groups(prints, radius), "fingerprint")
    names = classes.groupBy("group").agg(F.min("id").alias("component_id"))
    named = classes.join(names, "group").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate group: the one with the smallest doc_id.

    Rows that repeat a doc_id are one document only if their fingerprints are equal too,
    and then leave one row. Rows without a doc_id can't be told apart and all stay.
    Columns are those of ``docs``.
    """
    named = docs.where("doc_id is not null")
    prints = fingerprints(named, shingle).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).join(_groups(prints, radius), "fingerprint")
    first = classes.groupBy("group").agg(F.min(F.struct("doc_id", "fingerprint")).alias("first")).select("first.*")
    # Equal fingerprints of one doc_id are one document: its least version stands for all.
    chosen = prints.join(first, ["doc_id", "fingerprint"]).groupBy("doc_id").agg(F.min("version").alias("version"))
    rows = named.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"))
    kept = rows.join(chosen, ["doc_id", "version"], "left_semi").dropDuplicates(["doc_id", "version"])
    return kept.select("row.*").unionByName(docs.where("doc_id is null"))
