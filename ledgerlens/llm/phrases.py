"""Phrases whose words belong together, mined by best-first branch and bound.

A phrase scores by how much more rarely its parts occur than the whole: for a phrase seen
``a`` times whose parts occur ``l`` and ``r`` times, 2a / (l + r) at its worst cut. No phrase
that begins with the words u v can score above 2 f(u v) / (f(u) + f(u v)), as it is no more
frequent than u v. So pairs are opened by falling bound, and only phrases that hold an open
pair are counted: those that may score, and those that may make a shorter one redundant.
Pairs are opened until the last place of each language's list is beyond the bound of
every pair that is still closed.

Words travel as 64-bit codes. Which pairs are frequent and which are open is looked up in
tables of a fixed size, by hash: two pairs in one slot cost some needless counting, but all
counts are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import job_dir, run_id

BREAKS = b".,;:!?\n\x0b\x0c\r"
# A-Z in lower case, and every break as a full stop.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + BREAKS, b"abcdefghijklmnopqrstuvwxyz" + b"." * len(BREAKS))
SCALE = 2_000_000
LONGEST = 4
SLOT_BITS = 24


def tokens(texts: list[str | None], size: int = 1 << 21) -> Iterator[list[bytes]]:
    """Words, and full stops where a phrase can't go on, in lists for about ``size`` bytes of text."""
    data = b".".join([(text or "").encode("utf-8", "replace") for text in texts]).translate(FOLD)
    at = 0
    while at < len(data):
        end = data.find(b".", at + size) + 1 or len(data)
        yield data[at:end].replace(b".", b" . ").split()
        at = end


class Codes(dict):
    """The code of each word of a language; 0 for a full stop."""

    def __init__(self, lang: str, seed: int):
        self.seed = xxhash.xxh64_intdigest(lang, seed)
        self[b"."] = 0

    def __missing__(self, word: bytes) -> int:
        found = self[word] = (xxhash.xxh64_intdigest(word, self.seed) or 1) - (1 << 63)
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > 1_000_000:
            self.clear()
            self[b"."] = 0
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def slots(*codes: np.ndarray) -> np.ndarray:
    """A place below 2^SLOT_BITS for each phrase, given the codes of its first words, its second ones and so on."""
    mixed = np.zeros(len(codes[0]), np.uint64)
    for code in codes:
        mixed = (mixed ^ np.asarray(code, np.int64).view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    return ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str | None]]]:
    for batch in batches:
        for lang, rows in batch.to_pandas().groupby("lang"):
            yield lang, rows["text"].tolist()


def count_words(docs: DataFrame, seed: int) -> DataFrame:
    """(lang, word, code, f) of all words."""
    schema = pa.schema([("lang", pa.string()), ("word", pa.string()), ("code", pa.int64()), ("f", pa.int64())])

    def words(batches):
        for lang, texts in _by_language(batches):
            codes, seen = Codes(lang, seed), Counter()
            last = object()
            for part in [*tokens(texts), last]:
                if part is not last:
                    seen.update(part)
                if seen and (part is last or len(seen) > 500_000):
                    del seen[b"."]
                    yield pa.RecordBatch.from_pydict({
                        "lang": [lang] * len(seen), "word": [w.decode() for w in seen], "code": codes.of(list(seen)), "f": list(seen.values())
                    }, schema)
                    seen.clear()

    found = docs.mapInArrow(words, "lang string, word string, code long, f long")
    return found.groupBy("lang", "word", "code").agg(F.sum("f").alias("f"))


def count_phrases(docs: DataFrame, seed: int, least: int, width: int, choose: Callable[[np.ndarray], Iterator[tuple[int, np.ndarray]]]) -> DataFrame:
    """(words, f): the phrases that ``choose`` picks and that occur ``least`` times or more.

    ``choose`` gets the codes of running text and gives lengths up to ``width``, each with the
    places where phrases of that length begin. Whether it picks one must depend on its words alone.
    """
    names = [f"w{i}" for i in range(width)]

    def phrases(batches):
        codes = {}
        for lang, texts in _by_language(batches):
            known = codes.setdefault(lang, Codes(lang, seed))
            for part in tokens(texts):
                text = known.of(part)
                for length, places in choose(text):
                    columns = [text[places + i] if i < length else np.zeros(len(places), np.int64) for i in range(width)]
                    for at in range(0, len(places), 200_000):
                        yield pa.RecordBatch.from_arrays([pa.array(c[at:at + 200_000]) for c in columns], names=names)

    found = docs.mapInArrow(phrases, ", ".join(f"{name} long" for name in names))
    counted = found.groupBy(*names).agg(F.count(F.lit(1)).alias("f")).where(F.col("f") >= least)
    return counted.select(F.filter(F.array(*names), lambda w: w != 0).alias("words"), "f")


def lookup(phrases: DataFrame, mark) -> np.ndarray:
    """A table with the largest ``mark`` (1 to 255) of the ``phrases`` (words) in each slot. At most 2^SLOT_BITS rows reach the Spark driver."""
    place = F.pandas_udf(lambda words: pd.Series(slots(*np.stack(words.to_list()).T)), "long")
    marks = phrases.select(place("words").alias("slot"), mark.alias("mark")).groupBy("slot").agg(F.max("mark").alias("mark")).toArrow()
    table = np.zeros(1 << SLOT_BITS, np.uint8)
    table[marks["slot"].to_numpy()] = marks["mark"].to_numpy()
    return table


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` (words, f) with ``cut``: score, l and r at the cut with the lowest score, the first such one."""
    k = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    parts = phrases.select("words", "f", k).select(
        "*", F.slice("words", F.lit(1), F.col("k")).alias("first"), F.slice("words", F.col("k") + 1, F.size("words")).alias("rest")
    )
    for part, name in (("first", "l"), ("rest", "r")):
        parts = parts.join(counts.select(F.col("words").alias(part), F.col("f").alias(name)), part)
    score = F.expr(f"cast({SCALE} * cast(f as decimal(20, 0)) div (l + r) as long)")
    return parts.groupBy("words", "f").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))


def mine_phrases(docs: DataFrame, top: int = 2000, least: int = 30, inside: int = 80, opened: int = 16_000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases of two to four words.

    ``docs`` has lang (null: ``und``) and text (null: empty). Words are what spaces and tabs
    separate, with A-Z in lower case; phrases don't go over ``. , ; : ! ?`` or a line break.
    Phrases occur ``a`` times, ``least`` or more, and ``n`` is the language's number of words.
    ``score`` is 2,000,000 a / (l + r), rounded down. A phrase is left out if a longer one that
    holds it has ``inside`` per cent of its occurrences or more. Equal scores go by larger ``a``,
    then by phrase.

    ``opened`` pairs of a language are opened at first, and four times as many in each
    further pass over the texts, until its list is certain.
    """
    spark = docs.sparkSession
    folder = job_dir(spark, "phrases", run_id())
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    for seed in count():
        vocabulary = stored(count_words(docs, seed), f"words-{seed}")
        if vocabulary.groupBy("code").count().where("count > 1").isEmpty():
            break  # else two words share a code: again, with other codes
    frequent = vocabulary.where(F.col("f") >= least)
    words = frequent.select(F.array("code").alias("words"), "f")
    known = spark.sparkContext.broadcast(lookup(words, F.lit(1)))

    def pairs_of_frequent(text):
        good = (text != 0) & (known.value[slots(text)] > 0)
        yield 2, np.flatnonzero(good[:-1] & good[1:])

    pairs = count_phrases(docs, seed, least, 2, pairs_of_frequent)
    first = frequent.select("lang", F.array("code").alias("first"), F.col("f").alias("l"))
    pairs = pairs.withColumn("first", F.slice("words", 1, 1)).join(first, "first").select(
        "lang", "words", "f", F.expr(f"cast({SCALE} * cast(f as decimal(20, 0)) div (l + f) as long)").alias("bound")
    )
    pairs = stored(pairs, "pairs")

    left = pairs.select("lang").distinct()
    for turn in count():
        unsettled = pairs.join(left, "lang")
        place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("bound")))
        edge = unsettled.withColumn("place", place).where(F.col("place") == opened * 4**turn).select("lang", F.col("bound").alias("edge"))
        # All phrases that score ``edge`` or more hold an open pair; without an edge, all pairs are open.
        marked = unsettled.join(edge, "lang", "left").withColumn("edge", F.coalesce("edge", F.lit(0)))
        marks = spark.sparkContext.broadcast(lookup(marked, F.when(F.col("bound") >= F.col("edge"), 2).otherwise(1)))

        def with_open_pair(text):
            mark = np.where((text[:-1] != 0) & (text[1:] != 0), marks.value[slots(text[:-1], text[1:])], 0)
            for length in range(3, LONGEST + 1):
                each = np.stack([mark[i:len(mark) - length + 2 + i] for i in range(length - 1)]) if len(mark) > length - 2 else np.zeros((1, 0))
                yield length, np.flatnonzero((each.min(axis=0) > 0) & (each.max(axis=0) > 1))

        longer = stored(count_phrases(docs, seed, least, LONGEST, with_open_pair), f"longer-{turn}")
        # The end of a long phrase may hold no open pair itself, but its count is part of the score.
        ends = longer.where(F.size("words") > 3).select(F.slice("words", 2, LONGEST).alias("words")).distinct().join(longer, "words", "left_anti")
        ends = stored(ends, f"ends-{turn}")
        if not ends.isEmpty():
            wanted = spark.sparkContext.broadcast(lookup(ends, F.lit(1)))

            def ends_of_phrases(text):
                whole = (text[:-2] != 0) & (text[1:-1] != 0) & (text[2:] != 0)
                yield 3, np.flatnonzero(whole & (wanted.value[slots(text[:-2], text[1:-1], text[2:])] > 0))

            counted = count_phrases(docs, seed, least, 3, ends_of_phrases).join(ends, "words", "left_semi")
            longer = longer.unionByName(stored(counted, f"counted-ends-{turn}"))

        held = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
            F.sequence(F.lit(1), F.size("words") - size + 1), lambda at: F.slice("words", at, size)
        )))).alias("words")
        covers = longer.select(F.col("f").alias("cover"), held).groupBy("words").agg(F.max("cover").alias("cover"))
        candidates = marked.where("bound >= edge").select("words", "f").unionByName(longer)
        counts = words.unionByName(pairs.select("words", "f")).unionByName(longer)
        kept = scored(candidates, counts).join(covers, "words", "left").where(F.coalesce(100 * F.col("cover") < inside * F.col("f"), F.lit(True)))
        edges = left.join(edge, "lang", "left")
        kept = kept.join(first.select("lang", "first"), F.slice("words", 1, 1) == F.col("first")).join(edges, "lang")
        kept = stored(kept.where(F.col("cut.score") >= F.coalesce("edge", F.lit(0))).drop("first"), f"kept-{turn}")

        enough = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept")).where(F.col("kept") >= top).select("lang")
        settled = enough.unionByName(edges.where("edge is null").select("lang")).distinct()
        stored(kept.join(settled, "lang").drop("edge"), f"settled/turn={turn}")
        left = stored(left.join(settled, "lang", "left_anti"), f"left-{turn}")
        if left.isEmpty():
            break

    found = spark.read.parquet(f"{folder}/settled")
    spelled = found.select("words", F.posexplode("words").alias("at", "code")).join(frequent.select("code", "word"), "code").groupBy("words").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("f"), "phrase"))
    best = found.join(spelled, "words").withColumn("rank", rank).where(F.col("rank") <= top)
    totals = vocabulary.groupBy("lang").agg(F.sum("f").alias("n"))
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "cut.l", "cut.r", "n", "cut.score"
    )
