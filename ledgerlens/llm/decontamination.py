"""Finding benchmark passages in training text by winnowing.

Of every ``window`` consecutive words, only the least hash of the ``gram``-word runs
inside is kept. Two texts that share a window keep the same hash there, so joining the
few kept hashes finds every shared window. Each match is then extended: the windows
around it are compared word by word, and those that agree mark the words they cover.

Everything runs as built-in expressions and joins. Texts are identified by their
digest, so copies of a text are searched once, however many documents hold them.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text: runs of digits, letters and non-ASCII characters, with A-Z in lower case. Null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def _runs(hashes: str, size: int) -> Column:
    """The hash of each run of ``size`` words, in order of their starts; empty where the text is shorter."""
    h = F.col(hashes)
    starts = F.when(F.size(h) >= size, F.sequence(F.lit(0), F.size(h) - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.lit(size), *[h[i + j] for j in range(size)]))


def _kept(runs: str, count: int) -> Column:
    """The least of each ``count`` consecutive hashes."""
    r = F.col(runs)
    starts = F.when(F.size(r) >= count, F.sequence(F.lit(0), F.size(r) - count)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.least(*[r[i + j] for j in range(count)]))


def _hashed(texts: DataFrame, gram: int, short: list[int]) -> DataFrame:
    """Adds the runs of ``gram`` words, and those of each length in ``short``, to a table with ``words``."""
    hashed = texts.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    return hashed.select("*", _runs("hashes", gram).alias("runs"), *[_runs("hashes", n).alias(f"runs_{n}") for n in short])


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5) -> DataFrame:
    """(digest, spans, items) of the texts in ``docs`` that hold a window of a benchmark item.

    A window is ``window`` consecutive words of an item; a shorter item, unless empty, is
    one window. ``digest`` is the text's MD5, ``spans`` the matching windows as structs of
    ``start`` and ``end`` word numbers in order, ``items`` the matching item_ids as sorted
    text. Items without an id mark words but aren't listed.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("words")).where("size(words) > 0")
    # At most window - 1 numbers; usually none, and then no text is searched for short items.
    short = sorted(r[0] for r in items.where(F.size("words") < window).select(F.size("words")).distinct().collect())
    # Each text once. Copies are dropped before they are sent anywhere, so that no task gets them all.
    texts = docs.where("text is not null").select(F.md5("text").alias("digest"), "text").dropDuplicates(["digest"])

    def marks(table: DataFrame) -> Column:
        return F.array_distinct(F.concat(_kept("runs", window - gram + 1), *[f"runs_{n}" for n in short]))

    # Short items are marked by their whole length, long ones by what winnowing keeps.
    kept = _kept("runs", window - gram + 1)
    whole = [F.when(F.size("words") == n, F.get(f"runs_{n}", F.lit(0))) for n in short]
    item_marks = _hashed(items, gram, short).select(
        F.explode(F.when(F.size("words") < window, F.array(F.coalesce(*whole))).otherwise(kept) if short else kept).alias("mark")
    ).distinct()
    searched = _hashed(texts.select("digest", words(F.col("text")).alias("words")), gram, short)
    matches = (
        searched.select("digest", F.explode(marks(searched)).alias("mark")).join(item_marks, "mark")
        .groupBy("digest").agg(F.collect_set("mark").alias("marks"))
    )

    # Extend: every window that holds a matching run is compared in full.
    found = texts.join(matches, "digest").select("digest", "marks", words(F.col("text")).alias("words"))
    found = _hashed(found, gram, short)
    n = F.size("words")
    around = F.flatten(F.transform("runs", lambda run, i: F.when(
        F.array_contains("marks", run) & (n >= window),
        F.sequence(F.greatest(F.lit(0), i - (window - gram)), F.least(i, n - window)),
    ).otherwise(F.array().cast("array<int>"))))

    def spans(starts: Column, size: int) -> Column:
        return F.transform(starts, lambda i: F.struct(i.alias("start"), (i + size).alias("end")))

    near = [spans(F.array_distinct(around), window)]
    for size in short:
        at = F.transform(f"runs_{size}", lambda run, i: F.when(F.array_contains("marks", run), i))
        near.append(spans(F.array_compact(at), size))
    candidates = found.select("digest", "words", F.explode(F.concat(*near)).alias("span")).select(
        "digest", "span", F.array_join(F.slice("words", F.col("span.start") + 1, F.col("span.end") - F.col("span.start")), " ").alias("passage")
    )
    size = F.least(F.lit(window), F.size("words"))
    passages = items.select("item", "words", F.explode(F.sequence(F.lit(1), F.size("words") - size + 1)).alias("at"), size.alias("size")).select(
        "item", F.array_join(F.slice("words", F.col("at"), F.col("size")), " ").alias("passage")
    ).distinct()
    return candidates.join(passages, "passage").groupBy("digest").agg(
        F.sort_array(F.collect_set("span")).alias("spans"), F.sort_array(F.collect_set("item")).alias("items")
    )


def covered(spans: Column) -> Column:
    """How many words ordered spans cover together."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))
    return F.coalesce(F.aggregate(spans, start, lambda done, span: F.struct(
        F.greatest(done["end"], span["end"]).alias("end"),
        (done["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(done["end"], span["start"]))).alias("words"),
    ), lambda done: done["words"]), F.lit(0).cast("long"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5) -> DataFrame:
    """The rows of ``docs`` whose text holds no window of a benchmark item. Null texts stay."""
    hit = find_passages(docs, benchmark, window, gram).select(F.col("digest").alias("hit digest"))
    return docs.join(hit, F.md5(docs["text"]) == hit["hit digest"], "left_anti")
