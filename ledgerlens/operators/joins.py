"""Outer joins of entity tables.

Entity tables are combined with full outer equi-joins so that no side loses
rows: accounts never listed, listings for unknown accounts and customers without
accounts all survive. Missing key parts match each other (``<=>``), which Spark
plans as an ordinary sort-merge equi-join on (coalesced key, is-null flag).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_KEY_BUCKETS = 100_000


def full_outer_join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: list[str] | None = None,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Full outer join on ``keys`` (all shared column names if not given) where a null key part matches a null part.

    Each matching pair of rows gives one output row, so repeated keys multiply.
    Key columns come first, taken from whichever side has the row; then the other
    columns of the left side, then of the right. Non-key names present on both
    sides get ``suffixes``.
    """
    keys = keys or [c for c in left.columns if c in right.columns]
    if not keys:
        raise ValueError("the tables share no column to join on")
    l, r = left.alias("__l"), right.alias("__r")
    condition = reduce(
        lambda a, b: a & b, [F.col(f"__l.`{k}`").eqNullSafe(F.col(f"__r.`{k}`")) for k in keys]
    )
    joined = l.join(r, condition, "full")
    left_rest = [c for c in left.columns if c not in keys]
    right_rest = [c for c in right.columns if c not in keys]
    shared = set(left_rest) & set(right_rest)
    out = [F.coalesce(F.col(f"__l.`{k}`"), F.col(f"__r.`{k}`")).alias(k) for k in keys]
    out += [F.col(f"__l.`{c}`").alias(c + suffixes[0] if c in shared else c) for c in left_rest]
    out += [F.col(f"__r.`{c}`").alias(c + suffixes[1] if c in shared else c) for c in right_rest]
    return joined.select(out)


def side_by_side(tables: list[DataFrame]) -> DataFrame:
    """Full outer join of any number of ``tables`` at once, on the column names that all share; nulls match nulls.

    Each table has at most one row for a key; its columns are null where it has none. The
    rows are put below one another and grouped by key, so there is one shuffle however
    many tables there are, and their order doesn't matter but for that of the columns.
    """
    keys = [c for c in tables[0].columns if all(c in t.columns for t in tables)]
    rest = [[c for c in t.columns if c not in keys] for t in tables]
    names = [c for own in rest for c in own]
    if not keys or len(set(names)) < len(names):
        raise ValueError("the tables must share their key columns, and no others")
    parts = [f"__{i}" for i in range(len(tables))]
    tagged = [t.select(*keys, F.struct(*[F.col(f"`{c}`") for c in own]).alias(part)) for t, own, part in zip(tables, rest, parts)]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    found = stacked.groupBy(*keys).agg(*[F.first(part, ignorenulls=True).alias(part) for part in parts])
    return found.select(*keys, *[F.col(f"{part}.`{c}`").alias(c) for part, own in zip(parts, rest) for c in own])


def salted_join(
    big: DataFrame, small: DataFrame, keys: list[str], spread: list[str], hot_keys: DataFrame, how: str = "inner"
) -> DataFrame:
    """Equi-join that spreads each hot key of ``big`` over as many tasks as its ``BUCKETS``.

    A row of ``big`` whose key is hot gets a salt from a hash of its ``spread``
    columns, and the matching ``small`` rows are repeated once per salt. Other keys
    keep salt 0 and are not repeated. Each ``big`` row still meets each matching
    ``small`` row exactly once. Rows with a null key match nothing, so any salt will
    do: they are spread as well.

    ``hot_keys`` comes from :func:`hot_keys_by_count`, which keeps it small enough to
    broadcast.
    """
    flags = F.broadcast(hot_keys.select(*keys, F.col("BUCKETS").alias("__buckets")))
    buckets = F.coalesce(F.col("__buckets"), F.lit(1))
    unmatched = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    salt = F.pmod(F.xxhash64(*spread), F.when(unmatched, F.lit(NULL_KEY_BUCKETS)).otherwise(buckets))
    salted_big = big.join(flags, keys, "left").select(*big.columns, salt.cast("int").alias("__salt"))
    salted_small = small.join(flags, keys, "left").select(
        *small.columns, F.explode(F.sequence(F.lit(0), buckets - 1)).alias("__salt")
    )
    return salted_big.join(salted_small, keys + ["__salt"], how).drop("__salt")


def hot_keys_by_count(counts: DataFrame, keys: list[str], count_col: str, share: float = 0.001) -> DataFrame:
    """Keys whose count is at least ``share`` of the total: at most 1/share rows, so safe to broadcast.

    ``BUCKETS`` says how many parts of at most that share each key needs. ``counts`` has
    one row per key. Only the total, one number, is brought to the Spark driver.
    """
    total = counts.agg(F.sum(count_col)).first()[0] or 0
    least = max(1.0, share * total)
    return counts.where(F.col(count_col) >= least).select(*keys, F.ceil(F.col(count_col) / least).cast("int").alias("BUCKETS"))
