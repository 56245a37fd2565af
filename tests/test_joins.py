"""Outer and salted joins."""

from __future__ import annotations

from itertools import permutations

import pytest

from ledgerlens.operators.joins import full_outer_join_null_safe, hot_keys_by_count, salted_join, side_by_side


def test_salted_join_equals_plain_join_on_a_hot_key(spark):
    # Made-up rows for the test: one key holds most rows, one key repeats on the small side.
    big = spark.createDataFrame(
        [(i, "HOT" if i % 10 else f"K{i % 7}", i * 1.5) for i in range(2000)] + [(9999, None, 1.0)],
        "ID long, K string, V double",
    )
    small = spark.createDataFrame([("HOT", 1), ("K0", 2), ("K3", 3), ("K3", 4), (None, 5)], "K string, W int")
    counts = big.groupBy("K").count()
    hot = hot_keys_by_count(counts, ["K"], "count", share=0.1)
    assert [tuple(r) for r in hot.collect()] == [("HOT", 9)]
    for how in ("inner", "left"):
        plain = big.join(small, ["K"], how)
        for hot_keys in (hot, hot.limit(0)):
            salted = salted_join(big, small, ["K"], spread=["ID"], hot_keys=hot_keys, how=how).select(*plain.columns)
            assert plain.exceptAll(salted).count() == 0 and salted.exceptAll(plain).count() == 0


def test_null_safe_full_outer_join_matches_nulls_and_multiplies_repeats(spark):
    left = spark.createDataFrame([("A", "C1", 1), (None, "C4", 2), ("A", "C1", 3)], "ACCT string, CUST string, L int")
    right = spark.createDataFrame([("A", "C1", 10), (None, "C4", 20), ("B", "C2", 30)], "ACCT string, CUST string, R int")
    expected = sorted([("A", "C1", 1, 10), ("A", "C1", 3, 10), (None, "C4", 2, 20), ("B", "C2", None, 30)], key=repr)
    for keys in (["ACCT", "CUST"], None):
        assert sorted(map(tuple, full_outer_join_null_safe(left, right, keys).collect()), key=repr) == expected


def test_tables_side_by_side_in_any_order(spark):
    a = spark.createDataFrame([("x", None, 1), ("X", "c", 2), (None, None, None)], "k string, j string, a int")
    b = spark.createDataFrame([("x", None, 3), ("x ", "c", 4)], "k string, j string, b int")
    c = spark.createDataFrame([(None, None, 5), ("x", None, None)], "j string, k string, c int")
    want = {("x", None, 1, 3, None), ("X", "c", 2, None, None), (None, None, None, None, 5), ("x ", "c", None, 4, None), (None, "x", None, None, None)}
    for order in permutations((a, b, c)):
        rows = side_by_side(list(order)).select("k", "j", "a", "b", "c").collect()
        assert len(rows) == len(want) and set(map(tuple, rows)) == want
    with pytest.raises(ValueError):
        side_by_side([a, b.withColumnRenamed("b", "a"), c])
