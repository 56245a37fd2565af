"""Inputs at the edge of what the jobs accept. All rows here are made up for the tests."""

from __future__ import annotations

import datetime
import os
import time
from decimal import Decimal

import pytest

from ledgerlens.functions.columns import hour_value
from ledgerlens.operators import graph
from ledgerlens.plans import features
from ledgerlens.session import run_id

GOOD = '{"risk_label":"low","risk_score":0.5,"explanation":"x"}'


def test_hour_text_may_only_have_spaces_around_it(spark):
    texts = [" 3 ", "3\n", "3\r", "3\t"]
    got = spark.createDataFrame([(t,) for t in texts], "TX_TIME string").select(hour_value()).collect()
    assert [r[0] for r in got] == [3.0, None, None, None]


def test_missing_features_have_no_text(spark, small_dir):
    diff = features.profile_diff_raw_vs_filled(spark, small_dir)
    texts = [c for c, kind in diff.dtypes if kind == "string" and c not in ("ACCT_NBR", "CUST_ID")]
    assert texts and diff.where(" or ".join(f"`{c}` = 'null'" for c in texts)).count() == 0


def test_exports_of_two_inputs_stay_apart(spark, tiny_dir, odd_dir):
    first = features.export_features_csv(spark, tiny_dir)
    rows = first.count()
    second = features.export_features_csv(spark, odd_dir)
    assert features.export_features_csv(spark, tiny_dir).count() == rows == first.count() != second.count()


def test_unfinished_pagerank_is_an_error(spark):
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "NODE string")
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0), ("c", "a", 1.0)], "SRC string, DST string, WEIGHT double")
    with pytest.raises(RuntimeError, match="converge"):
        graph.weighted_pagerank(nodes, edges, max_iterations=2)
