"""Hard negatives against a comparison of all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.hard_negatives import MultiIndex, mine

VECTORS = "vec_id long, embedding array<float>, label int, note string"


def mined_by_hand(rows: list[tuple], every: int) -> list[tuple]:
    usable = {}
    for i, v, label, _ in rows:
        if i is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v):
            usable.setdefault(i, (label, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)))
    out = []
    for a, (label, query) in usable.items():
        if a % every:
            continue
        scored = sorted((-int(v @ query), i, other == label) for i, (other, v) in usable.items() if i != a and len(v) == len(query))
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            fits = [(i, -n) for n, i, same in scored if not same and 50 * -p <= 100 * -n <= 95 * -p][:3]
            out += [(a, positive, rank, i, -p, n) for rank, (i, n) in enumerate(fits, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 10))
    near = centres[rng.integers(0, 12, 900)] + rng.normal(size=(900, 10)) * 0.4
    # One label has more than a third of the rows; coarse numbers make many ties.
    made = [(i, (np.round(v * 4) / 32).tolist(), int(rng.choice([0, 0, 0, 1, 2, 7])), "x") for i, v in enumerate(near)]
    # Made-up odd rows: repeats, other lengths, and some that take no part.
    odd = [None, [], [None] * 10, [float("nan")] * 10, [float("inf")] * 10]
    made += [made[0], made[7], (None, made[3][1], 1, "x"), (1000, made[3][1], None, "x")] + [(1100 + i, v, 1, "x") for i, v in enumerate(odd)]
    return made + [(1200 + i, made[i][1][:5], i % 3, "short") for i in range(60)] + [(1300, [0.5], 1, "alone")]


def test_negatives_equal_a_comparison_of_all(spark, rows):
    want = mined_by_hand(rows, 20)
    assert len(want) > 500
    table = spark.createDataFrame(rows, VECTORS)
    for sizes in ({}, {"groups": 2, "shard_rows": 150, "block_rows": 20}):
        assert sorted(map(tuple, mine(table, F.col("vec_id") % 20 == 0, **sizes).collect())) == want
    assert mine(table.limit(0), F.lit(True)).count() == 0


def test_search_stops_once_the_windows_are_certain():
    rng = np.random.default_rng(9)
    vectors = np.floor(rng.normal(size=(40, 8)).repeat(50, axis=0) * 1000 + rng.normal(size=(2000, 8)) * 20)
    index = MultiIndex(np.arange(2000), np.zeros(2000, int), vectors, cell_rows=8)
    visited = []
    cells = index.cells
    index.cells = lambda query: (visited.append(cell) or cell for cell in cells(query))
    (ids, scores), = index.best(5, 1, vectors[5], False, np.array([[-np.inf, np.inf]]), 10)
    want = np.lexsort((np.arange(2000), -(vectors @ vectors[5])))
    assert ids.tolist() == [i for i in want.tolist() if i != 5][:10]
    assert len(visited) < len(list(cells(vectors[5]))) / 2
