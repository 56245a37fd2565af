"""Graph jobs against plain-Python graph algorithms over the same edges."""

from __future__ import annotations

from collections import defaultdict, deque
from decimal import Decimal

import numpy as np
import pytest

from ledgerlens.operators import graph
from ledgerlens.plans import network, sketches


def _rows(spark, tables_dir):
    txn = spark.read.parquet(f"{tables_dir}/sav_txn.parquet").select("ACCT_NBR", "OWN_TRANS_ACCT", "DRCR", "TX_AMT", "CHANNEL_CODE")
    return [tuple(r) for r in txn.collect()]


def _graph(rows):
    nodes, adj = set(), defaultdict(set)
    for a, b, *_ in rows:
        for x in (a, b):
            if x is not None:
                nodes.add(x)
        if a is not None and b is not None and a != b:
            adj[a].add(b)
            adj[b].add(a)
    return nodes, adj


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_components_match_union_find(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    nodes, adj = _graph(_rows(spark, tables_dir))
    comp = {}
    for start in sorted(nodes):
        if start in comp:
            continue
        seen, queue = {start}, deque([start])
        while queue:
            for nb in adj[queue.popleft()]:
                if nb not in seen:
                    seen.add(nb)
                    queue.append(nb)
        low = min(seen)
        for x in seen:
            comp[x] = (low, len(seen))
    got = {r.NODE: (r.COMPONENT, r.SIZE) for r in network.transfer_graph_components(spark, tables_dir).collect()}
    assert got == comp


def test_hops_match_breadth_first_search(spark, odd_dir):
    rows = _rows(spark, odd_dir)
    _, adj = _graph(rows)
    alerts = spark.read.parquet(f"{odd_dir}/alert_accts.parquet").where("DATA_DT IS NOT NULL AND ACCT_NBR IS NOT NULL")
    sources = {r.ACCT_NBR for r in alerts.collect()}
    dist = {s: 0 for s in sources}
    queue = deque(sources)
    while queue:
        x = queue.popleft()
        if dist[x] == 3:
            continue
        for nb in adj[x]:
            if nb not in dist:
                dist[nb] = dist[x] + 1
                queue.append(nb)
    got = {r.NODE: r.HOPS for r in network.alert_hop_distance(spark, odd_dir).collect()}
    assert got == dist


def test_pagerank_matches_power_iteration(spark, odd_dir):
    rows = _rows(spark, odd_dir)
    nodes = sorted(_graph(rows)[0])
    index = {x: i for i, x in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, drcr, *_ in rows:
        if a is None or b is None or a == b or drcr not in (1, 2):
            continue
        src, dst = (a, b) if drcr == 1 else (b, a)
        w[index[src], index[dst]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        spread = np.where(out > 0, 0, r).sum()
        flow = (r[out > 0, None] * (w[out > 0] / out[out > 0, None])).sum(axis=0)
        new = 0.15 / n + 0.85 * (flow + spread / n)
        if np.abs(new - r).max() < 1e-15:
            r = new
            break
        r = new
    got = {row.NODE: row.RANK for row in network.transfer_pagerank(spark, odd_dir).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[x] - r[index[x]]) / r[index[x]] for x in nodes) < 1e-4
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_sketches_within_their_bounds(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/sav_txn.parquet").collect()
    exact = defaultdict(set)
    for r in rows:
        if r.ACCT_NBR is not None and r.CUST_ID is not None:
            exact[(r.ACCT_NBR, r.CUST_ID)]
            if r.OWN_TRANS_ACCT is not None:
                exact[(r.ACCT_NBR, r.CUST_ID)].add(r.OWN_TRANS_ACCT)
    approx = {(r.ACCT_NBR, r.CUST_ID): r.APPROX_PEERS for r in sketches.approx_distinct_counterparties(spark, small_dir).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())

    amounts = defaultdict(list)
    for r in rows:
        if r.TX_AMT is not None:
            amounts[r.CHANNEL_CODE].append(float(r.TX_AMT))
    for q in sketches.approx_amount_quantiles(spark, small_dir).collect():
        values = sorted(amounts[q.CHANNEL_CODE])
        m = len(values)
        for level, value in ((0.5, q.P50), (0.9, q.P90), (0.99, q.P99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and any(abs(k - level * m) <= 0.01 * m + 1 for k in ranks)

    peers = [r.OWN_TRANS_ACCT for r in rows if r.OWN_TRANS_ACCT is not None]
    counts = defaultdict(int)
    for p in peers:
        counts[p] += 1
    hitters = {r.OWN_TRANS_ACCT: r.EST_ROWS for r in sketches.heavy_hitter_counterparties(spark, small_dir).collect()}
    total = len(peers)
    assert {p for p, c in counts.items() if c >= 0.01 * total} <= set(hitters)
    assert all(counts[p] >= 0.005 * total and abs(c - counts[p]) <= 0.001 * total for p, c in hitters.items())


@pytest.mark.parametrize(
    "job,reference",
    [
        (network.alert_hop_distance, "ALERT_HOP_DISTANCE"),
        (sketches.approx_distinct_counterparties, "APPROX_DISTINCT_COUNTERPARTIES"),
        (sketches.heavy_hitter_counterparties, "HEAVY_HITTER_COUNTERPARTIES"),
    ],
)
def test_exact_results_match_reference_sql(spark, small_dir, job, reference):
    from ledgerlens.plans import network_sql
    from tests.oracle import assert_matches

    assert_matches(job(spark, small_dir), small_dir, getattr(network_sql, reference))


def funds_by_hand(transfers, sources):
    """Day by day, letting transfers of a day repeat until no account is added."""
    tainted, total, first = set(sources), defaultdict(int), {}
    for day in sorted({t[2] for t in transfers}):
        today = [t for t in transfers if t[2] == day]
        while new := {b for a, b, *_ in today if a in tainted} - tainted:
            tainted |= new
        for a, b, _, amount in today:
            if a in tainted and b not in sources:
                total[b] += amount or 0
                first.setdefault(b, day)
    return {node: (day, total[node]) for node, day in first.items()}


TRANSFERS = "ACCT_NBR string, OWN_TRANS_ACCT string, TX_DATE int, DRCR int, TX_AMT decimal(18,2)"


@pytest.mark.parametrize("seed", range(3))
def test_reported_funds_match_a_search_day_by_day(spark, seed):
    rng = np.random.default_rng(seed)
    transfers = [(f"n{a}", f"n{b}", int(day), int(x) or None) for a, b, day, x in rng.integers(0, [40, 40, 12, 90], (130, 4)) if a != b]
    transfers += transfers[:5] + [(a, "hub", 3, 1) for a in ("n1", "n2")] + [("hub", f"m{i}", i % 6, 2) for i in range(60)]
    # Each transfer as the sender's row or as the receiver's; then rows that are no transfers.
    rows = [(a, b, day, 1, x) if i % 2 else (b, a, day, 2, x) for i, (a, b, day, x) in enumerate(transfers)]
    rows += [("n1", "z1", 1, 3, 5), ("n1", "n1", 1, 1, 5), ("n1", None, 1, 1, 5), (None, "z2", 1, 1, 5), ("n1", "z3", None, 1, 5), ("n1", "z4", 1, None, 5)]
    rng.shuffle(rows)
    as_decimal = [(a, b, None if day is None else int(day), None if d is None else int(d), None if x is None else Decimal(int(x))) for a, b, day, d, x in rows]
    alerts = spark.createDataFrame([("n1", 5), ("n1", None), ("n2", 7), ("n3", None), (None, 4)], "ACCT_NBR string, DATA_DT int")
    got = network.reported_funds(spark.createDataFrame(as_decimal, TRANSFERS), alerts).collect()
    want = funds_by_hand(transfers, {"n1", "n2"})
    assert len(want) > 20 and {r.NODE: (r.TAINT_DAY, r.TAINTED_IN) for r in got} == want


def test_reported_funds_on_the_tables(spark, odd_dir):
    txn = spark.read.parquet(f"{odd_dir}/sav_txn.parquet").where("TX_DATE IS NOT NULL AND DRCR IN (1, 2) AND ACCT_NBR <> OWN_TRANS_ACCT")
    transfers = [(a, b, day, x) if d == 1 else (b, a, day, x) for a, b, day, d, x in txn.select("ACCT_NBR", "OWN_TRANS_ACCT", "TX_DATE", "DRCR", "TX_AMT").collect()]
    alerts = spark.read.parquet(f"{odd_dir}/alert_accts.parquet").where("DATA_DT IS NOT NULL AND ACCT_NBR IS NOT NULL")
    got = network.trace_reported_funds(spark, odd_dir).collect()
    assert {r.NODE: (r.TAINT_DAY, r.TAINTED_IN) for r in got} == funds_by_hand(transfers, {r.ACCT_NBR for r in alerts.collect()})


def test_components_of_edges_given_once(spark):
    """A long chain, whose edges are given in one direction only, and a node without edges."""
    nodes = spark.range(41).selectExpr("format_string('%03d', id) AS NODE")
    edges = spark.range(39).selectExpr("format_string('%03d', id + 1) AS SRC", "format_string('%03d', id) AS DST")
    found = {r.NODE: (r.COMPONENT, r.SIZE) for r in graph.connected_components(nodes, edges.where("SRC <> '020'")).collect()}
    expected = {f"{i:03d}": ("000", 20) if i < 20 else ("020", 20) for i in range(40)} | {"040": ("040", 1)}
    assert found == expected


def test_pagerank_releases_its_transitions(spark):
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "NODE string")
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0), ("b", "c", 1.0)], "SRC string, DST string, WEIGHT double")
    kept = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert abs(sum(r.RANK for r in graph.weighted_pagerank(nodes, edges).collect()) - 1) < 1e-9
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept


def test_components_store_the_label_of_each_node_once(spark, monkeypatch):
    tables = []
    store = graph.stored
    monkeypatch.setattr(graph, "stored", lambda df: tables.append(df.columns) or store(df))
    nodes = spark.range(65).selectExpr("cast(id as string) AS NODE")
    chain = spark.range(63).selectExpr("cast(id as string) AS SRC", "cast(id + 1 as string) AS DST")
    found = graph.connected_components(nodes, chain)
    assert {(r.COMPONENT, r.SIZE) for r in found.collect()} == {("0", 64), ("64", 1)}
    assert tables.count(["OLD", "INTO"]) > 1
    assert sum("NODE" in columns for columns in tables) == 1
