"""Near-duplicate texts and vectors against brute force over all pairs, and the component search behind them."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerlens.llm import simhash, vector_links
from ledgerlens.llm.components import connected_components, local_forest


def least_reachable(ids: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_components_of_chains_hubs_and_loops(spark):
    rng = np.random.default_rng(0)
    chain = [(i, i + 1) for i in range(0, 60)]
    hub = [(500, i) for i in range(501, 700)]
    loose = [tuple(map(int, p)) for p in rng.integers(1000, 1400, (250, 2))]
    links = chain + hub + loose + [(5, 5), (700, 500), (700, 500)]
    want = least_reachable(sorted({x for link in links for x in link}), links)
    table = spark.createDataFrame([*links, (None, 3)], "a long, b long")
    got = {r.id: r.component for r in connected_components(table).collect()}
    assert got == {i: c for i, c in want.items() if any(i in link and link[0] != link[1] for link in links)}
    a, b = local_forest(*np.array(links).T)
    assert least_reachable(list(want), list(zip(a.tolist(), b.tolist()))) == want and len(a) < len(want)
    assert connected_components(table.limit(0)).count() == 0


def print_by_hand(text: str | None, shingle: int) -> int:
    words = [w for w in (text or "").encode().lower().split()]
    grams = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(gram, 42) for gram in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = [" ".join(f"w{x}" for x in rng.integers(0, 500, 400)) for _ in range(12)]
    # Made-up near copies: one word changed in each.
    texts = base + [text.replace(f"w{rng.integers(0, 500)}", "changed", 1) for text in base for _ in range(8)]
    texts += [None, "", " \t\n", "one", "One", "two words", "É x y z", "é x y z", base[0], base[0]]
    docs = spark.createDataFrame([(1000 - i, text) for i, text in enumerate(texts)] + [(None, base[1])], "doc_id long, text string")
    prints = {1000 - i: print_by_hand(text, 3) for i, text in enumerate(texts)}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    want = least_reachable(list(prints), links)
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(texts) + 1
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows if r.doc_id} == prints
    assert {r.doc_id: r.component_id for r in rows if r.doc_id} == want
    assert 1 < len(set(want.values())) < len(want) - 5


def test_tiles_of_any_size_give_the_same_links(spark):
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 2**62, 40)
    prints = sorted({int(c ^ (1 << int(a)) ^ (1 << int(b))) for c in centres for a, b in rng.integers(0, 60, (20, 2))})
    classes = spark.createDataFrame([(i, p) for i, p in enumerate(prints)], "id long, fingerprint long")
    links = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    want = least_reachable(list(range(len(prints))), links)
    for rows in (3, 16384):
        got = [(r.a, r.b) for r in simhash.near_links(classes, 2, tile_rows=rows).collect()]
        assert least_reachable(list(range(len(prints))), got) == want


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(3, text, "a"), (1, text, "b"), (2, "other words entirely here", "c"), (1, text, "b"), (None, text, "d"), (None, text, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[2], rows[4], rows[5]], key=str)


def test_large_ids_stay_whole_beside_missing_ones(spark):
    docs = spark.createDataFrame([(1152921504606846977, "a b c"), (None, "a b c"), (None, "d")], "doc_id long, text string")
    got = [(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(got, key=str) == [(1152921504606846977, 1152921504606846977), (None, 1152921504606846977), (None, None)]


def test_long_texts_are_summed_in_slices():
    text = " ".join(f"w{i % 70_001}" for i in range(150_000))
    assert simhash.fingerprint(text, 3) == print_by_hand(text, 3)


def test_documents_that_share_an_id_are_told_apart(spark):
    text = lambda mark: " ".join(f"{mark}{i}" for i in range(50))
    # Id 5 stands for three texts: copies of documents 2 and 3, and one that nobody else has.
    rows = [(5, text("a")), (2, text("a")), (5, text("b")), (3, text("b")), (5, text("c")), (5, text("c"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.drop_near_duplicates(docs).collect()
    assert sorted(map(tuple, kept)) == [rows[1], rows[3], rows[4]]
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert groups == {(5, 2), (2, 2), (5, 3), (3, 3), (5, 5)}


def vectors_by_hand(rows: list[tuple], least: float) -> tuple[dict[int, int], dict[int, int]]:
    usable = [(i, np.array(v, float), label) for i, v, label in rows
              if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    links = [(i, j) for i, v, a in usable for j, w, b in usable
             if i < j and a == b and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= least]
    ids = [i for i, _, _ in rows]
    return {i: sum(i in link for link in links) for i in ids}, least_reachable(ids, links)


@pytest.mark.parametrize("shard_rows", [2048, 60])
def test_vector_links_equal_brute_force(spark, shard_rows):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(60, 24))
    near = np.vstack([base, *(base[:30] + rng.normal(size=(30, 24)) * 0.15 for _ in range(3)), base[0] + rng.normal(size=(150, 24)) * 0.05])
    rows = [(i, v.tolist(), int(i % 4 == 0)) for i, v in enumerate(near)]
    rows += [(1000 + i, rows[0][1], 1) for i in range(20)] + [(2000, (np.array(rows[0][1]) * 3).tolist(), 1)]
    # Made-up broken rows: none of them may link.
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23]
    rows += [(3000 + i, v, 1) for i, v in enumerate(odd)] + [(4000, rows[0][1], None), (4001, rows[0][1], None), (4002, rows[0][1][:10], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    counts, groups = vectors_by_hand(rows, 0.93)
    got = vector_links.near_vectors(table, 0.93, shard_rows=shard_rows).collect()
    assert len(got) == len(rows)
    found = {r.vec_id: r.n_links for r in got}
    assert all(found[i] <= n for i, n in counts.items())
    assert sum(found.values()) >= 0.95 * sum(counts.values()) > 10_000
    assert np.mean([groups[r.vec_id] == r.component_id for r in got]) >= 0.95


def test_rare_vector_links_are_all_found(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(3000, 64))
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.vstack([base, base[:40] + rng.normal(size=(40, 64)) * 0.36]))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = np.array([v for _, v, _ in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = [(int(i), int(j)) for i, j in zip(*np.nonzero(unit @ unit.T >= 0.93)) if i < j]
    groups = least_reachable(list(range(len(rows))), links)
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.near_vectors(table, 0.93, shard_rows=60).collect()}
    assert len(links) > 15
    assert got == {i: (sum(i in link for link in links), groups[i]) for i in groups}


def test_vectors_are_all_compared_where_the_search_falls_short(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(100, 24))
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.vstack([base + rng.normal(size=base.shape) * 0.2 for _ in range(4)]))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    counts, groups = vectors_by_hand(rows, 0.93)
    # No search reaches a recall above 1.
    got = vector_links.near_vectors(table, 0.93, recall=1.1, shard_rows=60, audited=20).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (counts[i], groups[i]) for i in groups}


def test_vectors_without_an_id_are_linked_and_returned(spark):
    turned = lambda degrees: [float(np.cos(np.radians(degrees))), float(np.sin(np.radians(degrees)))]
    # The one at 15 degrees links its neighbours, which are too far apart to link directly.
    rows = [(7, turned(0), 1), (None, turned(15), 1), (5, turned(30), 1), (None, turned(90), 1), (None, turned(90), 1), (9, turned(180), 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted(map(tuple, vector_links.near_vectors(table, 0.93).collect()), key=str)
    assert got == sorted([(7, 1, 5), (None, 2, 5), (5, 1, 5), (None, 1, None), (None, 1, None), (9, 0, 9)], key=str)


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_links.near_vectors(none).count() == 0
    assert simhash.near_duplicates(none.select(F.col("vec_id").alias("doc_id"), F.lit("x").alias("text"))).count() == 0
