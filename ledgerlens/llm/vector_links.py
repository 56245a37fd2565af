"""Near-duplicate embeddings by searching a robust-pruned neighbour graph.

Vectors of one label are dealt to overlapping clusters. Every cluster builds a flat
graph: each vector keeps its nearest ones except those that a kept neighbour already
leads to, and a few far ones. The lists that a vector got in several clusters are
united. A search starts at the cluster's medoid, moves greedily to the most similar
vectors and, once within range, spreads to everything in range. Every link is checked
by its exact cosine. Sampled vectors are compared with all others to measure the recall;
where the search falls short of it, or links are too rare to tell, all are compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components, local_forest
from ledgerlens.session import job_dir, run_id

SPACE = ["label", "size"]
PLACES = 1 << 30
FOUND = "a long, b long, n long, m long"


def build_graph(vectors: np.ndarray, degree: int = 16, pool: int = 40, stretch: float = 1.2, seed: int = 0) -> np.ndarray:
    """The neighbours of each vector (unit rows), ``2 * degree + 2`` to a row; a row's own number fills free places.

    Candidates are the ``pool`` most similar vectors and some at random. They are taken
    from near to far, skipping any that is ``stretch`` times closer to one taken before.
    As many places are for links in the other direction. Among many copies a few vectors
    are everybody's nearest and their places run out, so vectors with the same nearest
    one also form a chain that starts there: everything can be reached.
    """
    n = len(vectors)
    own = np.arange(n)[:, None]
    links = np.repeat(own, 2 * degree + 2, axis=1)
    if n < 2:
        return links
    distance = 1 - vectors.astype(np.float32) @ vectors.T.astype(np.float32)
    np.fill_diagonal(distance, np.inf)
    near = np.argpartition(distance, min(pool, n - 1) - 1, axis=1)[:, :min(pool, n - 1)]
    far = np.random.default_rng(seed).integers(0, n, (n, degree))
    candidates = np.hstack([near, far])
    left = distance[own, candidates]
    reach = left.copy()
    for place in range(degree):
        best = np.argmin(left, axis=1)[:, None]
        taken = np.take_along_axis(candidates, best, axis=1)
        usable = np.isfinite(np.take_along_axis(left, best, axis=1))
        links[:, place] = np.where(usable, taken, own)[:, 0]
        covered = stretch * distance[taken, candidates] <= reach
        left[(covered | (candidates == taken)) & usable] = np.inf
    source, target = np.repeat(own[:, 0], degree), links[:, :degree].ravel()
    # Places for the way back go first to vectors that few others lead to.
    order = np.lexsort((np.bincount(target, minlength=n)[source], target))
    source, target = source[order], target[order]
    rank = np.arange(len(target)) - np.searchsorted(target, target)
    fits = rank < degree
    links[target[fits], degree + rank[fits]] = source[fits]
    nearest = links[:, 0]
    chain = np.argsort(nearest, kind="stable")
    same = nearest[chain[1:]] == nearest[chain[:-1]]
    links[chain[:-1][same], -1] = chain[1:][same]
    heads = chain[np.concatenate([[True], ~same])]
    links[nearest[heads], -2] = heads
    return links


def range_search(query: np.ndarray, vectors: np.ndarray, links: np.ndarray, entries: np.ndarray, least: float, beam: int = 24) -> np.ndarray:
    """Numbers of the vectors with a cosine of at least ``least`` that the graph leads to from ``entries``."""
    seen = np.zeros(len(vectors), bool)
    found = np.unique(entries)
    seen[found] = True
    cosine = vectors[found] @ query
    spread = np.zeros(len(found), bool)
    while True:
        bar = np.partition(cosine, -beam)[-beam] if len(cosine) > beam else -2.0
        # Links between vectors in range may lead over one just outside it.
        turn = ~spread & ((cosine >= bar) | (cosine >= least - 0.05))
        if not turn.any():
            return found[cosine >= least]
        spread |= turn
        new = links[found[turn]].ravel()
        new = np.unique(new[~seen[new]])
        seen[new] = True
        found, cosine = np.concatenate([found, new]), np.concatenate([cosine, vectors[new] @ query])
        spread = np.concatenate([spread, np.zeros(len(new), bool)])


def _unit(vectors) -> np.ndarray:
    rows = np.stack([np.asarray(v, float) for v in vectors])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _shards(batches):
    """Frames of a partition sorted by shard, as (shard, members first) without mixing shards."""
    for frame in batches:
        for (shard, part), group in frame.groupby(["shard", "part"], sort=False):
            yield shard, part, group


def _search_all(classes: DataFrame, least: float, probes: int, shard_rows: int, max_centres: int, folder: str) -> DataFrame:
    """(a, b, n, m): with a = b, how many vectors ``a`` links to, with and without copies; with a < > b, links that connect all linked ids."""
    spark = classes.sparkSession
    every = max(shard_rows, -(-classes.count() // max_centres))
    large = classes.groupBy(*SPACE).count().where(F.col("count") > every).drop("count")
    # Every n-th vector of a large label, by hash, is a centre: about ``max_centres`` at most in all.
    picked = classes.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).join(large, SPACE, "left_semi").select(*SPACE, "vector").toPandas()
    centres = spark.sparkContext.broadcast({key: _unit(group["vector"]) for key, group in picked.groupby(SPACE)})

    def deal(frames):
        for frame in frames:
            for key, group in frame.groupby(SPACE):
                heads = centres.value.get(key)
                if heads is None:
                    near = np.zeros((len(group), 1), int)
                else:
                    near = np.argsort(-(_unit(group["vector"]) @ heads.T), axis=1, kind="stable")[:, :probes]
                group = group.loc[group.index.repeat(near.shape[1])]
                yield group.assign(cluster=near.ravel(), rank=np.tile(np.arange(near.shape[1]), len(near)))

    kinds = f"id long, copies long, label {classes.schema['label'].dataType.simpleString()}, size int, vector array<double>"
    dealt = classes.select("id", "copies", *SPACE, "vector").mapInPandas(deal, f"{kinds}, cluster int, rank int")
    dealt.write.parquet(f"{folder}/dealt-{probes}")
    dealt = spark.read.parquet(f"{folder}/dealt-{probes}")
    cluster = [*SPACE, "cluster"]
    parts = dealt.groupBy(*cluster).agg(F.ceil(F.count("id") / (2 * shard_rows)).cast("int").alias("parts"))
    dealt = dealt.join(parts, cluster)
    name = lambda part: F.concat_ws(":", *[F.col(c).cast("string") for c in cluster], part.cast("string"))
    members = dealt.select("id", "copies", "vector", "rank", name(F.pmod(F.xxhash64("id"), F.col("parts"))).alias("shard"))

    def build(frames):
        current, ids, vectors = None, [], []

        def lists():
            numbers = np.concatenate(ids)
            links = build_graph(_unit(np.concatenate(vectors)))
            return pd.DataFrame({"id": numbers, "links": [numbers[np.unique(row[row != i])] for i, row in enumerate(links)]})

        for shard, _, group in _shards(frames):
            if shard != current:
                if ids:
                    yield lists()
                current, ids, vectors = shard, [], []
            ids.append(group["id"].to_numpy())
            vectors.append(group["vector"].to_numpy())
        if ids:
            yield lists()

    placed = members.withColumn("part", F.lit(0)).repartition("shard").sortWithinPartitions("shard", "id")
    graph = placed.select("shard", "part", "id", "vector").mapInPandas(build, "id long, links array<long>")
    graph = graph.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("links"))).alias("links"))

    queries = dealt.select(
        "id", "copies", "vector", "rank", F.explode(F.expr("sequence(0, parts - 1)")).alias("number"), *cluster
    ).select("id", "copies", "vector", "rank", name(F.col("number")).alias("shard"), F.lit(1).alias("part"))
    met = members.join(graph, "id").withColumn("part", F.lit(0)).unionByName(queries, allowMissingColumns=True)

    def search(frames):
        current, held, ready = None, [], None
        for shard, part, group in _shards(frames):
            if shard != current:
                current, held, ready = shard, [], None
            if part == 0:
                held.append(group)
                continue
            if ready is None:
                all_ = pd.concat(held)
                ids, vectors = all_["id"].to_numpy(), _unit(all_["vector"])
                at = pd.Series(np.arange(len(ids)), ids)
                width = max(map(len, all_["links"]), default=0)
                links = np.repeat(np.arange(len(ids))[:, None], max(1, width), axis=1)
                flat = at.reindex(np.concatenate([*all_["links"], np.zeros(0, int)])).to_numpy()
                row = np.repeat(np.arange(len(ids)), [len(x) for x in all_["links"]])
                place = np.arange(len(row)) - np.searchsorted(row, row)
                inside = ~np.isnan(flat)  # some neighbours live in other clusters only
                links[row[inside], place[inside]] = flat[inside].astype(int)
                # Each vector counts in its nearest cluster only, so none is counted twice.
                home = np.where(all_["rank"] == 0, all_["copies"], 0)
                medoid = np.argmax(vectors @ vectors.mean(axis=0))
                ready = True
            counts, once, a, b = [], [], [], []
            for id_, query in zip(group["id"], _unit(group["vector"])):
                own = at.get(id_)
                found = range_search(query, vectors, links, np.array([medoid] if own is None else [medoid, own]), least)
                found = found[ids[found] != id_]
                counts.append(int(home[found].sum()))
                once.append(np.count_nonzero(home[found]))
                a.append(np.full(len(found), id_))
                b.append(ids[found])
                if sum(map(len, a[-50:])) > 1_000_000:
                    a, b = [[x] for x in local_forest(np.concatenate(a), np.concatenate(b))]
            yield pd.DataFrame({"a": group["id"], "b": group["id"], "n": counts, "m": once})
            left, right = local_forest(np.concatenate(a), np.concatenate(b))
            yield pd.DataFrame({"a": left, "b": right, "n": 0, "m": 0})

    met = met.repartition("shard").sortWithinPartitions("shard", "part", "id")
    met.select("shard", "part", "id", "copies", "vector", "rank", "links").mapInPandas(search, FOUND).write.parquet(f"{folder}/found-{probes}")
    return spark.read.parquet(f"{folder}/found-{probes}")


def _compare(classes: DataFrame, some: pd.DataFrame, least: float) -> DataFrame:
    """What :func:`_search_all` gives, for the vectors in ``some`` compared with all others. Those without links are left out."""
    sent = classes.sparkSession.sparkContext.broadcast(
        {key: (group["id"].to_numpy(), _unit(group["vector"])) for key, group in some.groupby(SPACE)}
    )

    def compare(frames):
        counts = {key: np.zeros((2, len(ids)), int) for key, (ids, _) in sent.value.items()}
        a, b = [np.zeros(0, int)], [np.zeros(0, int)]
        for frame in frames:
            for key, group in frame.groupby(SPACE):
                if key not in counts:
                    continue
                ids, vectors = sent.value[key]
                others, copies, rows = group["id"].to_numpy(), group["copies"].to_numpy(), _unit(group["vector"])
                step = max(1, 4_000_000 // len(ids))
                for at in range(0, len(rows), step):
                    row, own = np.nonzero(rows[at:at + step] @ vectors.T >= least)
                    row += at
                    row, own = row[others[row] != ids[own]], own[others[row] != ids[own]]
                    counts[key][0] += np.bincount(own, copies[row], len(ids)).astype(int)
                    counts[key][1] += np.bincount(own, minlength=len(ids))
                    a.append(ids[own])
                    b.append(others[row])
                    if sum(map(len, a)) > 1_000_000:
                        a, b = [[x] for x in local_forest(np.concatenate(a), np.concatenate(b))]
        for key, (n, m) in counts.items():
            ids = sent.value[key][0]
            yield pd.DataFrame({"a": ids, "b": ids, "n": n, "m": m})[m > 0]
        left, right = local_forest(np.concatenate(a), np.concatenate(b))
        yield pd.DataFrame({"a": left, "b": right, "n": 0, "m": 0})

    return classes.select("id", "copies", *SPACE, "vector").mapInPandas(compare, FOUND)


def compare_more(classes: DataFrame, least: float, folder: str, at: int = 0, enough: float = float("inf"), rows: int = 1 << 30) -> int:
    """Compare vectors with all others, in an order by hash from place ``at`` on, until ``enough`` of them have links.

    Starts with about ``rows`` vectors and takes more each time, but no more than the
    driver can send at once. What is found is added to ``folder``. Returns the place
    reached: ``PLACES`` when no vector is left.
    """
    total, size = classes.agg(F.count("id"), F.max("size")).first()
    place = F.pmod(F.xxhash64("id", F.lit("audit")), F.lit(PLACES))
    linked = 0
    while at < PLACES and linked < enough:
        rows = min(rows, max(1, 4_000_000 // (size or 1)))
        end = min(PLACES, at + max(1, PLACES * rows // max(1, total)))
        some = classes.where((place >= at) & (place < end)).select("id", *SPACE, "vector").toArrow().to_pandas()
        _compare(classes, some, least).write.mode("append").parquet(folder)
        if enough < float("inf"):
            linked = classes.sparkSession.read.parquet(folder).where("a = b").select("a").distinct().count()
        at, rows = end, 4 * rows
    return at


def measured_recall(found: DataFrame, true: DataFrame) -> float:
    """The share of its links that was found of a vector, on average over those in ``true``. Copies count once."""
    true = true.where("a = b").groupBy("a").agg(F.sum("m").alias("true"))
    got = found.where("a = b").groupBy("a").agg(F.sum("m").alias("m"))
    share = F.least(F.lit(1.0), F.coalesce("m", F.lit(0)) / F.col("true"))
    return true.join(got, "a", "left").agg(F.avg(share)).first()[0]


def _find_links(classes: DataFrame, least: float, recall: float, audited: int, shard_rows: int, max_centres: int, folder: str) -> DataFrame:
    """The links by search if it reaches ``recall``, otherwise by comparing all vectors."""
    exact = f"{folder}/exact"
    at = compare_more(classes, least, exact, enough=audited, rows=256)
    if at < PLACES:
        true = classes.sparkSession.read.parquet(exact)
        for probes in (2, 6, 18):
            found = _search_all(classes, least, probes, shard_rows, max_centres, folder)
            if measured_recall(found, true) >= recall:
                return found
        compare_more(classes, least, exact, at)
    return classes.sparkSession.read.parquet(exact)


def near_vectors(
    vectors: DataFrame, least: float = 0.93, recall: float = 0.95, shard_rows: int = 2048, max_centres: int = 10_000, audited: int = 200
) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of ``vectors`` (vec_id, embedding, label).

    Vectors with equal labels and lengths are linked when their cosine is at least ``least``.
    A null label, and an embedding that is null, zero, empty or holds a null or non-finite
    number, links with nothing. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest vec_id reachable. Equal embeddings are searched once.
    A vector without a vec_id links like any other but never names its group; if no vector
    of the group has one, ``component_id`` is null.
    The recall is measured on vectors with ``audited`` linked ones among them at least. If
    it is below ``recall``, the search is repeated over more clusters, and in the end all
    vectors are compared; so they are if fewer than ``audited`` have links.
    """
    spark = vectors.sparkSession
    folder = job_dir(spark, "vector-links", run_id())
    vector = F.col("embedding").cast("array<double>")
    clean = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    usable = vectors.where(F.col("label").isNotNull() & F.coalesce(clean, F.lit(False)))
    usable = usable.select("vec_id", "label", F.size("embedding").alias("size"), vector.alias("vector"))
    classes = usable.groupBy(*SPACE, "vector").agg(F.min("vec_id").alias("name"), F.count(F.lit(1)).alias("copies"))
    # Numbered, as a vector may have no vec_id; sorted, so that the numbers are the same each time.
    classes = classes.sortWithinPartitions("name", "vector").withColumn("id", F.monotonically_increasing_id())
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    found = _find_links(classes, least, recall, audited, shard_rows, max_centres, folder)
    components = connected_components(found.where("a <> b"))
    counts = found.where("a = b").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    names = classes.join(components, "id").groupBy("component").agg(F.min("name").alias("least"))
    components = components.join(names, "component").select("id", "least")
    named = classes.join(counts, "id", "left").join(components, "id", "left").select(
        *SPACE, "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("least", "name").alias("component_id")
    )
    linked = usable.join(named, [*SPACE, "vector"]).select("vec_id", "n_links", "component_id")
    alone = vectors.where(F.col("label").isNull() | ~F.coalesce(clean, F.lit(False)))
    return linked.unionByName(alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
