"""Iterative graph algorithms over the transfer graph, written as DataFrame joins and aggregations.

Nodes are account strings; edges come from transactions. Each iteration is a
join of the edge list with the current per-node values and a ``groupBy`` per
node, so the work is spread by node across the cluster and a hub account with
many neighbours is pre-aggregated map-side. Lineage is cut by storing
each iteration's result on shared storage, so a lost executor recomputes at most
the iteration under way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ledgerlens.operators.joins import hot_keys_by_count, salted_join
from ledgerlens.session import stored


def transfer_pairs(txn: DataFrame) -> DataFrame:
    """Undirected edges (SRC, DST) with the lesser account first, one row per distinct pair of different accounts."""
    a, b = F.col("ACCT_NBR"), F.col("OWN_TRANS_ACCT")
    usable = txn.where(a.isNotNull() & b.isNotNull() & (a != b))
    return usable.select(F.least(a, b).alias("SRC"), F.greatest(a, b).alias("DST")).distinct()


def transfer_edges(txn: DataFrame) -> DataFrame:
    """Undirected edges (SRC, DST), both directions, one row per distinct pair of different accounts."""
    pairs = transfer_pairs(txn)
    return pairs.unionByName(pairs.select(F.col("DST").alias("SRC"), F.col("SRC").alias("DST")))


def transfer_nodes(txn: DataFrame) -> DataFrame:
    """Every non-null ACCT_NBR and OWN_TRANS_ACCT value, once (column NODE)."""
    return (
        txn.select(F.col("ACCT_NBR").alias("NODE"))
        .unionByName(txn.select(F.col("OWN_TRANS_ACCT").alias("NODE")))
        .where(F.col("NODE").isNotNull())
        .distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame, max_iterations: int = 200) -> DataFrame:
    """NODE, COMPONENT (least node of its component) and SIZE, by contracting the graph until no edge is left.

    Each round merges every node into the one of its neighbourhood (itself included) that comes first in
    an order drawn anew for the round. Edges are then carried over to the merged nodes, where
    most of them coincide or vanish, so later rounds work on a small rest of the graph. Where each node
    ends is looked up at last, from the smallest rest back to the whole graph. An edge
    may be given in one direction or in both.
    """
    rounds = []
    edges = stored(edges.select("SRC", "DST").where("SRC <> DST"))
    for number in range(max_iterations):
        if edges.isEmpty():
            break
        place = lambda c: F.struct(F.hash(F.lit(number), c).alias("AT"), F.col(c).alias("INTO"))
        ends = edges.select("SRC", place("DST").alias("P")).unionByName(edges.select(F.col("DST").alias("SRC"), place("SRC").alias("P")))
        first = ends.groupBy("SRC").agg(F.min("P").alias("P"))
        merged = stored(first.select(F.col("SRC").alias("OLD"), F.least("P", place("SRC"))["INTO"].alias("INTO")))
        for end in ("SRC", "DST"):
            other = "DST" if end == "SRC" else "SRC"
            edges = edges.join(merged, edges[end] == merged.OLD).select(F.col("INTO").alias(end), other)
        edges = stored(edges.where("SRC <> DST").select(F.least("SRC", "DST").alias("SRC"), F.greatest("SRC", "DST").alias("DST")).distinct())
        rounds.append(merged)
    else:
        raise RuntimeError(f"components did not converge in {max_iterations} rounds")
    found = nodes.where("false").select(F.col("NODE").alias("OLD"), F.col("NODE").alias("LABEL"))
    for merged in reversed(rounds):
        later = found.withColumnRenamed("OLD", "INTO")
        found = merged.join(later, "INTO", "left").select("OLD", F.coalesce("LABEL", "INTO").alias("LABEL"))
    labels = stored(nodes.join(found.withColumnRenamed("OLD", "NODE"), "NODE", "left").select("NODE", F.coalesce("LABEL", "NODE").alias("LABEL")))
    components = labels.groupBy("LABEL").agg(F.min("NODE").alias("COMPONENT"), F.count(F.lit(1)).alias("SIZE"))
    return labels.join(components, "LABEL").select("NODE", "COMPONENT", "SIZE")


def weighted_pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    max_iterations: int = 300,
) -> DataFrame:
    """NODE, RANK: weighted PageRank with uniform teleport; dangling rank is spread over all nodes.

    ``edges`` holds SRC, DST and WEIGHT (summed per pair). Iterates until no
    node's rank changes by more than ``tolerance`` relative; the distance to the
    fixed point is then below tolerance * damping / (1 - damping), relative. The node count, the largest
    change and the dangling mass are single numbers brought to the Spark driver each
    round (one action per round); all per-node work stays distributed.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("NODE", F.lit(None).cast("double").alias("RANK"))
    out_weight = edges.groupBy("SRC").agg(F.sum("WEIGHT").alias("OUT_W"))
    transitions = edges.join(out_weight, "SRC").select("SRC", "DST", (F.col("WEIGHT") / F.col("OUT_W")).alias("P"))
    # Kept dealt out by sender, so that a round sends ranks to the transitions and not the other way round.
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    transitions = stored(transitions).repartition(parts, "SRC").persist(StorageLevel.DISK_ONLY)
    has_out = out_weight.select(F.col("SRC").alias("NODE"), F.lit(False).alias("DANGLING"))
    ranks = stored(
        nodes.join(has_out, "NODE", "left")
        .select("NODE", F.coalesce(F.col("DANGLING"), F.lit(True)).alias("DANGLING"), F.lit(1.0 / n).alias("RANK"))
    )
    lost = ranks.where("DANGLING").agg(F.sum("RANK")).first()[0] or 0.0
    try:
        for _ in range(max_iterations):
            base = (1.0 - damping) / n + damping * lost / n
            flow = (
                transitions.join(ranks, transitions.SRC == ranks.NODE)
                .groupBy("DST")
                .agg(F.sum(F.col("RANK") * F.col("P")).alias("IN_RANK"))
            )
            new = stored(ranks.join(flow, ranks.NODE == flow.DST, "left").select(
                "NODE",
                "DANGLING",
                (F.lit(base) + F.lit(damping) * F.coalesce(F.col("IN_RANK"), F.lit(0.0))).alias("RANK"),
                F.col("RANK").alias("OLD"),
            ))
            delta, lost = new.agg(
                F.max(F.abs(F.col("RANK") - F.col("OLD")) / F.col("RANK")),
                F.coalesce(F.sum(F.when(F.col("DANGLING"), F.col("RANK"))), F.lit(0.0)),
            ).first()
            ranks = new.select("NODE", "DANGLING", "RANK")
            if delta < tolerance:
                return ranks.select("NODE", "RANK")
    finally:
        transitions.unpersist()
    raise RuntimeError(f"PageRank did not converge in {max_iterations} rounds")


def hop_distances(sources: DataFrame, edges: DataFrame, max_hops: int = 3) -> DataFrame:
    """NODE, HOPS: breadth-first distance from the nearest source, up to ``max_hops``; sources have 0.

    Each hop expands only the current frontier and drops nodes already reached.
    """
    edges = edges.checkpoint(eager=True)
    reached = sources.select("NODE").distinct().withColumn("HOPS", F.lit(0))
    frontier = reached.select("NODE")
    for hop in range(1, max_hops + 1):
        nxt = (
            edges.join(frontier, edges.SRC == frontier.NODE)
            .select(F.col("DST").alias("NODE"))
            .distinct()
            .join(reached.select("NODE"), "NODE", "left_anti")
        )
        nxt = nxt.checkpoint(eager=True)
        reached = reached.unionByName(nxt.withColumn("HOPS", F.lit(hop)))
        frontier = nxt
    return reached.select("NODE", F.col("HOPS").cast("int"))


def follow_in_time(sources: DataFrame, transfers: DataFrame) -> DataFrame:
    """The rows of ``transfers`` (SRC, DST, DAY, ...) that money from ``sources`` (NODE) may have taken, in time order.

    A transfer is taken when its sender is a source, or has received a taken transfer on the
    same or an earlier day. Each account's first such day is lowered until none changes,
    so cycles within a day settle, whatever the order of rows. Only accounts whose day was
    lowered send again. Accounts that send a large share of the transfers are spread over several tasks.
    """
    # Days of the links between two accounts; only the first one that is not too early matters.
    links = transfers.select("SRC", "DST", "DAY").distinct().checkpoint(eager=True)
    hot = hot_keys_by_count(links.groupBy("SRC").count(), ["SRC"], "count").checkpoint(eager=True)
    always = F.lit(-(2**31)).cast("int")
    reached = sources.select(F.col("NODE").alias("SRC")).distinct().withColumn("SINCE", always).checkpoint(eager=True)
    lowered = reached
    while not lowered.isEmpty():
        taken = salted_join(links, lowered, ["SRC"], ["DST"], hot).where(F.col("DAY") >= F.col("SINCE"))
        offers = taken.groupBy("DST").agg(F.min("DAY").alias("SINCE")).select(F.col("DST").alias("SRC"), "SINCE", F.lit(None).cast("int").alias("OLD"))
        best = reached.select("SRC", "SINCE", F.col("SINCE").alias("OLD")).unionByName(offers)
        best = best.groupBy("SRC").agg(F.min("SINCE").alias("SINCE"), F.max("OLD").alias("OLD")).checkpoint(eager=True)
        reached = best.select("SRC", "SINCE")
        lowered = best.where(F.col("OLD").isNull() | (F.col("SINCE") < F.col("OLD"))).select("SRC", "SINCE")
    return salted_join(transfers, reached, ["SRC"], ["DST", "DAY"], hot).where(F.col("DAY") >= F.col("SINCE")).drop("SINCE")
