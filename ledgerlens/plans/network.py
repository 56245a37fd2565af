"""Transfer-network jobs: rings of accounts, money-flow centrality, distance from reported accounts, and where their money went."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import decimal_total, is_in, is_out
from ledgerlens.operators import graph
from ledgerlens.session import work_root
from ledgerlens.sources import tables as src


def transfer_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account node with the least node of its connected transfer ring and the ring's size."""
    work_root(spark)
    txn = src.read_transactions(spark, tables_dir).select("ACCT_NBR", "OWN_TRANS_ACCT")
    return graph.connected_components(graph.transfer_nodes(txn), graph.transfer_pairs(txn))


def money_flows(txn: DataFrame) -> DataFrame:
    """SRC and DST, the accounts that money went from and to, for every transfer between two accounts; other columns follow."""
    a, b = F.col("ACCT_NBR"), F.col("OWN_TRANS_ACCT")
    usable = txn.where(a.isNotNull() & b.isNotNull() & (a != b) & (is_out() | is_in()))
    rest = [c for c in txn.columns if c not in ("ACCT_NBR", "OWN_TRANS_ACCT", "DRCR")]
    return usable.select(F.when(is_out(), a).otherwise(b).alias("SRC"), F.when(is_out(), b).otherwise(a).alias("DST"), *rest)


def money_flow_edges(txn: DataFrame) -> DataFrame:
    """Directed edges SRC -> DST following the money, weighted by the number of rows."""
    return money_flows(txn).groupBy("SRC", "DST").agg(F.count(F.lit(1)).cast("double").alias("WEIGHT"))


def transfer_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted PageRank (damping 0.85) of every account node in the directed money-flow graph."""
    work_root(spark)
    txn = src.read_transactions(spark, tables_dir).select("ACCT_NBR", "OWN_TRANS_ACCT", "DRCR")
    return graph.weighted_pagerank(graph.transfer_nodes(txn), money_flow_edges(txn))


def reported_accounts(alerts: DataFrame) -> DataFrame:
    """Accounts (NODE) that are on the alert list with a report date."""
    return alerts.where(F.col("DATA_DT").isNotNull() & F.col("ACCT_NBR").isNotNull()).select(F.col("ACCT_NBR").alias("NODE"))


def alert_hop_distance(spark: SparkSession, tables_dir: str, max_hops: int = 3) -> DataFrame:
    """Accounts within three transfer hops of an account reported with a date, with the hop count."""
    work_root(spark)
    txn = src.read_transactions(spark, tables_dir).select("ACCT_NBR", "OWN_TRANS_ACCT")
    return graph.hop_distances(reported_accounts(src.read_alerts(spark, tables_dir)), graph.transfer_edges(txn), max_hops)


def reported_funds(txn: DataFrame, alerts: DataFrame) -> DataFrame:
    """Accounts that money of reported accounts may have reached: since which day (TAINT_DAY), and how much came in (TAINTED_IN).

    Money moves on from an account on the day it arrives or later, over any number of
    accounts. Reported accounts themselves are left out. Transfers between the same two
    accounts on one day are added up before anything is joined.
    """
    sources = reported_accounts(alerts).distinct()
    dated = txn.where(F.col("TX_DATE").isNotNull()).select("ACCT_NBR", "OWN_TRANS_ACCT", "DRCR", F.col("TX_DATE").alias("DAY"), "TX_AMT")
    transfers = money_flows(dated).groupBy("SRC", "DST", "DAY").agg(decimal_total("TX_AMT").alias("AMOUNT")).checkpoint(eager=True)
    taken = graph.follow_in_time(sources, transfers)
    received = taken.groupBy(F.col("DST").alias("NODE")).agg(
        F.min("DAY").alias("TAINT_DAY"), F.sum("AMOUNT").cast("decimal(28,2)").alias("TAINTED_IN")
    )
    return received.join(sources, "NODE", "left_anti")


def trace_reported_funds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account that money of reported accounts may have reached, since when, and how much arrived."""
    work_root(spark)
    return reported_funds(src.read_transactions(spark, tables_dir), src.read_alerts(spark, tables_dir))
