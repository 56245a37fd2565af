"""Cheap estimates: distinct counterparties, amount quantiles and heavy-hitter counterparties.

Each runs as one aggregation whose per-group state is merged map-side before
the shuffle: a quantile summary of bounded size for the percentiles, exact
counts where the required bound is per group and tight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.aggregates import with_account_key
from ledgerlens.sources import tables as src

QUANTILE_ACCURACY = 10_000


def approx_distinct_counterparties(spark: SparkSession, tables_dir: str, rsd: float | None = None) -> DataFrame:
    """Distinct counterparty accounts per account key, within 5% for every key.

    By default the count is exact: most accounts have few counterparties, and a
    HyperLogLog register collision at 18 peers is already a 5.5% error, so no
    sketch size keeps every key within 5%. The exact count is still one shuffle:
    (key, counterparty) pairs are de-duplicated map-side first. Pass ``rsd`` to
    use a HyperLogLog++ estimate with that relative standard deviation instead
    (fixed memory per key, for very high-cardinality keys).
    """
    peers = F.countDistinct("OWN_TRANS_ACCT") if rsd is None else F.approx_count_distinct("OWN_TRANS_ACCT", rsd)
    return (
        with_account_key(src.read_transactions(spark, tables_dir))
        .groupBy("ACCT_NBR", "CUST_ID")
        .agg(peers.alias("APPROX_PEERS"))
    )


def approx_amount_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per channel (rank error at most 1/accuracy)."""
    q = F.percentile_approx(F.col("TX_AMT").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        src.read_transactions(spark, tables_dir)
        .where(F.col("TX_AMT").isNotNull())
        .groupBy("CHANNEL_CODE")
        .agg(q.alias("Q"))
        .select("CHANNEL_CODE", F.col("Q")[0].alias("P50"), F.col("Q")[1].alias("P90"), F.col("Q")[2].alias("P99"))
    )


def heavy_hitter_counterparties(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Counterparty accounts in at least 1% of all rows that name a counterparty, with their row counts.

    Counts are exact (a partial-aggregated ``groupBy``); only the total row count,
    a single number, is brought to the Spark driver to set the threshold.
    """
    rows = src.read_transactions(spark, tables_dir).where(F.col("OWN_TRANS_ACCT").isNotNull())
    total = rows.count()
    counts = rows.groupBy("OWN_TRANS_ACCT").agg(F.count(F.lit(1)).alias("EST_ROWS"))
    return counts.where(F.col("EST_ROWS") >= F.lit(share * total))
