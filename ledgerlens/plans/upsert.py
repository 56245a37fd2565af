"""Keeping the per-account transaction features current with daily merges.

The initial build covers rows loaded before a cut-off; every later load day is then merged
in order. What is stored of a load day are partial results by account, in a partition of
their own, so merging a day again changes nothing, and merging it after rows were
corrected or added takes the correction over. The features are added up on reading.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.incremental import feature_partials, finalize_features, merge_feature_partials
from ledgerlens.session import job_dir, source_key
from ledgerlens.sources import tables as src
from ledgerlens.sources.batches import BATCH, read_batches, write_batch

EPOCH = datetime.date(1970, 1, 1)
# Version of the stored table's layout; a new layout gets a new folder, never old state.
LAYOUT_VERSION = "v3"
INITIAL_BATCH = 0


def merge_load_day(arrivals: DataFrame, table_dir: str, batch_id: int) -> None:
    """Store the partial features of all rows that arrived on a load day, in place of what was stored of it."""
    write_batch(feature_partials(arrivals), table_dir, batch_id)


def stored_features(spark: SparkSession, table_dir: str, transactions: DataFrame, batches: list[int]) -> DataFrame:
    """The features over the given ``batches``: one row per key."""
    partials = read_batches(spark, table_dir, feature_partials(transactions).schema).where(F.col(BATCH).isin(batches))
    return finalize_features(merge_feature_partials(partials))


def run_daily_upsert(spark: SparkSession, transactions: DataFrame, table_dir: str, cutoff: datetime.date) -> DataFrame:
    """Initial build from rows loaded before ``cutoff``, then one merge per later LOAD_TS day, in order.

    The list of load days is the only thing collected to the Spark driver (one date per day).
    """
    midnight = lambda day: F.lit(datetime.datetime.combine(day, datetime.time())).cast("timestamp_ntz")
    merge_load_day(transactions.where(F.col("LOAD_TS") < midnight(cutoff)), table_dir, INITIAL_BATCH)
    later = transactions.where(F.col("LOAD_TS") >= midnight(cutoff))
    days = sorted(r[0] for r in later.select(F.to_date("LOAD_TS")).distinct().collect())
    for day in days:
        # A range of LOAD_TS, so that the scan skips what was loaded on other days.
        arrivals = later.where((F.col("LOAD_TS") >= midnight(day)) & (F.col("LOAD_TS") < midnight(day + datetime.timedelta(1))))
        merge_load_day(arrivals, table_dir, (day - EPOCH).days)
    return stored_features(spark, table_dir, transactions, [INITIAL_BATCH, *((day - EPOCH).days for day in days)])


def upsert_account_features(spark: SparkSession, tables_dir: str, cutoff: datetime.date = datetime.date(2024, 12, 1)) -> DataFrame:
    """Per-account features built from rows loaded before 2024-12-01 and merged day by day after."""
    table_dir = job_dir(spark, "upsert_account_features", LAYOUT_VERSION, source_key(tables_dir))
    return run_daily_upsert(spark, src.read_transactions(spark, tables_dir), table_dir, cutoff)
