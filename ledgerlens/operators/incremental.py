"""Mergeable partial aggregates, so features can be kept current batch by batch.

The thirteen account features are not all mergeable as they stand (means,
rates and the most frequent code), so each batch of transactions is first
reduced to *partials*: per key, row counts and exact sums (one ``all`` row), and
per key and code the number of rows with that channel or transaction-type code.
Partials of two batches add up; the features are then finalised from the
merged partials and equal the features computed over all rows at once. Rows
with a null key part are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import VIRTUAL_COUNTERPARTY, is_early_hour, is_in, is_out
from ledgerlens.operators.aggregates import with_account_key
from ledgerlens.sources.tables import ACCOUNT_KEY

FEATURE_PARTIAL_KEYS = ACCOUNT_KEY + ["KIND", "CODE"]
_SUMS = ["N", "AMT_SUM", "AMT_N", "EB_SUM", "EB_N", "MB_SUM", "MB_N", "IP_SUM", "UUID_SUM",
         "VIRT_N", "OUT_N", "IN_N", "EARLY_N"]


def _flag(predicate: Column) -> Column:
    return F.when(F.coalesce(predicate, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def feature_partials(txn: DataFrame) -> DataFrame:
    """Per key: one 'all' row of counts and sums, and one row per (kind, code) with its row count."""
    keyed = with_account_key(txn)
    measures = (
        F.col("TX_AMT").cast("decimal(38,2)").alias("AMT_SUM"),
        F.col("TX_AMT").isNotNull().cast("int").alias("AMT_N"),
        F.col("eb_check").cast("long").alias("EB_SUM"),
        F.col("eb_check").isNotNull().cast("int").alias("EB_N"),
        F.col("mb_check").cast("long").alias("MB_SUM"),
        F.col("mb_check").isNotNull().cast("int").alias("MB_N"),
        F.col("SAME_NUMBER_IP").cast("long").alias("IP_SUM"),
        F.col("SAME_NUMBER_UUID").cast("long").alias("UUID_SUM"),
        _flag(F.col("OWN_TRANS_ID") == F.lit(VIRTUAL_COUNTERPARTY)).alias("VIRT_N"),
        _flag(is_out()).alias("OUT_N"),
        _flag(is_in()).alias("IN_N"),
        _flag(is_early_hour("TX_TIME")).alias("EARLY_N"),
    )
    totals = keyed.select(*ACCOUNT_KEY, *measures).groupBy(*ACCOUNT_KEY).agg(
        F.count(F.lit(1)).alias("N"), *[F.sum(c).alias(c) for c in _SUMS if c != "N"]
    )
    # Most partials are counts of a code. They are counted apart, so that a task doesn't hold the empty sums of each.
    entries = F.array(
        F.struct(F.lit("channel").alias("KIND"), F.col("CHANNEL_CODE").alias("CODE")),
        F.struct(F.lit("trn").alias("KIND"), F.col("TRN_CODE").alias("CODE")),
    )
    codes = keyed.select(*ACCOUNT_KEY, F.inline(entries)).where(F.col("CODE").isNotNull())
    counts = codes.groupBy(*FEATURE_PARTIAL_KEYS).agg(F.count(F.lit(1)).alias("N"))
    totals = totals.select(*ACCOUNT_KEY, F.lit("all").alias("KIND"), F.lit(None).cast("int").alias("CODE"), *_SUMS)
    return totals.unionByName(counts, allowMissingColumns=True)


def merge_feature_partials(partials: DataFrame) -> DataFrame:
    """Add up partials that share (key, kind, code).

    They are dealt out by account first. Stored partials are small on disk and large in memory, and
    few in a file share a key, so adding them up file by file would only fill the memory of its task.
    """
    return partials.repartition(*ACCOUNT_KEY).groupBy(*FEATURE_PARTIAL_KEYS).agg(
        *[F.sum(c).cast("decimal(38,2)" if c == "AMT_SUM" else "long").alias(c) for c in _SUMS]
    )


def finalize_features(partials: DataFrame) -> DataFrame:
    """The thirteen features per key from merged partials."""
    is_all = F.col("KIND") == "all"

    def total(c: str) -> Column:
        return F.max(F.when(is_all, F.col(c)))

    def mode_of(kind: str) -> Column:
        row = F.col("KIND") == kind
        return F.max_by(F.when(row, F.col("CODE")), F.when(row, F.struct(F.col("N"), -F.col("CODE"))))

    n = total("N")
    return partials.groupBy(*ACCOUNT_KEY).agg(
        n.alias("TXN_COUNT"),
        F.coalesce(total("AMT_SUM"), F.lit(0)).cast("double").alias("TXN_AMT_SUM"),
        F.try_divide(total("AMT_SUM").cast("double"), F.nullif(total("AMT_N"), F.lit(0))).alias("TXN_AMT_MEAN"),
        F.try_divide(total("EB_SUM").cast("double"), F.nullif(total("EB_N"), F.lit(0))).alias("EB_CHECK_SUM"),
        F.try_divide(total("MB_SUM").cast("double"), F.nullif(total("MB_N"), F.lit(0))).alias("MB_CHECK_SUM"),
        (F.coalesce(total("IP_SUM"), F.lit(0)).cast("double") / n).alias("IP_RATE"),
        (F.coalesce(total("UUID_SUM"), F.lit(0)).cast("double") / n).alias("UUID_RATE"),
        F.nullif(total("VIRT_N"), F.lit(0)).alias("VIRTUAL_ID"),
        F.nullif(total("OUT_N"), F.lit(0)).alias("DRCR_OUT"),
        F.nullif(total("IN_N"), F.lit(0)).alias("DRCR_IN"),
        F.nullif(total("EARLY_N"), F.lit(0)).alias("TX_TIME"),
        mode_of("channel").cast("int").alias("CHANNEL_CODE"),
        mode_of("trn").cast("int").alias("TRN_CODE"),
    )
