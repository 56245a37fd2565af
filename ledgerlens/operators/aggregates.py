"""Per-account transaction aggregates.

All thirteen behavioural features are computed in a single ``groupBy().agg()``:
one scan of the transaction table, map-side partial aggregation (so a clearing
account holding a tenth of all rows reaches its reducer as one partial row per
map task), and one shuffle on the account key. Filtered counts use
``count_if`` rather than a filter-group-join per measure, and ``nullif(.., 0)``
restores the "no matching row" null that a separate outer join would give.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import (
    DRCR_IN,
    DRCR_OUT,
    VIRTUAL_COUNTERPARTY,
    count_matches,
    is_early_hour,
    keys_present,
    mean_of,
    most_frequent,
)
from ledgerlens.sources.tables import ACCOUNT_KEY

FEATURE_COLUMNS = [
    "TXN_COUNT", "TXN_AMT_SUM", "TXN_AMT_MEAN", "EB_CHECK_SUM", "MB_CHECK_SUM",
    "IP_RATE", "UUID_RATE", "VIRTUAL_ID", "DRCR_OUT", "DRCR_IN", "TX_TIME",
    "CHANNEL_CODE", "TRN_CODE",
]


def feature_aggregates(
    source: Callable[[str], Column] = F.col, only: Column | None = None
) -> list[Column]:
    """The thirteen feature expressions, in output order.

    EB_CHECK_SUM and MB_CHECK_SUM are means (the names are kept for
    compatibility), TX_TIME counts early-morning rows, and the four counts
    VIRTUAL_ID, DRCR_OUT, DRCR_IN and TX_TIME are null, never 0, without matches.

    ``source`` maps an input column name to the expression to aggregate (for
    example its filled version); ``only`` restricts every feature to the rows
    where it holds, all features being null for a group with no such row. With
    both left out this is the plain per-group feature set.
    """

    def c(name: str) -> Column:
        return source(name) if only is None else F.when(only, source(name))

    rows = F.count(F.lit(1)) if only is None else F.count_if(only)
    keep = F.lit(True) if only is None else only
    hour = source("TX_TIME")
    features = [
        (rows, "TXN_COUNT"),
        (F.coalesce(F.sum(c("TX_AMT")), F.lit(0)).cast("double"), "TXN_AMT_SUM"),
        (mean_of(c("TX_AMT")), "TXN_AMT_MEAN"),
        (mean_of(c("eb_check")), "EB_CHECK_SUM"),
        (mean_of(c("mb_check")), "MB_CHECK_SUM"),
        (F.coalesce(F.sum(c("SAME_NUMBER_IP")), F.lit(0)).cast("double") / rows, "IP_RATE"),
        (F.coalesce(F.sum(c("SAME_NUMBER_UUID")), F.lit(0)).cast("double") / rows, "UUID_RATE"),
        (count_matches(keep & (source("OWN_TRANS_ID") == F.lit(VIRTUAL_COUNTERPARTY))), "VIRTUAL_ID"),
        (count_matches(keep & (source("DRCR") == F.lit(DRCR_OUT))), "DRCR_OUT"),
        (count_matches(keep & (source("DRCR") == F.lit(DRCR_IN))), "DRCR_IN"),
        (count_matches(keep & is_early_hour(hour)), "TX_TIME"),
        (most_frequent(c("CHANNEL_CODE")).cast("int"), "CHANNEL_CODE"),
        (most_frequent(c("TRN_CODE")).cast("int"), "TRN_CODE"),
    ]
    if only is None:
        return [expr.alias(name) for expr, name in features]
    return [F.when(rows > 0, expr).alias(name) for expr, name in features]


def with_account_key(txn: DataFrame, keys: list[str] = ACCOUNT_KEY) -> DataFrame:
    """Transactions whose key has no null part; keys compare exactly (case and spaces)."""
    return txn.where(keys_present(keys))


def account_transaction_features(txn: DataFrame, keys: list[str] = ACCOUNT_KEY) -> DataFrame:
    """One row per exact account key with the thirteen behavioural features."""
    return with_account_key(txn, keys).groupBy(*keys).agg(*feature_aggregates())


def code_counts(txn: DataFrame, code: str, keys: list[str] = ACCOUNT_KEY) -> DataFrame:
    """Rows per account key and non-null code value (``TX_COUNT``)."""
    return (
        with_account_key(txn, keys)
        .where(F.col(code).isNotNull())
        .groupBy(*keys, code)
        .agg(F.count(F.lit(1)).alias("TX_COUNT"))
    )


def rank_codes(counts: DataFrame, code: str, keys: list[str] = ACCOUNT_KEY) -> DataFrame:
    """Number each key's codes 1, 2, ... by descending count, ties by ascending code."""
    w = Window.partitionBy(*keys).orderBy(F.col("TX_COUNT").desc(), F.col(code).asc())
    return counts.withColumn("RANK_NO", F.row_number().over(w))


def top_code(counts: DataFrame, code: str, keys: list[str] = ACCOUNT_KEY) -> DataFrame:
    """One most-frequent code per key with its count; ties go to the smallest code.

    ``max_by`` over a (count, -code) struct keeps this a hash aggregate with no sort.
    """
    best = F.max_by(F.struct(F.col(code)), F.struct(F.col("TX_COUNT"), -F.col(code)))
    return counts.groupBy(*keys).agg(
        best[code].alias(code), F.max("TX_COUNT").alias("TOP_COUNT")
    )
