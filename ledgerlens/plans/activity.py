"""Transaction activity jobs: per-account measures, codes, daily series, branches, tellers, counterparties.

Every job reads ``sav_txn`` (and, where noted, ``accts`` or ``alert_accts``) and
is one or two aggregations. Aggregations always reduce before they shuffle, so
an account or counterparty holding a large share of all rows reaches its
reducer as a handful of partial rows. Where a small dimension (account open
dates, alert keys) meets the transactions, the transactions are aggregated
first and joined after, so the join sees one row per key rather than per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import (
    VIRTUAL_COUNTERPARTY,
    count_matches,
    count_where,
    decimal_total,
    hour_value,
    is_early_hour,
    is_in,
    is_out,
    mean_of,
    most_frequent,
    share_of_rows,
    whole_hour,
)
from ledgerlens.operators.aggregates import code_counts, rank_codes, top_code, with_account_key
from ledgerlens.operators.joins import hot_keys_by_count, salted_join
from ledgerlens.session import work_root
from ledgerlens.sources import tables as src
from ledgerlens.sources.tables import ACCOUNT_KEY

K = ACCOUNT_KEY


def _txn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.read_transactions(spark, tables_dir)


def _keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_account_key(_txn(spark, tables_dir))


# --- per-account measures -----------------------------------------------------------------


def txn_count_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions per exact account key; rows with a null key part are dropped."""
    return _keyed(spark, tables_dir).groupBy(*K).agg(F.count(F.lit(1)).alias("TXN_COUNT"))


def amount_stats_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and mean amount per account key, ignoring direction, with the number of amounts."""
    return _keyed(spark, tables_dir).groupBy(*K).agg(
        F.coalesce(F.sum("TX_AMT"), F.lit(0)).cast("double").alias("TXN_AMT_SUM"),
        mean_of("TX_AMT").alias("TXN_AMT_MEAN"),
        F.count("TX_AMT").alias("AMT_ROWS"),
    )


def check_means_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean web- and mobile-banking lookups per transaction (named SUM for compatibility)."""
    return _keyed(spark, tables_dir).groupBy(*K).agg(
        mean_of("eb_check").alias("EB_CHECK_SUM"), mean_of("mb_check").alias("MB_CHECK_SUM")
    )


def shared_device_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of an account's rows made from a shared IP or device (flag sum over all rows)."""
    return _keyed(spark, tables_dir).groupBy(*K).agg(
        share_of_rows("SAME_NUMBER_IP").alias("IP_RATE"),
        share_of_rows("SAME_NUMBER_UUID").alias("UUID_RATE"),
    )


def virtual_counterparty_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with the virtual counterparty per account; only accounts with at least one."""
    return (
        _keyed(spark, tables_dir)
        .where(F.col("OWN_TRANS_ID") == F.lit(VIRTUAL_COUNTERPARTY))
        .groupBy(*K)
        .agg(F.count(F.lit(1)).alias("VIRTUAL_ID"))
    )


def inflow_outflow_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money-out and money-in rows per account; null (never 0) when none; other DRCR values ignored."""
    return (
        _keyed(spark, tables_dir)
        .where(is_out() | is_in())
        .groupBy(*K)
        .agg(count_matches(is_out()).alias("DRCR_OUT"), count_matches(is_in()).alias("DRCR_IN"))
    )


def early_hour_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows made between hour 0 and 6 per account; only accounts with at least one."""
    return (
        _keyed(spark, tables_dir)
        .where(is_early_hour("TX_TIME"))
        .groupBy(*K)
        .agg(F.count(F.lit(1)).alias("TX_TIME"))
    )


def code_counts_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per account, code kind ('channel' or 'trn') and non-null code.

    Both kinds come from one scan: each row is expanded into its two (kind, code)
    pairs before the single aggregation.
    """
    pairs = F.array(
        F.struct(F.lit("channel").alias("CODE_KIND"), F.col("CHANNEL_CODE").alias("CODE")),
        F.struct(F.lit("trn").alias("CODE_KIND"), F.col("TRN_CODE").alias("CODE")),
    )
    return (
        _keyed(spark, tables_dir)
        .select(*K, F.inline(pairs))
        .where(F.col("CODE").isNotNull())
        .groupBy(*K, "CODE_KIND", "CODE")
        .agg(F.count(F.lit(1)).alias("TX_COUNT"))
    )


def mode_channel_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent non-null channel per account; ties to the smallest code."""
    return _keyed(spark, tables_dir).groupBy(*K).agg(
        most_frequent("CHANNEL_CODE").cast("int").alias("CHANNEL_CODE")
    )


def mode_txn_type_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent non-null transaction type per account; ties to the smallest code."""
    return _keyed(spark, tables_dir).groupBy(*K).agg(most_frequent("TRN_CODE").cast("int").alias("TRN_CODE"))


def channel_rank_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's channels numbered by use, most used first, ties by code.

    The window runs over the per-(account, channel) counts, a handful of rows per
    account, never over raw transactions.
    """
    counts = code_counts(_txn(spark, tables_dir), "CHANNEL_CODE")
    return rank_codes(counts, "CHANNEL_CODE").select(*K, "CHANNEL_CODE", "TX_COUNT", F.col("RANK_NO").cast("int"))


def top_channel_any_tie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One most-used channel per account with its count (the smallest code among ties)."""
    counts = code_counts(_txn(spark, tables_dir), "CHANNEL_CODE")
    return top_code(counts, "CHANNEL_CODE").select(*K, F.col("CHANNEL_CODE").cast("int"), "TOP_COUNT")


def balance_range_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least and greatest recorded balance per account, negative-balance rows and balance rows."""
    return _keyed(spark, tables_dir).groupBy(*K).agg(
        F.min("PB_BAL").alias("MIN_BAL"),
        F.max("PB_BAL").alias("MAX_BAL"),
        count_where(F.col("PB_BAL") < 0).alias("NEGATIVE_ROWS"),
        F.count("PB_BAL").alias("BAL_ROWS"),
    )


def weekend_share_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of an account's rows (with a weekday) made on Saturday or Sunday."""
    weekend = F.col("DAY_OF_WEEK").isin(5, 6)
    return (
        _keyed(spark, tables_dir)
        .where(F.col("DAY_OF_WEEK").isNotNull())
        .groupBy(*K)
        .agg(
            F.count(F.lit(1)).alias("ROWS"),
            count_where(weekend).alias("WEEKEND_ROWS"),
            (count_where(weekend) / F.count(F.lit(1))).alias("WEEKEND_SHARE"),
        )
    )


def customer_rollup_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction behaviour per customer across all of their accounts."""
    n = F.count(F.lit(1))
    return (
        _txn(spark, tables_dir)
        .where(F.col("CUST_ID").isNotNull())
        .groupBy("CUST_ID")
        .agg(
            F.countDistinct("ACCT_NBR").alias("N_ACCTS"),
            n.alias("TXN_COUNT"),
            decimal_total("TX_AMT", is_out()).alias("OUT_AMT"),
            decimal_total("TX_AMT", is_in()).alias("IN_AMT"),
            share_of_rows("SAME_NUMBER_IP").alias("IP_RATE"),
            share_of_rows("SAME_NUMBER_UUID").alias("UUID_RATE"),
            (count_where(F.col("OWN_TRANS_ID") == F.lit(VIRTUAL_COUNTERPARTY)) / n).alias("VIRTUAL_SHARE"),
            F.min("TX_DATE").alias("FIRST_DAY"),
            F.max("TX_DATE").alias("LAST_DAY"),
        )
    )


# --- daily and monthly series -------------------------------------------------------------


def _daily(txn: DataFrame) -> DataFrame:
    """Per account key and day: rows, money out and money in (the base of the velocity checks)."""
    return (
        with_account_key(txn)
        .where(F.col("TX_DATE").isNotNull())
        .groupBy(*K, "TX_DATE")
        .agg(
            F.count(F.lit(1)).alias("ROWS"),
            decimal_total("TX_AMT", is_out()).alias("OUT_AMT"),
            decimal_total("TX_AMT", is_in()).alias("IN_AMT"),
        )
    )


def daily_account_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows, money out and money in per account key."""
    return _daily(_txn(spark, tables_dir))


def pass_through_accounts(
    spark: SparkSession,
    tables_dir: str,
    min_inflow: str = "50000.00",
    low: str = "0.9",
    high: str = "1.1",
) -> DataFrame:
    """Account-days with a large inflow matched by a nearly equal outflow the same day."""
    daily = _daily(_txn(spark, tables_dir))
    in_amt, out_amt = F.col("IN_AMT"), F.col("OUT_AMT")
    return daily.where(
        (in_amt >= F.lit(min_inflow).cast("decimal(28,2)"))
        & (out_amt >= in_amt * F.lit(low).cast("decimal(4,2)"))
        & (out_amt <= in_amt * F.lit(high).cast("decimal(4,2)"))
    ).select(*K, "TX_DATE", "IN_AMT", "OUT_AMT", (out_amt.cast("double") / in_amt.cast("double")).alias("RATIO"))


def rolling_7day_outflow(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Trailing seven-day money-out and row count per account and active day.

    Rows are first reduced to one per account and day; the range window then runs
    over at most one row per calendar day of each account.
    """
    daily = _daily(_txn(spark, tables_dir))
    w = Window.partitionBy(*K).orderBy("TX_DATE").rangeBetween(-(days - 1), 0)
    return daily.select(
        *K,
        "TX_DATE",
        F.sum("OUT_AMT").over(w).cast("decimal(28,2)").alias("OUT_7D"),
        F.sum("ROWS").over(w).alias("ROWS_7D"),
    )


def monthly_account_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and calendar month: rows, money out, money in and active days."""
    month = F.trunc(F.date_from_unix_date("TX_DATE"), "month").alias("MONTH")
    return (
        with_account_key(_txn(spark, tables_dir))
        .where(F.col("TX_DATE").isNotNull())
        .groupBy(*K, month)
        .agg(
            F.count(F.lit(1)).alias("TXN_COUNT"),
            decimal_total("TX_AMT", is_out()).alias("OUT_AMT"),
            decimal_total("TX_AMT", is_in()).alias("IN_AMT"),
            F.countDistinct("TX_DATE").alias("ACTIVE_DAYS"),
        )
    )


def longest_idle_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest stretch between consecutive active days per account, and the day it ended.

    Distinct active days per account come first (one row per account-day), so the
    ordered window sees at most a few hundred rows per account.
    """
    days = with_account_key(_txn(spark, tables_dir)).where(F.col("TX_DATE").isNotNull()).select(*K, "TX_DATE").distinct()
    w = Window.partitionBy(*K).orderBy("TX_DATE")
    gaps = days.withColumn("GAP", F.col("TX_DATE") - F.lag("TX_DATE").over(w))
    best = F.min_by(F.col("TX_DATE"), F.when(F.col("GAP").isNotNull(), F.struct(-F.col("GAP"), F.col("TX_DATE"))))
    return gaps.groupBy(*K).agg(
        F.count(F.lit(1)).alias("ACTIVE_DAYS"),
        F.coalesce(F.max("GAP"), F.lit(0)).cast("int").alias("MAX_GAP"),
        F.when(F.max("GAP").isNotNull(), best).cast("int").alias("GAP_END"),
    )


# --- branches, tellers, hours -------------------------------------------------------------


def branch_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch and day: rows, distinct accounts served and total amount."""
    return (
        _txn(spark, tables_dir)
        .where(F.col("BRANCH_NO").isNotNull() & F.col("TX_DATE").isNotNull())
        .groupBy("BRANCH_NO", "TX_DATE")
        .agg(
            F.count(F.lit(1)).alias("ROWS"),
            F.countDistinct("ACCT_NBR").alias("ACCOUNTS"),
            decimal_total("TX_AMT").alias("TOTAL_AMT"),
        )
    )


def teller_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per teller: rows handled, distinct accounts and branches, and early-morning rows."""
    return (
        _txn(spark, tables_dir)
        .where(F.col("EMP_NO").isNotNull())
        .groupBy("EMP_NO")
        .agg(
            F.count(F.lit(1)).alias("ROWS"),
            F.countDistinct("ACCT_NBR").alias("ACCOUNTS"),
            F.countDistinct("BRANCH_NO").alias("BRANCHES"),
            count_where(is_early_hour("TX_TIME")).alias("EARLY_ROWS"),
        )
    )


def hourly_direction_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and amount by whole hour of day (null when unreadable) and direction, bank-wide."""
    return (
        _txn(spark, tables_dir)
        .groupBy(whole_hour("TX_TIME").alias("HOUR"), "DRCR")
        .agg(F.count(F.lit(1)).alias("ROWS"), decimal_total("TX_AMT").alias("TOTAL_AMT"))
    )


def branch_risk_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each branch's rows that belong to accounts reported with a date.

    Transactions are reduced to (branch, account) counts before meeting the
    reported keys, which come from the alert list and are small.
    """
    risky = (
        src.read_alerts(spark, tables_dir)
        .where(F.col("DATA_DT").isNotNull() & F.col("ACCT_NBR").isNotNull() & F.col("CUST_ID").isNotNull())
        .select(*K)
        .distinct()
        .withColumn("RISKY", F.lit(True))
    )
    per_account = (
        _txn(spark, tables_dir)
        .where(F.col("BRANCH_NO").isNotNull())
        .groupBy("BRANCH_NO", *K)
        .agg(F.count(F.lit(1)).alias("N"))
    )
    joined = per_account.join(risky, K, "left")
    rows = F.sum("N")
    risky_rows = F.coalesce(F.sum(F.when(F.col("RISKY"), F.col("N"))), F.lit(0))
    return joined.groupBy("BRANCH_NO").agg(
        rows.alias("ROWS"), risky_rows.alias("RISKY_ROWS"), (risky_rows / rows).alias("RISKY_SHARE")
    )


# --- counterparties -----------------------------------------------------------------------


def counterparty_fan_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per counterparty account: distinct paying accounts, rows and amount paid in."""
    return (
        _txn(spark, tables_dir)
        .where(is_out() & F.col("OWN_TRANS_ACCT").isNotNull())
        .groupBy("OWN_TRANS_ACCT")
        .agg(
            F.countDistinct("ACCT_NBR").alias("PAYERS"),
            F.count(F.lit(1)).alias("ROWS"),
            decimal_total("TX_AMT").alias("TOTAL_AMT"),
        )
    )


def counterparty_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: distinct counterparties paid and received from, and any virtual counterparty."""
    peer = F.col("OWN_TRANS_ACCT")
    return _keyed(spark, tables_dir).groupBy(*K).agg(
        F.countDistinct(F.when(is_out(), peer)).alias("PAYEES"),
        F.countDistinct(F.when(is_in(), peer)).alias("PAYERS"),
        F.max(F.when(F.col("OWN_TRANS_ID") == F.lit(VIRTUAL_COUNTERPARTY), 1).otherwise(0)).cast("int").alias("VIRTUAL_PEERS"),
    )


def round_trip_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of accounts with transfers both ways, counts and amounts per direction.

    Each transfer is written under its unordered pair (lesser account first) with a
    direction flag, so a single aggregation finds both directions: no self-join.
    """
    a, b = F.col("ACCT_NBR"), F.col("OWN_TRANS_ACCT")
    transfers = _txn(spark, tables_dir).where(is_out() & a.isNotNull() & b.isNotNull() & (a != b))
    forward = a < b
    pairs = transfers.select(
        F.least(a, b).alias("ACCT_A"),
        F.greatest(a, b).alias("ACCT_B"),
        forward.alias("FORWARD"),
        F.col("TX_AMT"),
    )
    fwd, back = F.col("FORWARD"), ~F.col("FORWARD")
    return (
        pairs.groupBy("ACCT_A", "ACCT_B")
        .agg(
            count_where(fwd).alias("A_TO_B"),
            count_where(back).alias("B_TO_A"),
            decimal_total("TX_AMT", fwd).alias("AMT_A_TO_B"),
            decimal_total("TX_AMT", back).alias("AMT_B_TO_A"),
        )
        .where((F.col("A_TO_B") > 0) & (F.col("B_TO_A") > 0))
    )


def top_counterparties(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k counterparty accounts in the most rows; ties at the cut go to the smaller name.

    Counts per counterparty are aggregated in parallel; the top k is then taken
    with a per-partition bounded sort (``TakeOrderedAndProject``), never a full sort.
    """
    counts = (
        _txn(spark, tables_dir)
        .where(F.col("OWN_TRANS_ACCT").isNotNull())
        .groupBy("OWN_TRANS_ACCT")
        .agg(F.count(F.lit(1)).alias("ROWS"))
    )
    top = counts.orderBy(F.col("ROWS").desc(), F.col("OWN_TRANS_ACCT").asc()).limit(k)
    w = Window.orderBy(F.col("ROWS").desc(), F.col("OWN_TRANS_ACCT").asc())
    return top.withColumn("RANK_NO", F.row_number().over(w).cast("int"))


# --- accounts joined with their transactions ----------------------------------------------


def _per_key_day(txn: DataFrame) -> DataFrame:
    """Transactions reduced to one row per account key and day (rows, money out, money in)."""
    return (
        with_account_key(txn)
        .groupBy(*K, "TX_DATE")
        .agg(
            F.count(F.lit(1)).alias("N"),
            F.sum(F.when(is_out(), F.col("TX_AMT"))).alias("OUT_AMT"),
            F.sum(F.when(is_in(), F.col("TX_AMT"))).alias("IN_AMT"),
        )
    )


def dormant_reactivation_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity of account keys whose dormant status was lifted, with or without transactions.

    Transactions are aggregated per key first; the reactivated keys then take a
    left join, so keys without transactions keep ROWS 0.
    """
    reactivated = (
        src.read_accounts(spark, tables_dir)
        .where(F.col("ACCT_NBR").isNotNull() & F.col("CUST_ID").isNotNull() & (F.col("CANCEL_NO_CONTACT") == 1))
        .select(*K)
        .distinct()
    )
    activity = _keyed(spark, tables_dir).groupBy(*K).agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.sum(F.when(is_out(), F.col("TX_AMT"))).alias("OUT_AMT"),
        F.min("TX_DATE").alias("FIRST_DAY"),
    )
    joined = reactivated.join(activity, K, "left")
    return joined.select(
        *K,
        F.coalesce(F.col("ROWS"), F.lit(0)).cast("long").alias("ROWS"),
        F.coalesce(F.col("OUT_AMT"), F.lit(0)).cast("decimal(28,2)").alias("OUT_AMT"),
        F.col("FIRST_DAY").cast("int").alias("FIRST_DAY"),
    )


def new_account_early_activity(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Rows, money out and money in of each account within its first 30 days after opening."""
    opened = (
        src.read_accounts(spark, tables_dir)
        .where(F.col("ACCT_NBR").isNotNull() & F.col("CUST_ID").isNotNull())
        .groupBy(*K)
        .agg(F.min("ACCT_OPEN_DT").alias("OPEN_DT"))
        .where(F.col("OPEN_DT").isNotNull())
    )
    daily = _per_key_day(_txn(spark, tables_dir)).where(F.col("TX_DATE").isNotNull())
    joined = daily.join(opened, K).where(
        (F.col("TX_DATE") >= F.col("OPEN_DT")) & (F.col("TX_DATE") <= F.col("OPEN_DT") + F.lit(days))
    )
    return joined.groupBy(*K, "OPEN_DT").agg(
        F.sum("N").alias("ROWS"),
        F.coalesce(F.sum("OUT_AMT"), F.lit(0)).cast("decimal(28,2)").alias("OUT_AMT"),
        F.coalesce(F.sum("IN_AMT"), F.lit(0)).cast("decimal(28,2)").alias("IN_AMT"),
    )


def amount_zscore_outliers(
    spark: SparkSession, tables_dir: str, min_rows: int = 10, threshold: float = 4.0
) -> DataFrame:
    """Transactions whose amount lies more than 4 standard deviations from their account's mean.

    Per-account statistics are one aggregation (partial per task), checkpointed
    because they feed both the hot-key list and the join. They are joined back to
    the transactions with a salted join: an account holding at least 0.1% of the
    rows is spread over several join tasks, whether or not adaptive skew handling
    is on, and only those few accounts' statistics are repeated.
    """
    work_root(spark)
    txn = _keyed(spark, tables_dir)
    amount = F.col("TX_AMT").cast("double")
    stats = (
        txn.where(F.col("TX_AMT").isNotNull())
        .groupBy(*K)
        .agg(F.count(F.lit(1)).alias("N"), F.avg(amount).alias("MEAN"), F.stddev_samp(amount).alias("SD"))
        .where((F.col("N") >= min_rows) & (F.col("SD") > 0))
        .select(*K, "N", "MEAN", "SD")
    ).checkpoint(eager=True)
    z = (amount - F.col("MEAN")) / F.col("SD")
    amounts = txn.where(F.col("TX_AMT").isNotNull()).select("TXN_ID", *K, "TX_AMT")
    return (
        salted_join(amounts, stats.drop("N"), K, spread=["TXN_ID", "TX_AMT"], hot_keys=hot_keys_by_count(stats, K, "N"))
        .select("TXN_ID", *K, "TX_AMT", z.alias("Z"))
        .where(F.abs(F.col("Z")) > threshold)
    )


# --- row selections -----------------------------------------------------------------------


def virtual_counterparty_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose counterparty is exactly the virtual-account marker."""
    return _txn(spark, tables_dir).where(F.col("OWN_TRANS_ID") == F.lit(VIRTUAL_COUNTERPARTY))


def drcr_direction_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money-out and money-in transactions tagged 'out' or 'in'; other directions left out."""
    return (
        _txn(spark, tables_dir)
        .where(is_out() | is_in())
        .withColumn("DIRECTION", F.when(is_out(), F.lit("out")).otherwise(F.lit("in")))
    )


def early_hour_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions made from hour 0 to 6, with the leniently parsed hour."""
    return (
        _txn(spark, tables_dir)
        .withColumn("HOUR", hour_value("TX_TIME"))
        .where(F.col("HOUR").between(0, 6))
    )


def parse_hour_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction's hour text read as a number, null where it is not a plain decimal."""
    return _txn(spark, tables_dir).select("TXN_ID", "LOAD_TS", "TX_TIME", hour_value("TX_TIME").alias("HOUR"))


# --- network exposure and structuring -----------------------------------------------------


def reported_counterparty_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: rows and amounts exchanged with counterparty accounts reported on the alert list.

    Reported accounts are the ACCT_NBR values of alert rows with a report date;
    they are few, so they meet the transactions as a small right side (Spark's
    size-checked broadcast applies when it fits). Transactions are filtered to
    reported counterparties before the per-account aggregation. Only accounts with
    at least one such row appear.
    """
    reported = (
        src.read_alerts(spark, tables_dir)
        .where(F.col("DATA_DT").isNotNull() & F.col("ACCT_NBR").isNotNull())
        .select(F.col("ACCT_NBR").alias("OWN_TRANS_ACCT"))
        .distinct()
    )
    exposed = _keyed(spark, tables_dir).where(F.col("OWN_TRANS_ACCT") != F.col("ACCT_NBR")).join(
        reported, "OWN_TRANS_ACCT", "left_semi"
    )
    return exposed.groupBy(*K).agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.countDistinct("OWN_TRANS_ACCT").alias("REPORTED_PEERS"),
        decimal_total("TX_AMT", is_out()).alias("OUT_AMT"),
        decimal_total("TX_AMT", is_in()).alias("IN_AMT"),
    )


def structuring_days(
    spark: SparkSession,
    tables_dir: str,
    threshold: str = "500000.00",
    near_share: str = "0.9",
    min_rows: int = 2,
) -> DataFrame:
    """Account-days with several money-out rows just under the cash-reporting threshold.

    A row is near the threshold when its amount is at least 90% of it and below
    it. One row per key and TX_DATE with at least two such rows: NEAR_ROWS,
    NEAR_AMT (their total) and DAY_OUT_AMT (all money out that day).
    """
    limit = F.lit(threshold).cast("decimal(18,2)")
    near = is_out() & (F.col("TX_AMT") >= limit * F.lit(near_share).cast("decimal(4,2)")) & (F.col("TX_AMT") < limit)
    daily = (
        _keyed(spark, tables_dir)
        .where(F.col("TX_DATE").isNotNull() & is_out())
        .groupBy(*K, "TX_DATE")
        .agg(
            count_where(near).alias("NEAR_ROWS"),
            decimal_total("TX_AMT", near).alias("NEAR_AMT"),
            decimal_total("TX_AMT").alias("DAY_OUT_AMT"),
        )
    )
    return daily.where(F.col("NEAR_ROWS") >= min_rows)
