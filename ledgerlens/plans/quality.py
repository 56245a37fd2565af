"""Data-quality jobs: clean transaction table, duplicate and late-arrival reports, key hygiene, orphans.

The transaction feed repeats rows (loaded twice) and re-sends rows later with a
new load time; keys arrive with stray spaces, odd case or empty strings. These
jobs measure that and produce a clean, one-row-per-transaction table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import count_where
from ledgerlens.session import job_dir, run_id
from ledgerlens.sources import tables as src
from ledgerlens.sources.tables import ACCOUNT_KEY

K = ACCOUNT_KEY


def _row_struct(df: DataFrame, first: str | None = None, skip: tuple[str, ...] = ()) -> Column:
    names = [c for c in df.columns if c not in skip and c != first]
    ordered = ([first] if first else []) + names
    return F.struct(*[F.col(f"`{c}`") for c in ordered])


def first_copy_per_transaction(txn: DataFrame) -> DataFrame:
    """One row per TXN_ID: the earliest-loaded copy, ties broken by the least row (nulls first).

    A single ``min`` over a (LOAD_TS, columns in table order) struct: structs
    compare field by field with nulls first, which is exactly the tie rule. The
    aggregate is partial per map task, so repeated ids collapse before the shuffle.
    """
    columns = txn.columns
    picked = txn.groupBy("TXN_ID").agg(
        F.min(_row_struct(txn, first="LOAD_TS")).alias("row"), F.count(F.lit(1)).alias("N_COPIES")
    )
    return picked.select(*[F.col(f"row.`{c}`").alias(c) for c in columns], "N_COPIES")


def dedupe_transactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean transaction table, one row per transaction id with its number of copies.

    Written as parquet (a fresh folder per run below the work root unless
    ``out_dir`` is given) and returned as read back from the written files.
    """
    clean = first_copy_per_transaction(src.read_transactions(spark, tables_dir))
    out_dir = out_dir or job_dir(spark, "clean_transactions", run_id())
    clean.write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def duplicate_txn_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids seen more than once: copies, distinct versions with and without load time.

    Repeated ids are found first from the id column alone (a narrow aggregation);
    only their rows, a small share of the table, go through the distinct counts,
    which expand each row once per distinct measure. At scale Spark's runtime
    bloom filter can also prune the second scan to those ids.
    """
    txn = src.read_transactions(spark, tables_dir)
    repeated = txn.groupBy("TXN_ID").agg(F.count(F.lit(1)).alias("N")).where(F.col("N") >= 2).select("TXN_ID")
    copies = txn.join(repeated, "TXN_ID", "left_semi")
    return copies.groupBy("TXN_ID").agg(
        F.count(F.lit(1)).alias("COPIES"),
        F.count_distinct(_row_struct(txn)).alias("DISTINCT_ROWS"),
        F.count_distinct(_row_struct(txn, skip=("LOAD_TS",))).alias("DISTINCT_WITHOUT_LOAD_TS"),
        F.min("LOAD_TS").alias("FIRST_LOAD"),
        F.max("LOAD_TS").alias("LAST_LOAD"),
    )


def late_txn_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction day: rows, rows loaded more than one day later, and the greatest delay in days."""
    delay = F.datediff(F.to_date("LOAD_TS"), F.date_from_unix_date("TX_DATE"))
    return (
        src.read_transactions(spark, tables_dir)
        .where(F.col("TX_DATE").isNotNull())
        .groupBy("TX_DATE")
        .agg(
            F.count(F.lit(1)).alias("ROWS"),
            count_where(delay > 1).alias("LATE_ROWS"),
            F.max(delay).cast("int").alias("MAX_DELAY_DAYS"),
        )
    )


# Accepted key forms: ACCT followed by ASCII digits, ID followed by ASCII digits.
KEY_PATTERNS = {"ACCT_NBR": r"^ACCT[0-9]+\z", "CUST_ID": r"^ID[0-9]+\z"}
KEY_COLUMNS = [
    (src.ACCOUNTS, "ACCT_NBR"),
    (src.ACCOUNTS, "CUST_ID"),
    (src.ALERTS, "ACCT_NBR"),
    (src.ALERTS, "CUST_ID"),
    (src.CUSTOMERS, "CUST_ID"),
    (src.TRANSACTIONS, "ACCT_NBR"),
    (src.TRANSACTIONS, "CUST_ID"),
]


def key_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key hygiene of every key column: nulls, empty strings, stray spaces, non-standard forms, repeats.

    Each table is scanned once and its key columns are stacked into one
    (table, column, value) relation, counted per distinct value (map-side
    combined), then summarised per column.
    """
    by_table: dict[str, list[str]] = {}
    for table, column in KEY_COLUMNS:
        by_table.setdefault(table, []).append(column)
    parts = [
        src.read_table(spark, tables_dir, table).select(
            F.inline(F.array(*[
                F.struct(F.lit(table).alias("TABLE_NAME"), F.lit(c).alias("COLUMN_NAME"), F.col(c).alias("V"))
                for c in columns
            ]))
        )
        for table, columns in by_table.items()
    ]
    values = reduce(DataFrame.unionByName, parts)
    per_value = values.groupBy("TABLE_NAME", "COLUMN_NAME", "V").agg(F.count(F.lit(1)).alias("N"))
    v, n = F.col("V"), F.col("N")
    standard = F.when(F.col("COLUMN_NAME") == "ACCT_NBR", v.rlike(KEY_PATTERNS["ACCT_NBR"])).otherwise(
        v.rlike(KEY_PATTERNS["CUST_ID"])
    )

    def rows_where(predicate: Column) -> Column:
        return F.coalesce(F.sum(F.when(predicate, n)), F.lit(0)).cast("long")

    return per_value.groupBy("TABLE_NAME", "COLUMN_NAME").agg(
        F.sum(n).cast("long").alias("ROWS"),
        rows_where(v.isNull()).alias("NULLS"),
        rows_where(v == F.lit("")).alias("EMPTY"),
        rows_where((v != F.lit("")) & (v.startswith(" ") | v.endswith(" "))).alias("SPACED"),
        rows_where(v.isNotNull() & ~standard).alias("NONSTANDARD"),
        count_where(v.isNotNull()).alias("DISTINCT_VALUES"),
        count_where(v.isNotNull() & (n > 1)).alias("REPEATED_VALUES"),
    )


def orphan_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction keys with no account record, and whether the account number exists under another owner.

    Transactions are reduced to one row per key before meeting the account table.
    """
    groups = src.read_transactions(spark, tables_dir).groupBy(*K).agg(F.count(F.lit(1)).alias("ROWS"))
    accounts = src.read_accounts(spark, tables_dir)
    known_keys = accounts.where(F.col("ACCT_NBR").isNotNull() & F.col("CUST_ID").isNotNull()).select(*K).distinct()
    known_accounts = (
        accounts.where(F.col("ACCT_NBR").isNotNull()).select("ACCT_NBR").distinct().withColumn("KNOWN", F.lit(True))
    )
    unmatched = groups.join(known_keys, K, "left_anti")
    return unmatched.join(known_accounts, "ACCT_NBR", "left").select(
        *K, "ROWS", F.coalesce(F.col("KNOWN"), F.lit(False)).alias("ACCT_KNOWN")
    )


def watchlist_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed key: listing rows, dated rows, presence in accounts and transaction rows.

    Only transactions of listed keys are counted: a semi-join with the (small)
    alert keys runs before the aggregation.
    """
    alerts = src.read_alerts(spark, tables_dir)
    listed = alerts.groupBy(*K).agg(
        F.count(F.lit(1)).alias("LISTED_ROWS"), F.count("DATA_DT").alias("DATED_ROWS")
    )
    account_keys = src.read_accounts(spark, tables_dir).select(*K).distinct().withColumn("IN_ACCTS", F.lit(True))
    l, a = listed.alias("l"), account_keys.alias("a")
    with_accounts = l.join(
        a, F.col("l.ACCT_NBR").eqNullSafe(F.col("a.ACCT_NBR")) & F.col("l.CUST_ID").eqNullSafe(F.col("a.CUST_ID")), "left"
    ).select("l.*", F.coalesce(F.col("a.IN_ACCTS"), F.lit(False)).alias("IN_ACCTS"))
    listed_keys = listed.where(F.col("ACCT_NBR").isNotNull() & F.col("CUST_ID").isNotNull()).select(*K)
    txn_rows = (
        src.read_transactions(spark, tables_dir)
        .join(listed_keys, K, "left_semi")
        .groupBy(*K)
        .agg(F.count(F.lit(1)).alias("TXN_ROWS"))
    )
    return with_accounts.join(txn_rows, K, "left").select(
        *K, "LISTED_ROWS", "DATED_ROWS", "IN_ACCTS", F.coalesce(F.col("TXN_ROWS"), F.lit(0)).alias("TXN_ROWS")
    )
