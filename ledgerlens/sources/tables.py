"""Reading the bank's source tables.

Tables live as parquet datasets named ``<name>.parquet`` below a folder, or in a
catalog database. Readers return lazy DataFrames: Catalyst prunes the columns and
pushes filters into the parquet scan, so callers never select columns by hand
just to save I/O.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRANSACTIONS = "sav_txn"
ACCOUNTS = "accts"
CUSTOMERS = "cust_info"
ALERTS = "alert_accts"
SCORE_REPLIES = "score_replies"
LANDING_LINES = "txn_landing"

# Key of an account in every table: the account number and its owner.
ACCOUNT_KEY = ["ACCT_NBR", "CUST_ID"]

# Transaction columns in table order, before the warehouse load time.
TXN_COLUMNS = [
    "TXN_ID", "ACCT_NBR", "CUST_ID", "TX_DATE", "TX_TIME", "DRCR", "TX_AMT", "PB_BAL",
    "OWN_TRANS_ACCT", "OWN_TRANS_ID", "CHANNEL_CODE", "TRN_CODE", "BRANCH_NO", "EMP_NO",
    "mb_check", "eb_check", "SAME_NUMBER_IP", "SAME_NUMBER_UUID", "DAY_OF_WEEK",
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRANSACTIONS)


def read_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ACCOUNTS)


def read_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CUSTOMERS)


def read_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ALERTS)


def read_score_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SCORE_REPLIES)


def read_landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDING_LINES)
