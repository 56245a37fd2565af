"""Putting transactions under the right account and owner, so that spelling and wrong owners don't split behaviour."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import keys_present
from ledgerlens.operators.joins import hot_keys_by_count, salted_join
from ledgerlens.session import job_dir, run_id
from ledgerlens.sources import tables as src
from ledgerlens.sources.tables import ACCOUNT_KEY

MATCHED, OWNER, ACCOUNT, UNRESOLVED = "matched", "owner", "account", "unresolved"


def clean_key(c: str) -> Column:
    """A key part without spaces around it and with A-Z in upper case; null when nothing is left."""
    return F.nullif(F.translate(F.trim(c), string.ascii_lowercase, string.ascii_uppercase), F.lit(""))


def repair_keys(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """``transactions`` under their clean and, where it is certain, corrected key, with METHOD.

    ``matched``: the account table has the key. ``owner``: it has the account with one owner
    only, who is taken. ``account``: the row has no account, and its owner has one only.
    ``unresolved``: all others. Each spelling of a key is looked up once; a spelling with a large
    share of the rows is then spread over several tasks.
    """
    known = accounts.select(*[clean_key(c).alias(c) for c in ACCOUNT_KEY]).where(keys_present()).distinct()
    only = lambda by, other, name: known.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.min(other).alias(name)).where("n = 1").drop("n")
    # Empty text stands for null here, which is the same once a key is clean.
    spelled = [F.coalesce(c, F.lit("")).alias(f"__{c}") for c in ACCOUNT_KEY]
    rows = transactions.select("*", *spelled)
    spellings = rows.groupBy("__ACCT_NBR", "__CUST_ID").count()
    keys = (
        spellings.select("__ACCT_NBR", "__CUST_ID", *[clean_key(f"__{c}").alias(c) for c in ACCOUNT_KEY])
        .join(known.withColumn("known", F.lit(True)), ACCOUNT_KEY, "left")
        .join(only("ACCT_NBR", "CUST_ID", "owner"), "ACCT_NBR", "left")
        .join(only("CUST_ID", "ACCT_NBR", "account"), "CUST_ID", "left")
    )
    method = F.when(F.col("known"), MATCHED).when(F.col("owner").isNotNull(), OWNER).when(
        F.col("ACCT_NBR").isNull() & F.col("account").isNotNull(), ACCOUNT
    ).otherwise(UNRESOLVED)
    keys = keys.withColumn("METHOD", method).select(
        "__ACCT_NBR", "__CUST_ID", "METHOD",
        F.when(F.col("METHOD") == ACCOUNT, F.col("account")).otherwise(F.col("ACCT_NBR")).alias("__account"),
        F.when(F.col("METHOD") == OWNER, F.col("owner")).otherwise(F.col("CUST_ID")).alias("__owner"),
    )
    hot = hot_keys_by_count(spellings, ["__ACCT_NBR", "__CUST_ID"], "count")
    placed = salted_join(rows, keys, ["__ACCT_NBR", "__CUST_ID"], ["TXN_ID"], hot)
    repaired = {"ACCT_NBR": F.col("__account").alias("ACCT_NBR"), "CUST_ID": F.col("__owner").alias("CUST_ID")}
    return placed.select(*[repaired.get(c, F.col(f"`{c}`")) for c in transactions.columns], "METHOD")


def repair_txn_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All transactions under their repaired keys, stored with a partition for each method, so that unresolved rows stand apart."""
    repaired = repair_keys(src.read_transactions(spark, tables_dir), src.read_accounts(spark, tables_dir))
    folder = job_dir(spark, "repaired_transactions", run_id())
    repaired.write.partitionBy("METHOD").parquet(folder)
    return spark.read.schema(repaired.schema).parquet(folder).select(*repaired.columns)


_CLEAN = "NULLIF(translate(trim({0}, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')"
# DuckDB dialect. Every transaction looks its key up by itself.
REPAIR_TXN_KEYS = f"""
WITH k AS (SELECT DISTINCT {_CLEAN.format("ACCT_NBR")} AS a, {_CLEAN.format("CUST_ID")} AS c FROM accts),
known AS (SELECT * FROM k WHERE a IS NOT NULL AND c IS NOT NULL),
t AS (SELECT *, {_CLEAN.format("ACCT_NBR")} AS a, {_CLEAN.format("CUST_ID")} AS c FROM sav_txn),
m AS (
  SELECT t.*, o.c AS owner, n.a AS account, CASE
    WHEN EXISTS (SELECT 1 FROM known WHERE known.a = t.a AND known.c = t.c) THEN 'matched'
    WHEN o.c IS NOT NULL THEN 'owner' WHEN t.a IS NULL AND n.a IS NOT NULL THEN 'account' ELSE 'unresolved' END AS METHOD
  FROM t LEFT JOIN (SELECT a, MIN(c) AS c FROM known GROUP BY a HAVING COUNT(*) = 1) o ON o.a = t.a
  LEFT JOIN (SELECT c, MIN(a) AS a FROM known GROUP BY c HAVING COUNT(*) = 1) n ON n.c = t.c
)
SELECT * EXCLUDE (a, c, owner, account) REPLACE (
  CASE METHOD WHEN 'account' THEN account ELSE a END AS ACCT_NBR, CASE METHOD WHEN 'owner' THEN owner ELSE c END AS CUST_ID)
FROM m"""
