"""Replacing account and customer numbers, so that the tables can be given to people who may not know whose they are.

A replacement is made from the original text and a secret key, so no list of replacements has
to be kept, joined or extended: every table is rewritten in one pass without a shuffle, and later
runs with the same key give the same replacements. The key lies in a folder of its own. Spark
reads it as a subquery, so that it appears in no plan or log.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import VIRTUAL_COUNTERPARTY
from ledgerlens.session import job_dir, run_id
from ledgerlens.sources import files
from ledgerlens.sources import tables as src

# The columns that hold account and customer numbers, in whichever table, and how their replacements begin.
PREFIXES = {"ACCT_NBR": "ACCT", "OWN_TRANS_ACCT": "ACCT", "CUST_ID": "ID", "OWN_TRANS_ID": "ID"}


def secret_key(spark: SparkSession, folder: str) -> DataFrame:
    """The key kept in ``folder``, as a table of one value. The first run makes it."""
    path = f"{folder}/key"
    if not files.exists(spark, path):
        files.make_dirs(spark, folder)
        draft = f"{folder}/draft-{run_id()}"
        files.write_text(spark, draft, secrets.token_hex(32))
        # If another run was faster, its key is the one to use.
        if not files.rename_dir(spark, draft, path):
            files.delete_own(spark, draft)
    return spark.read.text(path)


def pseudonym(value: Column, prefix: str, key: Column) -> Column:
    """``prefix`` and 38 digits in place of ``value``. Null, empty text and the virtual counterparty stay.

    The digits are 120 bits of a keyed SHA-256. For 10 billion values, the chance that any two of
    them get the same ones is below 1 in 10^16.
    """
    digest = F.sha2(F.concat(key, F.lit(prefix), value), 256)
    digits = [F.lpad(F.conv(F.substring(digest, start, 15), 16, 10), 19, "0") for start in (1, 16)]
    kept = value.isin("", VIRTUAL_COUNTERPARTY)
    return F.when(kept, value).otherwise(F.concat(F.lit(prefix), *digits))


def pseudonymise(table: DataFrame, key: DataFrame) -> DataFrame:
    """``table`` with all its rows and columns, account and customer numbers replaced."""
    return table.withColumns({c: pseudonym(F.col(c), PREFIXES[c], key.scalar()) for c in table.columns if c in PREFIXES})


def write_pseudonymised(spark: SparkSession, tables_dir: str, out_dir: str, key_dir: str) -> None:
    """Write transactions, accounts, customers and alerts below the new folder ``out_dir``, under the names they have in ``tables_dir``."""
    key = secret_key(spark, key_dir)
    for name in (src.TRANSACTIONS, src.ACCOUNTS, src.CUSTOMERS, src.ALERTS):
        pseudonymise(src.read_table(spark, tables_dir, name), key).write.parquet(src.table_path(out_dir, name))


def pseudonymise_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four tables with replaced numbers, in a new folder; returns the transactions among them."""
    out_dir = job_dir(spark, "pseudonymised", run_id())
    write_pseudonymised(spark, tables_dir, out_dir, job_dir(spark, "pseudonym-key"))
    return src.read_transactions(spark, out_dir)
