"""Feature-table jobs: entity joins, labels, the raw and filled feature tables and their exports.

Each job is a function of ``(spark, tables_dir)`` that reads the source tables
from ``tables_dir`` and returns a DataFrame. Jobs that must leave files behind
write them below the session's shared work folder (``spark.checkpoint.dir``) and
return what they wrote, read back.
"""

from __future__ import annotations

import json
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators import features as feat
from ledgerlens.operators.aggregates import FEATURE_COLUMNS, account_transaction_features, feature_aggregates
from ledgerlens.operators.clean import filled_columns, fill_nulls_by_type, label_from_marker
from ledgerlens.operators.joins import full_outer_join_null_safe
from ledgerlens.session import job_dir, run_id, source_key
from ledgerlens.sources import files
from ledgerlens.sources import tables as src
from ledgerlens.sources.catalog import read_catalog_table, register_parquet_tables, store_by_key
from ledgerlens.sources.csv import read_csv, write_csv, write_single_csv

SOURCE_TABLES = (src.ACCOUNTS, src.ALERTS, src.CUSTOMERS, src.TRANSACTIONS)


def _sources(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return (
        src.read_accounts(spark, tables_dir),
        src.read_alerts(spark, tables_dir),
        src.read_customers(spark, tables_dir),
        src.read_transactions(spark, tables_dir),
    )


def build_raw_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw-profile feature table, lazily (nothing is written)."""
    return feat.account_feature_table(*_sources(spark, tables_dir), profile="raw")


# --- entity tables and labels -------------------------------------------------------------


def join_accounts_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts full-outer-joined with the alert list on the exact key, null parts matching."""
    return feat.join_accounts_watchlist(src.read_accounts(spark, tables_dir), src.read_alerts(spark, tables_dir))


def entity_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts and listings joined with customer attributes, unmatched rows of every side kept."""
    accounts, alerts, customers, _ = _sources(spark, tables_dir)
    return feat.entity_table(accounts, alerts, customers)


def entities_by_shared_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts, alert list and customers, each joined to the ones before on all column names they share."""
    return reduce(full_outer_join_null_safe, _sources(spark, tables_dir)[:3])


def account_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every known account key with its risk label: reported with a date on the alert list or not."""
    return feat.account_labels(src.read_accounts(spark, tables_dir), src.read_alerts(spark, tables_dir))


# --- transaction features -----------------------------------------------------------------


def account_txn_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thirteen behavioural features per exact account key, in one pass over the transactions."""
    return account_transaction_features(src.read_transactions(spark, tables_dir))


def account_txn_features_by_key(spark: SparkSession, tables_dir: str, database: str = "ledgerlens_by_key") -> DataFrame:
    """The thirteen features from transactions stored by account key, which are grouped where they lie.

    There are as many parts as the session has shuffle partitions. All rows of an account lie in
    one part: a very busy account takes its task longer, but no more memory, as rows are added up one by one.
    """
    name = f"transactions_{run_id()}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{job_dir(spark, 'catalog', database)}'")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = store_by_key(
        src.read_transactions(spark, tables_dir), database, name, src.ACCOUNT_KEY, buckets, job_dir(spark, "by-key", name)
    )
    return account_transaction_features(stored)


# --- the feature table --------------------------------------------------------------------


def write_raw_features(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Build the raw feature table, write it as parquet to ``out_dir`` and return the written table."""
    build_raw_features(spark, tables_dir).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def account_features_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled account-level feature table with missing values kept as missing.

    Written to a fresh folder per run below the work root; the returned DataFrame
    reads that output, so downstream use does not recompute the joins.
    """
    return write_raw_features(spark, tables_dir, job_dir(spark, "account_features_raw", run_id()))


def account_features_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feature table ordered by ACCT_NBR then CUST_ID (code-point order, nulls last)."""
    return build_raw_features(spark, tables_dir).orderBy(
        F.col("ACCT_NBR").asc_nulls_last(), F.col("CUST_ID").asc_nulls_last()
    )


def run_filled_features_job(
    spark: SparkSession,
    database: str,
    out_dir: str,
    runs_dir: str,
    file_name: str = "account_features_filled.csv",
) -> DataFrame:
    """The filled-profile job: catalog tables in, one CSV file out, then a completion record.

    Reads the four inputs as ``database.<table>``, fills every null before joining
    (numbers 0, text ''; the report date becomes a text marker), writes the table
    as one CSV file with a header into ``out_dir`` (replacing an earlier run's file
    atomically), and finally records the completed run in ``runs_dir``. Returns the
    written file read back with the feature table's column types.
    """
    accounts, alerts, customers, transactions = (
        read_catalog_table(spark, database, name) for name in SOURCE_TABLES
    )
    table = feat.account_feature_table(accounts, alerts, customers, transactions, profile="filled")
    schema = table.schema
    run = run_id()
    path = write_single_csv(spark, table, out_dir, file_name)
    record = {"job": "account_features_filled", "run_id": run, "output": path, "finished_at": time.time()}
    files.write_text(spark, f"{runs_dir.rstrip('/')}/{run}.json", json.dumps(record))
    return read_csv(spark, path, schema=schema)


def account_features_filled(spark: SparkSession, tables_dir: str, database: str = "ledgerlens_sources") -> DataFrame:
    """The feature table computed after replacing every input null (numbers by 0, text by '')."""
    register_parquet_tables(
        spark, database, tables_dir, SOURCE_TABLES, database_location=job_dir(spark, "catalog", database)
    )
    return run_filled_features_job(
        spark,
        database,
        out_dir=job_dir(spark, "account_features_filled", source_key(tables_dir), "output"),
        runs_dir=job_dir(spark, "account_features_filled", source_key(tables_dir), "runs"),
    )


def export_features_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the raw feature table as one UTF-8 CSV file with a header, replacing earlier output.

    Returns the exported file read back with the table's column types, which is
    the round trip the export promises: nulls stay null, '' stays ''.
    """
    table = build_raw_features(spark, tables_dir)
    out_dir = out_dir or job_dir(spark, "exports", "account_features", source_key(tables_dir))
    path = write_single_csv(spark, table, out_dir, "account_features.csv")
    return read_csv(spark, path, schema=table.schema)


def export_features_csv_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw feature table as a folder of CSV files, in parallel, and read it back with inferred types."""
    folder = job_dir(spark, "exports", "account_features_folder", run_id())
    write_csv(build_raw_features(spark, tables_dir), folder)
    return read_csv(spark, folder)


# --- fills --------------------------------------------------------------------------------


def fill_nulls_by_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction table with every null replaced: 0 for numbers, '' for text; timestamps kept."""
    return fill_nulls_by_type(src.read_transactions(spark, tables_dir))


def fill_nulls_marker_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert list filled for the filled profile, with the report date as a text marker and its label."""
    alerts = src.read_alerts(spark, tables_dir)
    filled = fill_nulls_by_type(alerts.select("ACCT_NBR", "CUST_ID", "DATA_DT"), markers=["DATA_DT"])
    return filled.select("ACCT_NBR", "CUST_ID", "DATA_DT", label_from_marker("DATA_DT").alias("Y"))


# --- profiling the feature table ----------------------------------------------------------


def _render(c, data_type: T.DataType):
    """A feature value as text: integers as digits, doubles with up to 15 significant digits."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        text = F.format_string("%.15g", c)
        text = F.regexp_replace(text, r"(\.[0-9]*?)0+(e|$)", "$1$2")
        return F.when(c.isNotNull(), F.regexp_replace(text, r"\.(e|$)", "$1"))
    return c.cast("string")


def _differs(raw, filled, data_type: T.DataType):
    both = raw.isNotNull() & filled.isNotNull()
    one_null = raw.isNull() != filled.isNull()
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        tolerance = F.lit(1e-9) * F.greatest(F.abs(raw), F.abs(filled))
        value_diff = F.abs(raw - filled) > tolerance
    else:
        value_diff = raw != filled
    return one_null | (both & value_diff)


def raw_and_filled_features(txn: DataFrame) -> DataFrame:
    """Raw (r_*) and filled (f_*) transaction features side by side, from one aggregation.

    Rows are grouped by their filled key (null parts as ''). The filled features
    use every row of the group with filled values; the raw features use only the
    rows whose original key has no null part, which are exactly the rows of the
    raw key equal to the group key. A key without such rows has all raw
    features null, as it would have no row in the raw table. One scan, one
    shuffle, no join between the two profiles.
    """
    both = txn.select(
        *[e.alias(f"f_{name}") for e, name in zip(filled_columns(txn), txn.columns)],
        *[F.col(f"`{c}`").alias(f"o_{c}") for c in txn.columns],
    )
    raw_rows = F.col("o_ACCT_NBR").isNotNull() & F.col("o_CUST_ID").isNotNull()
    raw = feature_aggregates(lambda c: F.col(f"o_{c}"), only=raw_rows)
    full = feature_aggregates(lambda c: F.col(f"f_{c}"))
    grouped = both.groupBy(F.col("f_ACCT_NBR").alias("ACCT_NBR"), F.col("f_CUST_ID").alias("CUST_ID"))
    return grouped.agg(
        *[e.alias(f"r_{n}") for e, n in zip(raw, FEATURE_COLUMNS)],
        *[e.alias(f"f_{n}") for e, n in zip(full, FEATURE_COLUMNS)],
    )


def profile_diff_raw_vs_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction-feature value that differs between the raw and filled profiles, per key.

    Both profiles come from one aggregation (:func:`raw_and_filled_features`);
    the differing cells are unpivoted with one ``explode``.
    """
    txn = src.read_transactions(spark, tables_dir)
    joined = raw_and_filled_features(txn)
    types = {f.name: f.dataType for f in account_transaction_features(txn).schema.fields}
    cells = F.array(*[
        F.struct(
            F.lit(c).alias("FEATURE"),
            _render(F.col(f"r_{c}"), types[c]).alias("RAW_VALUE"),
            _render(F.col(f"f_{c}"), types[c]).alias("FILLED_VALUE"),
            _differs(F.col(f"r_{c}"), F.col(f"f_{c}"), types[c]).alias("DIFFERS"),
        )
        for c in FEATURE_COLUMNS
    ])
    return (
        joined.select(*src.ACCOUNT_KEY, F.explode(cells).alias("cell"))
        .where(F.col("cell.DIFFERS"))
        .select(*src.ACCOUNT_KEY, "cell.FEATURE", "cell.RAW_VALUE", "cell.FILLED_VALUE")
    )


def feature_null_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each column of the raw feature table: rows, null rows and the null share.

    One aggregation computes every count; the result is then unpivoted.
    """
    table = build_raw_features(spark, tables_dir)
    counts = table.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(table.columns)],
    )
    cells = F.array(*[
        F.struct(F.lit(c).alias("COLUMN_NAME"), F.col(f"n{i}").alias("NULLS"))
        for i, c in enumerate(table.columns)
    ])
    return counts.select(F.col("__rows").alias("ROWS"), F.explode(cells).alias("cell")).select(
        "cell.COLUMN_NAME",
        "ROWS",
        "cell.NULLS",
        F.try_divide(F.col("cell.NULLS").cast("double"), F.col("ROWS")).alias("NULL_SHARE"),
    )


def label_rate_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk-label rates by income band, country and digital flag (null is its own segment)."""
    table = build_raw_features(spark, tables_dir)
    return table.groupBy("YEARLYINCOMELEVEL", "CNTY_CD", "IS_DIGITAL").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.count_if(F.col("y") == 1).alias("POSITIVES"),
        (F.count_if(F.col("y") == 1) / F.count(F.lit(1))).alias("RATE"),
        F.try_divide(F.sum("TXN_COUNT").cast("double"), F.count("TXN_COUNT")).alias("AVG_TXN_COUNT"),
    )


MEANS_BY_LABEL_FEATURES = [
    "TXN_COUNT", "TXN_AMT_SUM", "TXN_AMT_MEAN", "EB_CHECK_SUM", "MB_CHECK_SUM",
    "IP_RATE", "UUID_RATE", "VIRTUAL_ID", "DRCR_OUT", "DRCR_IN", "TX_TIME",
]


def feature_means_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average feature values of risky and normal rows, one row per label and feature.

    Aggregates per label first (two groups), then unpivots the small result.
    """
    table = build_raw_features(spark, tables_dir)
    sums = table.groupBy("y").agg(
        F.count(F.lit(1)).alias("ROWS"),
        *[F.count(c).alias(f"n_{c}") for c in MEANS_BY_LABEL_FEATURES],
        *[F.sum(F.col(c).cast("double")).alias(f"s_{c}") for c in MEANS_BY_LABEL_FEATURES],
    )
    cells = F.array(*[
        F.struct(
            F.lit(c).alias("FEATURE"),
            F.col(f"n_{c}").alias("NON_NULL"),
            F.try_divide(F.col(f"s_{c}"), F.col(f"n_{c}")).alias("MEAN"),
        )
        for c in MEANS_BY_LABEL_FEATURES
    ])
    return sums.select("y", "ROWS", F.explode(cells).alias("cell")).select(
        "y", "cell.FEATURE", "ROWS", "cell.NON_NULL", "cell.MEAN"
    )
