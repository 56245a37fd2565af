"""Loading dropped transaction CSV files: validated rows to the transaction table, bad lines to quarantine.

The landing table holds the files' lines (FILE_NAME, LINE_NO, LINE). One pass
classifies every line; the result is written once, partitioned by outcome, and
the loaded and rejected parts are then appended to the transaction table and to
the quarantine table of this run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.features import account_feature_table
from ledgerlens.operators.landing import LINES_SCHEMA, classify_lines, loaded_rows, rejected_rows
from ledgerlens.plans.quality import first_copy_per_transaction
from ledgerlens.session import job_dir, run_id
from ledgerlens.sources import tables as src
from ledgerlens.sources.tables import LANDING_LINES, TXN_COLUMNS, table_path


def read_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing lines, read with an explicit schema."""
    return spark.read.schema(LINES_SCHEMA).parquet(table_path(tables_dir, LANDING_LINES))


def run_ingest(spark: SparkSession, lines: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """Classify the lines once, then append loaded rows and quarantined lines; return both parts.

    ``work`` is this run's folder: the classified lines land in ``work/lines``
    (partitioned by outcome), loaded rows in ``work/transactions`` and rejected
    lines in ``work/quarantine``.
    """
    classified_dir = f"{work}/lines"
    classify_lines(lines).write.partitionBy("OUTCOME").parquet(classified_dir)
    classified = spark.read.parquet(classified_dir)
    loaded_rows(classified).write.mode("append").parquet(f"{work}/transactions")
    rejected_rows(classified).write.mode("append").parquet(f"{work}/quarantine")
    loaded = spark.read.parquet(f"{work}/transactions")
    rejected = spark.read.parquet(f"{work}/quarantine")
    return loaded, rejected


def _run(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return run_ingest(spark, read_landing(spark, tables_dir), job_dir(spark, "ingest", run_id()))


def ingest_txn_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed transactions loaded from the landing files, one row per loaded line."""
    loaded, _ = _run(spark, tables_dir)
    return loaded.select("FILE_NAME", "LINE_NO", *[c for c in loaded.columns if c not in ("FILE_NAME", "LINE_NO")])


def txn_csv_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing lines that cannot be loaded, unchanged, with the reason for each."""
    _, rejected = _run(spark, tables_dir)
    return rejected.select("FILE_NAME", "LINE_NO", "LINE", F.col("REASON"))


def extended_history(history: DataFrame, landed: DataFrame) -> DataFrame:
    """``history`` with one row for each TXN_ID, and the ``landed`` rows of other ids: the first by file name and line."""
    clean = first_copy_per_transaction(history).drop("N_COPIES")
    rest = [c for c in TXN_COLUMNS if c != "TXN_ID"]
    first = landed.groupBy("TXN_ID").agg(F.min(F.struct("FILE_NAME", "LINE_NO", *rest)).alias("r")).select("TXN_ID", *[f"r.{c}" for c in rest])
    return clean.unionByName(first.join(clean.select("TXN_ID"), "TXN_ID", "left_anti"), allowMissingColumns=True)


def refresh_features_from_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled account features with newly landed transactions taken in.

    The run's folder keeps the rejected lines with their reasons, the new transaction history,
    and the feature table. Landed copies of known transactions change nothing.
    """
    work = job_dir(spark, "refresh", run_id())
    landed, _ = run_ingest(spark, read_landing(spark, tables_dir), work)
    extended_history(src.read_transactions(spark, tables_dir), landed).write.parquet(f"{work}/history")
    entities = (src.read_accounts(spark, tables_dir), src.read_alerts(spark, tables_dir), src.read_customers(spark, tables_dir))
    account_feature_table(*entities, spark.read.parquet(f"{work}/history"), profile="raw").write.parquet(f"{work}/features")
    return spark.read.parquet(f"{work}/features")
