"""Training snapshots: account features as they were known on past days, labelled with what came after.

Two dates count: when a transaction took place and when its row was loaded. A snapshot uses
only rows that had been loaded by its day, so rows that arrive late change later
snapshots but never an earlier one.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.aggregates import FEATURE_COLUMNS, account_transaction_features
from ledgerlens.session import job_dir, run_id
from ledgerlens.sources import tables as src
from ledgerlens.sources.tables import ACCOUNT_KEY

MONDAYS = [datetime.date(2024, 12, day) for day in (2, 9, 16, 23)]


def risk_panel(
    transactions: DataFrame, alerts: DataFrame, snapshots: list[datetime.date], history_days: int = 30, ahead_days: int = 7
) -> DataFrame:
    """SNAPSHOT, account key, the thirteen features and y, for each account active in the ``history_days`` before a snapshot.

    ``y`` is 1 for accounts first reported in the ``ahead_days`` from the snapshot on. Accounts
    reported before are left out. The transactions are scanned once: each row goes to
    the snapshots that it belongs to.
    """
    days = F.array(*[F.lit(day) for day in snapshots])
    happened, loaded = F.date_from_unix_date("TX_DATE"), F.to_date("LOAD_TS")
    own = F.filter(days, lambda day: (happened < day) & (happened >= F.date_sub(day, history_days)) & (loaded < day))
    dealt = transactions.withColumn("SNAPSHOT", F.explode(own))
    features = account_transaction_features(dealt, ["SNAPSHOT", *ACCOUNT_KEY])
    first = alerts.groupBy(*ACCOUNT_KEY).agg(F.date_from_unix_date(F.min("DATA_DT")).alias("FIRST_REPORT"))
    reported = F.col("FIRST_REPORT") < F.date_add("SNAPSHOT", ahead_days)
    return features.join(first, ACCOUNT_KEY, "left").where(
        F.col("FIRST_REPORT").isNull() | (F.col("FIRST_REPORT") >= F.col("SNAPSHOT"))
    ).select("SNAPSHOT", *ACCOUNT_KEY, *FEATURE_COLUMNS, F.coalesce(reported, F.lit(False)).cast("int").alias("y"))


def weekly_risk_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled snapshots of the four Mondays from 2024-12-02 on, stored as a table with a partition for each."""
    panel = risk_panel(src.read_transactions(spark, tables_dir), src.read_alerts(spark, tables_dir), MONDAYS)
    folder = job_dir(spark, "weekly_risk_panel", run_id())
    panel.write.partitionBy("SNAPSHOT").parquet(folder)
    return spark.read.schema(panel.schema).parquet(folder).select(*panel.columns)
