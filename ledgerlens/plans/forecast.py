"""Forecasting which accounts will be reported next week, with a model that learned from earlier weeks only."""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.aggregates import FEATURE_COLUMNS
from ledgerlens.plans.snapshots import weekly_risk_panel
from ledgerlens.session import job_dir, run_id
from ledgerlens.sources.tables import ACCOUNT_KEY

FORECAST_DAY = datetime.date(2024, 12, 23)
# Says that y has two classes, also where no account, or every account, was reported.
TWO_CLASSES = {"ml_attr": {"type": "nominal", "vals": ["0", "1"]}}


def _inputs(panel: DataFrame) -> DataFrame:
    """The panel with its features as numbers; a missing one is -1, which sets it apart from 0."""
    return panel.select(
        *ACCOUNT_KEY, "y", F.col("y").alias("label", metadata=TWO_CLASSES),
        *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in FEATURE_COLUMNS],
    )


def learn_reports(panel: DataFrame, seed: int = 1) -> PipelineModel:
    """A random forest that tells from an account's features whether it will be reported within a week.

    Equal panels give equal models: the forest only adds up whole numbers, and the rows are put
    in a fixed order before it draws from them.
    """
    parts = int(panel.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = _inputs(panel.repartition(parts, *ACCOUNT_KEY).sortWithinPartitions("SNAPSHOT", *ACCOUNT_KEY))
    forest = RandomForestClassifier(numTrees=100, maxDepth=6, minInstancesPerNode=5, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features"), forest]).fit(ordered)


def forecast(panel: DataFrame, day: datetime.date, model_dir: str) -> DataFrame:
    """ACCT_NBR, CUST_ID, y and P_REPORT, the chance of a report within a week, for the snapshot of ``day``.

    The model learns from the snapshots at least a week older, whose outcome was known by then,
    and is saved in ``model_dir``. Without any there is no model, and all chances are 0.
    """
    now = panel.where(F.col("SNAPSHOT") == day)
    known = panel.where(F.col("SNAPSHOT") <= day - datetime.timedelta(days=7))
    if known.isEmpty():
        return now.select(*ACCOUNT_KEY, "y", F.lit(0.0).alias("P_REPORT"))
    model = learn_reports(known)
    model.write().save(model_dir)
    return model.transform(_inputs(now)).select(*ACCOUNT_KEY, "y", vector_to_array("probability")[1].alias("P_REPORT"))


def forecast_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast for the week from 2024-12-23; the model and the table of scored accounts are stored side by side."""
    run = job_dir(spark, "forecast_reports", run_id())
    forecast(weekly_risk_panel(spark, tables_dir), FORECAST_DAY, f"{run}/model").write.parquet(f"{run}/accounts")
    return spark.read.parquet(f"{run}/accounts")
