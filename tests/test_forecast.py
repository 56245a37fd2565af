"""The report forecast: better than chance on later weeks, and blind to what was not known yet."""

from __future__ import annotations

import os

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerlens.operators.aggregates import FEATURE_COLUMNS
from ledgerlens.plans import forecast, snapshots
from ledgerlens.session import job_dir, run_id
from tests.conftest import data_root


def _model_dir(spark):
    return job_dir(spark, "test-forecast", run_id())


def test_forecast_ranks_reported_accounts_first(spark):
    scored = forecast.forecast_reports(spark, os.path.join(data_root(), "sf0.1"))
    assert scored.where("P_REPORT is null or P_REPORT not between 0 and 1").isEmpty()
    area = BinaryClassificationEvaluator(labelCol="y", rawPredictionCol="P_REPORT").evaluate(scored.withColumn("y", F.col("y").cast("double")))
    assert area >= 0.8


def test_outcome_of_the_last_week_changes_no_score(spark, small_dir):
    panel = snapshots.weekly_risk_panel(spark, small_dir)
    turned = panel.withColumn("y", F.when(F.col("SNAPSHOT") == forecast.FORECAST_DAY, 1 - F.col("y")).otherwise(F.col("y")))
    rows = lambda table: {(r.ACCT_NBR, r.CUST_ID): r.P_REPORT for r in forecast.forecast(table, forecast.FORECAST_DAY, _model_dir(spark)).collect()}
    before = rows(panel)
    assert before == rows(turned.repartition(5))
    assert len(before) == panel.where(F.col("SNAPSHOT") == forecast.FORECAST_DAY).count()


def test_weeks_without_reports_or_without_history(spark, odd_dir):
    panel = snapshots.weekly_risk_panel(spark, odd_dir)
    calm = forecast.forecast(panel.withColumn("y", F.lit(0)), forecast.FORECAST_DAY, _model_dir(spark))
    assert calm.count() > 0 and calm.where("P_REPORT != 0").isEmpty()
    first = forecast.forecast(panel, snapshots.MONDAYS[0], _model_dir(spark))
    assert first.count() > 0 and first.where("P_REPORT != 0").isEmpty()


def test_saved_model_sees_features_only(spark, small_dir):
    folder = _model_dir(spark)
    forecast.forecast(snapshots.weekly_risk_panel(spark, small_dir), forecast.FORECAST_DAY, folder)
    assembler, forest = forecast.PipelineModel.load(folder).stages
    assert assembler.getInputCols() == FEATURE_COLUMNS and isinstance(forest, RandomForestClassificationModel)
