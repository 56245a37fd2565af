"""Risk classifier and behaviour clusters: holdout discipline, saved model, score range and quality."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerlens.plans import model
from ledgerlens.plans.features import build_raw_features


def test_holdout_is_a_stable_fifth_of_keys(spark, small_dir):
    table = build_raw_features(spark, small_dir)
    flags = table.select("ACCT_NBR", "CUST_ID", model.holdout_flag().alias("H"))
    share = flags.agg(F.avg(F.col("H").cast("double"))).first()[0]
    assert 0.1 < share < 0.3
    again = table.select("ACCT_NBR", "CUST_ID", model.holdout_flag().alias("H2"))
    assert flags.join(again, ["ACCT_NBR", "CUST_ID"]).where("H <> H2").count() == 0


def test_train_then_score(spark, small_dir):
    summary = model.train_risk_classifier(spark, small_dir).first()
    total = build_raw_features(spark, small_dir).count()
    assert summary.TRAIN_ROWS + summary.HOLDOUT_ROWS == total
    scored = model.score_accounts_with_model(spark, small_dir)
    assert scored.count() == total
    assert scored.where(F.col("P_RISK").isNull() | (F.col("P_RISK") < 0) | (F.col("P_RISK") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(labelCol="y", rawPredictionCol="P_RISK").evaluate(scored)
    assert auc > 0.6


def test_clusters_cover_accounts_with_transactions(spark, odd_dir):
    clusters = model.account_behaviour_clusters(spark, odd_dir)
    with_txn = build_raw_features(spark, odd_dir).where(F.col("TXN_COUNT").isNotNull()).count()
    assert clusters.count() == with_txn
    assert clusters.where(F.col("CLUSTER").isNull() | F.col("DISTANCE").isNull()).count() == 0
