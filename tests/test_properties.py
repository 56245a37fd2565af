"""Plan shape and invariants of the feature table."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.operators.aggregates import FEATURE_COLUMNS, account_transaction_features
from ledgerlens.operators.clean import fill_nulls_by_type
from ledgerlens.operators.features import account_feature_table
from ledgerlens.plans import features as jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_scans_transactions_once_without_python(spark, small_dir):
    plan = _plan(jobs.build_raw_features(spark, small_dir))
    assert plan.count("sav_txn.parquet") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 6
    assert plan.count("FileScan parquet") == 4


def test_features_do_not_depend_on_partitioning(spark, odd_dir):
    txn = spark.read.parquet(f"{odd_dir}/sav_txn.parquet")
    one = account_transaction_features(txn.coalesce(1))
    many = account_transaction_features(txn.repartition(13, "TXN_ID"))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_profiles_agree_on_null_free_input(spark, odd_dir):
    def read(name):
        return fill_nulls_by_type(spark.read.parquet(f"{odd_dir}/{name}.parquet"))

    accounts, alerts, customers, txn = read("accts"), read("alert_accts"), read("cust_info"), read("sav_txn")
    raw = account_feature_table(accounts, alerts, customers, txn, profile="raw")
    filled = account_feature_table(accounts, alerts, customers, txn, profile="filled")
    assert raw.exceptAll(filled).count() == 0 and filled.exceptAll(raw).count() == 0


def test_fill_is_idempotent(spark, odd_dir):
    once = fill_nulls_by_type(spark.read.parquet(f"{odd_dir}/sav_txn.parquet"))
    twice = fill_nulls_by_type(once)
    assert once.exceptAll(twice).count() == 0


def test_count_invariants(spark, odd_dir):
    table = jobs.build_raw_features(spark, odd_dir)
    flows = F.coalesce(F.col("DRCR_OUT"), F.lit(0)) + F.coalesce(F.col("DRCR_IN"), F.lit(0))
    assert table.where(flows > F.col("TXN_COUNT")).count() == 0
    for c in ("VIRTUAL_ID", "DRCR_OUT", "DRCR_IN", "TX_TIME"):
        assert table.where(F.col(c) == 0).count() == 0
    features = account_transaction_features(spark.read.parquet(f"{odd_dir}/sav_txn.parquet"))
    assert features.where(F.col("TXN_COUNT") <= 0).count() == 0
    assert set(FEATURE_COLUMNS) <= set(table.columns)
