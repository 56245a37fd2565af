"""Daily merges equal the all-at-once features; merging again changes nothing but what was corrected."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from ledgerlens.operators.aggregates import account_transaction_features
from ledgerlens.operators.incremental import feature_partials, finalize_features, merge_feature_partials
from ledgerlens.plans import features_sql, upsert
from ledgerlens.session import job_dir, run_id, stored
from tests.oracle import assert_matches

CUTOFF = datetime.date(2025, 1, 20)


def rows(features) -> list:
    return sorted(map(str, features.collect()))


def test_daily_merges_equal_full_recompute(spark, odd_dir):
    txn = spark.read.parquet(f"{odd_dir}/sav_txn.parquet")
    table = job_dir(spark, "upsert-test", run_id())
    result = upsert.run_daily_upsert(spark, txn, table, datetime.date(2024, 12, 1))
    assert_matches(result, odd_dir, features_sql.ACCOUNT_TXN_FEATURES)


def test_repeated_and_corrected_load_days(spark, odd_dir):
    txn = spark.read.parquet(f"{odd_dir}/sav_txn.parquet")
    table = job_dir(spark, "upsert-test", run_id())
    first = rows(upsert.run_daily_upsert(spark, txn, table, CUTOFF))
    day = txn.where("LOAD_TS >= '2025-01-21' AND LOAD_TS < '2025-01-22'")
    assert not day.isEmpty()
    upsert.merge_load_day(day, table, (datetime.date(2025, 1, 21) - upsert.EPOCH).days)
    assert rows(upsert.run_daily_upsert(spark, txn, table, CUTOFF)) == first
    # The same number of rows on each day, but other amounts; then a day less.
    corrected = txn.withColumn("TX_AMT", (F.col("TX_AMT") * 2).cast("decimal(18,2)")).where("LOAD_TS < '2025-01-22' OR LOAD_TS >= '2025-01-23'")
    assert rows(upsert.run_daily_upsert(spark, corrected, table, CUTOFF)) == rows(account_transaction_features(corrected)) != first


def test_stored_partials_are_dealt_out_before_they_are_added_up(spark):
    row = "SELECT 1L TXN_ID, 'A' ACCT_NBR, 'C' CUST_ID, '10' TX_TIME, 1 DRCR, 5.00BD TX_AMT, 'X' OWN_TRANS_ID, 3 CHANNEL_CODE, " \
          "4 TRN_CODE, 1 mb_check, 0 eb_check, 0 SAME_NUMBER_IP, 1 SAME_NUMBER_UUID"
    partials = stored(feature_partials(spark.sql(row)))
    features = finalize_features(merge_feature_partials(partials))
    # One shuffle, by account: nothing is added up within a file, where few rows share a key.
    assert features._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert features.select("TXN_COUNT", "CHANNEL_CODE", "TRN_CODE", "DRCR_OUT").collect() == [(1, 3, 4, 1)]
