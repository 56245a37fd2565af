"""Activity jobs against their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import activity as jobs
from ledgerlens.plans import activity_sql as sql
from tests.oracle import assert_matches

CASES = [
    (jobs.txn_count_per_account, sql.TXN_COUNT_PER_ACCOUNT),
    (jobs.amount_stats_per_account, sql.AMOUNT_STATS_PER_ACCOUNT),
    (jobs.check_means_per_account, sql.CHECK_MEANS_PER_ACCOUNT),
    (jobs.shared_device_rates, sql.SHARED_DEVICE_RATES),
    (jobs.virtual_counterparty_count, sql.VIRTUAL_COUNTERPARTY_COUNT),
    (jobs.inflow_outflow_counts, sql.INFLOW_OUTFLOW_COUNTS),
    (jobs.early_hour_count, sql.EARLY_HOUR_COUNT),
    (jobs.code_counts_per_account, sql.CODE_COUNTS_PER_ACCOUNT),
    (jobs.mode_channel_per_account, sql.MODE_CHANNEL_PER_ACCOUNT),
    (jobs.mode_txn_type_per_account, sql.MODE_TXN_TYPE_PER_ACCOUNT),
    (jobs.channel_rank_per_account, sql.CHANNEL_RANK_PER_ACCOUNT),
    (jobs.balance_range_per_account, sql.BALANCE_RANGE_PER_ACCOUNT),
    (jobs.weekend_share_per_account, sql.WEEKEND_SHARE_PER_ACCOUNT),
    (jobs.customer_rollup_features, sql.CUSTOMER_ROLLUP_FEATURES),
    (jobs.daily_account_volumes, sql.DAILY_ACCOUNT_VOLUMES),
    (jobs.pass_through_accounts, sql.PASS_THROUGH_ACCOUNTS),
    (jobs.rolling_7day_outflow, sql.ROLLING_7DAY_OUTFLOW),
    (jobs.monthly_account_features, sql.MONTHLY_ACCOUNT_FEATURES),
    (jobs.longest_idle_gap, sql.LONGEST_IDLE_GAP),
    (jobs.branch_daily_summary, sql.BRANCH_DAILY_SUMMARY),
    (jobs.teller_activity, sql.TELLER_ACTIVITY),
    (jobs.hourly_direction_profile, sql.HOURLY_DIRECTION_PROFILE),
    (jobs.branch_risk_rate, sql.BRANCH_RISK_RATE),
    (jobs.counterparty_fan_in, sql.COUNTERPARTY_FAN_IN),
    (jobs.counterparty_fan_out, sql.COUNTERPARTY_FAN_OUT),
    (jobs.round_trip_pairs, sql.ROUND_TRIP_PAIRS),
    (jobs.top_counterparties, sql.TOP_COUNTERPARTIES),
    (jobs.dormant_reactivation_activity, sql.DORMANT_REACTIVATION_ACTIVITY),
    (jobs.new_account_early_activity, sql.NEW_ACCOUNT_EARLY_ACTIVITY),
    (jobs.amount_zscore_outliers, sql.AMOUNT_ZSCORE_OUTLIERS),
    (jobs.virtual_counterparty_rows, sql.VIRTUAL_COUNTERPARTY_ROWS),
    (jobs.drcr_direction_rows, sql.DRCR_DIRECTION_ROWS),
    (jobs.early_hour_rows, sql.EARLY_HOUR_ROWS),
    (jobs.parse_hour_lenient, sql.PARSE_HOUR_LENIENT),
    (jobs.reported_counterparty_exposure, sql.REPORTED_COUNTERPARTY_EXPOSURE),
    (jobs.structuring_days, sql.STRUCTURING_DAYS),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, which, job, reference):
    tables_dir = request.getfixturevalue(which)
    assert_matches(job(spark, tables_dir), tables_dir, reference)


def test_top_channel_is_one_of_the_most_used(spark, odd_dir):
    top = jobs.top_channel_any_tie(spark, odd_dir)
    ranks = jobs.channel_rank_per_account(spark, odd_dir)
    best = ranks.groupBy("ACCT_NBR", "CUST_ID").agg(F.max("TX_COUNT").alias("M"))
    checked = top.join(best, ["ACCT_NBR", "CUST_ID"]).join(
        ranks, ["ACCT_NBR", "CUST_ID", "CHANNEL_CODE"]
    )
    assert checked.count() == top.count() == best.count()
    assert checked.where((F.col("TOP_COUNT") != F.col("M")) | (F.col("TX_COUNT") != F.col("M"))).count() == 0


def test_structuring_days_on_built_rows(spark, tmp_path):
    # Made-up transactions for the test: two near-threshold payments on one day, one on another.
    from decimal import Decimal

    schema = "TXN_ID bigint, ACCT_NBR string, CUST_ID string, TX_DATE int, DRCR int, TX_AMT decimal(18,2), OWN_TRANS_ACCT string"
    rows = [
        (1, "ACCT1", "ID1", 20000, 1, Decimal("460000.00"), "ACCT9"),
        (2, "ACCT1", "ID1", 20000, 1, Decimal("499999.99"), "ACCT9"),
        (3, "ACCT1", "ID1", 20000, 1, Decimal("500000.00"), "ACCT9"),
        (4, "ACCT1", "ID1", 20000, 2, Decimal("470000.00"), "ACCT9"),
        (5, "ACCT1", "ID1", 20001, 1, Decimal("480000.00"), "ACCT9"),
        (6, None, "ID1", 20000, 1, Decimal("480000.00"), "ACCT9"),
        (7, "ACCT1", "ID1", 20001, 1, None, "ACCT9"),
    ]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "sav_txn.parquet"))
    out = [tuple(r) for r in jobs.structuring_days(spark, str(tmp_path)).collect()]
    assert out == [("ACCT1", "ID1", 20000, 2, Decimal("959999.99"), Decimal("1459999.99"))]
