"""Weekly training snapshots: equal to their SQL, and never changed by what is loaded later."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import features_sql, snapshots
from tests.oracle import assert_matches


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_panel_matches_reference_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_matches(snapshots.weekly_risk_panel(spark, tables_dir), tables_dir, features_sql.WEEKLY_RISK_PANEL)


def test_rows_loaded_later_change_no_earlier_snapshot(spark, odd_dir):
    txn, alerts = (spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in ("sav_txn", "alert_accts"))
    day = datetime.date(2024, 12, 16)
    late = txn.withColumn("LOAD_TS", F.lit(datetime.datetime(2024, 12, 16)).cast("timestamp_ntz")).withColumn("TX_AMT", F.lit(1).cast("decimal(18,2)"))
    rows = lambda table: sorted(map(str, snapshots.risk_panel(table, alerts, snapshots.MONDAYS).where(F.col("SNAPSHOT") <= day).collect()))
    before = rows(txn)
    assert len(before) > 100 and rows(txn.unionByName(late)) == before


def test_labels_look_one_week_ahead(spark):
    day = lambda text: (datetime.date.fromisoformat(text) - datetime.date(1970, 1, 1)).days
    fields = "TX_AMT decimal(18,2), eb_check int, mb_check int, SAME_NUMBER_IP int, SAME_NUMBER_UUID int, OWN_TRANS_ID string, DRCR int, TX_TIME string, CHANNEL_CODE int, TRN_CODE int"
    rows = [(day("2024-12-01"), datetime.datetime(2024, 12, 1, 23), name, "c", *[None] * 10) for name in ("before", "first", "last", "after", "never")]
    txn = spark.createDataFrame(rows, f"TX_DATE int, LOAD_TS timestamp_ntz, ACCT_NBR string, CUST_ID string, {fields}")
    reports = [("before", "2024-12-01"), ("before", "2024-12-03"), ("first", "2024-12-02"), ("last", "2024-12-08"), ("last", "2024-12-20"), ("after", "2024-12-09")]
    alerts = spark.createDataFrame([(name, "c", day(text)) for name, text in reports] + [("never", "c", None)], "ACCT_NBR string, CUST_ID string, DATA_DT int")
    panel = snapshots.risk_panel(txn, alerts, [datetime.date(2024, 12, 2)]).collect()
    assert {r.ACCT_NBR: r.y for r in panel} == {"first": 1, "last": 1, "after": 0, "never": 0}
