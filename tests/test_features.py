"""The feature-table jobs against their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from ledgerlens.plans import features as jobs
from ledgerlens.plans import features_sql as sql
from tests.oracle import assert_matches

CASES = [
    (jobs.join_accounts_watchlist, sql.JOIN_ACCOUNTS_WATCHLIST),
    (jobs.entity_table, sql.ENTITY_TABLE),
    (jobs.account_labels, sql.ACCOUNT_LABELS),
    (jobs.account_txn_features, sql.ACCOUNT_TXN_FEATURES),
    (jobs.account_features_raw, sql.ACCOUNT_FEATURES_RAW),
    (jobs.account_features_filled, sql.ACCOUNT_FEATURES_FILLED),
    (jobs.export_features_csv, sql.EXPORT_FEATURES_CSV),
    (jobs.export_features_csv_folder, sql.EXPORT_FEATURES_CSV),
    (jobs.fill_nulls_by_type_job, sql.FILL_NULLS_BY_TYPE),
    (jobs.fill_nulls_marker_column, sql.FILL_NULLS_MARKER_COLUMN),
    (jobs.feature_null_rates, sql.FEATURE_NULL_RATES),
    (jobs.label_rate_by_segment, sql.LABEL_RATE_BY_SEGMENT),
    (jobs.feature_means_by_label, sql.FEATURE_MEANS_BY_LABEL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, which, job, reference):
    tables_dir = request.getfixturevalue(which)
    assert_matches(job(spark, tables_dir), tables_dir, reference)


def test_joining_on_shared_names_gives_the_entity_table(spark, odd_dir):
    entities = jobs.entity_table(spark, odd_dir)
    assert_matches(jobs.entities_by_shared_columns(spark, odd_dir).select(*entities.columns), odd_dir, sql.ENTITY_TABLE)


def test_sorted_feature_table_matches_reference_order(spark, odd_dir):
    assert_matches(jobs.account_features_sorted(spark, odd_dir), odd_dir, sql.ACCOUNT_FEATURES_SORTED, order_keys=2)


def test_sorted_feature_table_is_ordered(spark, odd_dir):
    rows = jobs.account_features_sorted(spark, odd_dir).select("ACCT_NBR", "CUST_ID").collect()
    keys = [((r[0] is None, r[0] or ""), (r[1] is None, r[1] or "")) for r in rows]
    assert keys == sorted(keys)


def test_one_pass_profiles_equal_two_separate_feature_tables(spark, odd_dir):
    from pyspark.sql import functions as F

    from ledgerlens.operators.aggregates import FEATURE_COLUMNS, account_transaction_features
    from ledgerlens.operators.clean import fill_nulls_by_type

    txn = spark.read.parquet(f"{odd_dir}/sav_txn.parquet")
    raw = account_transaction_features(txn).select(
        "ACCT_NBR", "CUST_ID", *[F.col(c).alias(f"r_{c}") for c in FEATURE_COLUMNS]
    )
    filled = account_transaction_features(fill_nulls_by_type(txn)).select(
        "ACCT_NBR", "CUST_ID", *[F.col(c).alias(f"f_{c}") for c in FEATURE_COLUMNS]
    )
    expected = raw.join(filled, ["ACCT_NBR", "CUST_ID"], "full")
    got = jobs.raw_and_filled_features(txn).select(*expected.columns)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    diff = jobs.profile_diff_raw_vs_filled(spark, odd_dir)
    assert diff.count() > 0 and diff.where(F.col("RAW_VALUE").eqNullSafe(F.col("FILLED_VALUE"))).count() == 0


def test_transactions_stored_by_key_are_grouped_without_a_shuffle(spark, odd_dir):
    table = jobs.account_txn_features_by_key(spark, odd_dir)
    assert_matches(table, odd_dir, sql.ACCOUNT_TXN_FEATURES)
    assert "Exchange" not in table._jdf.queryExecution().executedPlan().toString()
