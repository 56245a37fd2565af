"""The account-level risk feature table.

``account_feature_table`` combines the four source tables:

1. accounts full-outer-joined with the alert list on (ACCT_NBR, CUST_ID), then
   with customers on CUST_ID; null key parts match each other and repeated keys
   multiply rows;
2. the thirteen transaction features, aggregated per exact account key before
   any join (so the big table is shuffled once, already reduced to one row per
   key), full-outer-joined on (ACCT_NBR, CUST_ID);
3. the label ``y``: 1 when the row's report date is present (raw) or its filled
   marker is non-empty (filled), else 0; the date itself is dropped.

The *filled* profile is the same plan run on inputs whose nulls were replaced
first (see :func:`ledgerlens.operators.clean.fill_nulls_by_type`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.aggregates import FEATURE_COLUMNS, account_transaction_features
from ledgerlens.operators.clean import fill_nulls_by_type, label_from_marker
from ledgerlens.operators.joins import full_outer_join_null_safe
from ledgerlens.sources.tables import ACCOUNT_KEY

LABEL_SOURCE = "DATA_DT"
ENTITY_COLUMNS = [
    "ACCT_NBR", "CUST_ID", "CANCEL_NO_CONTACT", "IS_DIGITAL", "ACCT_OPEN_DT",
    "AUM_AMT", "DATE_OF_BIRTH", "YEARLYINCOMELEVEL", "CNTY_CD",
]
FEATURE_TABLE_COLUMNS = ENTITY_COLUMNS + FEATURE_COLUMNS + ["y"]


def join_accounts_watchlist(accounts: DataFrame, alerts: DataFrame) -> DataFrame:
    """Accounts with their alert listings; never-listed accounts and unknown listings are kept."""
    return full_outer_join_null_safe(accounts, alerts, ACCOUNT_KEY)


def entity_table(accounts: DataFrame, alerts: DataFrame, customers: DataFrame) -> DataFrame:
    """Accounts and listings joined with customer attributes, keeping unmatched rows of every side."""
    listed = join_accounts_watchlist(accounts, alerts)
    joined = full_outer_join_null_safe(listed, customers, ["CUST_ID"])
    first = ["ACCT_NBR", "CUST_ID"]
    last = [c for c in joined.columns if c.lower() == LABEL_SOURCE.lower()]
    middle = [c for c in joined.columns if c not in first and c not in last]
    return joined.select(*first, *middle, *last)


def attach_features(entities: DataFrame, features: DataFrame, label: str = "y") -> DataFrame:
    """Full-outer-join per-key features to entity rows and derive the label from the report date.

    Feature keys are never null, so an exact equi-join is the same as a null-safe one here.
    """
    joined = entities.join(features, ACCOUNT_KEY, "full")
    source = next(c for c in joined.columns if c.lower() == LABEL_SOURCE.lower())
    rest = [c for c in joined.columns if c not in ACCOUNT_KEY and c != source]
    entity_rest = [c for c in rest if c not in features.columns]
    feature_rest = [c for c in rest if c in features.columns]
    return joined.select(
        *ACCOUNT_KEY,
        *[F.col(f"`{c}`") for c in entity_rest],
        *[F.col(f"`{c}`") for c in feature_rest],
        label_from_marker(F.col(f"`{source}`")).alias(label),
    )


def account_feature_table(
    accounts: DataFrame,
    alerts: DataFrame,
    customers: DataFrame,
    transactions: DataFrame,
    profile: str = "raw",
    label: str = "y",
) -> DataFrame:
    """The labelled account-level feature table.

    ``profile="raw"`` keeps missing values as missing; ``profile="filled"``
    replaces every input null first (numbers by 0, text by ''), turning the
    report date into a text marker.
    """
    if profile == "filled":
        accounts = fill_nulls_by_type(accounts)
        alerts = fill_nulls_by_type(alerts, markers=[LABEL_SOURCE])
        customers = fill_nulls_by_type(customers)
        transactions = fill_nulls_by_type(transactions)
    elif profile != "raw":
        raise ValueError(f"unknown profile {profile!r}; use 'raw' or 'filled'")
    features = account_transaction_features(transactions)
    return attach_features(entity_table(accounts, alerts, customers), features, label)


def account_labels(accounts: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row per distinct account key of accounts or alerts with LISTED, y and LAST_DATA_DT.

    A union and one aggregation (null key parts group together), no join.
    """
    keys = accounts.select(*ACCOUNT_KEY, F.lit(False).alias("LISTED"), F.lit(None).cast("int").alias("D"))
    listed = alerts.select(*ACCOUNT_KEY, F.lit(True).alias("LISTED"), F.col(LABEL_SOURCE).cast("int").alias("D"))
    return (
        keys.unionByName(listed)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.bool_or("LISTED").alias("LISTED"),
            F.max(F.when(F.col("D").isNotNull(), 1).otherwise(0)).cast("int").alias("y"),
            F.max("D").alias("LAST_DATA_DT"),
        )
    )
