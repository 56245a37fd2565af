"""A small hand-worked case that pins the null, tie and key rules of both profiles."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerlens.operators.features import account_feature_table

# Made-up rows for the test. In the tables below an empty field is null and '' is the empty string.
ACCOUNTS = """A1,C1,0
A2,C1,
A3,C2,1
,C4,1"""
WATCHLIST = """A1,C1,18270
A2,C1,
A8,C8,18271
,C4,18272"""
CUSTOMERS = """C1,1000
C2,
C3,300"""
TRANSACTIONS = """A1,C1,0,1,100,ID99999,17,25,1,0,1,0
A1,C1,6,1,200,ID7,17,25,0,2,0,0
A1,C1,7,2,,ID99999,9,25,,0,,1
A1,C1,,2,300,,9,30,2,0,1,0
A2,C1,12,1,,ID7,,30,0,0,0,0
A9,C9,3,2,50,ID7,,25,0,1,0,1
A9,C9,23,2,70,ID7,,25,0,1,0,1
A9,C9,8,3,30,ID7,5,30,0,1,0,1
,C3,1,1,10,ID7,5,25,0,0,0,0"""

EXPECTED_RAW = """A1,C1,0,1000,4,600,200,0.5,1,0.5,0.25,2,2,2,2,9,25,1
A2,C1,,1000,1,0,,0,0,0,0,,1,,,,30,0
A3,C2,1,,,,,,,,,,,,,,,0
A8,C8,,,,,,,,,,,,,,,,1
A9,C9,,,3,150,50,1,0,0,1,,,2,1,5,25,0
,C3,,300,,,,,,,,,,,,,,0
,C4,1,,,,,,,,,,,,,,,1"""

EXPECTED_FILLED = """A1,C1,0,1000,4,600,150,0.5,0.75,0.5,0.25,2,2,2,3,9,25,1
A2,C1,0,1000,1,0,0,0,0,0,0,,1,,,0,30,0
A3,C2,1,0,,,,,,,,,,,,,,0
A8,C8,,,,,,,,,,,,,,,,1
A9,C9,,,3,150,50,1,0,0,1,,,2,1,0,25,0
,C3,,300,,,,,,,,,,,,,,0
'',C3,,,1,10,10,0,0,0,0,,1,,1,5,25,0
'',C4,1,,,,,,,,,,,,,,,1"""

TEXT_COLUMNS = 2


def _value(text: str, kind: str):
    if text == "":
        return None
    if text == "''":
        return ""
    if kind == "int":
        return int(text)
    if kind == "decimal":
        return Decimal(text)
    return text


def _table(spark, block: str, schema: str):
    kinds = ["decimal" if "decimal" in f else f.split()[1] for f in schema.split(", ")]
    rows = [tuple(_value(v, k) for v, k in zip(line.split(","), kinds)) for line in block.splitlines()]
    return spark.createDataFrame(rows, schema)


def _expected(block: str):
    out = []
    for line in block.splitlines():
        fields = line.split(",")
        keys = [_value(v, "string") for v in fields[:TEXT_COLUMNS]]
        numbers = [None if v == "" else float(v) for v in fields[TEXT_COLUMNS:]]
        out.append(tuple(keys + numbers))
    return sorted(out, key=repr)


def _actual(df):
    rows = []
    for r in df.collect():
        keys = list(r[:TEXT_COLUMNS])
        numbers = [None if v is None else float(v) for v in r[TEXT_COLUMNS:]]
        rows.append(tuple(keys + numbers))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("profile,expected", [("raw", EXPECTED_RAW), ("filled", EXPECTED_FILLED)])
def test_hand_worked_feature_table(spark, profile, expected):
    accounts = _table(spark, ACCOUNTS, "ACCT_NBR string, CUST_ID string, IS_DIGITAL int")
    watchlist = _table(spark, WATCHLIST, "ACCT_NBR string, CUST_ID string, DATA_DT int")
    customers = _table(spark, CUSTOMERS, "CUST_ID string, AUM_AMT decimal(18,2)")
    transactions = _table(
        spark,
        TRANSACTIONS,
        "ACCT_NBR string, CUST_ID string, TX_TIME int, DRCR int, TX_AMT decimal(18,2), OWN_TRANS_ID string, "
        "CHANNEL_CODE int, TRN_CODE int, mb_check int, eb_check int, SAME_NUMBER_IP int, SAME_NUMBER_UUID int",
    )
    table = account_feature_table(accounts, watchlist, customers, transactions, profile=profile)
    assert table.columns[:4] == ["ACCT_NBR", "CUST_ID", "IS_DIGITAL", "AUM_AMT"] and table.columns[-1] == "y"
    assert _actual(table) == _expected(expected)
