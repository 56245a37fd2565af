"""Repaired transaction keys, holding times and refreshed features, each against a plain version."""

from __future__ import annotations

from collections import defaultdict, deque
from decimal import Decimal

import numpy as np
import pytest

from ledgerlens.operators.features import account_feature_table
from ledgerlens.plans import holding, ingest, repair
from ledgerlens.sources.tables import ACCOUNT_KEY
from tests.oracle import assert_matches


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_repaired_keys_match_reference_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    repaired = repair.repair_txn_keys(spark, tables_dir)
    assert_matches(repaired, tables_dir, repair.REPAIR_TXN_KEYS)


def test_repairing_again_changes_no_key(spark, odd_dir):
    txn, accounts = (spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in ("sav_txn", "accts"))
    once = repair.repair_keys(txn, accounts)
    twice = repair.repair_keys(once.drop("METHOD"), accounts)
    keys = lambda table: sorted(map(str, table.select("TXN_ID", *ACCOUNT_KEY).collect()))
    assert {r.METHOD for r in once.select("METHOD").distinct().collect()} >= {"matched", "owner", "unresolved"}
    assert keys(once) == keys(twice)


def held_by_hand(rows) -> dict:
    accounts = defaultdict(list)
    for _, account, customer, day, drcr, amount in rows:
        if None not in (account, customer, day, amount) and amount > 0 and drcr in (1, 2):
            accounts[account, customer].append((day, -drcr, amount))
    out = {}
    for key, moves in accounts.items():
        queue, total, spent, same, days = deque(), 0, 0, 0, 0
        for day, drcr, amount in sorted(moves):
            if drcr == -2:
                queue.append([day, amount])
                total += amount
            while drcr == -1 and amount and queue:
                part = min(amount, queue[0][1])
                amount, queue[0][1] = amount - part, queue[0][1] - part
                spent, same, days = spent + part, same + part * (queue[0][0] == day), days + part * (day - queue[0][0])
                if not queue[0][1]:
                    queue.popleft()
        if total:
            out[key] = (total, spent, same, pytest.approx(float(days) / float(spent)) if spent else None)
    return out


FIELDS = "TXN_ID long, ACCT_NBR string, CUST_ID string, TX_DATE int, DRCR int, TX_AMT decimal(18,2)"


def test_holding_times_equal_a_queue_of_deposits(spark, odd_dir):
    rng = np.random.default_rng(1)
    moves = [(i, f"a{a}", "c", int(day), int(drcr), Decimal(int(x)) / 4) for i, (a, day, drcr, x) in enumerate(rng.integers(0, [9, 15, 4, 400], (600, 4)))]
    moves += [(900, None, "c", 1, 2, Decimal(5)), (901, "a1", None, 1, 2, Decimal(5)), (902, "a1", "c", None, 2, Decimal(5)), (903, "a1", "c", 1, 2, None), (904, "only out", "c", 1, 1, Decimal(5))]
    made = spark.createDataFrame(moves, FIELDS)
    given = holding.first_copy_per_transaction(spark.read.parquet(f"{odd_dir}/sav_txn.parquet")).select(*made.columns)
    for table in (made, given):
        got = {(r.ACCT_NBR, r.CUST_ID): (r.IN_AMT, r.SPENT_AMT, r.SAME_DAY_AMT, r.MEAN_DAYS) for r in holding.holding_time(table).collect()}
        assert got == held_by_hand(map(tuple, table.collect())) and len(got) > 5


def test_features_with_landed_transactions(spark, small_dir):
    tables = {name: spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("accts", "alert_accts", "cust_info", "sav_txn")}
    known = {}
    for row in sorted(tables["sav_txn"].collect(), key=lambda r: (r.LOAD_TS, [(v is not None, v) for v in r])):
        known.setdefault(row.TXN_ID, tuple(row))
    landed = ingest.ingest_txn_csv(spark, small_dir)
    before = len(known)
    for row in sorted(landed.collect(), key=lambda r: (r.FILE_NAME, r.LINE_NO)):
        known.setdefault(row.TXN_ID, (*[row[c] for c in tables["sav_txn"].columns[:-1]], None))
    assert len(known) > before
    history = spark.createDataFrame(list(known.values()), tables["sav_txn"].schema)
    want = account_feature_table(tables["accts"], tables["alert_accts"], tables["cust_info"], history, profile="raw")
    got = ingest.refresh_features_from_landing(spark, small_dir)
    assert got.columns == want.columns and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_landed_copies_change_nothing(spark, odd_dir):
    history = spark.read.parquet(f"{odd_dir}/sav_txn.parquet")
    landed = ingest.ingest_txn_csv(spark, odd_dir)
    once = ingest.extended_history(history, landed)
    again = ingest.extended_history(once, landed)
    assert sorted(map(str, again.collect())) == sorted(map(str, once.collect()))
