"""Replaced account and customer numbers: one for one in all tables, stable over runs, and without effect on the features."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.plans import features, pseudonyms
from ledgerlens.session import job_dir, run_id
from ledgerlens.sources import tables as src

TABLES = (src.TRANSACTIONS, src.ACCOUNTS, src.CUSTOMERS, src.ALERTS)


def _written(spark, tables_dir, key_dir):
    out = job_dir(spark, "test-pseudonyms", run_id())
    pseudonyms.write_pseudonymised(spark, tables_dir, out, key_dir)
    return out


def _rows(table):
    return sorted(map(str, table.collect()))


def test_features_are_the_same_but_for_the_keys(spark, odd_dir):
    out = _written(spark, odd_dir, job_dir(spark, "test-key", run_id()))
    keyless = lambda folder: _rows(features.account_features_raw(spark, folder).drop("ACCT_NBR", "CUST_ID"))
    assert keyless(out) == keyless(odd_dir)
    for name in TABLES:
        before, after = src.read_table(spark, odd_dir, name), src.read_table(spark, out, name)
        assert before.dtypes == after.dtypes
        assert _rows(before.drop(*pseudonyms.PREFIXES)) == _rows(after.drop(*pseudonyms.PREFIXES))


def test_each_value_has_one_replacement_of_its_own(spark):
    # Made-up numbers, some equal but for a space or their case, and the same text as account and customer.
    values = ["ACCT1", "ACCT1 ", "acct1", "ACCT2", "ID1", " ", "", "ID99999", None]
    table = spark.createDataFrame([(a, c) for a in values for c in values], "ACCT_NBR string, OWN_TRANS_ID string")
    key_dir = job_dir(spark, "test-key", run_id())
    both = lambda folder: table.select(
        *[F.struct(F.col(c).alias("old"), pseudonyms.pseudonym(F.col(c), prefix, pseudonyms.secret_key(spark, folder).scalar()).alias("new")).alias(c)
          for c, prefix in (("ACCT_NBR", "ACCT"), ("OWN_TRANS_ID", "ID"))]
    ).collect()
    rows = both(key_dir)
    for column, prefix in (("ACCT_NBR", "ACCT"), ("OWN_TRANS_ID", "ID")):
        found = {(r[column].old, r[column].new) for r in rows}
        assert len(found) == len(values) == len({new for _, new in found})
        for old, new in found:
            assert new == old if old in (None, "", "ID99999") else new.startswith(prefix) and new[len(prefix):].isdigit()
    assert both(key_dir) == rows
    # Without the same key, nobody gets the same replacements.
    changed = {(r.ACCT_NBR.old, r.ACCT_NBR.new) for r in both(job_dir(spark, "test-key", run_id()))} - {(r.ACCT_NBR.old, r.ACCT_NBR.new) for r in rows}
    assert len(changed) == len(values) - 3


def test_key_is_in_no_plan(spark, odd_dir):
    key = pseudonyms.secret_key(spark, job_dir(spark, "test-key", run_id()))
    table = pseudonyms.pseudonymise(src.read_accounts(spark, odd_dir), key)
    table.collect()
    assert key.first()[0] not in table._jdf.queryExecution().toString()
