"""Data-quality jobs against their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from ledgerlens.plans import quality as jobs
from ledgerlens.plans import quality_sql as sql
from tests.oracle import assert_matches

CASES = [
    (jobs.dedupe_transactions, sql.DEDUPE_TRANSACTIONS),
    (jobs.duplicate_txn_report, sql.DUPLICATE_TXN_REPORT),
    (jobs.late_txn_report, sql.LATE_TXN_REPORT),
    (jobs.key_quality_report, sql.KEY_QUALITY_REPORT),
    (jobs.orphan_transactions, sql.ORPHAN_TRANSACTIONS),
    (jobs.watchlist_coverage, sql.WATCHLIST_COVERAGE),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, which, job, reference):
    tables_dir = request.getfixturevalue(which)
    assert_matches(job(spark, tables_dir), tables_dir, reference)
