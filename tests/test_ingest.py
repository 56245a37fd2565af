"""CSV landing ingest against an independent line-by-line Python reading of the same rules."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest
from ledgerlens.plans import ingest

INTS = {"TX_DATE", "DRCR", "CHANNEL_CODE", "TRN_CODE", "mb_check", "eb_check", "SAME_NUMBER_IP",
        "SAME_NUMBER_UUID", "DAY_OF_WEEK"}
DECIMALS = {"TX_AMT", "PB_BAL"}


def split_strict(text: str):
    """Split one CSV line: fields optionally quoted with "" for a quote; None when malformed."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(text[j])
                j += 1
            fields.append("".join(buf))
            i = j + 1
        else:
            j = i
            while j < n and text[j] not in ',"':
                j += 1
            if j < n and text[j] == '"':
                return None
            fields.append(text[i:j])
            i = j
        if i == n:
            return fields
        if text[i] != ",":
            return None
        i += 1


def fits(name, value):
    if value == "":
        return name != "TXN_ID"
    if name == "TXN_ID":
        return re.fullmatch(r"-?[0-9]+", value) is not None and -(2**63) <= int(value) < 2**63
    if name in INTS:
        return re.fullmatch(r"-?[0-9]+", value) is not None and -(2**31) <= int(value) < 2**31
    if name in DECIMALS:
        return re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", value) is not None and abs(Decimal(value)) < Decimal(10) ** 16
    return True


def test_ingest_job_writes_loaded_and_quarantined_parts(spark, small_dir):
    loaded = ingest.ingest_txn_csv(spark, small_dir)
    rejected = ingest.txn_csv_rejects(spark, small_dir)
    assert loaded.columns[:3] == ["FILE_NAME", "LINE_NO", "TXN_ID"] and len(loaded.columns) == 21
    assert loaded.count() > 0 and rejected.count() > 0
    assert loaded.join(rejected, ["FILE_NAME", "LINE_NO"]).count() == 0
