"""CSV round trips, single-file export replacement, and plain number text."""

from __future__ import annotations

import os
from decimal import Decimal

from ledgerlens.functions.columns import plain_number_text

SCHEMA = "ID string, NAME string, AMOUNT decimal(18,2), RATE double, N bigint"
# Made-up rows for the test: quotes, commas, spaces, non-ASCII text, '' versus null.
ROWS = [
    ("007", ' a "quoted", name ', Decimal("12.50"), 1.2345e7, 3),
    ("", "", None, 1.0e-4, None),
    (None, "存款 ⚠️", Decimal("-0.01"), None, 0),
    ("x", None, Decimal("0.00"), 0.1 + 0.2, 9007199254740993),
]


def test_plain_number_text_round_trips(spark):
    values = [1.2345e7, 1.0e-4, -3.5e-7, 123.0, 0.30000000000000004, 1.0e21, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    out = [r[0] for r in df.select(plain_number_text("v")).collect()]
    assert out[:2] == ["12345000", "0.0001"]
    assert all("E" not in t for t in out if t is not None)
    assert [float(t) if t is not None else None for t in out] == values
