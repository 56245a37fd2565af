"""Scoring jobs against their reference SQL, plus reply-parsing cases and a scorer applied in batch."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from ledgerlens.operators import scoring as ops
from ledgerlens.plans import scoring_sql as sql
from ledgerlens.session import run_id


def _parsed(payload: str):
    return list(json.loads(payload, parse_float=Decimal, parse_int=Decimal).items())


REPLY_CASES = [
    (200, '{"risk_label":"low","risk_score":0.125,"explanation":"x"}', "ok", "low", 0.125, "0.12"),
    (200, '{"risk_label":1,"risk_score":0.615,"explanation":"x"}', "ok", "1", 0.615, "0.61"),
    (200, '{"risk_label":null,"risk_score":1,"explanation":"x"}', "ok", None, 1.0, "1.00"),
    (200, '{"risk_score":0.5,"explanation":"x"}', "exception", None, None, None),
    (200, '{"risk_label":"low","risk_score":"0.5","explanation":"x"}', "exception", None, None, None),
    (200, "not json", "exception", None, None, None),
    (200, '{"risk_label":"a","risk_score":0.5,"explanation":"x"} trailing', "exception", None, None, None),
    (201, '{"risk_label":"low","risk_score":0.1,"explanation":"x"}', "http_error", None, None, None),
    (500, "boom", "http_error", None, None, None),
    (None, None, "exception", None, None, None),
]


def test_reply_cases(spark):
    rows = [(i, s, b, None if s is not None else "Timeout: made-up failure") for i, (s, b, *_) in enumerate(REPLY_CASES)]
    df = spark.createDataFrame(rows, "TXN_ID bigint, STATUS int, BODY string, ERROR string")
    out = {r.TXN_ID: r for r in ops.score_outcomes(df).collect()}
    for i, (status, body, outcome, label, score, shown) in enumerate(REPLY_CASES):
        r = out[i]
        assert r.OUTCOME == outcome, (body, r)
        assert r.RISK_LABEL == label and r.RISK_SCORE == score
        if shown is not None:
            assert f"信心水準: {shown}\n" in r.REPORT
    assert out[8].REPORT.endswith("Status: 500\n內容: boom")
    assert out[9].REPORT.endswith("發生錯誤: Timeout: made-up failure")
    assert out[5].REPORT.endswith("invalid response body")


def test_values_other_than_strings_stay_as_written(spark):
    # Made-up replies: numbers and nested values in unusual forms, the same keys further inside, and a repeated key.
    nested = '{"b":1.50, "a":1e2,"risk_label":[1.0,"]}\\\\\\""]}'
    replies = [
        ('{"x":{"risk_label":7.0},"risk_label": 7.00 ,"risk_score":1,"explanation":' + nested + "}", "7.00", nested.replace(" ", "")),
        ('{"explanation":[ 1.0 , {}],"risk_score":1,"risk_label":true}', "true", "[1.0,{}]"),
        ('{"y":"risk_label","risk\\u005flabel":5,"risk_score":1,"explanation":"1.50"}', "5", "1.50"),
        ('{"risk_label":"a","risk_label":"b","risk_score":1,"explanation":"x"}', None, None),
    ]
    table = spark.createDataFrame([(i, 200, body, None) for i, (body, _, _) in enumerate(replies)], ops.RESPONSE_SCHEMA)
    got = ops.score_outcomes(table).orderBy("TXN_ID").collect()
    assert [(r.RISK_LABEL, r.EXPLANATION) for r in got] == [r[1:] for r in replies]
    assert [r.OUTCOME for r in got] == ["ok", "ok", "ok", "exception"]
