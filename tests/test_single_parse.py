"""Each reply is parsed once, whatever is done with its fields."""

from __future__ import annotations

import pytest

from ledgerlens.operators.scoring import latest_replies, latest_verdicts, score_outcomes
from ledgerlens.session import stored

USES = {
    "outcome": lambda calls: calls.select("TXN_ID", "OUTCOME"),
    "usable calls": lambda calls: calls.where("OUTCOME = 'ok'").select("TXN_ID", "RISK_SCORE"),
    "verdict beside other columns": lambda calls: calls.where("OUTCOME = 'ok'").select("TXN_ID", "RISK_LABEL", "RISK_SCORE", "REPORT"),
    "highest score by label": lambda calls: calls.where("OUTCOME = 'ok'").groupBy("RISK_LABEL").agg({"RISK_SCORE": "max"}),
    "failed calls": lambda calls: calls.where("OUTCOME <> 'ok'").select("TXN_ID", "OUTCOME"),
    "calls by outcome": lambda calls: calls.groupBy("OUTCOME", "STATUS").count(),
}


@pytest.mark.parametrize("use", USES)
def test_each_reply_is_parsed_once(spark, use):
    # Replies made up for this test.
    rows = [(1, 200, ' {"risk_label": "high", "risk_score": 0.5, "explanation": "x"}\n', None), (2, 200, "{}", None), (3, 500, "down", None)]
    replies = stored(spark.createDataFrame(rows, "TXN_ID long, STATUS int, BODY string, ERROR string"))
    used = USES[use](score_outcomes(replies))
    assert used._jdf.queryExecution().optimizedPlan().toString().count("parseJson(") == 1
    assert used.count() > 0


def test_fields_that_nobody_asks_for_are_not_read(spark):
    # A reply made up for this test.
    replies = stored(spark.createDataFrame([(1, 200, '{"risk_label": 1.50, "risk_score": 1, "explanation": []}', None)], "TXN_ID long, STATUS int, BODY string, ERROR string"))
    plan = lambda column: score_outcomes(replies).select(column)._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract_all" in plan("RISK_LABEL")
    assert "regexp_extract_all" not in plan("OUTCOME")


def test_latest_verdicts_are_those_of_the_latest_replies(spark):
    # Replies made up for this test.
    body = '{"risk_label": %s, "risk_score": %s, "explanation": null}'
    calls = [
        (1, 1, 200, body % ('"high"', 0.5)), (1, 2, 500, "down"), (2, 1, None, None), (2, 2, 200, body % ('"high"', 1)), (3, 1, 200, body % ('["high"]', 0.25)),
        (4, 1, 200, body % ("null", 0.5)), (5, 1, 200, body % ('"high"', '"0.5"')), (6, 1, 200, body % ('"high"', 0.5) + " 7"),
    ]
    replies = spark.createDataFrame([(*c, None) for c in calls], "TXN_ID long, CALL_TS int, STATUS int, BODY string, ERROR string")
    whole = score_outcomes(latest_replies(replies)).selectExpr("TXN_ID", "OUTCOME", "RISK_SCORE", "coalesce(RISK_LABEL = 'high', false)", "CALLS")
    short = latest_verdicts(replies).selectExpr("TXN_ID", "OUTCOME", "RISK_SCORE", "coalesce(HIGH, false)", "CALLS")
    assert sorted(short.collect()) == sorted(whole.collect())
    assert [r.TXN_ID for r in short.where("OUTCOME = 'ok'").orderBy("TXN_ID").collect()] == [2, 3, 4]
