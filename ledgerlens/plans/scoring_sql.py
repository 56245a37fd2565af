"""Reference SQL (DuckDB dialect) for the scoring jobs, used by the tests as an independent check.

Reply parsing is written with DuckDB's JSON functions, independently of the
jobs' VARIANT-based parse.
"""

_PARSED = r"""
r AS (SELECT *, regexp_replace(BODY, '^\s+|\s+$', '', 'g') AS b FROM {source}),
p AS (
  SELECT *,
    CASE WHEN STATUS = 200 AND json_valid(b) THEN
      CASE WHEN json_type(b) = 'OBJECT' THEN
        json_exists(b, '$.risk_label') AND json_exists(b, '$.explanation')
        AND COALESCE(json_type(b, '$.risk_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false)
      ELSE false END
    ELSE false END AS ok
  FROM r
),
v AS (
  SELECT *,
    CASE WHEN ok THEN CASE json_type(b, '$.risk_label')
      WHEN 'VARCHAR' THEN json_extract_string(b, '$.risk_label') WHEN 'NULL' THEN NULL
      ELSE CAST(json_extract(b, '$.risk_label') AS VARCHAR) END END AS RISK_LABEL,
    CASE WHEN ok THEN CAST(json_extract(b, '$.risk_score') AS DOUBLE) END AS RISK_SCORE,
    CASE WHEN ok THEN CASE json_type(b, '$.explanation')
      WHEN 'VARCHAR' THEN json_extract_string(b, '$.explanation') WHEN 'NULL' THEN NULL
      ELSE CAST(json_extract(b, '$.explanation') AS VARCHAR) END END AS EXPLANATION,
    CASE WHEN STATUS IS NULL THEN 'exception' WHEN STATUS <> 200 THEN 'http_error'
         WHEN ok THEN 'ok' ELSE 'exception' END AS OUTCOME
  FROM p
),
f AS (
  SELECT *,
    CASE OUTCOME
      WHEN 'ok' THEN '🌟 風險標籤: ' || COALESCE(RISK_LABEL, 'None') || chr(10) || chr(10) || '🌟 信心水準: '
        || printf('%.2f', RISK_SCORE) || chr(10) || chr(10) || '🌟 解釋:' || chr(10) || COALESCE(EXPLANATION, 'None')
      WHEN 'http_error' THEN '❌ 錯誤！Status: ' || CAST(STATUS AS VARCHAR) || chr(10) || '內容: ' || COALESCE(BODY, 'None')
      ELSE '❌ 發生錯誤: ' || CASE WHEN STATUS IS NULL THEN COALESCE(ERROR, 'None') ELSE 'invalid response body' END
    END AS REPORT
  FROM v
)"""

_REPLIES = _PARSED.format(source="score_replies")

SCORE_PARSE_RESPONSE = (
    "WITH " + _REPLIES + "\nSELECT TXN_ID, CALL_TS, ok AS PARSE_OK, RISK_LABEL, RISK_SCORE, EXPLANATION FROM f"
)

SCORE_ROUTE_OUTCOMES = "WITH " + _REPLIES + "\nSELECT TXN_ID, CALL_TS, STATUS, OUTCOME FROM f"

SCORE_FORMAT_REPORT = "WITH " + _REPLIES + "\nSELECT TXN_ID, CALL_TS, OUTCOME, REPORT FROM f"

SCORING_OUTCOME_SUMMARY = (
    "WITH "
    + _REPLIES
    + """
SELECT CAST(CALL_TS AS DATE) AS CALL_DAY, OUTCOME, STATUS, COUNT(*) AS CALLS, COUNT(DISTINCT TXN_ID) AS DISTINCT_TXNS
FROM f GROUP BY 1, 2, 3"""
)

LATEST_SCORE_REPLY = """
SELECT TXN_ID, CALL_TS, STATUS, BODY, ERROR, CALLS FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY TXN_ID ORDER BY CALL_TS DESC) AS rn,
    COUNT(*) OVER (PARTITION BY TXN_ID) AS CALLS
  FROM score_replies
) WHERE rn = 1"""

_LATEST = """
lr AS (SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY TXN_ID ORDER BY CALL_TS DESC) AS rn FROM score_replies
) WHERE rn = 1)"""

_OWNERS = """
own AS (SELECT TXN_ID, ACCT_NBR, CUST_ID FROM (
  SELECT TXN_ID, ACCT_NBR, CUST_ID, ROW_NUMBER() OVER (
    PARTITION BY TXN_ID ORDER BY LOAD_TS, ACCT_NBR NULLS FIRST, CUST_ID NULLS FIRST) AS rn
  FROM sav_txn
) WHERE rn = 1)"""

RISK_LABEL_BY_ACCOUNT = (
    "WITH "
    + _LATEST
    + ","
    + _PARSED.format(source="lr")
    + ","
    + _OWNERS
    + """
SELECT o.ACCT_NBR, o.CUST_ID, COUNT(*) AS SCORED_TXNS, MAX(f.RISK_SCORE) AS MAX_SCORE,
  AVG(f.RISK_SCORE) AS MEAN_SCORE, COUNT(*) FILTER (WHERE f.RISK_LABEL = 'high') AS HIGH_LABELS
FROM f JOIN own o ON f.TXN_ID = o.TXN_ID
WHERE f.OUTCOME = 'ok' AND o.ACCT_NBR IS NOT NULL AND o.CUST_ID IS NOT NULL
GROUP BY 1, 2"""
)

SCORE_TRANSACTIONS = (
    "WITH "
    + _LATEST
    + ","
    + """
req AS (SELECT DISTINCT TXN_ID FROM sav_txn),
calls AS (
  SELECT req.TXN_ID, lr.STATUS, lr.BODY,
    CASE WHEN lr.TXN_ID IS NULL THEN 'no reply' ELSE lr.ERROR END AS ERROR
  FROM req LEFT JOIN lr ON req.TXN_ID = lr.TXN_ID
),"""
    + _PARSED.format(source="calls")
    + "\nSELECT TXN_ID, STATUS, OUTCOME, RISK_LABEL, RISK_SCORE, EXPLANATION, REPORT FROM f"
)

SCORE_BUILD_RECORDS = """
SELECT t.TXN_ID, t.ACCT_NBR, t.CUST_ID, t.TX_DATE, t.TX_TIME, t.DRCR, t.TX_AMT, t.PB_BAL, t.OWN_TRANS_ACCT,
  t.OWN_TRANS_ID, t.CHANNEL_CODE, t.TRN_CODE, t.BRANCH_NO, t.EMP_NO, t.mb_check, t.eb_check,
  t.SAME_NUMBER_IP, t.SAME_NUMBER_UUID, t.DAY_OF_WEEK, a.CANCEL_NO_CONTACT, a.IS_DIGITAL, a.ACCT_OPEN_DT,
  c.AUM_AMT, c.DATE_OF_BIRTH, c.YEARLYINCOMELEVEL, c.CNTY_CD
FROM sav_txn t
LEFT JOIN accts a ON t.ACCT_NBR = a.ACCT_NBR AND t.CUST_ID = a.CUST_ID
LEFT JOIN cust_info c ON t.CUST_ID = c.CUST_ID"""

_STRING_FIELDS = [
    "ACCT_NBR", "CUST_ID", "TX_DATE", "TX_TIME", "DRCR", None, None, "OWN_TRANS_ACCT", "OWN_TRANS_ID",
    "CHANNEL_CODE", "TRN_CODE", "BRANCH_NO", "EMP_NO", "mb_check", "eb_check", "SAME_NUMBER_IP",
    "SAME_NUMBER_UUID", None, "CANCEL_NO_CONTACT", "IS_DIGITAL", "ACCT_OPEN_DT", None, "DATE_OF_BIRTH",
    "YEARLYINCOMELEVEL", "CNTY_CD",
]
_ALL_FIELDS = [
    "ACCT_NBR", "CUST_ID", "TX_DATE", "TX_TIME", "DRCR", "TX_AMT", "PB_BAL", "OWN_TRANS_ACCT", "OWN_TRANS_ID",
    "CHANNEL_CODE", "TRN_CODE", "BRANCH_NO", "EMP_NO", "mb_check", "eb_check", "SAME_NUMBER_IP",
    "SAME_NUMBER_UUID", "DAY_OF_WEEK", "CANCEL_NO_CONTACT", "IS_DIGITAL", "ACCT_OPEN_DT", "AUM_AMT",
    "DATE_OF_BIRTH", "YEARLYINCOMELEVEL", "CNTY_CD",
]

SCORE_ENCODE_JSON = (
    "SELECT TXN_ID, CAST(json_object("
    + ", ".join(
        f"'{name}', " + (f"CAST({name} AS VARCHAR)" if as_text else name)
        for name, as_text in zip(_ALL_FIELDS, _STRING_FIELDS)
    )
    + ") AS VARCHAR) AS PAYLOAD FROM ("
    + SCORE_BUILD_RECORDS
    + ")"
)

SCORER_BACKTEST = (
    "WITH "
    + _LATEST
    + ","
    + _PARSED.format(source="lr")
    + ","
    + _OWNERS
    + """,
scored AS (
  SELECT o.ACCT_NBR, o.CUST_ID, f.RISK_SCORE, EXISTS (
    SELECT 1 FROM alert_accts w WHERE w.DATA_DT IS NOT NULL AND w.ACCT_NBR = o.ACCT_NBR AND w.CUST_ID = o.CUST_ID) AS hit
  FROM f JOIN own o ON f.TXN_ID = o.TXN_ID
  WHERE f.OUTCOME = 'ok' AND o.ACCT_NBR IS NOT NULL AND o.CUST_ID IS NOT NULL
),
t AS (SELECT UNNEST(RANGE(11)) AS i),
c AS (
  SELECT i, COUNT(s.hit) AS flagged, COUNT(*) FILTER (WHERE s.hit) AS hits,
    COUNT(DISTINCT CASE WHEN s.hit IS NOT NULL THEN (s.ACCT_NBR, s.CUST_ID) END) AS flagged_accts,
    COUNT(DISTINCT CASE WHEN s.hit THEN (s.ACCT_NBR, s.CUST_ID) END) AS hit_accts
  FROM t LEFT JOIN scored s ON s.RISK_SCORE >= CAST(i AS DOUBLE) / 10 GROUP BY i
)
SELECT CAST(i / 10 AS DECIMAL(2, 1)) AS THRESHOLD, flagged AS FLAGGED_TXNS, hits AS HIT_TXNS,
  flagged_accts AS FLAGGED_ACCTS, hit_accts AS HIT_ACCTS, CAST(hits AS DOUBLE) / NULLIF(flagged, 0) AS PRECISION,
  CAST(hits AS DOUBLE) / NULLIF((SELECT COUNT(*) FROM scored WHERE hit), 0) AS RECALL
FROM c"""
)

# The backlog without its requests, which are checked against SCORE_ENCODE_JSON.
RESCORE_BACKLOG_REASONS = (
    "WITH "
    + _LATEST
    + ","
    + _PARSED.format(source="lr")
    + """
SELECT t.TXN_ID, (SELECT COUNT(*) FROM score_replies r WHERE r.TXN_ID = t.TXN_ID) AS CALLS,
  COALESCE(f.OUTCOME, 'never_called') AS REASON
FROM (SELECT DISTINCT TXN_ID FROM sav_txn) t LEFT JOIN f ON f.TXN_ID = t.TXN_ID
WHERE f.OUTCOME IS NULL OR f.OUTCOME <> 'ok'"""
)

EXPORT_SCORED_TXNS = f"""
WITH s AS ({SCORE_TRANSACTIONS}),
d AS (SELECT * FROM (
  SELECT TXN_ID, TX_DATE, ACCT_NBR, CUST_ID, ROW_NUMBER() OVER (
    PARTITION BY TXN_ID ORDER BY LOAD_TS, ACCT_NBR NULLS FIRST, CUST_ID NULLS FIRST, TX_DATE NULLS FIRST) AS rn
  FROM sav_txn) WHERE rn = 1)
SELECT TXN_ID, d.TX_DATE, d.ACCT_NBR, d.CUST_ID, s.* EXCLUDE (TXN_ID) FROM s JOIN d USING (TXN_ID)"""
