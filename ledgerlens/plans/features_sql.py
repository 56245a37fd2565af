"""Reference SQL (DuckDB dialect) for the feature-table jobs, used by the tests as an independent check.

Each constant states what one job returns, over views named after the source
tables. The most-frequent code is written with a window here, so the check does
not share the jobs' method.
"""

_EARLY = (
    "regexp_full_match(trim(TX_TIME), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
    "AND TRY_CAST(trim(TX_TIME) AS DOUBLE) BETWEEN 0 AND 6"
)


def _txn_features(source: str) -> str:
    return f"""
t AS (SELECT * FROM {source} WHERE ACCT_NBR IS NOT NULL AND CUST_ID IS NOT NULL),
agg AS (
  SELECT ACCT_NBR, CUST_ID,
    CAST(COUNT(*) AS BIGINT) AS TXN_COUNT,
    CAST(COALESCE(SUM(TX_AMT), 0) AS DOUBLE) AS TXN_AMT_SUM,
    CAST(SUM(TX_AMT) AS DOUBLE) / NULLIF(COUNT(TX_AMT), 0) AS TXN_AMT_MEAN,
    CAST(SUM(eb_check) AS DOUBLE) / NULLIF(COUNT(eb_check), 0) AS EB_CHECK_SUM,
    CAST(SUM(mb_check) AS DOUBLE) / NULLIF(COUNT(mb_check), 0) AS MB_CHECK_SUM,
    CAST(COALESCE(SUM(SAME_NUMBER_IP), 0) AS DOUBLE) / COUNT(*) AS IP_RATE,
    CAST(COALESCE(SUM(SAME_NUMBER_UUID), 0) AS DOUBLE) / COUNT(*) AS UUID_RATE,
    CAST(NULLIF(COUNT(*) FILTER (WHERE OWN_TRANS_ID = 'ID99999'), 0) AS BIGINT) AS VIRTUAL_ID,
    CAST(NULLIF(COUNT(*) FILTER (WHERE DRCR = 1), 0) AS BIGINT) AS DRCR_OUT,
    CAST(NULLIF(COUNT(*) FILTER (WHERE DRCR = 2), 0) AS BIGINT) AS DRCR_IN,
    CAST(NULLIF(COUNT(*) FILTER (WHERE {_EARLY}), 0) AS BIGINT) AS TX_TIME
  FROM t GROUP BY ACCT_NBR, CUST_ID
),
ch AS (
  SELECT ACCT_NBR, CUST_ID, CHANNEL_CODE FROM (
    SELECT ACCT_NBR, CUST_ID, CHANNEL_CODE,
      ROW_NUMBER() OVER (PARTITION BY ACCT_NBR, CUST_ID ORDER BY COUNT(*) DESC, CHANNEL_CODE) AS rn
    FROM t WHERE CHANNEL_CODE IS NOT NULL GROUP BY ACCT_NBR, CUST_ID, CHANNEL_CODE
  ) WHERE rn = 1
),
tr AS (
  SELECT ACCT_NBR, CUST_ID, TRN_CODE FROM (
    SELECT ACCT_NBR, CUST_ID, TRN_CODE,
      ROW_NUMBER() OVER (PARTITION BY ACCT_NBR, CUST_ID ORDER BY COUNT(*) DESC, TRN_CODE) AS rn
    FROM t WHERE TRN_CODE IS NOT NULL GROUP BY ACCT_NBR, CUST_ID, TRN_CODE
  ) WHERE rn = 1
),
feats AS (
  SELECT agg.*, CAST(ch.CHANNEL_CODE AS INTEGER) AS CHANNEL_CODE, CAST(tr.TRN_CODE AS INTEGER) AS TRN_CODE
  FROM agg
  LEFT JOIN ch ON agg.ACCT_NBR = ch.ACCT_NBR AND agg.CUST_ID = ch.CUST_ID
  LEFT JOIN tr ON agg.ACCT_NBR = tr.ACCT_NBR AND agg.CUST_ID = tr.CUST_ID
)"""


_JAW = """
jaw AS (
  SELECT COALESCE(a.ACCT_NBR, w.ACCT_NBR) AS ACCT_NBR, COALESCE(a.CUST_ID, w.CUST_ID) AS CUST_ID,
    a.CANCEL_NO_CONTACT, a.IS_DIGITAL, a.ACCT_OPEN_DT, w.DATA_DT
  FROM {accts} a FULL OUTER JOIN {alerts} w
    ON a.ACCT_NBR IS NOT DISTINCT FROM w.ACCT_NBR AND a.CUST_ID IS NOT DISTINCT FROM w.CUST_ID
)"""

_ENT = """
ent AS (
  SELECT j.ACCT_NBR, COALESCE(j.CUST_ID, c.CUST_ID) AS CUST_ID,
    j.CANCEL_NO_CONTACT, j.IS_DIGITAL, j.ACCT_OPEN_DT,
    c.AUM_AMT, c.DATE_OF_BIRTH, c.YEARLYINCOMELEVEL, c.CNTY_CD, j.DATA_DT
  FROM jaw j FULL OUTER JOIN {customers} c ON j.CUST_ID IS NOT DISTINCT FROM c.CUST_ID
)"""

_ENTITIES = _JAW + "," + _ENT

_FEATURE_TABLE_SELECT = """
SELECT COALESCE(e.ACCT_NBR, f.ACCT_NBR) AS ACCT_NBR, COALESCE(e.CUST_ID, f.CUST_ID) AS CUST_ID,
  e.CANCEL_NO_CONTACT, e.IS_DIGITAL, e.ACCT_OPEN_DT, e.AUM_AMT, e.DATE_OF_BIRTH,
  e.YEARLYINCOMELEVEL, e.CNTY_CD,
  f.TXN_COUNT, f.TXN_AMT_SUM, f.TXN_AMT_MEAN, f.EB_CHECK_SUM, f.MB_CHECK_SUM, f.IP_RATE,
  f.UUID_RATE, f.VIRTUAL_ID, f.DRCR_OUT, f.DRCR_IN, f.TX_TIME, f.CHANNEL_CODE, f.TRN_CODE,
  CASE WHEN CAST(e.DATA_DT AS VARCHAR) <> '' THEN 1 ELSE 0 END AS y
FROM ent e FULL OUTER JOIN feats f ON e.ACCT_NBR = f.ACCT_NBR AND e.CUST_ID = f.CUST_ID"""

JOIN_ACCOUNTS_WATCHLIST = "WITH " + _JAW.format(accts="accts", alerts="alert_accts") + "\nSELECT * FROM jaw"

ENTITY_TABLE = "WITH " + _ENTITIES.format(accts="accts", alerts="alert_accts", customers="cust_info") + "\nSELECT * FROM ent"

ACCOUNT_TXN_FEATURES = "WITH " + _txn_features("sav_txn") + "\nSELECT * FROM feats"

ACCOUNT_FEATURES_RAW = (
    "WITH "
    + _txn_features("sav_txn")
    + ","
    + _ENTITIES.format(accts="accts", alerts="alert_accts", customers="cust_info")
    + _FEATURE_TABLE_SELECT
)

ACCOUNT_FEATURES_SORTED = ACCOUNT_FEATURES_RAW + "\nORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST"

EXPORT_FEATURES_CSV = ACCOUNT_FEATURES_RAW

_FILLED_INPUTS = """
fa AS (SELECT COALESCE(ACCT_NBR, '') AS ACCT_NBR, COALESCE(CUST_ID, '') AS CUST_ID,
  COALESCE(CANCEL_NO_CONTACT, 0) AS CANCEL_NO_CONTACT, COALESCE(IS_DIGITAL, 0) AS IS_DIGITAL,
  COALESCE(ACCT_OPEN_DT, 0) AS ACCT_OPEN_DT FROM accts),
fw AS (SELECT COALESCE(ACCT_NBR, '') AS ACCT_NBR, COALESCE(CUST_ID, '') AS CUST_ID,
  COALESCE(CAST(DATA_DT AS VARCHAR), '') AS DATA_DT FROM alert_accts),
fc AS (SELECT COALESCE(CUST_ID, '') AS CUST_ID, COALESCE(AUM_AMT, 0) AS AUM_AMT,
  COALESCE(DATE_OF_BIRTH, 0) AS DATE_OF_BIRTH, COALESCE(YEARLYINCOMELEVEL, 0) AS YEARLYINCOMELEVEL,
  COALESCE(CNTY_CD, 0) AS CNTY_CD FROM cust_info),
ft AS (SELECT TXN_ID, COALESCE(ACCT_NBR, '') AS ACCT_NBR, COALESCE(CUST_ID, '') AS CUST_ID,
  COALESCE(TX_TIME, '') AS TX_TIME, COALESCE(DRCR, 0) AS DRCR, COALESCE(TX_AMT, 0) AS TX_AMT,
  COALESCE(OWN_TRANS_ID, '') AS OWN_TRANS_ID, COALESCE(CHANNEL_CODE, 0) AS CHANNEL_CODE,
  COALESCE(TRN_CODE, 0) AS TRN_CODE, COALESCE(mb_check, 0) AS mb_check, COALESCE(eb_check, 0) AS eb_check,
  COALESCE(SAME_NUMBER_IP, 0) AS SAME_NUMBER_IP, COALESCE(SAME_NUMBER_UUID, 0) AS SAME_NUMBER_UUID
  FROM sav_txn),"""

ACCOUNT_FEATURES_FILLED = (
    "WITH "
    + _FILLED_INPUTS
    + _txn_features("ft")
    + ","
    + _ENTITIES.format(accts="fa", alerts="fw", customers="fc")
    + _FEATURE_TABLE_SELECT
)

ACCOUNT_LABELS = """
SELECT ACCT_NBR, CUST_ID, bool_or(listed) AS LISTED,
  CAST(MAX(CASE WHEN d IS NOT NULL THEN 1 ELSE 0 END) AS INTEGER) AS y,
  MAX(d) AS LAST_DATA_DT
FROM (
  SELECT ACCT_NBR, CUST_ID, false AS listed, CAST(NULL AS INTEGER) AS d FROM accts
  UNION ALL
  SELECT ACCT_NBR, CUST_ID, true AS listed, DATA_DT AS d FROM alert_accts
) GROUP BY ACCT_NBR, CUST_ID
"""

FILL_NULLS_BY_TYPE = """
SELECT COALESCE(TXN_ID, 0) AS TXN_ID, COALESCE(ACCT_NBR, '') AS ACCT_NBR, COALESCE(CUST_ID, '') AS CUST_ID,
  COALESCE(TX_DATE, 0) AS TX_DATE, COALESCE(TX_TIME, '') AS TX_TIME, COALESCE(DRCR, 0) AS DRCR,
  COALESCE(TX_AMT, 0) AS TX_AMT, COALESCE(PB_BAL, 0) AS PB_BAL,
  COALESCE(OWN_TRANS_ACCT, '') AS OWN_TRANS_ACCT, COALESCE(OWN_TRANS_ID, '') AS OWN_TRANS_ID,
  COALESCE(CHANNEL_CODE, 0) AS CHANNEL_CODE, COALESCE(TRN_CODE, 0) AS TRN_CODE,
  COALESCE(BRANCH_NO, '') AS BRANCH_NO, COALESCE(EMP_NO, '') AS EMP_NO,
  COALESCE(mb_check, 0) AS mb_check, COALESCE(eb_check, 0) AS eb_check,
  COALESCE(SAME_NUMBER_IP, 0) AS SAME_NUMBER_IP, COALESCE(SAME_NUMBER_UUID, 0) AS SAME_NUMBER_UUID,
  COALESCE(DAY_OF_WEEK, 0) AS DAY_OF_WEEK, LOAD_TS
FROM sav_txn
"""

FILL_NULLS_MARKER_COLUMN = """
SELECT COALESCE(ACCT_NBR, '') AS ACCT_NBR, COALESCE(CUST_ID, '') AS CUST_ID,
  COALESCE(CAST(DATA_DT AS VARCHAR), '') AS DATA_DT,
  CASE WHEN DATA_DT IS NOT NULL THEN 1 ELSE 0 END AS Y
FROM alert_accts
"""

FEATURE_NULL_RATES_FROM = "WITH raw AS (" + ACCOUNT_FEATURES_RAW + ")"

LABEL_RATE_BY_SEGMENT = (
    "WITH raw AS ("
    + ACCOUNT_FEATURES_RAW
    + """)
SELECT YEARLYINCOMELEVEL, CNTY_CD, IS_DIGITAL, COUNT(*) AS ROWS,
  COUNT(*) FILTER (WHERE y = 1) AS POSITIVES,
  CAST(COUNT(*) FILTER (WHERE y = 1) AS DOUBLE) / COUNT(*) AS RATE,
  CAST(SUM(TXN_COUNT) AS DOUBLE) / NULLIF(COUNT(TXN_COUNT), 0) AS AVG_TXN_COUNT
FROM raw GROUP BY YEARLYINCOMELEVEL, CNTY_CD, IS_DIGITAL"""
)

_MEAN_FEATURES = [
    "TXN_COUNT", "TXN_AMT_SUM", "TXN_AMT_MEAN", "EB_CHECK_SUM", "MB_CHECK_SUM",
    "IP_RATE", "UUID_RATE", "VIRTUAL_ID", "DRCR_OUT", "DRCR_IN", "TX_TIME",
]

FEATURE_MEANS_BY_LABEL = (
    "WITH raw AS ("
    + ACCOUNT_FEATURES_RAW
    + ")\n"
    + "\nUNION ALL\n".join(
        f"SELECT y, '{c}' AS FEATURE, COUNT(*) AS ROWS, COUNT({c}) AS NON_NULL, "
        f"SUM(CAST({c} AS DOUBLE)) / NULLIF(COUNT({c}), 0) AS MEAN FROM raw GROUP BY y"
        for c in _MEAN_FEATURES
    )
)

_NULL_RATE_COLUMNS = [
    "ACCT_NBR", "CUST_ID", "CANCEL_NO_CONTACT", "IS_DIGITAL", "ACCT_OPEN_DT", "AUM_AMT",
    "DATE_OF_BIRTH", "YEARLYINCOMELEVEL", "CNTY_CD", "TXN_COUNT", "TXN_AMT_SUM", "TXN_AMT_MEAN",
    "EB_CHECK_SUM", "MB_CHECK_SUM", "IP_RATE", "UUID_RATE", "VIRTUAL_ID", "DRCR_OUT", "DRCR_IN",
    "TX_TIME", "CHANNEL_CODE", "TRN_CODE", "y",
]

FEATURE_NULL_RATES = (
    FEATURE_NULL_RATES_FROM
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS COLUMN_NAME, COUNT(*) AS ROWS, COUNT(*) FILTER (WHERE {c} IS NULL) AS NULLS, "
        f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / NULLIF(COUNT(*), 0) AS NULL_SHARE FROM raw"
        for c in _NULL_RATE_COLUMNS
    )
)

SNAPSHOT_DAYS = ("2024-12-02", "2024-12-09", "2024-12-16", "2024-12-23")


def _weekly_snapshot(day: str) -> str:
    """One snapshot: features of the month before, from rows loaded by then, and reports of the week after."""
    known = f"""(SELECT * FROM sav_txn WHERE LOAD_TS < TIMESTAMP '{day}'
      AND DATE '1970-01-01' + TX_DATE BETWEEN DATE '{day}' - 30 AND DATE '{day}' - 1)"""
    report = "DATE '1970-01-01' + w.DATA_DT"
    same = "w.ACCT_NBR = feats.ACCT_NBR AND w.CUST_ID = feats.CUST_ID"
    return "(WITH " + _txn_features(known) + f"""
SELECT DATE '{day}' AS SNAPSHOT, feats.*,
  CASE WHEN EXISTS (SELECT 1 FROM alert_accts w WHERE {same} AND {report} BETWEEN DATE '{day}' AND DATE '{day}' + 6) THEN 1 ELSE 0 END AS y
FROM feats WHERE NOT EXISTS (SELECT 1 FROM alert_accts w WHERE {same} AND {report} < DATE '{day}'))"""


WEEKLY_RISK_PANEL = "\nUNION ALL\n".join(map(_weekly_snapshot, SNAPSHOT_DAYS))
