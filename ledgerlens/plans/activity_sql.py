"""Reference SQL (DuckDB dialect) for the activity jobs, used by the tests as an independent check."""

_KEYED = "(SELECT * FROM sav_txn WHERE ACCT_NBR IS NOT NULL AND CUST_ID IS NOT NULL)"
_HOUR = (
    "CASE WHEN regexp_full_match(trim(TX_TIME), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
    "THEN TRY_CAST(trim(TX_TIME) AS DOUBLE) END"
)
_EARLY = f"({_HOUR}) BETWEEN 0 AND 6"


def _money(where: str = "TRUE") -> str:
    return f"CAST(COALESCE(SUM(TX_AMT) FILTER (WHERE {where}), 0) AS DECIMAL(28,2))"


TXN_COUNT_PER_ACCOUNT = f"SELECT ACCT_NBR, CUST_ID, COUNT(*) AS TXN_COUNT FROM {_KEYED} GROUP BY 1, 2"

AMOUNT_STATS_PER_ACCOUNT = f"""
SELECT ACCT_NBR, CUST_ID, CAST(COALESCE(SUM(TX_AMT), 0) AS DOUBLE) AS TXN_AMT_SUM,
  CAST(SUM(TX_AMT) AS DOUBLE) / NULLIF(COUNT(TX_AMT), 0) AS TXN_AMT_MEAN, COUNT(TX_AMT) AS AMT_ROWS
FROM {_KEYED} GROUP BY 1, 2"""

CHECK_MEANS_PER_ACCOUNT = f"""
SELECT ACCT_NBR, CUST_ID,
  CAST(SUM(eb_check) AS DOUBLE) / NULLIF(COUNT(eb_check), 0) AS EB_CHECK_SUM,
  CAST(SUM(mb_check) AS DOUBLE) / NULLIF(COUNT(mb_check), 0) AS MB_CHECK_SUM
FROM {_KEYED} GROUP BY 1, 2"""

SHARED_DEVICE_RATES = f"""
SELECT ACCT_NBR, CUST_ID,
  CAST(COALESCE(SUM(SAME_NUMBER_IP), 0) AS DOUBLE) / COUNT(*) AS IP_RATE,
  CAST(COALESCE(SUM(SAME_NUMBER_UUID), 0) AS DOUBLE) / COUNT(*) AS UUID_RATE
FROM {_KEYED} GROUP BY 1, 2"""

VIRTUAL_COUNTERPARTY_COUNT = f"""
SELECT ACCT_NBR, CUST_ID, COUNT(*) AS VIRTUAL_ID FROM {_KEYED} WHERE OWN_TRANS_ID = 'ID99999' GROUP BY 1, 2"""

INFLOW_OUTFLOW_COUNTS = f"""
SELECT ACCT_NBR, CUST_ID,
  NULLIF(COUNT(*) FILTER (WHERE DRCR = 1), 0) AS DRCR_OUT,
  NULLIF(COUNT(*) FILTER (WHERE DRCR = 2), 0) AS DRCR_IN
FROM {_KEYED} WHERE DRCR IN (1, 2) GROUP BY 1, 2"""

EARLY_HOUR_COUNT = f"""
SELECT ACCT_NBR, CUST_ID, COUNT(*) AS TX_TIME FROM {_KEYED} WHERE {_EARLY} GROUP BY 1, 2"""

CODE_COUNTS_PER_ACCOUNT = f"""
SELECT ACCT_NBR, CUST_ID, 'channel' AS CODE_KIND, CHANNEL_CODE AS CODE, COUNT(*) AS TX_COUNT
FROM {_KEYED} WHERE CHANNEL_CODE IS NOT NULL GROUP BY 1, 2, 3, 4
UNION ALL
SELECT ACCT_NBR, CUST_ID, 'trn' AS CODE_KIND, TRN_CODE AS CODE, COUNT(*) AS TX_COUNT
FROM {_KEYED} WHERE TRN_CODE IS NOT NULL GROUP BY 1, 2, 3, 4"""


def _mode(code: str) -> str:
    return f"""
WITH k AS (SELECT DISTINCT ACCT_NBR, CUST_ID FROM {_KEYED}),
c AS (
  SELECT ACCT_NBR, CUST_ID, {code},
    ROW_NUMBER() OVER (PARTITION BY ACCT_NBR, CUST_ID ORDER BY COUNT(*) DESC, {code}) AS rn
  FROM {_KEYED} WHERE {code} IS NOT NULL GROUP BY 1, 2, 3
)
SELECT k.ACCT_NBR, k.CUST_ID, c.{code}
FROM k LEFT JOIN c ON k.ACCT_NBR = c.ACCT_NBR AND k.CUST_ID = c.CUST_ID AND c.rn = 1"""


MODE_CHANNEL_PER_ACCOUNT = _mode("CHANNEL_CODE")
MODE_TXN_TYPE_PER_ACCOUNT = _mode("TRN_CODE")

CHANNEL_RANK_PER_ACCOUNT = f"""
SELECT ACCT_NBR, CUST_ID, CHANNEL_CODE, COUNT(*) AS TX_COUNT,
  CAST(ROW_NUMBER() OVER (PARTITION BY ACCT_NBR, CUST_ID ORDER BY COUNT(*) DESC, CHANNEL_CODE) AS INTEGER) AS RANK_NO
FROM {_KEYED} WHERE CHANNEL_CODE IS NOT NULL GROUP BY 1, 2, 3"""

BALANCE_RANGE_PER_ACCOUNT = f"""
SELECT ACCT_NBR, CUST_ID, MIN(PB_BAL) AS MIN_BAL, MAX(PB_BAL) AS MAX_BAL,
  COUNT(*) FILTER (WHERE PB_BAL < 0) AS NEGATIVE_ROWS, COUNT(PB_BAL) AS BAL_ROWS
FROM {_KEYED} GROUP BY 1, 2"""

WEEKEND_SHARE_PER_ACCOUNT = f"""
SELECT ACCT_NBR, CUST_ID, COUNT(*) AS ROWS, COUNT(*) FILTER (WHERE DAY_OF_WEEK IN (5, 6)) AS WEEKEND_ROWS,
  CAST(COUNT(*) FILTER (WHERE DAY_OF_WEEK IN (5, 6)) AS DOUBLE) / COUNT(*) AS WEEKEND_SHARE
FROM {_KEYED} WHERE DAY_OF_WEEK IS NOT NULL GROUP BY 1, 2"""

CUSTOMER_ROLLUP_FEATURES = f"""
SELECT CUST_ID, COUNT(DISTINCT ACCT_NBR) AS N_ACCTS, COUNT(*) AS TXN_COUNT,
  {_money("DRCR = 1")} AS OUT_AMT, {_money("DRCR = 2")} AS IN_AMT,
  CAST(COALESCE(SUM(SAME_NUMBER_IP), 0) AS DOUBLE) / COUNT(*) AS IP_RATE,
  CAST(COALESCE(SUM(SAME_NUMBER_UUID), 0) AS DOUBLE) / COUNT(*) AS UUID_RATE,
  CAST(COUNT(*) FILTER (WHERE OWN_TRANS_ID = 'ID99999') AS DOUBLE) / COUNT(*) AS VIRTUAL_SHARE,
  MIN(TX_DATE) AS FIRST_DAY, MAX(TX_DATE) AS LAST_DAY
FROM sav_txn WHERE CUST_ID IS NOT NULL GROUP BY 1"""

_DAILY = f"""
SELECT ACCT_NBR, CUST_ID, TX_DATE, COUNT(*) AS ROWS,
  {_money("DRCR = 1")} AS OUT_AMT, {_money("DRCR = 2")} AS IN_AMT
FROM {_KEYED} WHERE TX_DATE IS NOT NULL GROUP BY 1, 2, 3"""

DAILY_ACCOUNT_VOLUMES = _DAILY

PASS_THROUGH_ACCOUNTS = f"""
SELECT ACCT_NBR, CUST_ID, TX_DATE, IN_AMT, OUT_AMT, CAST(OUT_AMT AS DOUBLE) / CAST(IN_AMT AS DOUBLE) AS RATIO
FROM ({_DAILY}) WHERE IN_AMT >= 50000.00 AND OUT_AMT >= IN_AMT * 0.9 AND OUT_AMT <= IN_AMT * 1.1"""

ROLLING_7DAY_OUTFLOW = f"""
SELECT ACCT_NBR, CUST_ID, TX_DATE,
  CAST(SUM(OUT_AMT) OVER w AS DECIMAL(28,2)) AS OUT_7D, CAST(SUM(ROWS) OVER w AS BIGINT) AS ROWS_7D
FROM ({_DAILY})
WINDOW w AS (PARTITION BY ACCT_NBR, CUST_ID ORDER BY TX_DATE RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)"""

MONTHLY_ACCOUNT_FEATURES = f"""
SELECT ACCT_NBR, CUST_ID, CAST(date_trunc('month', DATE '1970-01-01' + TX_DATE) AS DATE) AS MONTH,
  COUNT(*) AS TXN_COUNT, {_money("DRCR = 1")} AS OUT_AMT, {_money("DRCR = 2")} AS IN_AMT,
  COUNT(DISTINCT TX_DATE) AS ACTIVE_DAYS
FROM {_KEYED} WHERE TX_DATE IS NOT NULL GROUP BY 1, 2, 3"""

LONGEST_IDLE_GAP = f"""
WITH d AS (SELECT DISTINCT ACCT_NBR, CUST_ID, TX_DATE FROM {_KEYED} WHERE TX_DATE IS NOT NULL),
g AS (SELECT *, TX_DATE - LAG(TX_DATE) OVER (PARTITION BY ACCT_NBR, CUST_ID ORDER BY TX_DATE) AS gap FROM d),
m AS (SELECT ACCT_NBR, CUST_ID, COUNT(*) AS ACTIVE_DAYS, MAX(gap) AS mg FROM g GROUP BY 1, 2)
SELECT m.ACCT_NBR, m.CUST_ID, m.ACTIVE_DAYS, CAST(COALESCE(m.mg, 0) AS INTEGER) AS MAX_GAP,
  (SELECT MIN(g.TX_DATE) FROM g WHERE g.ACCT_NBR = m.ACCT_NBR AND g.CUST_ID = m.CUST_ID AND g.gap = m.mg) AS GAP_END
FROM m"""

BRANCH_DAILY_SUMMARY = f"""
SELECT BRANCH_NO, TX_DATE, COUNT(*) AS ROWS, COUNT(DISTINCT ACCT_NBR) AS ACCOUNTS, {_money()} AS TOTAL_AMT
FROM sav_txn WHERE BRANCH_NO IS NOT NULL AND TX_DATE IS NOT NULL GROUP BY 1, 2"""

TELLER_ACTIVITY = f"""
SELECT EMP_NO, COUNT(*) AS ROWS, COUNT(DISTINCT ACCT_NBR) AS ACCOUNTS, COUNT(DISTINCT BRANCH_NO) AS BRANCHES,
  COUNT(*) FILTER (WHERE {_EARLY}) AS EARLY_ROWS
FROM sav_txn WHERE EMP_NO IS NOT NULL GROUP BY 1"""

HOURLY_DIRECTION_PROFILE = f"""
SELECT CASE WHEN h = floor(h) AND h BETWEEN 0 AND 23 THEN CAST(h AS INTEGER) END AS HOUR, DRCR,
  COUNT(*) AS ROWS, {_money()} AS TOTAL_AMT
FROM (SELECT *, {_HOUR} AS h FROM sav_txn) GROUP BY 1, 2"""

BRANCH_RISK_RATE = """
WITH r AS (SELECT DISTINCT ACCT_NBR, CUST_ID FROM alert_accts
           WHERE DATA_DT IS NOT NULL AND ACCT_NBR IS NOT NULL AND CUST_ID IS NOT NULL)
SELECT t.BRANCH_NO, COUNT(*) AS ROWS, COUNT(r.ACCT_NBR) AS RISKY_ROWS,
  CAST(COUNT(r.ACCT_NBR) AS DOUBLE) / COUNT(*) AS RISKY_SHARE
FROM sav_txn t LEFT JOIN r ON t.ACCT_NBR = r.ACCT_NBR AND t.CUST_ID = r.CUST_ID
WHERE t.BRANCH_NO IS NOT NULL GROUP BY 1"""

COUNTERPARTY_FAN_IN = f"""
SELECT OWN_TRANS_ACCT, COUNT(DISTINCT ACCT_NBR) AS PAYERS, COUNT(*) AS ROWS, {_money()} AS TOTAL_AMT
FROM sav_txn WHERE DRCR = 1 AND OWN_TRANS_ACCT IS NOT NULL GROUP BY 1"""

COUNTERPARTY_FAN_OUT = f"""
SELECT ACCT_NBR, CUST_ID,
  COUNT(DISTINCT OWN_TRANS_ACCT) FILTER (WHERE DRCR = 1) AS PAYEES,
  COUNT(DISTINCT OWN_TRANS_ACCT) FILTER (WHERE DRCR = 2) AS PAYERS,
  CAST(MAX(CASE WHEN OWN_TRANS_ID = 'ID99999' THEN 1 ELSE 0 END) AS INTEGER) AS VIRTUAL_PEERS
FROM {_KEYED} GROUP BY 1, 2"""

ROUND_TRIP_PAIRS = """
WITH t AS (SELECT ACCT_NBR AS a, OWN_TRANS_ACCT AS b, TX_AMT FROM sav_txn
           WHERE DRCR = 1 AND ACCT_NBR IS NOT NULL AND OWN_TRANS_ACCT IS NOT NULL AND ACCT_NBR <> OWN_TRANS_ACCT),
d AS (SELECT a, b, COUNT(*) AS n, CAST(COALESCE(SUM(TX_AMT), 0) AS DECIMAL(28,2)) AS amt FROM t GROUP BY 1, 2)
SELECT x.a AS ACCT_A, x.b AS ACCT_B, x.n AS A_TO_B, y.n AS B_TO_A, x.amt AS AMT_A_TO_B, y.amt AS AMT_B_TO_A
FROM d x JOIN d y ON x.a = y.b AND x.b = y.a WHERE x.a < x.b"""

TOP_COUNTERPARTIES = """
SELECT OWN_TRANS_ACCT, ROWS, CAST(ROW_NUMBER() OVER (ORDER BY ROWS DESC, OWN_TRANS_ACCT) AS INTEGER) AS RANK_NO
FROM (SELECT OWN_TRANS_ACCT, COUNT(*) AS ROWS FROM sav_txn WHERE OWN_TRANS_ACCT IS NOT NULL GROUP BY 1)
ORDER BY ROWS DESC, OWN_TRANS_ACCT LIMIT 20"""

DORMANT_REACTIVATION_ACTIVITY = f"""
WITH r AS (SELECT DISTINCT ACCT_NBR, CUST_ID FROM accts
           WHERE ACCT_NBR IS NOT NULL AND CUST_ID IS NOT NULL AND CANCEL_NO_CONTACT = 1)
SELECT r.ACCT_NBR, r.CUST_ID, COUNT(t.ACCT_NBR) AS ROWS,
  CAST(COALESCE(SUM(t.TX_AMT) FILTER (WHERE t.DRCR = 1), 0) AS DECIMAL(28,2)) AS OUT_AMT,
  MIN(t.TX_DATE) AS FIRST_DAY
FROM r LEFT JOIN {_KEYED} t ON r.ACCT_NBR = t.ACCT_NBR AND r.CUST_ID = t.CUST_ID GROUP BY 1, 2"""

NEW_ACCOUNT_EARLY_ACTIVITY = f"""
WITH o AS (SELECT ACCT_NBR, CUST_ID, MIN(ACCT_OPEN_DT) AS OPEN_DT FROM accts
           WHERE ACCT_NBR IS NOT NULL AND CUST_ID IS NOT NULL GROUP BY 1, 2 HAVING MIN(ACCT_OPEN_DT) IS NOT NULL)
SELECT o.ACCT_NBR, o.CUST_ID, o.OPEN_DT, COUNT(*) AS ROWS,
  CAST(COALESCE(SUM(t.TX_AMT) FILTER (WHERE t.DRCR = 1), 0) AS DECIMAL(28,2)) AS OUT_AMT,
  CAST(COALESCE(SUM(t.TX_AMT) FILTER (WHERE t.DRCR = 2), 0) AS DECIMAL(28,2)) AS IN_AMT
FROM o JOIN {_KEYED} t ON o.ACCT_NBR = t.ACCT_NBR AND o.CUST_ID = t.CUST_ID
WHERE t.TX_DATE BETWEEN o.OPEN_DT AND o.OPEN_DT + 30 GROUP BY 1, 2, 3"""

AMOUNT_ZSCORE_OUTLIERS = f"""
WITH t AS (SELECT * FROM {_KEYED} WHERE TX_AMT IS NOT NULL),
s AS (SELECT ACCT_NBR, CUST_ID, AVG(CAST(TX_AMT AS DOUBLE)) AS m, STDDEV_SAMP(CAST(TX_AMT AS DOUBLE)) AS sd
      FROM t GROUP BY 1, 2 HAVING COUNT(*) >= 10 AND STDDEV_SAMP(CAST(TX_AMT AS DOUBLE)) > 0)
SELECT TXN_ID, t.ACCT_NBR, t.CUST_ID, TX_AMT, (CAST(TX_AMT AS DOUBLE) - m) / sd AS Z
FROM t JOIN s ON t.ACCT_NBR = s.ACCT_NBR AND t.CUST_ID = s.CUST_ID
WHERE abs((CAST(TX_AMT AS DOUBLE) - m) / sd) > 4"""

VIRTUAL_COUNTERPARTY_ROWS = "SELECT * FROM sav_txn WHERE OWN_TRANS_ID = 'ID99999'"

DRCR_DIRECTION_ROWS = "SELECT *, CASE WHEN DRCR = 1 THEN 'out' ELSE 'in' END AS DIRECTION FROM sav_txn WHERE DRCR IN (1, 2)"

EARLY_HOUR_ROWS = f"SELECT * FROM (SELECT *, {_HOUR} AS HOUR FROM sav_txn) WHERE HOUR BETWEEN 0 AND 6"

PARSE_HOUR_LENIENT = f"SELECT TXN_ID, LOAD_TS, TX_TIME, {_HOUR} AS HOUR FROM sav_txn"

STREAM_DAILY_VOLUMES = f"""
SELECT TX_DATE, COUNT(*) AS ROWS, {_money("DRCR = 1")} AS OUT_AMT, {_money("DRCR = 2")} AS IN_AMT,
  COUNT(DISTINCT ACCT_NBR) AS ACCOUNTS
FROM sav_txn GROUP BY 1"""

REPORTED_COUNTERPARTY_EXPOSURE = f"""
WITH r AS (SELECT DISTINCT ACCT_NBR FROM alert_accts WHERE DATA_DT IS NOT NULL AND ACCT_NBR IS NOT NULL)
SELECT ACCT_NBR, CUST_ID, COUNT(*) AS ROWS, COUNT(DISTINCT OWN_TRANS_ACCT) AS REPORTED_PEERS,
  {_money("DRCR = 1")} AS OUT_AMT, {_money("DRCR = 2")} AS IN_AMT
FROM {_KEYED} t
WHERE OWN_TRANS_ACCT <> ACCT_NBR AND OWN_TRANS_ACCT IN (SELECT ACCT_NBR FROM r)
GROUP BY 1, 2"""

STRUCTURING_DAYS = f"""
SELECT ACCT_NBR, CUST_ID, TX_DATE,
  COUNT(*) FILTER (WHERE TX_AMT >= 450000.00 AND TX_AMT < 500000.00) AS NEAR_ROWS,
  {_money("TX_AMT >= 450000.00 AND TX_AMT < 500000.00")} AS NEAR_AMT,
  {_money()} AS DAY_OUT_AMT
FROM {_KEYED} WHERE TX_DATE IS NOT NULL AND DRCR = 1
GROUP BY 1, 2, 3
HAVING COUNT(*) FILTER (WHERE TX_AMT >= 450000.00 AND TX_AMT < 500000.00) >= 2"""
