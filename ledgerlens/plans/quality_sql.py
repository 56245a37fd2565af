"""Reference SQL (DuckDB dialect) for the data-quality jobs, used by the tests as an independent check."""

_TXN_COLUMNS = (
    "TXN_ID, ACCT_NBR, CUST_ID, TX_DATE, TX_TIME, DRCR, TX_AMT, PB_BAL, OWN_TRANS_ACCT, OWN_TRANS_ID, "
    "CHANNEL_CODE, TRN_CODE, BRANCH_NO, EMP_NO, mb_check, eb_check, SAME_NUMBER_IP, SAME_NUMBER_UUID, "
    "DAY_OF_WEEK, LOAD_TS"
)
_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in ["LOAD_TS"] + _TXN_COLUMNS.split(", ")[:-1])

DEDUPE_TRANSACTIONS = f"""
SELECT {_TXN_COLUMNS}, N_COPIES FROM (
  SELECT *, COUNT(*) OVER (PARTITION BY TXN_ID) AS N_COPIES,
    ROW_NUMBER() OVER (PARTITION BY TXN_ID ORDER BY {_ORDER}) AS rn
  FROM sav_txn
) WHERE rn = 1"""

DUPLICATE_TXN_REPORT = f"""
SELECT TXN_ID, COUNT(*) AS COPIES,
  COUNT(DISTINCT ({_TXN_COLUMNS})) AS DISTINCT_ROWS,
  COUNT(DISTINCT ({_TXN_COLUMNS.replace(', LOAD_TS', '')})) AS DISTINCT_WITHOUT_LOAD_TS,
  MIN(LOAD_TS) AS FIRST_LOAD, MAX(LOAD_TS) AS LAST_LOAD
FROM sav_txn GROUP BY TXN_ID HAVING COUNT(*) >= 2"""

LATE_TXN_REPORT = """
SELECT TX_DATE, COUNT(*) AS ROWS,
  COUNT(*) FILTER (WHERE CAST(LOAD_TS AS DATE) - (DATE '1970-01-01' + TX_DATE) > 1) AS LATE_ROWS,
  CAST(MAX(CAST(LOAD_TS AS DATE) - (DATE '1970-01-01' + TX_DATE)) AS INTEGER) AS MAX_DELAY_DAYS
FROM sav_txn WHERE TX_DATE IS NOT NULL GROUP BY TX_DATE"""


def _key_quality(table: str, column: str) -> str:
    pattern = "ACCT[0-9]+" if column == "ACCT_NBR" else "ID[0-9]+"
    return f"""
SELECT '{table}' AS TABLE_NAME, '{column}' AS COLUMN_NAME, COUNT(*) AS ROWS,
  COUNT(*) FILTER (WHERE {column} IS NULL) AS NULLS,
  COUNT(*) FILTER (WHERE {column} = '') AS EMPTY,
  COUNT(*) FILTER (WHERE {column} <> '' AND ({column} LIKE ' %' OR {column} LIKE '% ')) AS SPACED,
  COUNT(*) FILTER (WHERE {column} IS NOT NULL AND NOT regexp_full_match({column}, '{pattern}')) AS NONSTANDARD,
  COUNT(DISTINCT {column}) AS DISTINCT_VALUES,
  (SELECT COUNT(*) FROM (SELECT {column} FROM {table} WHERE {column} IS NOT NULL
                         GROUP BY {column} HAVING COUNT(*) > 1)) AS REPEATED_VALUES
FROM {table}"""


KEY_QUALITY_REPORT = "\nUNION ALL\n".join(
    _key_quality(t, c)
    for t, c in [
        ("accts", "ACCT_NBR"), ("accts", "CUST_ID"), ("alert_accts", "ACCT_NBR"), ("alert_accts", "CUST_ID"),
        ("cust_info", "CUST_ID"), ("sav_txn", "ACCT_NBR"), ("sav_txn", "CUST_ID"),
    ]
)

ORPHAN_TRANSACTIONS = """
SELECT g.ACCT_NBR, g.CUST_ID, g.ROWS,
  (g.ACCT_NBR IS NOT NULL AND EXISTS (SELECT 1 FROM accts a WHERE a.ACCT_NBR = g.ACCT_NBR)) AS ACCT_KNOWN
FROM (SELECT ACCT_NBR, CUST_ID, COUNT(*) AS ROWS FROM sav_txn GROUP BY 1, 2) g
WHERE NOT EXISTS (SELECT 1 FROM accts a WHERE a.ACCT_NBR = g.ACCT_NBR AND a.CUST_ID = g.CUST_ID)"""

WATCHLIST_COVERAGE = """
SELECT l.ACCT_NBR, l.CUST_ID, COUNT(*) AS LISTED_ROWS, COUNT(l.DATA_DT) AS DATED_ROWS,
  EXISTS (SELECT 1 FROM accts a WHERE a.ACCT_NBR IS NOT DISTINCT FROM l.ACCT_NBR
                                   AND a.CUST_ID IS NOT DISTINCT FROM l.CUST_ID) AS IN_ACCTS,
  (SELECT COUNT(*) FROM sav_txn t WHERE t.ACCT_NBR = l.ACCT_NBR AND t.CUST_ID = l.CUST_ID) AS TXN_ROWS
FROM alert_accts l GROUP BY l.ACCT_NBR, l.CUST_ID"""

STREAM_TXN_DEDUPE = f"""
SELECT {_TXN_COLUMNS} FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY TXN_ID ORDER BY {_ORDER}) AS rn FROM sav_txn
) WHERE rn = 1"""
