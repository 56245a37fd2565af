"""Reference SQL (DuckDB dialect) for the network and counting jobs whose results are exact."""

ALERT_HOP_DISTANCE = """
WITH RECURSIVE
pairs AS (
  SELECT DISTINCT least(ACCT_NBR, OWN_TRANS_ACCT) AS a, greatest(ACCT_NBR, OWN_TRANS_ACCT) AS b FROM sav_txn
  WHERE ACCT_NBR IS NOT NULL AND OWN_TRANS_ACCT IS NOT NULL AND ACCT_NBR <> OWN_TRANS_ACCT
),
e AS (SELECT a AS src, b AS dst FROM pairs UNION ALL SELECT b AS src, a AS dst FROM pairs),
bfs(node, hops) AS (
  SELECT DISTINCT ACCT_NBR, 0 FROM alert_accts WHERE DATA_DT IS NOT NULL AND ACCT_NBR IS NOT NULL
  UNION
  SELECT e.dst, bfs.hops + 1 FROM bfs JOIN e ON e.src = bfs.node WHERE bfs.hops < 3
)
SELECT node AS NODE, CAST(MIN(hops) AS INTEGER) AS HOPS FROM bfs GROUP BY node"""

APPROX_DISTINCT_COUNTERPARTIES = """
SELECT ACCT_NBR, CUST_ID, COUNT(DISTINCT OWN_TRANS_ACCT) AS APPROX_PEERS
FROM sav_txn WHERE ACCT_NBR IS NOT NULL AND CUST_ID IS NOT NULL GROUP BY 1, 2"""

HEAVY_HITTER_COUNTERPARTIES = """
WITH c AS (SELECT OWN_TRANS_ACCT, COUNT(*) AS EST_ROWS FROM sav_txn WHERE OWN_TRANS_ACCT IS NOT NULL GROUP BY 1)
SELECT * FROM c WHERE EST_ROWS >= 0.01 * (SELECT SUM(EST_ROWS) FROM c)"""
