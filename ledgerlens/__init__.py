"""ledgerlens: account risk analytics for deposit-account data on Apache Spark.

The library turns raw transaction, account, customer and alert-list tables into
an account-level risk feature table, profiles and checks those tables, scores
transactions through a caller-supplied scorer, and keeps features current from
a transaction feed with Structured Streaming.

Subpackages:

* ``sources``   - readers and writers: parquet tables, catalog tables, CSV files.
* ``functions`` - ``Column`` builders (lenient hour parsing, null-aware totals, JSON replies).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (fills, joins, aggregates, graphs).
* ``plans``     - end-to-end jobs, each a function of ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming jobs over the transaction feed and inbound files.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
