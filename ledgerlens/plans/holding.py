"""How long money stays in an account: each payment is taken from the oldest deposit that is still there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import decimal_total, is_in, is_out, keys_present
from ledgerlens.plans.quality import first_copy_per_transaction
from ledgerlens.sources import tables as src
from ledgerlens.sources.tables import ACCOUNT_KEY


def holding_time(transactions: DataFrame) -> DataFrame:
    """Per key with a deposit: money in, how much of it was spent, how much on the day it came, and the mean days until then.

    Within a day deposits come first. Payments beyond the deposited money are ignored. If all
    deposited money lies in a row, oldest first, a day's deposits are one stretch of it and
    so is what that day's payments use; both follow from running totals, so no payment is
    matched with a deposit. Transactions are added up by day before any window.
    """
    usable = transactions.where(keys_present([*ACCOUNT_KEY, "TX_DATE"]) & (F.col("TX_AMT") > 0) & (is_in() | is_out()))
    days = usable.groupBy(*ACCOUNT_KEY, F.col("TX_DATE").alias("DAY")).agg(
        decimal_total("TX_AMT", is_in()).alias("PAID_IN"), decimal_total("TX_AMT", is_out()).alias("PAID_OUT")
    )
    account = Window.partitionBy(*ACCOUNT_KEY)
    so_far = account.orderBy("DAY").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    amount = "decimal(30,2)"
    totals = days.withColumn("IN_END", F.sum("PAID_IN").over(so_far).cast(amount)).withColumn(
        "NET", (F.col("IN_END") - F.sum("PAID_OUT").over(so_far)).cast(amount)
    )
    # What is left after a day is the running net, lifted by its lowest point below zero so far.
    left = F.col("NET") - F.least(F.lit(0).cast(amount), F.min("NET").over(so_far))
    totals = totals.withColumn("USED_END", (F.col("IN_END") - left).cast(amount))
    totals = totals.select(
        *ACCOUNT_KEY, "DAY", "PAID_IN", "IN_END", "USED_END",
        (F.col("IN_END") - F.col("PAID_IN")).cast(amount).alias("IN_START"),
        F.coalesce(F.lag("USED_END").over(account.orderBy("DAY")), F.lit(0)).cast(amount).alias("USED_START"),
        F.max("USED_END").over(account).alias("USED"),
    )
    overlap = lambda end, start: F.greatest(F.lit(0).cast(amount), (end - start).cast(amount))
    same_day = overlap(F.least("IN_END", "USED_END"), F.greatest("IN_START", "USED_START"))
    spent_of_day = overlap(F.least("IN_END", "USED"), F.col("IN_START"))
    waited = (F.col("USED_END") - F.col("USED_START") - spent_of_day).cast(amount) * F.col("DAY")
    return totals.groupBy(*ACCOUNT_KEY).agg(
        F.sum("PAID_IN").cast("decimal(28,2)").alias("IN_AMT"), F.max("USED").cast("decimal(28,2)").alias("SPENT_AMT"),
        F.sum(same_day).cast("decimal(28,2)").alias("SAME_DAY_AMT"),
        F.try_divide(F.sum(waited).cast("double"), F.max("USED").cast("double")).alias("MEAN_DAYS"),
    ).where("IN_AMT > 0")


def deposit_holding_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long incoming money stays in each account before it leaves again. Accounts that pass money on at once are suspicious."""
    return holding_time(first_copy_per_transaction(src.read_transactions(spark, tables_dir)))
