"""Column builders shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.sources.tables import ACCOUNT_KEY

# Counterparty customer id that marks a virtual account.
VIRTUAL_COUNTERPARTY = "ID99999"
# DRCR codes: 1 is money out of the account, 2 is money in.
DRCR_OUT = 1
DRCR_IN = 2
# Early-morning hours, both ends inclusive.
EARLY_HOUR_FIRST = 0
EARLY_HOUR_LAST = 6

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
_DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_value(text: str | Column = "TX_TIME") -> Column:
    """The hour written in free text, as a double; null unless it is a plain decimal number.

    Surrounding spaces are trimmed, so ``' 3'`` and ``'6 '`` read as 3 and 6, and
    ``'07'`` and ``'3.0'`` as 7 and 3. ``'nan'``, infinities, ``'03:00'``, ``''``,
    exponent forms and null give null. Values outside 0..23 are kept as written.
    """
    trimmed = F.trim(col_of(text))
    return F.when(trimmed.rlike(_DECIMAL_TEXT), trimmed.try_cast("double"))


def is_out() -> Column:
    """The row moves money out of the account (DRCR 1)."""
    return F.col("DRCR") == F.lit(DRCR_OUT)


def is_in() -> Column:
    """The row moves money into the account (DRCR 2)."""
    return F.col("DRCR") == F.lit(DRCR_IN)


def is_early_hour(text: str | Column = "TX_TIME") -> Column:
    """True when the hour text reads as a number from 0 to 6 inclusive; null hours are not early."""
    return F.coalesce(hour_value(text).between(EARLY_HOUR_FIRST, EARLY_HOUR_LAST), F.lit(False))


def whole_hour(text: str | Column = "TX_TIME") -> Column:
    """The hour as an int when the text is a whole number from 0 to 23, else null."""
    h = hour_value(text)
    return F.when((h == F.floor(h)) & h.between(0, 23), h.cast("int"))


def keys_present(keys: list[str] = ACCOUNT_KEY) -> Column:
    """True when no part of the key is null."""
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def decimal_total(c: str | Column, where: Column | None = None) -> Column:
    """Sum of a decimal(18,2) money column as decimal(28,2), 0 when nothing is summed."""
    value = col_of(c) if where is None else F.when(where, col_of(c))
    return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(28,2)")


def mean_of(c: str | Column) -> Column:
    """Mean of the non-null values as a double (sum over non-null count), null when none."""
    value = col_of(c)
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def share_of_rows(c: str | Column) -> Column:
    """Sum of a flag, null read as 0, divided by the number of rows of the group."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0)).cast("double") / F.count(F.lit(1))


def count_matches(predicate: Column) -> Column:
    """Rows where the predicate holds; null (never 0) when none does."""
    return F.nullif(F.count_if(F.coalesce(predicate, F.lit(False))), F.lit(0))


def count_where(predicate: Column) -> Column:
    """Rows where the predicate holds, 0 when none does."""
    return F.count_if(F.coalesce(predicate, F.lit(False)))


def most_frequent(c: str | Column) -> Column:
    """The non-null value occurring in most rows; ties go to the smallest value; null when all null."""
    return F.mode(col_of(c), deterministic=True)


def plain_number_text(c: str | Column) -> Column:
    """A double as text in plain decimal notation, e.g. 1.2345E7 -> '12345000', 1.0E-4 -> '0.0001'.

    Spark writes large and small doubles with an exponent; this moves the decimal
    point instead, keeping every digit of the shortest round-trip representation,
    so parsing the text gives the same double back. Null stays null.
    """
    s = col_of(c).cast("double").cast("string")
    pattern = r"^(-?)([0-9])[.]([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, pattern, 1)
    fraction = F.regexp_replace(F.regexp_extract(s, pattern, 3), "0+$", "")
    digits = F.concat(F.regexp_extract(s, pattern, 2), fraction)
    exponent = F.regexp_extract(s, pattern, 4).try_cast("int")
    int_len = exponent + F.lit(1)
    n = F.length(digits)
    positive = F.when(
        n <= int_len, F.concat(digits, F.repeat(F.lit("0"), int_len - n))
    ).otherwise(
        F.concat(digits.substr(F.lit(1), int_len), F.lit("."), digits.substr(int_len + 1, n))
    )
    negative = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    shifted = F.concat(sign, F.when(exponent >= 0, positive).otherwise(negative))
    return F.when(s.rlike(pattern), shifted).otherwise(s)
