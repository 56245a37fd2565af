"""Null handling and labels.

The *filled* profile replaces every missing input value before anything is
joined: numbers become 0 and text becomes ``''``. The alert list's report date is
the exception: it is turned into a text marker whose emptiness decides the label,
so that a filled table still tells "reported" from "listed without a date".
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _ref(name: str) -> Column:
    return F.col(f"`{name}`")


def typed_default(field: T.StructField) -> Column | None:
    """The fill value for a column: 0 for numbers, '' for text, none for other types."""
    if isinstance(field.dataType, _NUMERIC):
        return F.lit(0).cast(field.dataType)
    if isinstance(field.dataType, T.StringType):
        return F.lit("")
    return None


def marker_text(c: Column) -> Column:
    """A value as text, '' when null: numbers are written in plain decimal digits."""
    return F.coalesce(c.cast("string"), F.lit(""))


def filled_columns(df: DataFrame, markers: Iterable[str] = ()) -> list[Column]:
    """The filled expression of every column of ``df`` (see :func:`fill_nulls_by_type`)."""
    marker_names = {m.lower() for m in markers}
    out = []
    for field in df.schema.fields:
        c = _ref(field.name)
        if field.name.lower() in marker_names:
            out.append(marker_text(c).alias(field.name))
            continue
        default = typed_default(field)
        out.append(c if default is None else F.coalesce(c, default).alias(field.name))
    return out


def fill_nulls_by_type(df: DataFrame, markers: Iterable[str] = ()) -> DataFrame:
    """Replace nulls in every column, keys included: 0 for numbers, '' for text.

    Columns named in ``markers`` (matched case-insensitively) become text markers
    instead: the value as text, or '' when null. Timestamps, dates and booleans
    are left as they are. Non-null values, NaN-like text included, are unchanged,
    so filling twice gives the same table. One projection, no shuffle.
    """
    return df.select(filled_columns(df, markers))


def label_from_marker(c: str | Column) -> Column:
    """1 when the label source is present and non-empty, else 0.

    Works on a raw report date (null means not reported) and on its filled text
    marker ('' means not reported) alike.
    """
    value = F.col(c) if isinstance(c, str) else c
    return F.when(value.cast("string") != F.lit(""), F.lit(1)).otherwise(F.lit(0))
