"""Missing-value markers.

Raw exports write ``-99`` for a missing number and the text ``"-99"`` for a
missing string.  The match is on the whole cell: ``-99`` and ``-99.0`` in a
numeric column and exactly ``"-99"`` in a text column become NULL, while
``"-99.0"``, ``" -99"`` and ``-999`` stay.  NaN in a floating column also
means missing and becomes NULL, since NaN would otherwise pass
``isNotNull`` and poison ``max`` and ``avg``.

The marker is chosen by column type, so no text is ever compared with a
number (ANSI mode would fail the cast), and each column keeps its type.
Binary, date, boolean and nested columns pass through untouched.  All
columns are rewritten in one ``select`` so the expressions fuse into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrodam.functions.names import col

NUMERIC_SENTINEL = -99
TEXT_SENTINEL = "-99"


def sentinel_to_null(c: Column, dtype: T.DataType,
                     number=NUMERIC_SENTINEL, text=TEXT_SENTINEL) -> Column | None:
    """The cleaned expression for one column, or None when the type is left alone."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(F.isnan(c) | (c == F.lit(float(number))), F.lit(None)).otherwise(c)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
        return F.when(c == F.lit(number), F.lit(None)).otherwise(c)
    if isinstance(dtype, T.StringType):
        return F.when(c == F.lit(text), F.lit(None)).otherwise(c)
    return None


def is_sentinel(c: Column, dtype: T.DataType,
                number=NUMERIC_SENTINEL, text=TEXT_SENTINEL) -> Column:
    """True where a cell holds the exact missing-value marker."""
    if isinstance(dtype, T.NumericType):
        return F.coalesce(c == F.lit(number), F.lit(False))
    if isinstance(dtype, T.StringType):
        return F.coalesce(c == F.lit(text), F.lit(False))
    return F.lit(False)


def null_sentinels(df: DataFrame, exclude: Iterable[str] = (),
                   number=NUMERIC_SENTINEL, text=TEXT_SENTINEL) -> DataFrame:
    """Turn missing-value markers and NaN into NULL in every column except
    ``exclude``; types and column order are unchanged."""
    skip = set(exclude)
    exprs = []
    for field in df.schema.fields:
        c = col(field.name)
        cleaned = None if field.name in skip else sentinel_to_null(c, field.dataType, number, text)
        exprs.append(c if cleaned is None else cleaned.cast(field.dataType).alias(field.name))
    return df.select(*exprs)


def to_string(df: DataFrame, column: str, null_as: str | None = None) -> DataFrame:
    """Force one column to text.  NULL stays NULL unless ``null_as`` gives the
    text to write instead (older exports wrote ``"nan"``)."""
    c = col(column).cast("string")
    if null_as is not None:
        c = F.coalesce(c, F.lit(null_as))
    return df.select(*[c.alias(f) if f == column else col(f) for f in df.columns])
