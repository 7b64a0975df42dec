"""Text helpers: capacity parsing, stage codes and name normalisation.

Capacity and stage parsing are built-in Spark expressions (JVM-side, inside
whole-stage code generation).  Unicode normalisation and full case folding
have no built-in equivalent, so ``normalise_text`` is an Arrow-batched pandas
UDF around Python's ``unicodedata.normalize`` and ``str.casefold``.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Java regex class for white space (ASCII and Unicode separators).
_WS = r"[\s\p{Z}]"


def strip_ws(c: Column) -> Column:
    """Remove outer white space (tabs and line breaks included)."""
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def parse_capacity(text: Column) -> Column:
    """Capacity typed as text (``'1,200.5'``, ``'85.5 MW'``) as a double.

    Outer white space is trimmed, a trailing unit ``MW`` (any case, optional
    space before it) is dropped, commas between digits are dropped, and what
    remains must be a plain decimal number; ``-99`` means unknown.  Anything
    else (``''``, ``'approx. 300'``, ``'20-30'``) gives NULL.
    """
    s = strip_ws(text)
    s = F.regexp_replace(s, r"(?i)\s*MW$", "")
    s = F.regexp_replace(s, r"(?<=[0-9]),(?=[0-9])", "")
    number = F.when(s.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), s.cast("double"))
    return F.when(number == -99.0, F.lit(None).cast("double")).otherwise(number)


def stage_code(c: Column) -> Column:
    """Upper-case stage code with outer white space removed."""
    return F.upper(strip_ws(c))


@F.pandas_udf(T.StringType())
def normalise_text(s: pd.Series) -> pd.Series:
    """NFC, outer white space trimmed, inner runs collapsed to one space, full
    case folding.  NULL stays NULL."""
    def one(v):
        if v is None:
            return None
        v = unicodedata.normalize("NFC", v)
        return " ".join(v.split()).casefold()
    return s.map(one, na_action="ignore").astype("object")
