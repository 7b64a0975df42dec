"""Column-name rules.

Two rules are supported:

* ``simple``: lower-case the name and turn each space into ``_``; nothing
  else changes (``Cap  (MW)`` becomes ``cap__(mw)``).  Two columns that end
  up with the same name are an error.
* ``snake``: full snake_case.  ``_`` goes between a lower-case letter or digit
  and a following upper-case letter; every run of characters other than
  ASCII letters and digits becomes one ``_``; ``_`` is trimmed at both ends;
  the result is lower-cased and prefixed with ``x`` when it starts with a
  digit.  Repeats within one table get ``_2``, ``_3`` ... in column order.

Renaming only touches metadata: the DataFrame is re-labelled with ``toDF``
and no data moves.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CAMEL = re.compile(r"([a-z0-9])([A-Z])")
_NON_ALNUM = re.compile(r"[^A-Za-z0-9]+")


def col(name: str) -> Column:
    """A column reference that is safe for any name (dots, spaces, quotes)."""
    return F.col("`" + name.replace("`", "``") + "`")


def simple_name(name: str) -> str:
    return name.lower().replace(" ", "_")


def snake_name(name: str) -> str:
    s = _CAMEL.sub(r"\1_\2", name)
    s = _NON_ALNUM.sub("_", s).strip("_").lower()
    if s[:1].isdigit():
        s = "x" + s
    return s


def snake_names(names: list[str]) -> list[str]:
    """Snake-case a list of names, suffixing repeats with _2, _3 ..."""
    used: set[str] = set()
    out = []
    for name in names:
        base = snake_name(name)
        candidate, n = base, 1
        while candidate in used:
            n += 1
            candidate = f"{base}_{n}"
        used.add(candidate)
        out.append(candidate)
    return out


def cleaned_names(names: list[str], style: str = "simple") -> list[str]:
    if style == "snake":
        return snake_names(names)
    if style != "simple":
        raise ValueError(f"unknown naming style {style!r}")
    out = [simple_name(n) for n in names]
    seen: dict[str, str] = {}
    for raw, new in zip(names, out):
        if new in seen:
            raise ValueError(
                f"columns {seen[new]!r} and {raw!r} both clean to {new!r}"
            )
        seen[new] = raw
    return out


def clean_names(df: DataFrame, style: str = "simple") -> DataFrame:
    """Rename every column by the chosen rule (see module docstring)."""
    return df.toDF(*cleaned_names(df.columns, style))


def rename_columns(df: DataFrame, mapping: dict[str, str], strict: bool = False) -> DataFrame:
    """Rename columns, keeping their order.  Absent names are skipped unless
    ``strict`` is set, in which case they are an error."""
    missing = [k for k in mapping if k not in df.columns]
    if strict and missing:
        raise KeyError(f"columns not found: {missing}")
    return df.toDF(*[mapping.get(c, c) for c in df.columns])
