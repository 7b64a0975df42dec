"""Per-dataset cleaning rules.

Every dataset gets the simple name rule (lower case, spaces as ``_``).  On top:

* barriers (dam layer): ``-99`` / ``"-99"`` markers and NaN become NULL;
* reach_connectivity: ``reach_id`` is renamed ``hyriv_id`` so it joins the
  dam layer;
* future_dams (register): ``dam_name`` is forced to text (NULL stays NULL);
* basin_units, river_reaches: names only.

Each rule is a narrow projection: it fuses into the scan, never shuffles, and
keeps every row (repeats included).  Applying a rule twice gives the same
result as applying it once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from hydrodam import datasets as ds
from hydrodam.functions.names import clean_names, rename_columns
from hydrodam.functions.sentinels import null_sentinels, to_string


def clean_barriers(raw: DataFrame) -> DataFrame:
    return null_sentinels(clean_names(raw))


def clean_reach_connectivity(raw: DataFrame) -> DataFrame:
    return rename_columns(clean_names(raw), {"reach_id": "hyriv_id"})


def clean_future_dams(raw: DataFrame, null_as: str | None = None) -> DataFrame:
    return to_string(clean_names(raw), "dam_name", null_as=null_as)


def clean_basin_units(raw: DataFrame) -> DataFrame:
    return clean_names(raw)


def clean_river_reaches(raw: DataFrame) -> DataFrame:
    return clean_names(raw)


CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    ds.BARRIERS: clean_barriers,
    ds.REACH_CONNECTIVITY: clean_reach_connectivity,
    ds.FUTURE_DAMS: clean_future_dams,
    ds.BASIN_UNITS: clean_basin_units,
    ds.RIVER_REACHES: clean_river_reaches,
}


def clean_dataset(name: str, raw: DataFrame) -> DataFrame:
    """Apply the cleaning rule registered for ``name`` (names only if none)."""
    return CLEANERS.get(name, clean_names)(raw)
