"""Linking register entries to dam-layer records by name and country.

The register has no key to the dam layer.  Names and countries are
normalised (Unicode NFC, outer white space trimmed, inner runs collapsed to
one space, full case folding) so that case and spacing do not matter while
accents still do; entries then match on equal normalised (name, country).
Each side is reduced to distinct (id, name, country) first, so copied rows do
not multiply the join, and only distinct names are normalised, since that runs
Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrodam.functions.text import normalise_text


def _keys(df: DataFrame, id_col: str) -> DataFrame:
    rows = df.select(id_col, "dam_name", "country").where("dam_name IS NOT NULL AND country IS NOT NULL").distinct()
    plain = (rows.select("dam_name", "country").distinct()
             .withColumns({"_name": normalise_text(F.col("dam_name")), "_country": normalise_text(F.col("country"))}))
    keyed = rows.join(plain, ["dam_name", "country"]).select(id_col, "_name", "_country")
    return (keyed.where(F.col("_name").isNotNull() & (F.col("_name") != "")
                        & (F.col("_name") != "-99") & F.col("_country").isNotNull())
            .distinct())


def match_by_name(register: DataFrame, dams: DataFrame) -> DataFrame:
    """Distinct (dam_id, barrier_id) pairs with equal normalised name and country."""
    return (_keys(register, "dam_id").join(_keys(dams, "barrier_id"), ["_name", "_country"])
            .select("dam_id", "barrier_id").distinct())
