"""The raw datasets of the dam database and how to find them.

A raw root folder holds one Parquet dataset per table, named
``<table>.parquet``.  The four geometry layers carry their geometry as
little-endian WKB in a binary column ``Shape``; the register comes from a
spreadsheet and has no geometry; ``register_sites`` gives surveyed positions
of register dams and is read by the planning reports only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Dataset names, the key column each is identified by, and its source format.
BARRIERS = "barriers"
REACH_CONNECTIVITY = "reach_connectivity"
RIVER_REACHES = "river_reaches"
BASIN_UNITS = "basin_units"
FUTURE_DAMS = "future_dams"
REGISTER_SITES = "register_sites"

DATASETS = (BARRIERS, BASIN_UNITS, RIVER_REACHES, REACH_CONNECTIVITY, FUTURE_DAMS)
GEOMETRY_LAYERS = (BARRIERS, BASIN_UNITS, REACH_CONNECTIVITY, RIVER_REACHES)
GEOMETRY_COLUMN = "Shape"


def raw_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw dataset exactly as stored."""
    return spark.read.parquet(raw_path(root, name))
