"""Reading layers, rendering geometry, and writing and reloading files and
tables, each as a job over the raw tables."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrodam import datasets as ds
from hydrodam.functions.geometry import wkb_to_wkt
from hydrodam.operators.cleaning import clean_dataset
from hydrodam.plans.common import cleaned, raw
from hydrodam.sources import files, geoparquet, layers, tables
from hydrodam.workspace import new_workdir


def read_layer(spark: SparkSession, root: str) -> DataFrame:
    """The first exported layer of the container, by name."""
    return layers.read_layer(spark, root)


def list_layers(spark: SparkSession, root: str) -> DataFrame:
    return layers.list_layers(spark, root)


def dam_geometry_wkt(spark: SparkSession, root: str) -> DataFrame:
    dams = cleaned(spark, root, ds.BARRIERS)
    return dams.select("barrier_id", wkb_to_wkt(F.col("shape")).alias("wkt"))


def basin_geometry_wkt(spark: SparkSession, root: str) -> DataFrame:
    basins = cleaned(spark, root, ds.BASIN_UNITS)
    return basins.select("hybas_id", wkb_to_wkt(F.col("shape")).alias("wkt"))


def parquet_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned dam layer twice to one folder; the second write
    replaces the first; read it back."""
    path = f"{new_workdir(spark, 'parquet-round-trip')}/barriers"
    dams = cleaned(spark, root, ds.BARRIERS)
    files.write_parquet(dams, path)
    files.write_parquet(dams, path)
    return files.read_parquet(spark, path)


def export_geoparquet(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the cleaned geometry layers for map tools, each in the place of an older
    export, and report what the written files state.  Without ``out`` they go to a
    new folder under the shared checkpoint folder."""
    out = (out or new_workdir(spark, "geoparquet")).rstrip("/")
    reports = []
    for name in ds.GEOMETRY_LAYERS:
        layer = clean_dataset(name, layers.read_layer(spark, root, name))
        geoparquet.write_geoparquet(layer, f"{out}/{name}", ds.GEOMETRY_COLUMN.lower())
        reports.append(geoparquet.describe_geoparquet(spark, f"{out}/{name}").select(F.lit(name).alias("dataset"), "*"))
    return reduce(DataFrame.unionByName, reports)


def csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw register as CSV and read it back with its known schema."""
    register = raw(spark, root, ds.FUTURE_DAMS)
    path = f"{new_workdir(spark, 'csv-round-trip')}/future_dams"
    files.write_csv(register, path)
    return files.read_csv(spark, path, schema=register.schema, multiline=True)


def load_target(spark: SparkSession, purpose: str, database: str | None,
                location: str | None) -> tuple[str, str]:
    """The database a load goes to: the caller's, with the tables that its folder
    already has, or a new one."""
    if bool(database) != bool(location):
        raise ValueError("give both the database and its location, or neither")
    if not database:
        return fresh_database(spark, purpose)
    tables.open_database(spark, database, location)
    return database, location


def fresh_database(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """A new, empty catalog database with its own folder: (name, location)."""
    location = new_workdir(spark, purpose)
    db = f"dams_{uuid.uuid4().hex[:10]}"
    tables.create_database(spark, db, location)
    return db, location


def create_table_as(spark: SparkSession, root: str) -> DataFrame:
    """Create the register table; a second create fails and changes nothing."""
    db, location = fresh_database(spark, "create-table-as")
    register = cleaned(spark, root, ds.FUTURE_DAMS)
    tables.save_table(register, db, ds.FUTURE_DAMS, location, replace=False)
    try:
        tables.save_table(register, db, ds.FUTURE_DAMS, location, replace=False)
    except tables.TableExistsError:
        pass
    else:
        raise RuntimeError("creating an existing table did not fail")
    return tables.read_table(spark, db, ds.FUTURE_DAMS)


def replace_table(spark: SparkSession, root: str) -> DataFrame:
    """Load the cleaned dam layer twice into one table; the second replaces
    the first.  The result is read through a re-registered catalog entry, as
    a new application would see it."""
    db, location = fresh_database(spark, "replace-table")
    dams = cleaned(spark, root, ds.BARRIERS)
    tables.save_table(dams, db, ds.BARRIERS, location, replace=True)
    tables.save_table(dams, db, ds.BARRIERS, location, replace=True)
    tables.open_database(spark, db, location)
    return tables.read_table(spark, db, ds.BARRIERS)


LIST_LAYERS_SQL = """
SELECT 'barriers' AS layer_name, COUNT(*) AS feature_count, CAST(25 AS INTEGER) AS field_count FROM barriers
UNION ALL SELECT 'basin_units', COUNT(*), CAST(17 AS INTEGER) FROM basin_units
UNION ALL SELECT 'reach_connectivity', COUNT(*), CAST(17 AS INTEGER) FROM reach_connectivity
UNION ALL SELECT 'river_reaches', COUNT(*), CAST(19 AS INTEGER) FROM river_reaches
"""
