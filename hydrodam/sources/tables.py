"""Persistent tables with safe replacement.

A database is a catalog database plus a folder.  Each table lives in
``<location>/<table>/`` as a series of immutable versions
(``v<timestamp>-<id>/``), each a complete Parquet dataset.  A version counts
only once Spark's job commit has written its ``_SUCCESS`` marker, so a job
stopped during a write leaves at most an incomplete folder that nothing ever
reads.  The catalog entry is a view over one version.  Replacing a table writes
a new version first and swaps the view in one step, also when the columns
change, so at any moment the table is there, with either its old or its new
complete contents.

Catalog entries do not outlive a Spark application unless a shared metastore
is configured; ``open_database`` re-registers every table of a database
folder from its newest complete version, so a new application sees the same
tables.  Old versions are left in place for readers that still hold them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from hydrodam.operators.releases import changes
from hydrodam.workspace import exists, list_dir, mkdirs, new_workdir

SUCCESS = "_SUCCESS"


class TableExistsError(RuntimeError):
    pass


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _fq(db: str, table: str) -> str:
    return f"{_quote(db)}.{_quote(table)}"


def _sql_path(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def create_database(spark: SparkSession, db: str, location: str) -> None:
    """Create the catalog database.  Its own folder is ``<location>/_catalog``,
    apart from the table versions, because dropping a database removes its
    folder and must not take the data with it."""
    mkdirs(spark, location)
    catalog_dir = f"{location.rstrip('/')}/_catalog"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(db)} LOCATION '{_sql_path(catalog_dir)}'")


def complete_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Committed version folders of a table, oldest first."""
    return [f"{table_dir}/{name}" for name, is_dir in list_dir(spark, table_dir)
            if is_dir and name.startswith("v") and exists(spark, f"{table_dir}/{name}/{SUCCESS}")]


def current_version(spark: SparkSession, location: str, table: str) -> str | None:
    versions = complete_versions(spark, f"{location.rstrip('/')}/{table}")
    return versions[-1] if versions else None


def point_table(spark: SparkSession, db: str, table: str, path: str) -> None:
    """Let ``db.table`` show a committed version folder from now on."""
    spark.sql(f"CREATE OR REPLACE VIEW {_fq(db, table)} AS SELECT * FROM parquet.{_quote(path)}")


def write_version(df: DataFrame, location: str, table: str) -> str:
    """Write df as a new committed version of ``table``; returns its folder."""
    stamp = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{location.rstrip('/')}/{table}/{stamp}"
    df.write.mode("errorifexists").parquet(path)
    return path


def save_table(df: DataFrame, db: str, table: str, location: str, replace: bool = True) -> str:
    """Materialise df as table ``db.table`` under ``location``.

    ``replace=False`` behaves like CREATE TABLE AS SELECT: it fails with
    TableExistsError, before writing anything, when the table exists.
    ``replace=True`` writes a new version and then re-points the table.
    """
    spark = df.sparkSession
    if not replace and (spark.catalog.tableExists(f"{db}.{table}")
                        or current_version(spark, location, table) is not None):
        raise TableExistsError(f"table {db}.{table} already exists")
    path = write_version(df, location, table)
    point_table(spark, db, table, path)
    return path


def open_database(spark: SparkSession, db: str, location: str) -> list[str]:
    """Register every table found under ``location`` at its newest complete
    version (for a new application); returns the table names."""
    create_database(spark, db, location)
    names = []
    for name, is_dir in list_dir(spark, location):
        if not is_dir or name.startswith((".", "_")):
            continue
        version = current_version(spark, location, name)
        if version is not None:
            point_table(spark, db, name, version)
            names.append(name)
    return names


def take_over(release: DataFrame, db: str, table: str, location: str, key: str) -> DataFrame:
    """Bring a table to a new release and return what changed in it, by ``key`` (see
    ``operators.releases``).  A release without changes leaves the table as it is;
    a table that isn't there yet starts empty."""
    spark = release.sparkSession
    known = spark.catalog.tableExists(f"{db}.{table}")
    old = read_table(spark, db, table) if known else release.limit(0)
    found = f"{new_workdir(spark, 'release-changes')}/{table}"
    changes(old, release, key).write.parquet(found)
    found = spark.read.parquet(found)
    if not known or old.columns != release.columns or not found.isEmpty():
        save_table(release, db, table, location)
    return found


def list_tables(spark: SparkSession, db: str) -> DataFrame:
    return spark.sql(f"SHOW TABLES IN {_quote(db)}").where("NOT isTemporary").selectExpr("tableName AS table_name")


def read_table(spark: SparkSession, db: str, table: str) -> DataFrame:
    return spark.table(_fq(db, table))
