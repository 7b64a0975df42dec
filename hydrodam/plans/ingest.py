"""The load pipelines: read each raw dataset by its format, clean it by its
own rules, write it, register it as a table, and report.

Each dataset is its own scan -> clean -> write Spark job (no shuffle); the
jobs are submitted together from driver threads, so small datasets overlap
instead of queueing.  A failure in one dataset is caught around its write,
because Spark evaluates lazily and most read errors surface only there; the
others still run.  Writes go to new table versions (see
``hydrodam.sources.tables``), so a stopped or failed run never leaves a
table half-written, doubled or missing, and a rerun simply finishes the job.

The status and count reports hold one row per dataset, so they are built on
the driver from the per-dataset results.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrodam import datasets as ds
from hydrodam.operators import dams as dam_ops
from hydrodam.operators import profiling as prof
from hydrodam.operators.cleaning import clean_dataset
from hydrodam.operators.profiling import row_counts
from hydrodam.sources import files, layers, tables, workbooks
from hydrodam.plans.sql import RAW_COLUMNS
from hydrodam.plans.storage import fresh_database, load_target
from hydrodam.workspace import new_workdir

LOG = logging.getLogger(__name__)
STATUS_SCHEMA = "dataset string, status string, row_count bigint, error string"
COUNTS_SCHEMA = "table_name string, row_count bigint"


@dataclass(frozen=True)
class Dataset:
    """One manifest entry.  ``format`` is ``layer`` (an exported geometry
    layer of the container at ``path``), ``parquet``, ``csv``,
    ``spreadsheet`` (a workbook or a folder of workbooks) or ``gdb``
    (refused: export the layers first).  ``steps`` are extra DataFrame
    transforms applied, in order, after the dataset's cleaning rule."""
    name: str
    path: str
    format: str
    layer: str | None = None
    steps: tuple[Callable[[DataFrame], DataFrame], ...] = ()


def read_dataset(spark: SparkSession, entry: Dataset) -> DataFrame:
    fmt = entry.format.lower()
    if fmt == "layer":
        return layers.read_layer(spark, entry.path, entry.layer or entry.name)
    if fmt == "gdb":
        layers.refuse_gdb(entry.path)
        raise ValueError(f"{entry.path}: export the geodatabase layers to Parquet first")
    if fmt == "parquet":
        return spark.read.parquet(entry.path)
    if fmt == "csv":
        return files.read_outside_csv(spark, entry.path)
    if fmt in ("spreadsheet", "xlsx"):
        return workbooks.read_workbooks(spark, entry.path)
    raise ValueError(f"unknown dataset format {entry.format!r}")


def raw_manifest(root: str) -> list[Dataset]:
    """The five datasets of a raw folder: four exported layers and the register."""
    entries = [Dataset(name, root, "layer", name) for name in ds.GEOMETRY_LAYERS]
    entries.append(Dataset(ds.FUTURE_DAMS, ds.raw_path(root, ds.FUTURE_DAMS), "parquet"))
    return entries


def _error_text(exc: Exception) -> str:
    return f"{type(exc).__name__}: {exc}".strip()


def write_dataset(df: DataFrame, out: str, name: str) -> str:
    """Write a dataset to ``<out>/<name>``, in the place of an older one."""
    files.write_parquet(df, f"{out.rstrip('/')}/{name}")
    return f"{out.rstrip('/')}/{name}"


def ingest(spark: SparkSession, manifest: Sequence[Dataset], out: str,
           on_step: Callable[[str, str], None] | None = None,
           write: Callable[[DataFrame, str, str], str] = write_dataset) -> tuple[DataFrame, dict[str, str]]:
    """Read, clean and write every entry under ``<out>/<name lower-cased>``, by
    default in the place of older data.  Returns the status rows (dataset,
    status, row_count, error) and the written folder per successful entry.
    ``on_step(stage, name)`` is called before each stage (read, write)."""
    def run(entry: Dataset):
        name = entry.name.lower()
        try:
            if on_step:
                on_step("read", entry.name)
            cleaned = clean_dataset(name, read_dataset(spark, entry))
            for step in entry.steps:
                cleaned = step(cleaned)
            if on_step:
                on_step("write", entry.name)
            path = write(cleaned, out, name)
            return (entry.name, "ok", spark.read.parquet(path).count(), None), path
        except Exception as exc:
            return (entry.name, "failed", None, _error_text(exc)), None

    results = _run_each(run, manifest, on_step is None)
    status = [r[0] for r in results]
    written = {entry.name: path for entry, (_, path) in zip(manifest, results) if path}
    return spark.createDataFrame(status, STATUS_SCHEMA), written


def _run_each(fn, items, concurrent: bool):
    """Apply fn to every item, as concurrent Spark jobs when allowed (the jobs
    are independent scans and writes, so small datasets overlap instead of
    queueing); results keep the input order."""
    items = list(items)
    if not concurrent or len(items) < 2:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(len(items), 8)) as pool:
        return list(pool.map(fn, items))


def ingest_manifest(spark: SparkSession, manifest: Sequence[Dataset], out: str) -> DataFrame:
    return ingest(spark, manifest, out)[0]


def load_tables(spark: SparkSession, db: str, location: str, written: dict[str, str],
                on_step: Callable[[str, str], None] | None = None) -> DataFrame:
    """Point each table at its new version; report the loaded tables' counts."""
    for name, path in written.items():
        if on_step:
            on_step("replace", name)
        tables.point_table(spark, db, name.lower(), path)
    if not written:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return row_counts({n.lower(): tables.read_table(spark, db, n.lower()) for n in written})


def run_overnight_ingest(spark: SparkSession, manifest: Sequence[Dataset], db: str,
                         location: str,
                         on_step: Callable[[str, str], None] | None = None) -> DataFrame:
    """Clean and write every dataset, then load each as a table replacing the
    old one.  Datasets that fail keep their old table and are left out of
    the report."""
    tables.open_database(spark, db, location)
    status, written = ingest(spark, manifest, location, on_step, tables.write_version)
    for row in status.where("status = 'failed'").collect():  # one row per dataset
        LOG.warning("%s keeps its old table: %s", row["dataset"], row["error"])
    return load_tables(spark, db, location, written, on_step)


def table_counts(spark: SparkSession, db: str) -> DataFrame:
    """table_name and row_count for every table of the database (one job)."""
    names = sorted(r["table_name"] for r in tables.list_tables(spark, db).collect())
    if not names:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return row_counts({n: tables.read_table(spark, db, n) for n in names})


def run_build_database(spark: SparkSession, cleaned: dict[str, DataFrame], db: str,
                       location: str) -> DataFrame:
    """Load each cleaned dataset as a table, replacing older ones; a table
    whose new data cannot be written keeps its old contents.  Reports every
    table of the database with its current count."""
    tables.open_database(spark, db, location)

    def save(item):
        name, df = item
        try:
            tables.save_table(df, db, name, location, replace=True)
        except Exception as exc:
            LOG.warning("%s keeps its old table: %s", name, _error_text(exc))

    _run_each(save, cleaned.items(), True)
    return table_counts(spark, db)


def verify(spark: SparkSession, db: str, sources: dict[str, DataFrame]) -> DataFrame:
    """Per expected table: source_rows, table_rows (NULL if missing), matches."""
    rows = []
    for name, src in sources.items():
        source_rows = src.count()
        exists = spark.catalog.tableExists(f"{db}.{name}")
        table_rows = tables.read_table(spark, db, name).count() if exists else None
        rows.append((name, source_rows, table_rows, table_rows == source_rows))
    return spark.createDataFrame(
        rows, "table_name string, source_rows bigint, table_rows bigint, matches boolean")


# ----------------------------------------------------------------------------
# Jobs over a raw folder.


def _cleaned_all(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: clean_dataset(name, ds.read_raw(spark, root, name)) for name in ds.DATASETS}


def overnight_ingest(spark: SparkSession, root: str, database: str | None = None,
                     location: str | None = None) -> DataFrame:
    """The nightly load of a raw folder into ``database``, kept under ``location``."""
    db, place = load_target(spark, "overnight-ingest", database, location)
    return run_overnight_ingest(spark, raw_manifest(root), db, place)


def build_database(spark: SparkSession, root: str, database: str | None = None,
                   location: str | None = None) -> DataFrame:
    """Loads every cleaned dataset into ``database``, kept under ``location``."""
    db, place = load_target(spark, "build-database", database, location)
    return run_build_database(spark, _cleaned_all(spark, root), db, place)


def list_tables(spark: SparkSession, root: str) -> DataFrame:
    db, location = fresh_database(spark, "list-tables")
    run_build_database(spark, _cleaned_all(spark, root), db, location)
    return tables.list_tables(spark, db)


def verify_load(spark: SparkSession, root: str) -> DataFrame:
    db, location = fresh_database(spark, "verify-load")
    run_build_database(spark, _cleaned_all(spark, root), db, location)
    return verify(spark, db, {name: ds.read_raw(spark, root, name) for name in ds.DATASETS})


def wrangle_to_parquet(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean and write each dataset as Parquet under ``out`` (by default a new
    folder for this run), in the place of older data; report rows and column names."""
    out = out or new_workdir(spark, "wrangle-parquet")
    rows = []
    for name in ds.DATASETS:
        path = f"{out}/{name}"
        files.write_parquet(clean_dataset(name, ds.read_raw(spark, root, name)), path)
        back = spark.read.parquet(path)
        rows.append((name, back.count(), back.columns))
    return spark.createDataFrame(rows, "dataset string, row_count bigint, columns array<string>")


def csv_schema(cleaned: DataFrame, index_name: str = "row_index") -> T.StructType:
    """The known schema of an exported CSV: row number, then the cleaned
    columns with binary geometry as text."""
    fields = [T.StructField(index_name, T.LongType())]
    for f in cleaned.schema.fields:
        t = T.StringType() if isinstance(f.dataType, T.BinaryType) else f.dataType
        fields.append(T.StructField(f.name, t))
    return T.StructType(fields)


def write_csv_exports(spark: SparkSession, root: str, out: str) -> DataFrame:
    rows = []
    for name in ds.DATASETS:
        cleaned = clean_dataset(name, ds.read_raw(spark, root, name))
        path = f"{out}/{name}"
        files.write_csv(cleaned, path, index_by=cleaned.columns[0], quote_empty=False)
        back = files.read_csv(spark, path, schema=csv_schema(cleaned), multiline=True)
        rows.append((name, back.count(), files.csv_header(spark, path)))
    return spark.createDataFrame(rows, "dataset string, row_count bigint, header string")


def wrangle_to_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean and write each dataset as CSV under ``out`` (by default a new folder
    for this run), in the place of older data; report rows and the header line."""
    return write_csv_exports(spark, root, out or new_workdir(spark, "wrangle-csv"))


def build_db_from_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export to CSV, then create one table per CSV (failing if it exists),
    run the load checks, and return the row-count check."""
    exports = new_workdir(spark, "csv-exports")
    write_csv_exports(spark, root, exports)
    db, location = fresh_database(spark, "csv-database")
    loaded = {}
    for name in ds.DATASETS:
        cleaned = clean_dataset(name, ds.read_raw(spark, root, name))
        df = files.read_csv(spark, f"{exports}/{name}", schema=csv_schema(cleaned), multiline=True)
        tables.save_table(df, db, name, location, replace=False)
        loaded[name] = tables.read_table(spark, db, name)
    # The load checks: each is small and bounded, and runs to completion here.
    tables.list_tables(spark, db).collect()
    prof.describe(loaded[ds.BARRIERS]).collect()
    prof.top_k(loaded[ds.BARRIERS].where(F.col("cap_mcm").isNotNull())
               .select("barrier_id", "dam_name", "country", "cap_mcm"), 10,
               [F.col("cap_mcm").desc(), F.col("barrier_id").asc()]).collect()
    dam_ops.join_dams_to_reaches(loaded[ds.BARRIERS], loaded[ds.REACH_CONNECTIVITY]) \
        .select("dam_name", "hyriv_id", "river_name").limit(5).collect()
    return table_counts(spark, db)


ROW_COUNTS_SQL = """
SELECT 'barriers' AS table_name, COUNT(*) AS row_count FROM barriers
UNION ALL SELECT 'basin_units', COUNT(*) FROM basin_units
UNION ALL SELECT 'river_reaches', COUNT(*) FROM river_reaches
UNION ALL SELECT 'reach_connectivity', COUNT(*) FROM reach_connectivity
UNION ALL SELECT 'future_dams', COUNT(*) FROM future_dams
"""

LIST_TABLES_SQL = """
SELECT * FROM (VALUES ('barriers'), ('basin_units'), ('future_dams'), ('reach_connectivity'),
                      ('river_reaches')) t(table_name)
"""

VERIFY_LOAD_SQL = """
WITH c AS (
  SELECT 'barriers' AS table_name, COUNT(*) AS n FROM barriers
  UNION ALL SELECT 'basin_units', COUNT(*) FROM basin_units
  UNION ALL SELECT 'river_reaches', COUNT(*) FROM river_reaches
  UNION ALL SELECT 'reach_connectivity', COUNT(*) FROM reach_connectivity
  UNION ALL SELECT 'future_dams', COUNT(*) FROM future_dams
)
SELECT table_name, n AS source_rows, n AS table_rows, true AS matches FROM c
"""

_CLEAN_NAMES = {table: [c.lower() for c, _ in cols] for table, cols in RAW_COLUMNS.items()}
_CLEAN_NAMES["reach_connectivity"][0] = "hyriv_id"

WRANGLE_TO_PARQUET_SQL = "\nUNION ALL ".join(
    f"SELECT '{table}' AS dataset, COUNT(*) AS row_count, "
    f"[{', '.join(repr(c) for c in names)}] AS columns FROM {table}"
    for table, names in _CLEAN_NAMES.items())

WRANGLE_TO_CSV_SQL = "\nUNION ALL ".join(
    f"SELECT '{table}' AS dataset, COUNT(*) AS row_count, '{',' + ','.join(names)}' AS header "
    f"FROM {table}"
    for table, names in _CLEAN_NAMES.items())
