"""Streaming jobs over a raw folder: the raw table file is the arriving data.

Each job runs its stream to completion, then starts it again from the same
checkpoint, as a restarted nightly job would, and returns the published
result; the restart must neither lose nor repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrodam import datasets as ds
from hydrodam.operators.dams import reach_csi_by_key
from hydrodam.plans.common import cleaned
from hydrodam.plans.flagship import FLAGSHIP_COUNTRY, FLAGSHIP_K
from hydrodam.plans.storage import fresh_database
from hydrodam.streaming import jobs
from hydrodam.workspace import is_dir, new_workdir


def stream_session(spark: SparkSession, partitions: int | None = None) -> SparkSession:
    """A child session for a stateful stream, with the parent's settings.  A
    streaming aggregation keeps one state store per shuffle partition, fixed
    when its checkpoint is created; the joins before it use the same number.
    ``partitions`` sets another one than the session has."""
    child = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            child.conf.set(key, value)
    if partitions:
        child.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return child


def _arrivals(spark: SparkSession, root: str, name: str) -> DataFrame:
    """New files of a table: in its own folder, or the one file it consists of."""
    schema, path = ds.read_raw(spark, root, name).schema, ds.raw_path(root, name)
    if is_dir(spark, path):
        return jobs.read_arrivals(spark, path, "*.parquet", schema)
    return jobs.read_arrivals(spark, root, f"{name}.parquet", schema)


def stream_register_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Append cleaned register rows to a persistent table as files arrive.

    The table is a catalog table over the stream's file-sink folder, whose
    commit log lists exactly the files of completed micro-batches."""
    db, work = fresh_database(spark, "stream-register")
    table, checkpoint = f"{work}/future_dams", f"{work}/_checkpoint"
    for _run in range(2):
        jobs.run_to_completion(jobs.start_register_ingest(
            _arrivals(spark, root, ds.FUTURE_DAMS), table, checkpoint))
    spark.catalog.createTable(f"{db}.{ds.FUTURE_DAMS}", path=table, source="parquet")
    return spark.table(f"`{db}`.`{ds.FUTURE_DAMS}`")


def stream_dams_by_year(spark: SparkSession, root: str) -> DataFrame:
    work = new_workdir(spark, "stream-dams-by-year")
    out, checkpoint = f"{work}/snapshots", f"{work}/_checkpoint"
    stream = stream_session(spark)
    for _run in range(2):
        jobs.run_to_completion(jobs.start_dams_by_year(
            _arrivals(stream, root, ds.BARRIERS), out, checkpoint))
    return jobs.latest_snapshot(spark, out, "year_dam bigint, dams bigint")


def stream_top_dams_connectivity(spark: SparkSession, root: str,
                                 country: str = FLAGSHIP_COUNTRY, k: int = FLAGSHIP_K) -> DataFrame:
    work = new_workdir(spark, "stream-top-dams")
    out, checkpoint = f"{work}/snapshots", f"{work}/_checkpoint"
    reach_keys_path = f"{work}/reach_keys"
    reach_csi_by_key(cleaned(spark, root, ds.REACH_CONNECTIVITY)).write.parquet(reach_keys_path)
    stream = stream_session(spark)
    reach_keys = stream.read.parquet(reach_keys_path)
    for _run in range(2):
        jobs.run_to_completion(jobs.start_top_dams_groups(
            _arrivals(stream, root, ds.BARRIERS), reach_keys, country, out, checkpoint))
    return jobs.top_from_groups(jobs.latest_snapshot(spark, out, jobs.GROUPS), k)
