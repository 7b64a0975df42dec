"""Streaming jobs.

* ``start_register_ingest``: clean each arriving register row and append it
  to a Parquet table through the file sink, whose commit log makes every file
  count exactly once across restarts.
* ``start_dams_by_year`` and ``start_top_dams_groups``: streaming
  aggregations in complete mode.  Their state lives in the checkpoint, and
  every micro-batch publishes a full snapshot of the (small) result to its
  own ``epoch-<id>-<suffix>`` folder; readers take the newest committed
  snapshot.  A replayed batch recomputes the same result from the same
  state, so a second snapshot of one epoch is identical to the first.

``run_to_completion`` drives a query with the available-now trigger: it
processes what has arrived and stops, which is how a scheduled job uses a
stream.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hydrodam.operators.cleaning import clean_barriers, clean_future_dams
from hydrodam.sources.tables import SUCCESS
from hydrodam.workspace import exists, list_dir


# Running sums for each group of the flagship report.
GROUPS = ("dam_name string, country string, joined_rows bigint, max_discharge_ls double, "
          "csi_sum double, csi_count bigint")


def read_arrivals(spark: SparkSession, folder: str, pattern: str, schema,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files matching ``pattern`` that land in ``folder``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_to_completion(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_register_ingest(arrivals: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    return (clean_future_dams(arrivals).writeStream.format("parquet")
            .option("path", table_path).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())


def _snapshot_writer(out: str):
    def write(batch: DataFrame, epoch: int) -> None:
        # A replayed epoch (after a restart) writes a second, identical
        # snapshot beside the first instead of removing it.
        batch.write.mode("errorifexists").parquet(f"{out}/epoch-{epoch:012d}-{uuid.uuid4().hex[:8]}")
    return write


def _start_snapshots(result: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    return (result.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(out))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def latest_snapshot(spark: SparkSession, out: str, schema: str | None = None) -> DataFrame | None:
    """The newest complete snapshot.  If nothing has arrived yet: no rows of
    ``schema``, or None without one."""
    epochs = [n for n, is_dir in list_dir(spark, out)
              if is_dir and n.startswith("epoch-") and exists(spark, f"{out}/{n}/{SUCCESS}")]
    return spark.read.parquet(f"{out}/{epochs[-1]}") if epochs else (
        spark.createDataFrame([], schema) if schema else None)


def start_dams_by_year(arrivals: DataFrame, out: str, checkpoint: str,
                       since: int = 1900) -> StreamingQuery:
    dams = clean_barriers(arrivals)
    counts = (dams.where(F.col("year_dam").isNotNull() & (F.col("year_dam") >= since))
              .groupBy("year_dam").agg(F.count(F.lit(1)).alias("dams")))
    return _start_snapshots(counts, out, checkpoint)


def start_top_dams_groups(arrivals: DataFrame, reach_keys: DataFrame, country: str, out: str,
                          checkpoint: str) -> StreamingQuery:
    """Running per-group partial sums of the flagship for one country.

    ``reach_keys`` is the fixed connectivity layer reduced to one row per key
    (``reach_csi_by_key``); materialise it once before starting, since the
    static side of a stream-static join is evaluated again for every
    micro-batch."""
    dams = clean_barriers(arrivals).where(F.col("country") == F.lit(country))
    per_key = reach_keys
    groups = (dams.where(F.col("hyriv_id").isNotNull())
              .join(per_key, "hyriv_id")
              .groupBy("dam_name", "country")
              .agg(F.sum("reach_rows").alias("joined_rows"),
                   F.max("dis_avg_ls").alias("max_discharge_ls"),
                   F.sum("csi_sum").alias("csi_sum"),
                   F.sum("csi_count").alias("csi_count")))
    return _start_snapshots(groups, out, checkpoint)


def top_from_groups(groups: DataFrame, k: int) -> DataFrame:
    return (groups.select("dam_name", "country", "max_discharge_ls",
                          F.round(F.when(F.col("csi_count") > 0,
                                         F.col("csi_sum") / F.col("csi_count")), 6)
                          .alias("avg_connectivity_index"))
            .orderBy(F.col("max_discharge_ls").desc_nulls_last(), F.col("dam_name").asc_nulls_last())
            .limit(k))
