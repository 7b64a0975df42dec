"""GeoParquet files, which map tools open with geometry and coordinate system.

Each file states the geometry column, its encoding, types, bounds and coordinate
system in its own footer.  Spark's Parquet writer can't add to a footer, so every
task writes the rows of its partition with Arrow.  A task writes under a hidden
name and renames the file when it is complete; a repeated task puts the same rows
in the same place.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from hydrodam.functions.geometry import point_lists, shape_type
from hydrodam.sources.files import replace_folder
from hydrodam.sources.layers import coordinate_system
from hydrodam.workspace import mkdirs, qualified

VERSION = "1.1.0"
DEFAULT_CRS = "OGC:CRS84"  # longitude and latitude, where a file states nothing else
ROW_GROUP_BYTES = 64 << 20


class Shapes:
    """The types and bounds of the geometries seen so far."""

    def __init__(self) -> None:
        self.types: set[str] = set()
        self.low, self.high = np.full(2, np.inf), np.full(2, -np.inf)

    def add(self, column: pa.Array) -> None:
        for value in column.drop_null():
            data = value.as_py()
            self.types.add(shape_type(data))
            for _, points in point_lists(data):
                points = points[np.isfinite(points).all(axis=1)]  # an empty point is NaN
                if len(points):
                    self.low, self.high = np.minimum(self.low, points.min(axis=0)), np.maximum(self.high, points.max(axis=0))

    def footer(self, geometry: str, crs: dict | None) -> str:
        column = {"encoding": "WKB", "geometry_types": sorted(self.types)}
        if np.isfinite(self.low).all():
            column["bbox"] = [*self.low.tolist(), *self.high.tolist()]
        if crs:
            column["crs"] = crs
        return json.dumps({"version": VERSION, "primary_column": geometry, "columns": {geometry: column}})


def write_file(uri: str, batches: Iterator[pa.RecordBatch], schema: pa.Schema, geometry: str, crs: dict | None,
               attempt: int = 0) -> int:
    """Writes one complete file and returns its number of rows."""
    files, path = fs.FileSystem.from_uri(uri)
    folder, _, name = path.rpartition("/")
    hidden, shapes, rows, waiting = f"{folder}/.{name}.{attempt}", Shapes(), 0, []
    with pq.ParquetWriter(hidden, schema, filesystem=files, compression="snappy") as writer:
        def flush() -> None:
            if waiting:
                writer.write_table(pa.Table.from_batches(waiting).cast(schema))
                waiting.clear()

        for batch in batches:
            shapes.add(batch.column(geometry))
            rows += batch.num_rows
            waiting.append(batch)
            if sum(b.nbytes for b in waiting) >= ROW_GROUP_BYTES:
                flush()
        flush()
        writer.add_key_value_metadata({"geo": shapes.footer(geometry, crs)})
    files.move(hidden, path)
    return rows


def write_geoparquet(df: DataFrame, path: str, geometry: str = "shape") -> None:
    """Writes a layer with WKB geometry in the place of an older one, one file for
    each partition.  The coordinate system is the one noted for the geometry column
    (see ``layers.with_coordinate_system``), else longitude and latitude."""
    spark, schema, crs = df.sparkSession, to_arrow_schema(df.schema), coordinate_system(df, geometry)

    def write(folder: str) -> None:
        mkdirs(spark, folder)
        target = qualified(spark, folder)

        def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            task = TaskContext.get()
            uri = f"{target}/part-{task.partitionId():05d}.parquet"
            rows = write_file(uri, batches, schema, geometry, crs, task.taskAttemptId())
            yield pa.RecordBatch.from_pydict({"rows": [rows]})

        if df.mapInArrow(write_part, "rows long").agg(F.count("*")).head()[0] == 0:  # no partitions at all
            write_file(f"{target}/part-00000.parquet", iter(()), schema, geometry, crs)

    replace_folder(spark, path, write)


def crs_name(crs: dict | None) -> str:
    """A coordinate system as authority and code, or by its name if it has none."""
    if not crs:
        return DEFAULT_CRS
    return f"{crs['id']['authority']}:{crs['id']['code']}" if "id" in crs else crs.get("name", "unknown")


STATED = "row_count long, crs string, geometry_types array<string>, xmin double, ymin double, xmax double, ymax double"


def describe_geoparquet(spark: SparkSession, path: str) -> DataFrame:
    """One row on what the files of a dataset state: rows, coordinate system, the
    geometry types that occur, and the bounds.  Only footers are read."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for uri in batch.column("uri").to_pylist():
                files, name = fs.FileSystem.from_uri(uri)
                with files.open_input_file(name) as source:
                    footer = pq.read_metadata(source)
                geo = json.loads(footer.metadata[b"geo"])
                column = geo["columns"][geo["primary_column"]]
                bounds = column.get("bbox", [None] * 4)
                half = len(bounds) // 2  # bounds can hold heights as well
                rows.append((footer.num_rows, crs_name(column.get("crs")), column["geometry_types"],
                             *bounds[:2], *bounds[half:half + 2]))
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(
                zip(*rows), [pa.int64(), pa.string(), pa.list_(pa.string()), *[pa.float64()] * 4])],
                names=["row_count", "crs", "geometry_types", "xmin", "ymin", "xmax", "ymax"])

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
             .select(F.regexp_replace("path", "^file:/+", "file:///").alias("uri")))
    return files.mapInArrow(read, STATED).agg(
        F.sum("row_count").alias("row_count"), F.max("crs").alias("crs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("geometry_types")))).alias("geometry_types"),
        F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"), F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"))
