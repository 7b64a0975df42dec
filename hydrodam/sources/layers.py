"""Exported geometry layers.

A container is a folder of exported layers, one Parquet dataset per layer
(``<layer>.parquet`` or ``<layer>/``), each with attributes and a binary WKB
geometry column (``Shape``).  File geodatabases (``.gdb``) are a proprietary
binary format with no Spark reader; their layers must be exported to Parquet
first (for example with GDAL's ``ogr2ogr -f Parquet``).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrodam.workspace import is_dir, list_dir

GEOMETRY = "Shape"
CRS = "crs"  # in a geometry column's metadata: its coordinate system, as PROJJSON


class UnexportedGeodatabaseError(ValueError):
    pass


def refuse_gdb(path: str) -> None:
    if any(part.lower().endswith(".gdb") for part in path.rstrip("/").split("/")):
        raise UnexportedGeodatabaseError(
            f"{path} is a file geodatabase; Spark cannot read .gdb files directly. "
            "Export its layers to Parquet first (one dataset per layer, geometry as WKB), "
            "then point read_layer at the folder of exported layers.")


def _layer_paths(spark: SparkSession, root: str) -> dict[str, str]:
    out = {}
    for name, _is_dir in list_dir(spark, root):
        if name.startswith((".", "_")):
            continue
        layer = name[:-len(".parquet")] if name.endswith(".parquet") else name
        out[layer] = f"{root.rstrip('/')}/{name}"
    return out


def _is_geometry_layer(schema: T.StructType, geometry: str) -> bool:
    return any(f.name == geometry and isinstance(f.dataType, T.BinaryType) for f in schema.fields)


def layers(spark: SparkSession, root: str, geometry: str = GEOMETRY) -> dict[str, str]:
    """Layer name to dataset path, for every dataset with a WKB geometry column.
    A dataset that cannot be read is an error, not a missing layer."""
    refuse_gdb(root)
    found = {}
    for layer, path in sorted(_layer_paths(spark, root).items()):
        if _is_geometry_layer(spark.read.parquet(path).schema, geometry):
            found[layer] = path
    return found


def footer_entry(spark: SparkSession, path: str, key: str) -> str | None:
    """A key-value entry in the footer of a Parquet dataset, told by its first file."""
    hadoop, conf = spark.sparkContext._jvm.org.apache, spark.sparkContext._jsc.hadoopConfiguration()
    if is_dir(spark, path):
        files = [name for name, folder in list_dir(spark, path) if not folder and not name.startswith((".", "_"))]
        if not files:
            return None
        path = f"{path.rstrip('/')}/{files[0]}"
    source = hadoop.parquet.hadoop.util.HadoopInputFile.fromPath(hadoop.hadoop.fs.Path(path), conf)
    reader = hadoop.parquet.hadoop.ParquetFileReader.open(source)
    try:
        return reader.getFooter().getFileMetaData().getKeyValueMetaData().get(key)
    finally:
        reader.close()


def with_coordinate_system(df: DataFrame, path: str, geometry: str = GEOMETRY) -> DataFrame:
    """Notes the coordinate system that the files of ``path`` state for the geometry
    column in the column's metadata.  There it survives selecting, renaming and
    Spark's own Parquet files.  Nothing changes if they state none."""
    stated = json.loads(footer_entry(df.sparkSession, path, "geo") or "{}")
    crs = stated.get("columns", {}).get(geometry, {}).get("crs")
    return df.withMetadata(geometry, {CRS: json.dumps(crs)}) if crs else df


def coordinate_system(df: DataFrame, geometry: str) -> dict | None:
    """The coordinate system noted for a geometry column, if any."""
    noted = df.schema[geometry].metadata.get(CRS)
    return json.loads(noted) if noted else None


def read_layer(spark: SparkSession, root: str, layer: str | None = None,
               geometry: str = GEOMETRY) -> DataFrame:
    """Read one layer exactly as stored, with its coordinate system noted; the first
    layer by name if none is given."""
    refuse_gdb(root)
    if layer is None:
        available = layers(spark, root, geometry)
        if not available:
            raise FileNotFoundError(f"no geometry layers found in {root}")
        layer = sorted(available)[0]
    paths = _layer_paths(spark, root)
    if layer not in paths:
        raise FileNotFoundError(f"layer {layer!r} not found in {root}")
    df = spark.read.parquet(paths[layer])
    return with_coordinate_system(df, paths[layer], geometry) if _is_geometry_layer(df.schema, geometry) else df


def list_layers(spark: SparkSession, root: str, geometry: str = GEOMETRY) -> DataFrame:
    """One row per layer: layer_name, feature_count and field_count (columns
    other than the geometry)."""
    parts = []
    for layer, path in layers(spark, root, geometry).items():
        df = spark.read.parquet(path)
        fields = sum(1 for c in df.columns if c != geometry)
        parts.append(df.agg(F.count(F.lit(1)).alias("feature_count")).select(
            F.lit(layer).alias("layer_name"), F.col("feature_count").cast("bigint"),
            F.lit(fields).cast("int").alias("field_count")))
    if not parts:
        return spark.createDataFrame([], "layer_name string, feature_count bigint, field_count int")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
