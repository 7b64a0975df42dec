"""GeoParquet exports: rows, footers and coordinate systems.  The layers are made up."""

import json
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hydrodam.plans.storage import export_geoparquet
from hydrodam.sources import files, geoparquet, layers

EPSG_3035 = {"type": "ProjectedCRS", "name": "ETRS89-extended / LAEA Europe", "id": {"authority": "EPSG", "code": 3035}}


def point(x, y, z=None):
    return struct.pack("<BI2d", 1, 1, x, y) if z is None else struct.pack("<BI3d", 1, 1001, x, y, z)


def polygon(*ring):
    return struct.pack(f"<BIII{2 * len(ring)}d", 1, 3, 1, len(ring), *(v for p in ring for v in p))


def footers(path):
    return [json.loads(pq.read_metadata(f).metadata[b"geo"]) for f in sorted(path.glob("part-*.parquet"))]


def test_files_are_valid_alone_and_replace_older_ones(spark, tmp_path):
    path = tmp_path / "layer"
    rows = [(1, point(190.5, -3.0)), (1, point(190.5, -3.0)), (2, None), (3, point(1.0, 2.0, 9.0)),
            (4, polygon((0.0, 0.0), (5.0, 0.0), (5.0, 60.0), (0.0, 0.0))), (None, point(float("nan"), float("nan")))]
    geoparquet.write_geoparquet(spark.createDataFrame(rows[:1], "id long, shape binary"), str(path))
    geoparquet.write_geoparquet(spark.createDataFrame(rows, "id long, shape binary").repartition(3), str(path))
    got = [(r.id, r.shape and bytes(r.shape)) for r in spark.read.parquet(str(path)).collect()]
    assert sorted(got, key=repr) == sorted(rows, key=repr)
    stated = footers(path)
    assert len(stated) == 3 and all(s["primary_column"] == "shape" and s["columns"]["shape"]["encoding"] == "WKB" for s in stated)
    report = geoparquet.describe_geoparquet(spark, str(path)).collect()
    assert [tuple(r) for r in report] == [(6, "OGC:CRS84", ["Point", "Point Z", "Polygon"], 0.0, -3.0, 190.5, 60.0)]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_layers_without_shapes(spark, tmp_path, rows):
    path = str(tmp_path / "layer")
    geoparquet.write_geoparquet(spark.createDataFrame(rows, "id long, shape binary"), path)
    assert spark.read.parquet(path).dtypes == [("id", "bigint"), ("shape", "binary")]
    assert tuple(geoparquet.describe_geoparquet(spark, path).head()) == (len(rows), "OGC:CRS84", [], None, None, None, None)


def test_stated_coordinate_system_survives_cleaning_and_files(spark, tmp_path):
    geo = {"version": "1.1.0", "primary_column": "Shape", "columns": {"Shape": {"encoding": "WKB", "geometry_types": [], "crs": EPSG_3035}}}
    for name, key in (("barriers", "BARRIER_ID"), ("basin_units", "HYBAS_ID"), ("river_reaches", "HYRIV_ID"), ("reach_connectivity", "REACH_ID")):
        table = pa.table({key: [1, 2], "Shape": pa.array([point(4e6, 3e6), None], pa.binary())})
        stated = {"geo": json.dumps(geo)} if name != "river_reaches" else {}
        pq.write_table(table.replace_schema_metadata(stated), tmp_path / f"{name}.parquet")
    got = {r.dataset: (r.row_count, r.crs, r.xmin) for r in export_geoparquet(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert got == {name: (2, "OGC:CRS84" if name == "river_reaches" else "EPSG:3035", 4e6)
                   for name in ("barriers", "basin_units", "river_reaches", "reach_connectivity")}
    layer = layers.read_layer(spark, str(tmp_path), "barriers")
    files.write_parquet(layer, f"{tmp_path}/copy")
    assert layers.coordinate_system(files.read_parquet(spark, f"{tmp_path}/copy"), "Shape") == EPSG_3035
    assert layers.read_layer(spark, f"{tmp_path}/out", "barriers", "shape").schema["shape"].metadata
