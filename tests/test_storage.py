import struct

import pytest
from hydrodam.plans import exploration, ingest, storage
from hydrodam.sources import layers, tables
from tests.conftest import check_against_sql, run_sql


def _point(x, y):
    return struct.pack("<BIdd", 1, 1, x, y)


def _ring(pts):
    return struct.pack("<I", len(pts)) + b"".join(struct.pack("<dd", *p) for p in pts)


def test_geometry_jobs(spark, odd):
    dams = storage.dam_geometry_wkt(spark, odd)
    assert dams.count() == spark.read.parquet(f"{odd}/barriers.parquet").count()
    wkts = [r["wkt"] for r in dams.collect()]
    assert all(w is None or w.startswith("POINT (") for w in wkts)
    basins = [r["wkt"] for r in storage.basin_geometry_wkt(spark, odd).collect()]
    assert all(w is None or w.startswith(("POLYGON ((", "MULTIPOLYGON (((")) for w in basins)


def test_layers(spark, odd):
    first = storage.read_layer(spark, odd)
    assert first.columns[0] == "BARRIER_ID" and first.columns[-1] == "Shape"
    raw = spark.read.parquet(f"{odd}/barriers.parquet")
    assert first.exceptAll(raw).count() == 0 and first.count() == raw.count()
    listed = {r["layer_name"]: r for r in storage.list_layers(spark, odd).collect()}
    assert sorted(listed) == ["barriers", "basin_units", "reach_connectivity", "river_reaches"]
    assert listed["barriers"]["field_count"] == 25
    assert listed["river_reaches"]["feature_count"] == spark.read.parquet(
        f"{odd}/river_reaches.parquet").count()
    with pytest.raises(layers.UnexportedGeodatabaseError, match="[Ee]xport"):
        layers.read_layer(spark, "/data/raw/GDW_v1_0.gdb", "GDW_barriers_v1_0")


def test_parquet_round_trip(spark, odd):
    back = storage.parquet_round_trip(spark, odd)
    clean = exploration.clean_barriers(spark, odd)
    assert back.schema == clean.schema
    assert back.count() == clean.count()
    assert back.exceptAll(clean).count() == 0


def test_csv_round_trip(spark, odd):
    back = storage.csv_round_trip(spark, odd)
    check_against_sql(back, "SELECT * FROM future_dams", odd)


def test_tables_create_and_replace(spark, odd):
    created = storage.create_table_as(spark, odd)
    check_against_sql(created, exploration.CLEAN_FUTURE_DAMS_SQL, odd)
    replaced = storage.replace_table(spark, odd)
    clean = exploration.clean_barriers(spark, odd)
    assert replaced.count() == clean.count() and replaced.exceptAll(clean).count() == 0


def test_table_replacement_is_atomic(spark, tmp_path):
    db, location = "atomic_db", str(tmp_path / "db")
    tables.create_database(spark, db, location)
    tables.save_table(spark.range(3), db, "t", location)
    # A partial version left by a stopped write: files but no commit marker.
    partial = f"{location}/t/v99999999999999999999-partial"
    spark.range(100).write.parquet(partial)
    import os
    os.remove(os.path.join(partial, "_SUCCESS"))
    spark.sql(f"DROP DATABASE {db} CASCADE")
    assert tables.open_database(spark, db, location) == ["t"]
    assert tables.read_table(spark, db, "t").count() == 3
    tables.save_table(spark.range(5), db, "t", location)
    assert tables.read_table(spark, db, "t").count() == 5
    with pytest.raises(tables.TableExistsError):
        tables.save_table(spark.range(7), db, "t", location, replace=False)
    assert tables.read_table(spark, db, "t").count() == 5
    other = spark.newSession()
    assert other.table(f"{db}.t").count() == 5


@pytest.mark.parametrize("fn,sql", [("overnight_ingest", "ROW_COUNTS_SQL"),
                                    ("build_database", "ROW_COUNTS_SQL"),
                                    ("list_tables", "LIST_TABLES_SQL"),
                                    ("verify_load", "VERIFY_LOAD_SQL"),
                                    ("build_db_from_csv", "ROW_COUNTS_SQL")])
def test_load_jobs(spark, odd, fn, sql):
    check_against_sql(getattr(ingest, fn)(spark, odd), getattr(ingest, sql), odd)


def test_wrangle_reports(spark, odd):
    _, counts = run_sql(ingest.ROW_COUNTS_SQL, odd)
    counts = dict(counts)
    pq = {r["dataset"]: r for r in ingest.wrangle_to_parquet(spark, odd).collect()}
    assert {k: v["row_count"] for k, v in pq.items()} == counts
    assert pq["future_dams"]["columns"] == ["dam_id", "dam_name", "capacity_mw", "lat_cen",
                                            "lon_cen", "continent", "country", "main_river",
                                            "major_basin", "stage", "year"]
    assert pq["reach_connectivity"]["columns"][0] == "hyriv_id"
    csv = {r["dataset"]: r for r in ingest.wrangle_to_csv(spark, odd).collect()}
    assert {k: v["row_count"] for k, v in csv.items()} == counts
    assert csv["future_dams"]["header"] == ",dam_id,dam_name,capacity_mw,lat_cen,lon_cen," \
                                           "continent,country,main_river,major_basin,stage,year"


def test_ingest_isolates_failures(spark, odd, tmp_path):
    manifest = ingest.raw_manifest(odd) + [
        ingest.Dataset("missing", str(tmp_path / "nope.parquet"), "parquet"),
        ingest.Dataset("gdw", "/data/raw/GDW_v1_0.gdb", "gdb", "GDW_barriers_v1_0")]
    status = {r["dataset"]: r for r in ingest.ingest_manifest(spark, manifest, str(tmp_path / "out")).collect()}
    assert [status[n]["status"] for n in ("barriers", "future_dams")] == ["ok", "ok"]
    assert status["missing"]["status"] == "failed" and status["missing"]["error"]
    assert status["missing"]["row_count"] is None
    assert "xport" in status["gdw"]["error"]


def _wkb_doubles(data):
    """All coordinate doubles of a 2-D WKB (multi)polygon, in stored order."""
    out, pos = [], 0

    def geom():
        nonlocal pos
        order = "<" if data[pos] == 1 else ">"
        (code,) = struct.unpack_from(order + "I", data, pos + 1)
        pos += 5
        if code == 6:
            (n,) = struct.unpack_from(order + "I", data, pos)
            pos += 4
            for _ in range(n):
                geom()
            return
        (rings,) = struct.unpack_from(order + "I", data, pos)
        pos += 4
        for _ in range(rings):
            (n,) = struct.unpack_from(order + "I", data, pos)
            pos += 4
            out.extend(struct.unpack_from(f"{order}{2 * n}d", data, pos))
            pos += 16 * n
    geom()
    return out


def test_basin_wkt_numbers_round_trip(spark, odd):
    import re
    wkt = {r["hybas_id"]: r["wkt"] for r in storage.basin_geometry_wkt(spark, odd).collect()}
    raw = spark.read.parquet(f"{odd}/basin_units.parquet").select("HYBAS_ID", "Shape").collect()
    for hybas_id, shape in raw:
        if shape is None:
            assert wkt[hybas_id] is None
            continue
        text = wkt[hybas_id]
        assert "e" not in text.lower().replace("multipolygon", "").replace("polygon", "")
        numbers = [float(x) for x in re.findall(r"-?[0-9.]+", text)]
        assert numbers == _wkb_doubles(bytes(shape))


def test_describe_and_profile_every_column(spark, odd):
    from hydrodam.plans import quality
    described = {r["column_name"]: r["null_count"] for r in quality.describe_table(spark, odd).collect()}
    clean = exploration.clean_barriers(spark, odd)
    expect = {c: clean.where(clean[c].isNull()).count() for c in clean.columns}
    assert described == expect
    profile = {(r["table_name"], r["column_name"]): (r["nulls"], r["nans"], r["sentinels"])
               for r in quality.sentinel_profile(spark, odd).collect()}
    for table in ("future_dams", "basin_units"):
        df = spark.read.parquet(f"{odd}/{table}.parquet")
        for f in df.schema.fields:
            name = f.name
            t = f.dataType.simpleString()
            nulls = df.where(df[name].isNull()).count()
            nans = df.where(df[name] != df[name]).count() if t == "double" else 0
            if t in ("bigint", "double"):
                marks = df.where(df[name] == -99).count()
            elif t == "string":
                marks = df.where(df[name] == "-99").count()
            else:
                marks = 0
            got = profile[(table, name)]
            assert got[0] == nulls and got[2] == marks, (table, name, got)
            if t == "double":
                from pyspark.sql import functions as F
                assert got[1] == df.where(F.isnan(name)).count()


def test_snake_report_covers_every_column(spark, odd):
    from hydrodam.plans import quality
    rows = quality.clean_names_snake(spark, odd).collect()
    total = sum(len(spark.read.parquet(f"{odd}/{t}.parquet").columns)
                for t in ("barriers", "basin_units", "river_reaches", "reach_connectivity", "future_dams"))
    assert len(rows) == total
    by = {(r["table_name"], r["raw_name"]): r["clean_name"] for r in rows}
    assert by[("basin_units", "ORDER_")] == "order" and by[("future_dams", "CAPACITY_MW")] == "capacity_mw"
    assert by[("barriers", "Shape")] == "shape" and by[("river_reaches", "HYBAS_L12")] == "hybas_l12"


@pytest.mark.parametrize("fn", ["wrangle_to_parquet", "wrangle_to_csv"])
def test_wrangle_reports_match_sql(spark, odd, fn):
    check_against_sql(getattr(ingest, fn)(spark, odd), getattr(ingest, fn.upper() + "_SQL"), odd)


def test_manifest_steps_run_after_cleaning(spark, odd, tmp_path):
    from pyspark.sql import functions as F
    entry = ingest.Dataset("barriers", odd, "layer", "barriers",
                           steps=(lambda df: df.where(F.col("year_dam") > 2000),
                                  lambda df: df.drop("comments")))
    status, written = ingest.ingest(spark, [entry], str(tmp_path / "out"))
    out = spark.read.parquet(written["barriers"])
    assert "comments" not in out.columns and "year_dam" in out.columns
    expect = exploration.clean_barriers(spark, odd).where(F.col("year_dam") > 2000).count()
    assert status.first()["row_count"] == out.count() == expect
