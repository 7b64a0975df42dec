"""Edge cases of the cleaning, joining, ordering and set rules, on small
made-up rows."""

import datetime
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hydrodam.functions.sentinels import null_sentinels, to_string
from hydrodam.operators import dams as dam_ops
from hydrodam.operators.profiling import key_overlap


def test_numeric_markers(spark):
    df = spark.createDataFrame([(-99.0, -99), (float("nan"), -999), (-999.0, 0), (0.0, None)],
                               "x double, n long")
    out = null_sentinels(df)
    assert out.schema == df.schema
    rows = out.collect()
    assert [r["x"] for r in rows] == [None, None, -999.0, 0.0]
    assert [r["n"] for r in rows] == [None, -999, 0, None]


def test_text_markers_and_untouched_types(spark):
    df = spark.createDataFrame(
        [("-99", b"-99", datetime.date(2020, 1, 1), [-99], "-99"),
         ("-99.0", None, None, None, "x"), (" -99", None, None, None, None), ("abc", None, None, None, None)],
        "t string, b binary, d date, a array<int>, keep string")
    rows = null_sentinels(df, exclude=["keep"]).collect()
    assert [r["t"] for r in rows] == [None, "-99.0", " -99", "abc"]
    assert bytes(rows[0]["b"]) == b"-99" and rows[0]["a"] == [-99] and rows[0]["keep"] == "-99"


def test_string_cast(spark):
    df = spark.createDataFrame([(12,), (None,)], "v long")
    assert [r["v"] for r in to_string(df, "v").collect()] == ["12", None]
    assert [r["v"] for r in to_string(df, "v", null_as="nan").collect()] == ["12", "nan"]


def test_flagship_grain_and_order(spark):
    dams = spark.createDataFrame(
        [(1, "A", "T", 10.0, 100), (2, "A", "T", 30.0, 200), (3, "B", "T", 50.0, None),
         (4, "C", "T", 50.0, 999), (5, "D", "T", 20.0, 100), (6, "E", "T", 20.0, 100),
         (7, None, "T", 20.0, 100), (8, "F", "T", None, 100)],
        "barrier_id long, dam_name string, country string, dis_avg_ls double, hyriv_id long")
    reaches = spark.createDataFrame([(100, 40.0), (200, 80.0)], "hyriv_id long, csi double")
    rows = [tuple(r) for r in dam_ops.top_dams_connectivity(dams, reaches, "T", 10).collect()]
    # B (NULL key) and C (unknown key) drop out; ties by name with NULL last; NULL discharge last.
    assert rows == [("A", "T", 30.0, 60.0), ("D", "T", 20.0, 40.0), ("E", "T", 20.0, 40.0),
                    (None, "T", 20.0, 40.0), ("F", "T", None, 40.0)]


def test_intersection_semantics(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "v long")
    b = spark.createDataFrame([(1,), (3,), (None,)], "v long")
    assert key_overlap(a, "v", b, "v").first()[0] == 2


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), st.sampled_from([-99.0, -99.5, 0.0, 1.5, float("nan")])),
                          st.one_of(st.none(), st.sampled_from(["-99", "-99.0", " -99", "x", ""])),
                          st.one_of(st.none(), st.sampled_from([-99, -999, 7]))),
                min_size=1, max_size=30),
       st.integers(min_value=1, max_value=5))
def test_cleaning_properties(spark, rows, parts):
    df = spark.createDataFrame(rows, "x double, t string, n long").repartition(parts)
    once = null_sentinels(df)
    twice = null_sentinels(once)
    assert once.schema == df.schema
    a, b = once.collect(), twice.collect()
    assert len(a) == len(rows) and sorted(map(repr, a)) == sorted(map(repr, b))
    for r in a:
        assert r["x"] is None or (not math.isnan(r["x"]) and r["x"] != -99.0)
        assert r["t"] != "-99" and r["n"] != -99


def test_summary_ignores_partitioning(spark, odd):
    from hydrodam.plans.common import cleaned
    dams = cleaned(spark, odd, "barriers")
    reaches = cleaned(spark, odd, "reach_connectivity")
    base = sorted(map(repr, dam_ops.dam_group_summary(dams, reaches).collect()))
    for n in (1, 3, 11):
        moved = dam_ops.dam_group_summary(dams.repartition(n), reaches.repartition(n + 1))
        assert sorted(map(repr, moved.collect())) == base
