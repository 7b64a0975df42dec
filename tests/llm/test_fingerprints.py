"""Recovered differences against sets, and likeness, on texts made up here."""

import random

from pyspark.sql import functions as F

from hydrodam.llm import fingerprints as fp


def test_peeling_recovers_the_difference(spark):
    rng = random.Random(9)
    rows = []
    for i in range(60):
        both = [rng.getrandbits(63) - 2**62 for _ in range(rng.randrange(30))]
        sides = [[rng.getrandbits(63) - 2**62 for _ in range(rng.randrange(6))] for _ in range(2)]
        rows.append((i, both + sides[0], both + sides[1], sides[0], sides[1]))
    df = spark.createDataFrame(rows, "id int, a array<long>, b array<long>, x array<long>, y array<long>")
    got = df.select("x", "y", fp.peel(fp.subtract(fp.table(F.col("a"), 96), fp.table(F.col("b"), 96)), 96).alias("p")).collect()
    assert all(r.p["rest"] == 0 for r in got)
    assert all({(c["n"], c["key"]) for c in r.p["found"]} == {(1, k) for k in r.x} | {(-1, k) for k in r.y} for r in got)


def test_likeness(spark):
    lines = [f"line {i} of a text made up here" for i in range(40)]
    texts = [(1, "\n".join(lines), "\n".join(lines)), (2, "\n".join(lines), "\n".join(lines[:20])), (3, None, ""),
             (4, "a b", "c d"), (5, "", "x"), (6, "word " * 9000, "word " * 9000)]
    df = spark.createDataFrame(texts, "id int, own string, other string")
    got = {r.id: r for r in fp.compare(df, "own", ["other"], ["id"]).collect()}
    assert [got[i].near_other for i in range(1, 7)] == [1.0, 0.5, 1.0, 0.0, 0.0, 1.0]
    assert all((r.own_fingerprint == r.other_fingerprint) == (r.near_other == 1.0) for r in got.values())
    assert fp.compare(df.limit(0), "own", ["other"], ["id"]).count() == 0


def test_likeness_of_texts_with_short_lines(spark):
    rng = random.Random(4)  # numbers made up for the test
    own, other = ([f"{rng.getrandbits(60):020d}" for _ in range(1500)] for _ in range(2))
    texts = [(1, "\n".join(own), "\n".join(other)), (2, "\n".join(own), "\n".join(own[:750] + other[:750]))]
    df = spark.createDataFrame(texts, "id int, own string, other string")
    got = {r.id: r.near_other for r in fp.compare(df, "own", ["other"], ["id"]).collect()}
    assert got == {1: 0.0, 2: 750 / 2250}


def test_differences_too_large_for_any_table(spark):
    df = spark.createDataFrame([(list(range(900)), list(range(500, 1600)))], "a array<long>, b array<long>")
    a, b = F.col("a"), F.col("b")
    assert df.select(fp.differing(a, b, fp.subtract(fp.table(a), fp.table(b)))).head()[0] == 1200


def test_digests_of_a_lot_use_all_cells(spark):
    keys = spark.range(8000).select(F.xxhash64("id").alias("key"))
    lots = keys.groupBy(fp.lot(F.col("key"), F.lit(16)).alias("lot")).agg(F.collect_list("key").alias("keys"))
    got = lots.select(F.size(F.filter(fp.table(F.col("keys"), 96), lambda c: c["n"] > 0)).alias("used")).collect()
    assert [r.used for r in got] == [96] * 16
