"""Nearest vectors and hard negatives against brute force, on vectors made up here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydrodam.llm import blocks, hard_negatives, nearest

ODD = [None, [0.0] * 12, [math.nan] + [1.0] * 11, [None] + [1.0] * 11, [math.inf] + [1.0] * 11]


def made_up(seed, count=900):
    """Clustered vectors, some short ones, and one that half a hundred rows share."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(30, 12))
    data = [[*map(float, centres[i % 30] + rng.normal(size=12) * rng.choice([0.1, 0.5]))] for i in range(count)]
    return data + [data[3]] * 50 + [[1.0, 2.0], [1.0], []] + ODD


def test_finds_nearly_all_nearest(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BUCKET", 60)
    monkeypatch.setattr(nearest, "SAMPLE", 300)
    for name in ("ROWS", "QUERIES"):
        monkeypatch.setattr(blocks, name, 64)
    data = made_up(1)
    given = spark.createDataFrame([(i, v, 0) for i, v in enumerate(data)], "vec_id long, embedding array<double>, id int").repartition(5)
    got = {}
    for r in nearest.nearest(given, F.col("vec_id") % 3 == 0).collect():
        got.setdefault(r.query, []).append((r.rank, r.id, r.score))

    usable = [i for i, v in enumerate(data) if v and None not in v and all(map(math.isfinite, v)) and any(v)]
    whole = {i: np.pad(data[i], (0, 12 - len(data[i]))) for i in usable}
    assert got.keys() == {i for i in usable if i % 3 == 0}
    hits = 0
    for query, found in got.items():
        found.sort()
        assert [rank for rank, *_ in found] == list(range(1, 21)) and query not in {i for _, i, _ in found}
        assert all(abs(score - whole[query] @ whole[i]) < 1e-9 for _, i, score in found)
        assert [(-s, i) for _, i, s in found] == sorted((-s, i) for _, i, s in found)
        scores = {i: nearest.inner_products(whole[query][None], whole[i][None])[0] for i in usable if i != query}
        hits += len({i for _, i, _ in found} & set(sorted(scores, key=lambda i: (-scores[i], i))[:20]))
    assert hits >= 0.9 * 20 * len(got)


def test_small_tables_give_all_candidates(spark):
    given = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(5)] + [(5, None)], "vec_id long, embedding array<double>")
    got = nearest.nearest(given, F.lit(True)).orderBy("query", "rank").collect()
    assert [(r.query, r.id) for r in got][:4] == [(0, 1), (0, 2), (0, 3), (0, 4)] and len(got) == 20
    assert nearest.nearest(given.limit(0), F.lit(True)).count() == 0
    assert nearest.nearest(given, F.lit(None).cast("boolean")).count() == 0


@pytest.mark.parametrize("seed", [2, 3])
def test_same_negatives_as_brute_force(spark, monkeypatch, seed):
    for module, name in ((blocks, "ROWS"), (blocks, "QUERIES"), (hard_negatives, "LEAF")):
        monkeypatch.setattr(module, name, 70)
    data = made_up(seed)
    labels = [None if i % 97 == 5 else i * i % 4 if i < 950 else 9 for i in range(len(data))]
    given = spark.createDataFrame([*zip(range(len(data)), data, labels)], "vec_id long, embedding array<double>, label int").repartition(4)
    got = {tuple(r) for r in hard_negatives.hard_negatives(given, F.col("vec_id") % 11 == 0).collect()}

    usable = [i for i, v in enumerate(data) if v is not None and labels[i] is not None and None not in v and all(map(math.isfinite, v))]
    whole = {i: np.floor(256 * np.pad(np.array(data[i], float), (0, 12 - len(data[i])))) for i in usable}
    wanted = set()
    for a in (i for i in usable if i % 11 == 0):
        scores = {i: int(whole[a] @ whole[i]) for i in usable if i != a}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            window = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            wanted |= {(a, p, n + 1, i, scores[p], scores[i]) for n, i in enumerate(window[:5])}
    assert got == wanted and len(wanted) > 500


def test_branches_out_of_reach_are_left_out():
    """Far clusters of made-up rows: a narrow window leads to few leaves, and to all that matter."""
    rng = np.random.default_rng(4)
    rows = np.floor(np.repeat(rng.normal(size=(16, 8)) * 1000, 500, axis=0) + rng.normal(size=(8000, 8)) * 5)
    tree = hard_negatives.Tree(rows[::5], 100)
    leaves = tree.file(rows, learn=True)
    scores = rows[:16 * 500:500] @ rows.T
    least = np.sort(scores, axis=1)[:, -20]
    for visited, score, low in zip(tree.visit(rows[:16 * 500:500], least, np.full(16, np.inf)), scores, least):
        assert set(leaves[score >= low]) <= set(visited) and len(visited) < tree.leaves / 2


def test_no_rows(spark):
    given = spark.createDataFrame([], "vec_id long, embedding array<float>, label long")
    assert hard_negatives.hard_negatives(given, F.lit(True)).count() == 0
