"""Linked vectors against all pairs, on vectors made up here."""

import math

import numpy as np

from hydrodam.llm import embedding_dedup


def test_same_links_as_all_pairs(spark, monkeypatch):
    for name, size in (("INTERVAL", 100), ("LEAF", 16)):
        monkeypatch.setattr(embedding_dedup, name, size)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(60, 12))
    data = [[*map(float, centres[i % 60] + rng.normal(size=12) * rng.choice([0.05, 0.2, 0.3]))] for i in range(700)]
    data += [data[3]] * 40 + [[2 * x for x in data[3]], [0.0] * 12, None, [math.nan] + [1.0] * 11, [None] + [1.0] * 11,
                              [math.inf] + [1.0] * 11, [], [1.0, 2.0], [1e-300] * 12, [1e300] * 12]
    given = spark.createDataFrame([(i, v, 0) for i, v in enumerate(data)], "vec_id long, embedding array<double>, links int")
    got = {r.id: (r.n_links, r.component_id) for r in embedding_dedup.similar_vectors(given).collect()}

    valid = [i for i, v in enumerate(data) if v and None not in v and all(map(math.isfinite, v)) and any(v)]
    unit = embedding_dedup.units([data[i] for i in valid], 12)
    linked = unit @ unit.T >= 0.95
    component = {i: i for i in range(len(data))}
    for a, row in zip(valid, linked):
        for b in np.array(valid)[row]:
            low, high = sorted((component[a], component[int(b)]))
            if low != high:
                component = {i: low if c == high else c for i, c in component.items()}
    links = dict(zip(valid, (linked.sum(1) - 1).tolist()))
    assert got == {i: (links.get(i, 0), component[i]) for i in range(len(data))}
    assert embedding_dedup.similar_vectors(given.limit(0)).count() == 0
