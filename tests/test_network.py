from collections import Counter

import pytest
from hypothesis import strategies as st
from hydrodam.plans import network
from tests.conftest import check_against_sql


def _brute(nodes):
    """Walk each chain link by link (the brute-force version)."""
    nxt = {i: n for i, n in nodes}
    ids = set(nxt)
    out = {}
    for start in ids:
        seen, cur, path = set(), start, [start]
        while True:
            n = nxt[cur]
            if n is None or n == 0 or n not in ids:
                out[start] = (cur, len(path) - 1, path)
                break
            if n in seen or n == start:
                out[start] = None
                break
            seen.add(cur)
            cur = n
            path.append(cur)
            if len(path) > len(ids) + 1:
                out[start] = None
                break
    return out


# A small made-up network: two trees, a loop with a feeder, a dangling link.
NODES = [(1, 0), (2, 1), (3, 1), (4, 2), (5, 4), (6, 5), (7, 99), (8, 7),
         (10, 11), (11, 12), (12, 10), (13, 10), (20, None), (21, 20)]
DAMS = {5: 2, 6: 1, 2: 1, 8: 3, 13: 1, 21: 1}


def test_reach_outlet_matches_sql(spark, sf001):
    check_against_sql(network.reach_outlet(spark, sf001), network.REACH_OUTLET_SQL, sf001)


def test_network_laws_on_odd(spark, odd):
    outlets = {r["hyriv_id"]: r for r in network.reach_outlet(spark, odd).collect()}
    raw = {r["HYRIV_ID"]: r["NEXT_DOWN"] for r in
           spark.read.parquet(f"{odd}/river_reaches.parquet").select("HYRIV_ID", "NEXT_DOWN").collect()}
    for i, r in outlets.items():
        n = raw[i]
        if r["outlet_id"] is not None and n in outlets:
            assert outlets[n]["outlet_id"] == r["outlet_id"] and outlets[n]["hops"] == r["hops"] - 1
    up = {r["hyriv_id"]: r["dams_upstream"] for r in network.upstream_dam_count(spark, odd).collect()}
    dams = Counter(r["hyriv_id"] for r in spark.read.parquet(f"{odd}/barriers.parquet")
                   .selectExpr("nullif(HYRIV_ID, -99) AS hyriv_id").collect())
    children = {}
    for i, n in raw.items():
        children.setdefault(n, []).append(i)
    for i, v in up.items():
        if v is not None:
            assert v == dams.get(i, 0) + sum(up[c] for c in children.get(i, []) if up[c] is not None)


@pytest.mark.parametrize("fn", ["dams_per_river_system", "upstream_dam_count",
                                "downstream_dam_cascade", "basin_sink_consistency", "reach_outlet"])
def test_network_reports_match_sql(spark, odd, fn):
    check_against_sql(getattr(network, fn)(spark, odd), getattr(network, fn.upper() + "_SQL"), odd)



@st.composite
def _graphs(draw):
    n = draw(st.integers(min_value=1, max_value=40))
    ids = draw(st.lists(st.integers(min_value=1, max_value=500), min_size=n, max_size=n, unique=True))
    nodes = []
    for i in ids:
        target = draw(st.one_of(st.just(0), st.none(), st.sampled_from(ids),
                                st.integers(min_value=501, max_value=600)))
        nodes.append((i, target))
    weights = {i: draw(st.integers(min_value=0, max_value=3)) for i in ids}
    return nodes, weights
