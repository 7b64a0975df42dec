import pytest

from hydrodam.plans import systems
from tests.conftest import check_against_sql


@pytest.mark.parametrize("fn", ["dams_per_basin_unit", "river_system_connectivity", "cascade_dam_impact"])
def test_system_reports_match_sql(spark, odd, fn):
    check_against_sql(getattr(systems, fn)(spark, odd), getattr(systems, fn.upper() + "_SQL"), odd)


def test_free_flowing_stretch_matches_brute_force(spark, odd):
    reaches = {r["HYRIV_ID"]: (r["NEXT_DOWN"], r["LENGTH_KM"]) for r in
               spark.read.parquet(f"{odd}/river_reaches.parquet").select("HYRIV_ID", "NEXT_DOWN", "LENGTH_KM").collect()}
    dams = {(r["b"], r["h"]) for r in spark.read.parquet(f"{odd}/barriers.parquet")
            .selectExpr("BARRIER_ID AS b", "nullif(HYRIV_ID, -99) AS h").collect()
            if r["h"] is not None and r["h"] in reaches}
    dammed = {h for _, h in dams}
    got = {r["barrier_id"]: r for r in systems.dam_free_flowing_stretch(spark, odd).collect()}
    assert set(got) == {b for b, _ in dams}
    for b, h in dams:
        cur, seen, between, km, nxt = h, {h}, 0, 0.0, None
        while True:
            n = reaches[cur][0]
            if n is None or n == 0 or n not in reaches:
                break
            if n in dammed:
                nxt = n
                break
            if n in seen:
                between = km = None
                break
            seen.add(n)
            between += 1
            km += round(reaches[n][1] * 1000) if reaches[n][1] is not None else 0
            cur = n
        r = got[b]
        assert r["next_dam_reach"] == nxt
        assert r["reaches_between"] == between
        if km is None:
            assert r["free_km"] is None
        else:
            assert abs(r["free_km"] - km / 1000.0) < 1e-9


def test_terminal_basins_match_sql(spark, odd):
    check_against_sql(systems.dams_per_terminal_basin(spark, odd),
                      systems.DAMS_PER_TERMINAL_BASIN_SQL, odd)
