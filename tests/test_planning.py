"""Planned dams: connectivity lost on random networks against brute force, and
basin profiles against rows worked out by hand.  All rows are made up here."""

import math
import random
import struct

from hydrodam.operators.build_order import build_order


def measures(reaches):
    """Functions for the system of a reach, and for its connectivity with given cuts
    (None with a loop or without length), by a search from every reach."""
    below = {r: n if n in reaches else None for r, (n, _) in reaches.items()}
    size = {r: 0 if km is None or math.isnan(km) else km for r, (_, km) in reaches.items()}

    def joined(start, cuts):
        near = {r: set() for r in reaches}
        for r, n in below.items():
            if n is not None and r not in cuts:
                near[r].add(n)
                near[n].add(r)
        seen, todo = {start}, [start]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        return seen

    def connectivity(system, cuts):
        parts = {frozenset(joined(r, cuts)) for r in system}
        return 100 * sum(sum(size[r] for r in p) ** 2 for p in parts) / sum(size[r] for r in system) ** 2

    def checked(system, cuts):
        if all(below[x] is not None for x in system) or not sum(size[x] for x in system):
            return None
        return connectivity(system, cuts)

    return lambda r: joined(r, set()), checked


def brute_force(reaches, dammed, wanted):
    """Connectivity and loss from the definition."""
    system_of, connectivity = measures(reaches)
    out = {}
    for r in wanted & reaches.keys():
        system = system_of(r)
        now = connectivity(system, dammed)
        out[r] = (now, None if now is None else now - connectivity(system, dammed | {r}))
    return out


def random_network(rng):
    """Three groups of rivers, one with loops, and some odd small systems."""
    reaches = {}
    for base, loops in ((0, 0.0), (1000, 0.05), (2000, 0.0)):
        for i in range(70):
            low = base if rng.random() < loops else base + i + 1
            below = rng.choice([rng.randrange(low, base + 72), base + i + 1]) if rng.random() < 0.93 else rng.choice([0, 99999])
            reaches[base + i + 1] = (below, rng.choice([None, math.nan, 0.0, 1.25, 3.1, 7.77, 12.5]))
    return reaches | {5001: (5002, None), 5002: (0, 0.0), 5003: (5003, 2.0), 5004: (5003, 2.0)}


def test_build_order_on_random_networks_with_loops(spark):
    """Against one dam at a time, with every loss measured anew."""
    rng = random.Random(4)
    # Lengths are whole numbers, so that equal losses are equal here too.
    reaches = {r: (n, km and 0.0 if km != km else km and float(round(km))) for r, (n, km) in random_network(rng).items()}
    reaches |= {r: (r + 1 if r < 7040 else 0, float(1 + r % 3)) for r in range(7001, 7041)}
    standing = set(rng.sample(sorted(reaches), 25)) - {*range(7005, 7041)}
    planned = [(i, rng.choice([*reaches, *range(7001, 7041)]), rng.choice([1.0, 2.0, 64.0, 500.0])) for i in range(160)]
    rows = spark.createDataFrame([(r, n, km) for r, (n, km) in reaches.items()], "hyriv_id long, next_down long, length_km double")
    given = spark.createDataFrame([*planned, (900, None, 5.0), (901, 77777, 5.0), (902, 7003, 0.0), (903, 7003, None)], "dam long, id long, power double")
    got = {r.dam: tuple(r)[1:] for r in build_order(rows, spark.createDataFrame([(r,) for r in standing], "id long"), given).collect()}

    system_of, connectivity = measures(reaches)
    wanted = {}
    for system in {frozenset(system_of(r)) for _, r, _ in planned}:
        now, cuts, total, step = connectivity(system, standing), set(standing), 0.0, 0
        left = [d for d in planned if d[1] in system] if now is not None else []
        while left:
            after = {r: connectivity(system, cuts | {r}) for _, r, _ in left}
            cost = lambda d: (round((now - after[d[1]]) / d[2], 12), d[0])
            dam, reach, power = best = min(left, key=cost)
            left.remove(best)
            now, total, step = after[reach], total + power, step + 1
            cuts.add(reach)
            outlet, = (r for r in system if reaches[r][0] not in reaches)
            wanted[dam] = (outlet, step, power, total, now)
    assert got.keys() == wanted.keys() and max(w[1] for w in wanted.values()) > 30
    for dam, row in wanted.items():
        assert got[dam][:4] == row[:4] and abs(got[dam][4] - row[4]) < 1e-6, (dam, got[dam], row)


def line(*points):
    return struct.pack(f"<BII{2 * len(points)}d", 1, 2, len(points), *(v for p in points for v in p))


def write_tables(spark, root):
    """Two basin units with rivers, and one without anything."""
    def put(name, kinds, rows):
        spark.createDataFrame(rows, kinds).write.parquet(f"{root}/{name}.parquet")

    put("basin_units", "HYBAS_ID long, SUB_AREA double, pop_ct_sum double", [(1, 10.0, 5.0), (2, 20.0, None), (3, 30.0, 7.0)])
    put("river_reaches", "HYRIV_ID long, NEXT_DOWN long, LENGTH_KM double, HYBAS_L12 long, Shape binary",
        [(11, 12, 2.0, 1, line((0.0, 0.0), (0.0, 0.1))), (12, 13, 3.0, 1, line((0.0, 0.1), (0.0, 0.2))),
         (13, 0, 5.0, 2, line((0.0, 0.2), (0.1, 0.3))), (14, 0, None, 2, None)])
    put("reach_connectivity", "REACH_ID long, BAS_ID long, CSI double, CSI_FF long",
        [(11, 1, 100.0, 1), (11, 1, 100.0, 1), (12, 1, 50.0, 0), (14, 1, 20.0, 0), (99, 1, 1.0, 1)])
    put("barriers", "BARRIER_ID long, HYRIV_ID long, HYBAS_L12 long, CAP_MCM double",
        [(1, 12, 1, 4.0), (1, 12, 1, 4.0), (2, 12, 1, -99.0), (3, 13, 2, math.nan), (4, -99, -99, 9.0)])
    put("future_dams", "DAM_ID long, DAM_NAME string", [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, "e"), (5, "f")])
    put("register_sites", "DAM_ID long, LONG_DD double, LAT_DD double",
        [(1, 0.01, 0.05), (2, 0.05, 0.25), (3, -99.0, 0.1), (4, 50.0, 50.0), (6, 0.0, 0.0)])
