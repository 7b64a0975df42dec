"""The order in which planned dams give the most for the least river cut up.

In each river system the next dam is always the one with the most power per loss of
connectivity, with all earlier ones in place.  A dam's loss depends only on the
fragment it would split.  So every stretch between standing dams is worked out by
itself, and only the finished choices are merged into one order per system.
"""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrodam.operators.fragments import cut_network, fragment_links, fragments
from hydrodam.operators.network import follow_downstream

CHOICE = pa.struct([("cost", pa.float64()), ("dam", pa.int64())])  # the least comes first
CHOSEN = pa.schema([("outlet", pa.int64()), ("dam", pa.int64()), ("power", pa.float64()),
                    ("lost", pa.decimal128(38, 0)), ("place", pa.list_(CHOICE))])


def stretch_choices(rows: pa.Table) -> pa.Table:
    """Builds the dams of one stretch of river, the best one of every fragment at a time.

    ``lost`` is by how much a dam lowers the sum of squared fragment lengths.  ``place``
    sorts the dams of many stretches as one queue would give them out: it holds the
    dam's own choice after those earlier ones in its fragment that had to wait longer."""
    parts = {f: (b, w) for f, b, w in zip(*(rows.column(c).to_pylist() for c in ("fragment", "below", "length")))}
    above = defaultdict(list)
    for part, (below, _) in parts.items():
        above[below].append(part)
    order, todo = [], above[None][:]
    while todo:  # everything above a part follows it directly
        order.append(todo.pop())
        todo += above[order[-1]]
    at = {part: i for i, part in enumerate(order)}
    below = [at.get(parts[part][0], -1) for part in order]
    length, end = np.array([parts[part][1] for part in order], np.int64), np.arange(1, len(order) + 1)
    for i in range(len(order) - 1, 0, -1):
        length[below[i]] += length[i]
        end[below[i]] = max(end[below[i]], end[i])

    dams = rows.filter(rows.column("dam").is_valid())
    name, power = dams.column("dam").to_numpy(), dams.column("power").to_numpy()
    spot = np.array([at[f] for f in dams.column("fragment").to_pylist()], np.int64)
    cut = np.array([b < 0 for b in below])
    found, todo = [], [(np.arange(len(name)), int(length[0]), [])]
    while todo:
        left, whole, waited = todo.pop()
        if not len(left):
            continue
        size = length[spot[left]]
        split = np.where(cut[spot[left]], 0.0, size.astype(float) * (whole - size))
        cost = np.divide(split, power[left])
        first = np.lexsort((name[left], cost))[0]
        dam, where, choice = left[first], spot[left[first]], (float(cost[first]), int(name[left[first]]))
        waited, left = [x for x in waited if x > choice] + [choice], np.delete(left, first)
        if cut[where]:
            found.append((dam, 0, waited))
            todo.append((left, whole, waited))
            continue
        part, cut[where], i = int(length[where]), True, below[where]
        found.append((dam, 2 * part * (whole - part), waited))
        while True:
            length[i] -= part
            if cut[i]:
                break
            i = below[i]
        inside = (spot[left] >= where) & (spot[left] < end[where])
        todo += [(left[inside], part, waited), (left[~inside], whole - part, waited)]
    chosen = [dam for dam, _, _ in found]
    return pa.Table.from_arrays([
        pa.array([rows.column("outlet")[0].as_py()] * len(found), pa.int64()), pa.array(name[chosen]), pa.array(power[chosen]),
        pa.array([Decimal(lost) for _, lost, _ in found], CHOSEN.field("lost").type),
        pa.array([[{"cost": c, "dam": d} for c, d in waited] for _, _, waited in found], CHOSEN.field("place").type)], schema=CHOSEN)


def build_order(reaches: DataFrame, standing: DataFrame, planned: DataFrame) -> DataFrame:
    """(dam, outlet, step, power, total_power, connectivity) for the dams in ``planned``
    (dam, id, power), one row each: when its turn comes in its river system, the power
    of all dams up to then, and the connectivity left.

    ``standing`` (id) holds the reaches that are cut already.  Dams on no known reach or
    without power are left out, and so are systems with a loop or without length.  Dams
    that cost nothing come first, and the smaller ``dam`` where two are equal.  The
    dams planned between standing ones are handled in one task, never a whole system."""
    planned = planned.where((F.col("power") > 0) & F.col("id").isNotNull())
    network = cut_network(reaches, standing.select("id").unionByName(planned.select("id")))
    member, pieces = fragments(network)
    cuts = standing.select("id").distinct().withColumn("cut", F.lit(True))
    links = (fragment_links(network, member).join(cuts, "id", "left")
             .select("id", F.when(F.col("cut").isNull(), F.col("next")).alias("next")).checkpoint())
    stretches = follow_downstream(links).select(F.col("id").alias("fragment"), F.col("outlet").alias("stretch"))
    parts = (pieces.where(F.col("outlet").isNotNull()).join(stretches, "fragment")
             .join(links.select(F.col("id").alias("fragment"), F.col("next").alias("below")), "fragment").checkpoint())

    whole = F.col("length").cast("decimal(19,0)")
    systems = (parts.groupBy("outlet", "stretch").agg(F.sum("length").alias("length"))
               .groupBy("outlet").agg(F.sum("length").cast("double").alias("total"), F.sum(whole * whole).cast("decimal(38,0)").alias("squares"))
               .where(F.col("total") > 0))
    placed = planned.select("dam", "power", F.col("id").alias("fragment"))  # each planned dam ends a fragment
    busy = parts.join(placed, "fragment").select("stretch").distinct()
    chosen = (parts.join(busy, "stretch", "left_semi").join(placed, "fragment", "left").groupBy("stretch")
              .applyInArrow(stretch_choices, "outlet long, dam long, power double, lost decimal(38,0), "
                                             "place array<struct<cost: double, dam: long>>"))
    turn = Window.partitionBy("outlet").orderBy("place")
    so_far = turn.rowsBetween(Window.unboundedPreceding, 0)
    left = (F.col("squares") - F.sum("lost").over(so_far)).cast("double")
    return chosen.join(systems, "outlet").select(
        "dam", "outlet", F.row_number().over(turn).alias("step"), "power", F.sum("power").over(so_far).alias("total_power"),
        (100 * left / (F.col("total") * F.col("total"))).alias("connectivity"))
