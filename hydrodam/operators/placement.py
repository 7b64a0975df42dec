"""Placing points on the nearest line within reach, without comparing all pairs.

The globe is cut into rows of equal height, and each row into cells of about
the same width in kilometres.  A line segment is filed in every cell from which
it may be within reach, so a point finds all its candidates in the one cell it
lies in.  The exact distance is then taken to those only, and the smallest kept
for each point, map-side first.

Rows nearer to a pole have fewer cells, and cells are counted on past 180
degrees, so a line that crosses the date line is filed on both sides of it,
moved by a full turn where needed.  Long segments are filed along their course,
not over the whole box around them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrodam.functions.geometry import line_segments

KM_PER_DEGREE = 111.195
CELL = 4  # height of a row, as a multiple of the reach


def _row_shape(row: Column, height: float, reach: float) -> tuple[Column, Column]:
    """How many cells a row has, and how many degrees of longitude are within reach there."""
    steepest = F.least(F.greatest(F.abs(row), F.abs(row + 1)) * height, F.lit(90.0))
    narrowing = F.cos(F.radians(steepest))
    cells = F.greatest(F.floor(360 * narrowing / height), F.lit(1))
    return cells, F.least(reach / F.greatest(narrowing, F.lit(1e-12)), F.lit(180.0))


def _filed_segments(lines: DataFrame, height: float, reach: float) -> DataFrame:
    """(line, row, cell, x1, y1, x2, y2): each segment in all cells it may be near."""
    low, high = F.least("y1", "y2"), F.greatest("y1", "y2")
    rows = F.sequence(F.floor((low - reach) / height), F.floor((high + reach) / height))
    by_row = (lines.select("line", F.explode(line_segments("wkb")).alias("s")).select("line", "s.*")
              .withColumn("row", F.explode(rows)))
    # The part of the segment that lies within reach of the row.
    rise = F.col("y2") - F.col("y1")
    share = lambda y: F.when(rise == 0, None).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), (y - F.col("y1")) / rise)))
    enters, leaves = share(F.col("row") * height - reach), share((F.col("row") + 1) * height + reach)
    x = lambda t, flat: F.coalesce(F.col("x1") + t * (F.col("x2") - F.col("x1")), flat)
    cells, wide = _row_shape(F.col("row"), height, reach)
    by_row = by_row.select("*", x(enters, F.col("x1")).alias("a"), x(leaves, F.col("x2")).alias("b"),
                           cells.alias("cells"), wide.alias("wide"))
    cell = lambda x: F.floor((x + 180) * F.col("cells") / 360)
    filed = by_row.withColumn("at", F.explode(F.sequence(cell(F.least("a", "b") - F.col("wide")),
                                                         cell(F.greatest("a", "b") + F.col("wide")))))
    turns = F.floor(F.col("at") / F.col("cells"))
    return filed.select("line", "row", (F.col("at") - turns * F.col("cells")).alias("cell"),
                        (F.col("x1") - 360 * turns).alias("x1"), "y1", (F.col("x2") - 360 * turns).alias("x2"), "y2")


def nearest_line(points: DataFrame, lines: DataFrame, within_km: float) -> DataFrame:
    """(id, line, distance_km) for every point of ``points`` (id, lon, lat) that has
    a line of ``lines`` (line, wkb) within reach, the limit included: the nearest
    line, and of equally near ones the smallest.

    Distances are taken on a flat map centred on the point, where a degree of
    longitude shrinks with the cosine of the point's latitude.  A line moved by a
    full turn is the same line.  Points without finite coordinates and lines
    without segments take no part.
    """
    reach = within_km / KM_PER_DEGREE * (1 + 1e-9)
    height = CELL * reach
    finite = lambda name: F.abs(F.col(name)) < F.lit(float("inf"))  # also rules out NaN, which is larger
    row = F.floor(F.col("lat") / height)
    cells, _ = _row_shape(row, height, reach)
    lon = F.col("lon") - 360 * F.floor((F.col("lon") + 180) / 360)
    placed = (points.where(finite("lon") & finite("lat"))
              .select("id", lon.alias("lon"), "lat", F.cos(F.radians("lat")).alias("narrow"), row.alias("row"), cells.alias("cells"))
              .withColumn("cell", F.least(F.floor((F.col("lon") + 180) * F.col("cells") / 360), F.col("cells") - 1)))

    near = placed.join(_filed_segments(lines, height, reach), ["row", "cell"])
    ax, bx = ((F.col(x) - F.col("lon")) * F.col("narrow") for x in ("x1", "x2"))
    ay, by = (F.col(y) - F.col("lat") for y in ("y1", "y2"))
    near = near.select("id", "line", ax.alias("ax"), ay.alias("ay"), bx.alias("bx"), by.alias("by"))
    dx, dy = F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")
    along = F.coalesce(F.try_divide(-(F.col("ax") * dx + F.col("ay") * dy), dx * dx + dy * dy), F.lit(0.0))
    # Ends are taken as they are, so that lines that meet there are exactly as far away.
    closest = lambda a, b, d: F.when(along <= 0, a).when(along >= 1, b).otherwise(a + along * d)
    x, y = closest(F.col("ax"), F.col("bx"), dx), closest(F.col("ay"), F.col("by"), dy)
    return (near.select("id", F.struct((KM_PER_DEGREE * F.sqrt(x * x + y * y)).alias("distance_km"), "line").alias("found"))
            .where(F.col("found.distance_km") <= within_km)
            .groupBy("id").agg(F.min("found").alias("found"))
            .select("id", "found.line", "found.distance_km"))
