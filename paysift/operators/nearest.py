"""The nearest place that a user had been to before, without comparing all places.

Places are points on the unit sphere, in a cube that is halved again and again. From the whole
cube down, each place keeps only the cells that may hold its nearest earlier one: a cell counts if the user
had been there before, and if its nearest corner is no farther than some other cell's farthest. Of places close
together only the first can be far from every earlier one, so the search starts with few of them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions import geo as G
from paysift.operators.pairs import BOUND_SLACK_M, R_HIGH, R_LOW, central_angle
from paysift.session import cut_lineage

AXES = "xyz"
#: Halvings of the cube (of edge 2, 12,700 km) down to the smallest cells, of about 400 m; halvings between two searches.
DEPTH, STRIDE = 15, 3


def _on_sphere(places: DataFrame) -> DataFrame:
    """Coordinates x, y, z on the unit sphere and the smallest cell (cx, cy, cz) of each place."""
    lat, lon = F.radians("plat"), F.radians("plon")
    at = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cell = lambda a: F.least(F.floor((F.col(a) + 1) * (1 << DEPTH - 1)), F.lit((1 << DEPTH) - 1)).alias(f"c{a}")
    return places.select("*", *(c.alias(a) for a, c in at.items())).select("*", *map(cell, AXES))


def _cell(shift: int) -> list[Column]:
    return [F.shiftright(f"c{a}", shift).alias(f"c{a}") for a in AXES]


def _straight(near: bool, shift: int) -> Column:
    """Straight distance from (x, y, z) to the nearest or farthest corner or side of the cell."""
    size = 2.0 ** (shift - DEPTH + 1)
    def along(a: str) -> Column:
        low = F.col(f"c{a}") * size - 1
        ends = low - F.col(a), F.col(a) - low - size
        return F.greatest(*ends, F.lit(0.0)) if near else F.greatest(*map(F.abs, ends))
    return F.sqrt(sum((along(a) ** 2 for a in AXES), F.lit(0.0)))


def _metres(straight: Column, radius: float) -> Column:
    """Length of the arc over a straight line between points on the sphere."""
    return 2 * radius * F.asin(F.least(F.lit(1.0), straight / 2))


def far_from_earlier_few(places: DataFrame, threshold: float) -> DataFrame:
    """Result of ``far_from_earlier`` for users with few places, whose places are compared with all earlier ones.

    ``places`` should be dealt by email; then no pair of places moves.
    """
    key = ["email", "ly", "lx"]
    earlier = places.select("email", F.col("plat").alias("qlat"), F.col("plon").alias("qlon"), F.col("since").alias("before"))
    angle = central_angle("plat", "plon", "qlat", "qlon")
    own = places.join(earlier, "email").where("before < since").groupBy(*key, "plat", "plon", "since").agg(F.min(angle).alias("best"))
    within = angle * R_LOW <= F.col("best") * R_HIGH * (1 + 1e-9) + BOUND_SLACK_M
    near = own.where(F.col("best") * R_HIGH + BOUND_SLACK_M > threshold).join(earlier, "email").where(F.col("before") < F.col("since")).where(within)
    return G.with_geodesic(near, "plat", "plon", "qlat", "qlon", "d").groupBy(*key, "since").agg(F.min("d").alias("nearest_m")) \
            .where(F.col("nearest_m") > threshold)


def far_from_earlier(places: DataFrame, threshold: float) -> DataFrame:
    """(email, ly, lx, since, nearest_m) of places more than ``threshold`` metres from all places seen before them.

    ``places`` has a row per email and place (ly, lx, plat, plon) with ``since``, the first time seen.
    A user's first places have no earlier ones and are left out.
    """
    seen = cut_lineage(_on_sphere(places), "places")
    key = ["email", "ly", "lx"]
    close = max((s for s in range(DEPTH) if math.sqrt(3) * 2.0 ** (s - DEPTH + 1) * R_HIGH * 1.01 < threshold), default=None)
    group = ["email", *_cell(close)] if close is not None else key
    named = seen.withColumns({f"g{k}": F.col(c) if isinstance(c, str) else c for k, c in enumerate(group)})
    groups = [f"g{k}" for k in range(len(group))]
    firsts = named.groupBy(*groups).agg(F.min("since").alias("first"))
    began = seen.groupBy("email").agg(F.min("since").alias("began"))
    start = named.join(firsts, groups).where("since = first").join(began, "email").where("since > began") \
                 .select(*key, "plat", "plon", "since", *AXES, *(F.lit(0).cast("long").alias(f"c{a}") for a in AXES))

    own, slack = Window.partitionBy(*key), 1 + 1e-9
    left = start
    for shift in range(DEPTH - STRIDE, -1, -STRIDE):
        cells = seen.groupBy("email", *_cell(shift)).agg(F.min("since").alias("first"))
        inner = cells.select("email", *(F.col(f"c{a}").alias(f"n{a}") for a in AXES), *_cell(STRIDE), "first")
        left = left.join(inner, ["email", "cx", "cy", "cz"]).where(F.col("first") < F.col("since")) \
                   .select(*key, "plat", "plon", "since", *AXES, *(F.col(f"n{a}").alias(f"c{a}") for a in AXES))
        bounds = {"low": _metres(_straight(True, shift), R_LOW), "high": _metres(_straight(False, shift), R_HIGH)}
        left = left.withColumns(bounds).withColumn("best", F.min("high").over(own)) \
                   .where((F.col("low") <= F.col("best") * slack + BOUND_SLACK_M) & (F.col("best") > threshold)).drop("low", "high", "best")
    earlier = seen.select("email", "cx", "cy", "cz", F.col("plat").alias("qlat"), F.col("plon").alias("qlon"), F.col("since").alias("before"))
    near = left.join(earlier, ["email", "cx", "cy", "cz"]).where("before < since").withColumn("angle", central_angle("plat", "plon", "qlat", "qlon")) \
               .withColumn("best", F.min("angle").over(own)).where(F.col("angle") * R_LOW <= F.col("best") * R_HIGH * slack + BOUND_SLACK_M)
    return G.with_geodesic(near, "plat", "plon", "qlat", "qlon", "d").groupBy(*key, "since").agg(F.min("d").alias("nearest_m")) \
            .where(F.col("nearest_m") > threshold)
