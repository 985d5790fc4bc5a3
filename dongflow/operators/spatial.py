"""Point-in-polygon assignment as a Spark join.

Polygons are given as rings of ``struct<x, y>`` (the first ring the outline,
later rings holes). Each polygon's bounding box is exploded into grid cells;
points join their cell by equality, are filtered by the box, and the even-odd
crossing test is evaluated with higher-order functions over the polygon's
edges. No Cartesian product is formed, and the work per point is bounded by
the polygons whose boxes share its cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _edges(rings: Column) -> Column:
    """All edges of all rings as ``struct<x1, y1, x2, y2>``."""
    per_ring = F.transform(
        rings,
        lambda r: F.transform(
            F.slice(F.sequence(F.lit(0), F.size(r) - 1), 1, F.greatest(F.size(r) - 1, F.lit(0))),
            lambda i: F.struct(
                r[i]["x"].alias("x1"),
                r[i]["y"].alias("y1"),
                r[i + 1]["x"].alias("x2"),
                r[i + 1]["y"].alias("y2"),
            ),
        ),
    )
    return F.flatten(per_ring)


def _crossings(edges: Column, px: Column, py: Column) -> Column:
    """Edges crossed by a ray from (px, py) towards growing x.

    An edge counts when exactly one end lies above ``py`` and ``px`` is left of
    the edge's x at height ``py``; horizontal edges never satisfy the first
    condition, so the slope is never divided by zero.
    """

    def crosses(e: Column) -> Column:
        straddles = (e["y1"] > py) != (e["y2"] > py)
        x_at = e["x1"] + (py - e["y1"]) * (e["x2"] - e["x1"]) / F.when(
            e["y2"] != e["y1"], e["y2"] - e["y1"]
        )
        return straddles & (px < x_at)

    return F.size(F.filter(edges, crosses))


def points_in_polygons(
    points: DataFrame,
    polygons: DataFrame,
    x: str,
    y: str,
    poly_key: str,
    rings: str = "rings",
    cell_size: float = 0.01,
    levels: int = 24,
) -> DataFrame:
    """Pairs of each point row with every polygon containing it.

    ``cell_size`` is the finest grid cell, in the coordinates' units; coarser
    levels (up to ``cell_size * 2**(levels - 1)``) take larger polygons.
    Returns the point columns plus all polygon columns except ``rings``. A
    point on a polygon's lower or left edge is inside; on its upper or right
    edge it is outside; points in a hole are outside.
    """
    pts_cols = points.columns
    flat = F.flatten(F.col(rings))
    boxed = polygons.select(
        "*",
        F.array_min(F.transform(flat, lambda p: p["x"])).alias("_minx"),
        F.array_max(F.transform(flat, lambda p: p["x"])).alias("_maxx"),
        F.array_min(F.transform(flat, lambda p: p["y"])).alias("_miny"),
        F.array_max(F.transform(flat, lambda p: p["y"])).alias("_maxy"),
    )
    # Multi-resolution grid: level L has cells of cell_size * 2**L. Each polygon
    # uses the lowest level at which its box spans at most 4 cells per axis, so
    # it explodes into at most 25 cells whatever the coordinate units; each
    # point probes its cell at every level.
    extent = F.greatest(F.col("_maxx") - F.col("_minx"), F.col("_maxy") - F.col("_miny"))
    level = F.least(
        F.greatest(
            F.ceil(F.log2(F.greatest(extent, F.lit(1e-300)) / F.lit(4.0 * cell_size))),
            F.lit(0),
        ),
        F.lit(levels - 1),
    ).cast("int")
    with_level = boxed.withColumn("_lvl", level).withColumn(
        "_cs", F.lit(float(cell_size)) * F.pow(F.lit(2.0), F.col("_lvl"))
    )
    cells = with_level.select(
        "*",
        F.explode(
            F.sequence(F.floor(F.col("_minx") / F.col("_cs")), F.floor(F.col("_maxx") / F.col("_cs")))
        ).alias("_cx"),
    ).select(
        "*",
        F.explode(
            F.sequence(F.floor(F.col("_miny") / F.col("_cs")), F.floor(F.col("_maxy") / F.col("_cs")))
        ).alias("_cy"),
    ).drop("_cs")
    located = (
        points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("_lvl"))
        .withColumn("_cs", F.lit(float(cell_size)) * F.pow(F.lit(2.0), F.col("_lvl")))
        .withColumn("_cx", F.floor(F.col(x) / F.col("_cs")))
        .withColumn("_cy", F.floor(F.col(y) / F.col("_cs")))
        .drop("_cs")
    )
    candidates = located.join(cells, ["_lvl", "_cx", "_cy"], "inner").where(
        (F.col(x) >= F.col("_minx"))
        & (F.col(x) <= F.col("_maxx"))
        & (F.col(y) >= F.col("_miny"))
        & (F.col(y) <= F.col("_maxy"))
    )
    inside = candidates.where(
        _crossings(_edges(F.col(rings)), F.col(x), F.col(y)) % 2 == 1
    )
    poly_cols = [c for c in polygons.columns if c != rings and c not in pts_cols]
    return inside.select(*pts_cols, *poly_cols)
