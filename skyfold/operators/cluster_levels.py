"""Density clusters at several radii from one pass over the points.

With two points to a cluster, the clusters at a radius are the connected sets of
points within that radius of each other, so clusters only merge as the radius
grows.  Space is cut into cells that are one connected piece at the smallest
radius.  From radius to radius only pairs of cells that are still apart are looked
at; bounding boxes settle most of them, and the others are compared site by site.
Cells that touch are merged, so each radius starts from the clusters of the last one.

Coordinates must not be null.  Equal points are neighbours at any radius.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.operators.cluster import linked_components, touch
from skyfold.session import stored

SITES_PER_BLOCK = 20_000
ROUNDING = 1e-9


def _cell_pairs(cells: DataFrame, at: Sequence[str], xs: Sequence[str], side: float, widest: float) -> DataFrame:
    """``(a, b, near2, far2, a_blocks, b_blocks)``: pairs of cells that may touch within ``widest``, each once.

    ``near2`` and ``far2`` are the smallest and largest squared distance that
    their bounding boxes allow.
    """
    reach = int(widest / side) + 1
    steps = [f"_o{i}" for i in range(len(at))]
    moved = cells
    for o in steps:
        moved = moved.withColumn(o, F.explode(F.sequence(F.lit(-reach), F.lit(reach))))
    gap = sum((F.greatest(F.abs(F.col(o)) - 1, F.lit(0)) ** 2 for o in steps), F.lit(0.0)) * side ** 2
    half = F.struct(*steps) > F.struct(*[F.lit(0).alias(o) for o in steps])
    moved = moved.where(half & (gap <= widest ** 2 * (1 + ROUNDING)))
    a = moved.select(*[(F.col(c) + F.col(o)).alias(c) for c, o in zip(at, steps)], F.struct("cell", "blocks", *[
        f"{end}{x}" for x in xs for end in ("low", "high")]).alias("a"))
    b = cells.select(*at, F.struct("cell", "blocks", *[f"{end}{x}" for x in xs for end in ("low", "high")]).alias("b"))
    apart = [F.greatest(F.col(f"a.low{x}") - F.col(f"b.high{x}"), F.col(f"b.low{x}") - F.col(f"a.high{x}"), F.lit(0.0)) for x in xs]
    across = [F.greatest(F.col(f"a.high{x}") - F.col(f"b.low{x}"), F.col(f"b.high{x}") - F.col(f"a.low{x}")) for x in xs]
    return (a.join(b, list(at))
            .select(F.col("a.cell").alias("a"), F.col("b.cell").alias("b"), sum((v * v for v in apart), F.lit(0.0)).alias("near2"),
                    sum((v * v for v in across), F.lit(0.0)).alias("far2"), F.col("a.blocks").alias("a_blocks"),
                    F.col("b.blocks").alias("b_blocks"))
            .where(F.col("near2") <= widest ** 2 * (1 + ROUNDING)))


def _touching(asked: DataFrame, sites: DataFrame, xs: Sequence[str], radius: float) -> DataFrame:
    """``(src, dst)`` of the asked pairs of cells that hold two sites within ``radius``; crowded cells are compared in blocks."""
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("site"), F.col(n))
    keys = ["a", "b", "src", "dst"]
    left = asked.join(sites, F.col("a") == F.col("cell")).select(
        *keys, own("a_blocks").alias("i"), every("b_blocks").alias("j"), F.lit(True).alias("left"), *xs)
    right = asked.join(sites, F.col("b") == F.col("cell")).select(
        *keys, every("a_blocks").alias("i"), own("b_blocks").alias("j"), F.lit(False).alias("left"), *xs)

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        a, b = (block.loc[block["left"] == side, list(xs)].to_numpy(float) for side in (True, False))
        met = len(a) > 0 and len(b) > 0 and touch(a, b, radius * radius)
        return block.loc[block.index[:int(met)], ["src", "dst"]]

    kind = sites.schema["cell"].dataType.simpleString()
    return left.unionByName(right).groupBy("a", "b", "i", "j").applyInPandas(compare, f"src {kind}, dst {kind}")


def density_levels(df: DataFrame, coords: Sequence[str], radii: Sequence[float],
                   id_col: str = "PassengerId") -> tuple[DataFrame, DataFrame]:
    """``(id_col, cell)`` for every row, and ``(eps, cell, component, noise)`` for every radius.

    Rows whose cells share a component at a radius are one cluster there, named by
    its smallest id; ``noise`` marks single points.  Cells are named by their smallest id.
    """
    radii = sorted(radii)
    side = radii[0] / math.sqrt(len(coords))
    xs, at = [f"_x{i}" for i in range(len(coords))], [f"_c{i}" for i in range(len(coords))]
    rows = (df.select(F.col(id_col).alias("_id"), *[F.col(c).cast("double").alias(x) for c, x in zip(coords, xs)])
            .withColumns({c: F.floor(F.col(x) / side) for c, x in zip(at, xs)}))
    rows = stored(rows, "points")
    sites = rows.groupBy(*at, *xs).agg(F.count("*").alias("points"), F.min("_id").alias("site"))
    cells = stored(sites.groupBy(*at).agg(
        F.min("site").alias("cell"), F.sum("points").alias("points"), F.ceil(F.count("*") / SITES_PER_BLOCK).alias("blocks"),
        *[f(x).alias(f"{end}{x}") for x in xs for end, f in (("low", F.min), ("high", F.max))]), "cells")
    named = cells.select(*at, "cell")
    sites = stored(sites.join(named, at).select("cell", "site", *xs), "sites")
    pairs = stored(_cell_pairs(cells, at, xs, side, radii[-1]), "cell-pairs")

    member = cells.select("cell", F.col("cell").alias("component"))
    levels = []
    for radius in radii:
        limit = radius * radius
        apart = (pairs.where(F.col("near2") <= limit * (1 + ROUNDING))
                 .join(member.select(F.col("cell").alias("a"), F.col("component").alias("src")), "a")
                 .join(member.select(F.col("cell").alias("b"), F.col("component").alias("dst")), "b").where("src != dst"))
        apart = stored(apart, "apart")
        sure = F.col("far2") <= limit * (1 - ROUNDING)
        links = stored(apart.where(sure).select("src", "dst").unionByName(_touching(apart.where(~sure), sites, xs, radius))
                       .distinct(), "cell-links")
        merged = linked_components(member.select(F.col("component").alias("node")).distinct(), links)
        member = stored(member.withColumnRenamed("component", "node").join(merged, "node").select("cell", "component"), "level")
        sizes = (member.join(cells.select("cell", "points"), "cell").groupBy("component")
                 .agg((F.sum("points") < 2).alias("noise")))
        levels.append(member.join(sizes, "component").select(F.lit(float(radius)).alias("eps"), "cell", "component", "noise"))
    every = levels[0]
    for level in levels[1:]:
        every = every.unionByName(level)
    return rows.join(named, at).select(F.col("_id").alias(id_col), "cell"), stored(every, "levels")
