"""Density clustering (DBSCAN semantics) as a distributed grid job.

Semantics: two points are neighbours when their Euclidean distance is <= eps
(a point counts itself, and equal points are separate points); a core point
has at least ``min_samples`` neighbours; clusters are the connected sets of
core points under the neighbour relation, plus every non-core point next to a
core point (it joins the lowest-numbered such cluster).  Other points are
noise (-1).  Clusters are numbered 0, 1, ... by their smallest id.

Plan, with no all-pairs step:

1. Equal coordinates collapse into one weighted *site* (a cabin shared by many
   passengers is one site).
2. Sites fall into grid cells of side ``eps / sqrt(d)``: any two sites of a
   cell are neighbours, so a cell is one connected piece and a cell whose
   weight reaches ``min_samples`` is all core without any distance test.
3. Only cells within reach (offsets up to ``floor(sqrt(d)) + 1``) can hold
   neighbours.  Each unordered pair of non-empty cells is examined once, in an
   ``applyInPandas`` task keyed by the home cell, with vectorised numpy
   distance tests between the two cells' sites.  A cell with many sites is
   split into several tasks by a salt, so no task holds a hot cell whole.
   With ``min_samples <= 2`` it is enough to know which cells touch, and bounds
   of parts of the cells settle that for all but a few of them.
4. Core cells linked by a core pair within eps form the cell graph; its
   connected components come from min-label propagation with pointer
   jumping, a few DataFrame joins per round, checkpointed each round.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfold.session import checkpoint_dir, cut_lineage

NOISE = -1
MAX_SITES_PER_TASK = 20_000
FEW_LINKS = 100_000
PARTS_ALONG = 8
_CHUNK = 4096


def reach_offsets(d: int) -> list[tuple[int, ...]]:
    """Cell offsets whose boxes can hold a point within eps of the home cell,
    restricted to the lexicographically positive half (each pair once)."""
    r = int(math.floor(math.sqrt(d))) + 1
    out = []
    for o in itertools.product(range(-r, r + 1), repeat=d):
        if sum(max(abs(x) - 1, 0) ** 2 for x in o) > d:
            continue
        if o > tuple([0] * d):
            out.append(o)
    return out


def _any_within(a: np.ndarray, b: np.ndarray, eps2: float) -> np.ndarray:
    """For each row of ``a``: is some row of ``b`` within eps?"""
    hit = np.zeros(len(a), dtype=bool)
    if len(a) == 0 or len(b) == 0:
        return hit
    for i in range(0, len(a), _CHUNK):
        ai = a[i:i + _CHUNK]
        for j in range(0, len(b), _CHUNK):
            bj = b[j:j + _CHUNK]
            d2 = ((ai[:, None, :] - bj[None, :, :]) ** 2).sum(axis=2)
            hit[i:i + _CHUNK] |= (d2 <= eps2).any(axis=1)
    return hit


def touch(a: np.ndarray, b: np.ndarray, eps2: float) -> bool:
    """Is some row of ``a`` within eps of some row of ``b``?

    Only rows within eps of the other side's bounding box are compared, and the
    first hit settles it.
    """
    for _ in range(2):
        low, high = b.min(axis=0), b.max(axis=0)
        away = np.maximum(np.maximum(low - a, a - high), 0)
        a, b = b, a[(away ** 2).sum(axis=1) <= eps2]
        if not len(b):
            return False
    for i in range(0, len(a), _CHUNK // 4):
        for j in range(0, len(b), _CHUNK // 4):
            d2 = ((a[i:i + _CHUNK // 4, None, :] - b[None, j:j + _CHUNK // 4, :]) ** 2).sum(axis=2)
            if (d2 <= eps2).any():
                return True
    return False


def _weight_within(a: np.ndarray, b: np.ndarray, wb: np.ndarray, eps2: float) -> np.ndarray:
    """For each row of ``a``: total weight of the rows of ``b`` within eps."""
    out = np.zeros(len(a), dtype=np.int64)
    if len(a) == 0 or len(b) == 0:
        return out
    for i in range(0, len(a), _CHUNK):
        ai = a[i:i + _CHUNK]
        for j in range(0, len(b), _CHUNK):
            bj = b[j:j + _CHUNK]
            d2 = ((ai[:, None, :] - bj[None, :, :]) ** 2).sum(axis=2)
            out[i:i + _CHUNK] += ((d2 <= eps2) * wb[None, j:j + _CHUNK]).sum(axis=1)
    return out


def density_clusters(df: DataFrame, coords: Sequence[str], eps: float = 0.666, min_samples: int = 2,
                     id_col: str = "PassengerId", out_col: str = "Topology_Cluster",
                     max_sites_per_task: int = MAX_SITES_PER_TASK, max_rounds: int = 200) -> DataFrame:
    """``(id, cluster)`` for every row of ``df``; see the module docstring."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    coords = list(coords)
    d = len(coords)
    side = eps / math.sqrt(d)
    eps2 = eps * eps
    cell_cols = [f"_c{i}" for i in range(d)]
    xs = [f"_x{i}" for i in range(d)]

    # 1. weighted sites, 2. their cells
    sites = (df.select(F.col(id_col).alias("_id"), *[F.col(c).cast("double").alias(x) for c, x in zip(coords, xs)])
             .groupBy(*xs).agg(F.count(F.lit(1)).alias("w"), F.min("_id").alias("site")))
    sites = sites.withColumns({cc: F.floor(F.col(x) / F.lit(side)).cast("long") for cc, x in zip(cell_cols, xs)})
    sites = cut_lineage(sites)
    cells = sites.groupBy(*cell_cols).agg(F.count(F.lit(1)).alias("n_sites"), F.sum("w").alias("cell_w"),
                                          F.min("site").alias("cell_id"))
    cells = cells.withColumn("salts", F.greatest(F.lit(1), F.ceil(F.col("n_sites") / F.lit(max_sites_per_task)))
                             .cast("int"))
    cells = cut_lineage(cells)

    # 3. pairs of non-empty cells within reach (each unordered pair once)
    offsets = reach_offsets(d)
    off_arr = F.array(*[F.array(*[F.lit(v) for v in o]) for o in offsets])
    cand = cells.select(*[F.col(c).alias(f"h{c}") for c in cell_cols], F.col("salts").alias("h_salts"),
                        F.explode(off_arr).alias("_o"))
    cand = cand.select(*[f"h{c}" for c in cell_cols], "h_salts",
                       *[(F.col(f"h{c}") + F.col("_o")[i]).alias(c) for i, c in enumerate(cell_cols)])
    pairs = cand.join(cells.select(*cell_cols), cell_cols, "inner")

    if min_samples <= 2:
        edges = _cell_links(sites, cells, pairs, xs, cell_cols, side, eps2)
        return _finish_pairwise(df, coords, sites, cells, edges, xs, cell_cols, min_samples, id_col, out_col, max_rounds)

    site_cols = ["site", "w", *xs]
    homes = (sites.join(cells.select(*cell_cols, "salts", "cell_w", "cell_id"), cell_cols, "inner")
             .withColumn("salt", F.pmod(F.xxhash64("site"), F.col("salts")).cast("int"))
             .select(*[F.col(c).alias(f"h{c}") for c in cell_cols], "salt", F.lit(True).alias("is_home"),
                     *site_cols, "cell_w", "cell_id"))
    guests = (sites.join(cells.select(*cell_cols, "cell_w", "cell_id"), cell_cols, "inner")
              .join(pairs, cell_cols, "inner")
              .select(*[f"h{c}" for c in cell_cols], F.explode(F.sequence(F.lit(0), F.col("h_salts") - 1)).alias("salt"),
                      F.lit(False).alias("is_home"), *site_cols, "cell_w", "cell_id"))
    grouped_keys = [f"h{c}" for c in cell_cols] + ["salt"]
    staged = cut_lineage(homes.unionByName(guests))

    # core counts: own cell weight plus weights of neighbours in other cells
    count_schema = T.StructType([T.StructField("site", T.StringType()), T.StructField("cnt", T.LongType())])

    def count_neighbours(pdf: pd.DataFrame) -> pd.DataFrame:
        home = pdf[pdf["is_home"]]
        guest = pdf[~pdf["is_home"]]
        out = [pd.DataFrame({"site": home["site"].values, "cnt": home["cell_w"].values.astype(np.int64)})]
        if len(home) and len(guest):
            a = home[xs].to_numpy(dtype=float)
            b = guest[xs].to_numpy(dtype=float)
            out.append(pd.DataFrame({"site": home["site"].values,
                                     "cnt": _weight_within(a, b, guest["w"].to_numpy(np.int64), eps2)}))
            # guests are replicated to every salt of the home cell; each salt
            # holds a disjoint share of the homes, so the partial counts add up
            out.append(pd.DataFrame({"site": guest["site"].values,
                                     "cnt": _weight_within(b, a, home["w"].to_numpy(np.int64), eps2)}))
        res = pd.concat(out, ignore_index=True)
        return res.groupby("site", as_index=False)["cnt"].sum()

    # guest copies of a site across the salts of one home cell must not count
    # the site's own cell twice: own-cell weight is added only on home rows
    counts = (staged.groupBy(*grouped_keys).applyInPandas(count_neighbours, count_schema)
              .groupBy("site").agg(F.sum("cnt").alias("cnt")))
    core = cut_lineage(counts.select("site", (F.col("cnt") >= min_samples).alias("core")))

    # 4. links between cells through core pairs, and border candidates
    staged_core = staged.join(core, "site", "inner")
    link_schema = T.StructType([T.StructField("kind", T.StringType()), T.StructField("a", T.StringType()),
                                T.StructField("b", T.StringType())])

    def link_cells(pdf: pd.DataFrame) -> pd.DataFrame:
        home = pdf[pdf["is_home"]]
        guest = pdf[~pdf["is_home"]]
        rows = []
        home_core = home[home["core"]]
        if len(home_core):
            hid = home_core["cell_id"].iloc[0]
            rows.append(("node", hid, hid))
        if len(guest) == 0:
            if len(home_core):
                for s in home[~home["core"]]["site"]:
                    rows.append(("border", s, hid))
            return pd.DataFrame(rows, columns=["kind", "a", "b"])
        for gid, g in guest.groupby("cell_id"):
            g_core = g[g["core"]]
            if len(home_core) and len(g_core):
                if touch(home_core[xs].to_numpy(float), g_core[xs].to_numpy(float), eps2):
                    rows.append(("edge", hid, gid))
            # non-core guests next to a core home site, and vice versa
            if len(home_core):
                g_border = g[~g["core"]]
                if len(g_border):
                    hit = _any_within(g_border[xs].to_numpy(float), home_core[xs].to_numpy(float), eps2)
                    rows += [("border", s, hid) for s in g_border["site"].values[hit]]
            if len(g_core):
                h_border = home[~home["core"]]
                if len(h_border):
                    hit = _any_within(h_border[xs].to_numpy(float), g_core[xs].to_numpy(float), eps2)
                    rows += [("border", s, gid) for s in h_border["site"].values[hit]]
        if len(home_core):
            rows += [("border", s, hid) for s in home[~home["core"]]["site"]]
        return pd.DataFrame(rows, columns=["kind", "a", "b"])

    links = cut_lineage(staged_core.groupBy(*grouped_keys).applyInPandas(link_cells, link_schema).distinct())
    nodes = links.where(F.col("kind") == "node").select(F.col("a").alias("node")).distinct()
    edges = links.where(F.col("kind") == "edge").select(F.col("a").alias("src"), F.col("b").alias("dst"))
    labels = linked_components(nodes, edges, max_rounds=max_rounds)

    # cluster of each site: core sites take their cell's component; a border
    # site takes the lowest component among its core neighbours' cells
    site_cell = sites.join(cells.select(*cell_cols, "cell_id"), cell_cols, "inner").select("site", "cell_id")
    core_sites = (site_cell.join(core.where("core"), "site", "inner")
                  .join(labels, site_cell["cell_id"] == labels["node"], "inner")
                  .select("site", "component"))
    borders = (links.where(F.col("kind") == "border").select(F.col("a").alias("site"), F.col("b").alias("node"))
               .join(labels, "node", "inner").groupBy("site").agg(F.min("component").alias("component"))
               .join(core.where("core").select("site"), "site", "left_anti"))
    member = core_sites.unionByName(borders)

    rows = df.select(F.col(id_col).alias("_id"), *[F.col(c).cast("double").alias(x) for c, x in zip(coords, xs)])
    rows = rows.join(sites.select(*xs, "site"), xs, "inner").join(member, "site", "left")
    first_id = rows.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("_id").alias("_first"))
    numbered = first_id.withColumn("_num", (F.dense_rank().over(Window.orderBy("_first")) - 1).cast("int"))
    result = cut_lineage(rows.join(numbered.select("component", "_num"), "component", "left")
                         .select(F.col("_id").alias(id_col),
                                 F.coalesce(F.col("_num"), F.lit(NOISE)).cast("int").alias(out_col)))
    return result


def _cell_links(sites, cells, pairs, xs, cell_cols, side, eps2):
    """``(src, dst)``: the pairs of cells that hold two sites within eps of each other.

    Each cell is divided into ``PARTS_ALONG`` parts along each coordinate.  One site
    and the bounds of each part settle most pairs of cells; where they do not, only
    the parts whose bounds lie within eps are compared site by site.  So what a task
    holds of its neighbourhood does not grow with the number of sites.
    """
    n = len(xs)
    fine = [F.floor(F.col(x) / F.lit(side / PARTS_ALONG)).cast("long") for x in xs]
    placed = sites.withColumn("part", F.concat_ws(",", *cell_cols, *fine)).join(cells.select(*cell_cols, "cell_id"), cell_cols)
    low, high, one = [f"_low{i}" for i in range(n)], [f"_high{i}" for i in range(n)], [f"_one{i}" for i in range(n)]
    parts = placed.groupBy(*cell_cols, "cell_id", "part").agg(
        *[F.min(x).alias(c) for x, c in zip(xs, low)], *[F.max(x).alias(c) for x, c in zip(xs, high)], F.min(F.struct(*xs)).alias("_one"))
    parts = cut_lineage(parts.select("*", *[F.col(f"_one.{x}").alias(c) for x, c in zip(xs, one)]).drop("_one"))
    kept = ["cell_id", "part", *low, *high, *one]
    homes = parts.select(*[F.col(c).alias(f"h{c}") for c in cell_cols], F.lit(True).alias("is_home"), *kept)
    guests = parts.join(pairs, cell_cols).select(*[f"h{c}" for c in cell_cols], F.lit(False).alias("is_home"), *kept)

    def settle(pdf: pd.DataFrame) -> pd.DataFrame:
        home = pdf[pdf["is_home"]]
        rows = []
        for gid, g in pdf[~pdf["is_home"]].groupby("cell_id"):
            hid = home["cell_id"].iloc[0]
            if touch(g[one].to_numpy(float), home[one].to_numpy(float), eps2):
                rows.append((hid, gid, None, None))
                continue
            gap = np.maximum(np.maximum(home[low].to_numpy(float)[:, None] - g[high].to_numpy(float)[None],
                                        g[low].to_numpy(float)[None] - home[high].to_numpy(float)[:, None]), 0)
            near = np.nonzero((gap ** 2).sum(axis=2) <= eps2)
            rows += [(hid, gid, a, b) for a, b in zip(home["part"].values[near[0]], g["part"].values[near[1]])]
        return pd.DataFrame(rows, columns=["src", "dst", "a", "b"])

    settled = cut_lineage(homes.unionByName(guests).groupBy(*[f"h{c}" for c in cell_cols])
                          .applyInPandas(settle, "src string, dst string, a string, b string"))
    unsettled = settled.where(F.col("a").isNotNull())
    sides = [placed.select(F.col("part").alias(c), *xs).join(unsettled, c).select("src", "dst", "a", "b", F.lit(c == "a").alias("is_home"), *xs)
             for c in ("a", "b")]

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        home = pdf["is_home"].to_numpy(bool)
        at = pdf[xs].to_numpy(float)
        return pdf[["src", "dst"]].iloc[:int(touch(at[~home], at[home], eps2))]

    compared = sides[0].unionByName(sides[1]).groupBy("a", "b").applyInPandas(compare, "src string, dst string")
    return cut_lineage(settled.where(F.col("a").isNull()).select("src", "dst").unionByName(compared).distinct())


def _finish_pairwise(df, coords, sites, cells, edges, xs, cell_cols, min_samples, id_col, out_col, max_rounds):
    """Single pass for ``min_samples <= 2``: a point with any other point within eps
    is core, and so is that neighbour, so every pair within eps links two core
    points.  Cells are nodes when their weight reaches ``min_samples`` or they
    hold such a pair with another cell; every site of a node cell is core and
    every other site is noise (there are no border points)."""
    heavy = cells.where(F.col("cell_w") >= min_samples).select(F.col("cell_id").alias("node"))
    nodes = (heavy.unionByName(edges.select(F.col("src").alias("node")))
             .unionByName(edges.select(F.col("dst").alias("node"))).distinct())
    labels = linked_components(nodes, edges, max_rounds=max_rounds)
    site_cell = sites.join(cells.select(*cell_cols, "cell_id"), cell_cols, "inner").select("site", "cell_id")
    member = site_cell.join(labels, site_cell["cell_id"] == labels["node"], "inner").select("site", "component")
    rows = df.select(F.col(id_col).alias("_id"), *[F.col(c).cast("double").alias(x) for c, x in zip(coords, xs)])
    return _number(rows, sites, member, xs, id_col, out_col)


def _number(rows, sites, member, xs, id_col, out_col):
    """Attach each row's cluster, numbered 0, 1, ... by smallest id; noise is -1."""
    rows = rows.join(sites.select(*xs, "site"), xs, "inner").join(member, "site", "left")
    first_id = rows.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("_id").alias("_first"))
    numbered = first_id.withColumn("_num", (F.dense_rank().over(Window.orderBy("_first")) - 1).cast("int"))
    return cut_lineage(rows.join(numbered.select("component", "_num"), "component", "left")
                       .select(F.col("_id").alias(id_col),
                               F.coalesce(F.col("_num"), F.lit(NOISE)).cast("int").alias(out_col)))


def _join_links(links: pa.Table) -> pa.Table:
    """``(node, component)`` of all linked nodes, each component named by its smallest node."""
    top: dict = {}

    def find(x):
        while top.setdefault(x, x) != x:
            top[x] = x = top[top[x]]
        return x

    for a, b in zip(links["src"].to_pylist(), links["dst"].to_pylist()):
        a, b = find(a), find(b)
        top[max(a, b)] = min(a, b)
    kind = links.schema.field("src").type
    return pa.table({"node": pa.array(top, kind), "component": pa.array([find(x) for x in top], kind)})


def linked_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``connected_components``, with up to ``FEW_LINKS`` links joined by one task instead of in rounds."""
    if edges.limit(FEW_LINKS + 1).count() > FEW_LINKS:
        return connected_components(nodes, edges, max_rounds)
    kind = edges.schema["src"].dataType.simpleString()
    joined = edges.select("src", "dst").groupBy().applyInArrow(_join_links, f"node {kind}, component {kind}")
    return nodes.join(joined, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(node, component)`` with component = smallest node label in its component.

    Each round offers every node's label to its neighbours (edges in both
    directions), keeps the minimum, then jumps pointers (a label takes its own
    label's label), until no label changes.  Change detection rides on the same
    aggregate; labels are checkpointed every round, since each round's plan
    refers to the previous labels twice and would otherwise double in size.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = cut_lineage(both.where(F.col("src") != F.col("dst")).distinct())
    labels = cut_lineage(nodes.select("node", F.col("node").alias("component")))
    for _ in range(max_rounds):
        offered = (both.join(labels, both["src"] == labels["node"], "inner")
                   .select(F.col("dst").alias("node"), "component", F.lit(False).alias("_own")))
        merged = (labels.withColumn("_own", F.lit(True)).unionByName(offered).groupBy("node")
                  .agg(F.min("component").alias("component"),
                       F.max(F.when(F.col("_own"), F.col("component"))).alias("_old")))
        parent = merged.select(F.col("node").alias("_p"), F.col("component").alias("_pc"))
        jumped = (merged.join(parent, merged["component"] == parent["_p"], "left")
                  .select("node", F.least(F.col("component"), F.coalesce(F.col("_pc"), F.col("component")))
                          .alias("component"), "_old"))
        jumped = cut_lineage(jumped)
        changed = jumped.where(F.col("component") != F.col("_old")).limit(1).count()
        labels = jumped.drop("_old")
        if changed == 0:
            return labels
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
