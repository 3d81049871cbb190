"""Rows joined by shared keys of several kinds, directly or through others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.operators.cluster import linked_components
from skyfold.session import stored


def parties(df: DataFrame, key: str, others: Sequence[str], id_col: str = "PassengerId") -> DataFrame:
    """``(id_col, party_id, party_size)``: a party is a largest set of ids joined by equal keys, named by its smallest id.

    ``key`` is never null.  A null in one of the ``others`` joins nobody.  The
    graph has a node for each value of ``key``, and every value of the other
    columns links the nodes it meets to the smallest of them, so a value shared
    by many rows adds one link for each node and no pairs.
    """
    rows = stored(df.select(id_col, F.col(key).alias("node"), *others), "members")
    links = None
    for other in others:
        met = rows.where(F.col(other).isNotNull()).groupBy(other, "node").agg(F.lit(1).alias("one"))
        least = met.groupBy(other).agg(F.min("node").alias("dst"))
        own = met.join(least, other).where(F.col("node") != F.col("dst")).select(F.col("node").alias("src"), "dst")
        links = own if links is None else links.unionByName(own)
    joined = linked_components(rows.select("node").distinct(), stored(links.distinct(), "links"))
    placed = rows.select(id_col, "node").join(joined, "node")
    sizes = placed.groupBy("component").agg(F.min(id_col).alias("party_id"), F.count_distinct(id_col).alias("party_size"))
    return placed.join(sizes, "component").select(id_col, "party_id", "party_size")
