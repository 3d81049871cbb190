"""How often the labels of two rows agree, by their distance on a line.

Rows at one place are counted first, so pairs of rows become products of counts.
Places are cut into blocks as long as the widest distance, and a place meets only its
own block and the next: at most twice that many partners, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.session import stored

WHOLE = "decimal(19,0)"


def _own_pairs(n: Column) -> Column:
    return F.floor(n * (n - 1) / 2)


def label_agreement(df: DataFrame, line: Sequence[str], place: str, label: str, reach: int) -> DataFrame:
    """``(distance, pairs, same_share, overall_share)`` for each distance below ``reach``.

    Pairs are unordered and share their ``line``.  ``overall_share`` is over pairs at any distance.  Shares are null where
    there is no pair.  ``place`` holds whole numbers and ``label`` booleans, neither null.
    """
    counted = [F.count_if(F.col(label)).cast(WHOLE).alias("yes"), F.count_if(~F.col(label)).cast(WHOLE).alias("no")]
    places = stored(df.groupBy(*line, F.col(place).alias("place")).agg(*counted), "places")
    yes, no = F.col("yes"), F.col("no")
    within = places.select(F.lit(0).cast("long").alias("distance"), _own_pairs(yes + no).alias("pairs"),
                           (_own_pairs(yes) + _own_pairs(no)).alias("same"))
    block = F.floor(F.col("place") / reach)
    left = places.select(*line, F.col("place").alias("from"), F.col("yes").alias("yes_a"), F.col("no").alias("no_a"),
                         F.explode(F.array(block, block + 1)).alias("block"))
    between = (left.join(places.withColumn("block", block), [*line, "block"])
               .withColumn("distance", F.col("place") - F.col("from")).where((F.col("distance") > 0) & (F.col("distance") < reach))
               .select("distance", ((F.col("yes_a") + F.col("no_a")) * (yes + no)).alias("pairs"),
                       (F.col("yes_a") * yes + F.col("no_a") * no).alias("same")))
    sums = [F.sum("pairs").alias("pairs"), F.sum("same").alias("same")]
    found = within.unionByName(between).groupBy("distance").agg(*sums)
    total = (places.groupBy(*line).agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
             .select(_own_pairs(yes + no).alias("pairs"), (_own_pairs(yes) + _own_pairs(no)).alias("same")).agg(*sums).first())
    overall = float(total.same / total.pairs) if total.pairs else None
    share = F.when(F.col("pairs") > 0, F.col("same").cast("double") / F.col("pairs").cast("double"))
    return (df.sparkSession.range(reach).select(F.col("id").alias("distance")).join(found, "distance", "left")
            .select(F.col("distance").cast("int").alias("distance"), F.coalesce(F.col("pairs").cast("long"), F.lit(0)).alias("pairs"),
                    share.alias("same_share"), F.lit(overall).cast("double").alias("overall_share")))
