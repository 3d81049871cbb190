"""How far two tables differ, column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.operators.running import sums_before


def _cells(df: DataFrame, texts: dict[str, Column], numbers: Sequence[str], side: str) -> DataFrame:
    """Rows per value of each column: ``(column_name, text, number, a, b)``, counted in ``side``."""
    cells = [F.struct(F.lit(name).alias("column_name"), c.cast("string").alias("text"), F.lit(None).cast("double").alias("number"))
             for name, c in texts.items()]
    cells += [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("text"), F.col(c).cast("double").alias("number"))
              for c in numbers]
    counts = df.select(F.explode(F.array(*cells)).alias("cell")).groupBy("cell.column_name", "cell.text", "cell.number").agg(F.count("*").alias("n"))
    return counts.select("column_name", "text", "number", *[(F.col("n") if s == side else F.lit(0)).cast("long").alias(s) for s in ("a", "b")])


def column_shift(a: DataFrame, b: DataFrame, texts: dict[str, Column], numbers: Sequence[str]) -> DataFrame:
    """``(column_name, missing_a, missing_b, distance)`` for the expressions ``texts`` and the columns ``numbers``.

    Distances lie between 0 and 1 and leave nulls out: half the summed
    difference of the values' shares for texts, the largest gap between the two
    distribution functions for numbers.  A table without known values has none.
    """
    # a count of 0 for every column, so that two empty tables have their rows too
    none = (a.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in (*texts, *numbers)])).alias("column_name"))
            .select("column_name", F.lit(None).cast("string").alias("text"), F.lit(None).cast("double").alias("number"),
                    *[F.lit(0).cast("long").alias(side) for side in ("a", "b")]))
    counts = (_cells(a, texts, numbers, "a").unionByName(_cells(b, texts, numbers, "b")).unionByName(none)
              .groupBy("column_name", "text", "number").agg(F.sum("a").alias("a"), F.sum("b").alias("b")))
    known = F.col("text").isNotNull() | F.col("number").isNotNull()
    totals = counts.groupBy("column_name").agg(F.sum("a").alias("all_a"), F.sum("b").alias("all_b"),
                                               F.sum(F.when(known, F.col("a")).otherwise(0)).alias("known_a"),
                                               F.sum(F.when(known, F.col("b")).otherwise(0)).alias("known_b"))
    share = lambda side, n: F.try_divide(n, F.col(f"known_{side}"))
    apart = (counts.where(F.col("text").isNotNull()).join(totals, "column_name").groupBy("column_name")
             .agg((F.sum(F.abs(share("a", F.col("a")) - share("b", F.col("b")))) / 2).alias("distance")))
    summed = sums_before(counts.where(F.col("number").isNotNull()).select("column_name", "number", "a", "b"),
                         ["column_name"], "number", ["a", "b"]).join(totals, "column_name")
    gaps = summed.groupBy("column_name").agg(F.max(F.abs(share("a", F.col("a_before") + F.col("a"))
                                                        - share("b", F.col("b_before") + F.col("b")))).alias("distance"))
    missing = lambda side: F.try_divide(F.col(f"all_{side}") - F.col(f"known_{side}"), F.col(f"all_{side}"))
    return (totals.join(apart.unionByName(gaps), "column_name", "left")
            .select("column_name", missing("a").alias("missing_a"), missing("b").alias("missing_b"), F.least("distance", F.lit(1.0)).alias("distance")))
