"""Totals over all earlier rows of an order, without one task that sees a whole group.

Rows are dealt by ranges of the order.  Each range adds up its own rows, and a
small table with one row for each group and range says how much came before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfold.session import stored

RANGE = "_range"


def by_ranges(df: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    """``df``, stored, with the number of each row's range: a later range holds later rows, and equal ones share a range."""
    return stored(df.repartitionByRange(*by, order).withColumn(RANGE, F.spark_partition_id()), "ranges")


def sums_before(df: DataFrame, by: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """``df`` with ``<value>_before``: the sum of each value over the rows of the same group that come earlier.

    ``order`` must differ between all rows of a group.
    """
    by = list(by)
    ranged = by_ranges(df, by, order)
    earlier = Window.partitionBy(*by, RANGE).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranges = Window.partitionBy(*by).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*by, RANGE).agg(*[F.sum(v).alias(f"_{v}") for v in values])
    starts = totals.select(*by, RANGE, *[F.coalesce(F.sum(f"_{v}").over(ranges), F.lit(0)).alias(f"_{v}_start") for v in values])
    summed = ranged.join(starts, [*by, RANGE])
    for v in values:
        summed = summed.withColumn(f"{v}_before", F.col(f"_{v}_start") + F.coalesce(F.sum(v).over(earlier), F.lit(0)))
    return summed.drop(RANGE, *[f"_{v}_start" for v in values])
