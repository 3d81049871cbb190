"""How well a rule for filling missing values recovers known ones.

Every known value is predicted as if it were missing, from the other rows alone.
Leaving one row out lowers one count by one, so the counts of the two most
frequent values settle all predictions and no row meets another.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfold.session import stored


def _leaders(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """The most frequent value of each group, smallest first among equals.

    ``right`` says how many of its rows it still leads once they are left out, and ``alone``
    whether no other row has a known value.
    """
    order = Window.partitionBy(*by).orderBy(F.desc("n"), "value")
    n, second = F.col("n"), F.coalesce("second.n", F.lit(0))
    leads = (n - 1 > second) | ((n - 1 == second) & (F.col("value") < F.col("second.value")))
    return (counts.withColumns({"place": F.row_number().over(order), "second": F.lead(F.struct("n", "value")).over(order)})
            .where("place = 1")
            .select(*by, "value", F.when(leads, n).otherwise(0).alias("right"), ((n == 1) & (second == 0)).alias("alone")))


def mode_recovery(df: DataFrame, cols: Mapping[str, Column], group: Column) -> DataFrame:
    """``(column_name, rule, right)``: values recovered by the ``overall`` mode and by that of the row's ``companions``.

    Companions are the other rows of the same ``group``; where none has a known value, the overall mode stands in.
    """
    cell = F.explode(F.array(*[F.struct(F.lit(name).alias("column_name"), value.alias("value")) for name, value in cols.items()]))
    counts = stored(df.select(group.alias("group"), cell.alias("cell")).select("group", "cell.*").where("value is not null")
                    .groupBy("column_name", "group", "value").agg(F.count("*").alias("n")), "group-counts")
    overall = _leaders(counts.groupBy("column_name", "value").agg(F.sum("n").alias("n")), ["column_name"])
    best = overall.select("column_name", F.when(F.col("right") > 0, F.col("value")).alias("best"))
    companions = (_leaders(counts, ["column_name", "group"]).join(best, "column_name").groupBy("column_name")
                  .agg(F.sum(F.when(F.col("alone"), F.coalesce((F.col("value") == F.col("best")).cast("long"), F.lit(0)))
                             .otherwise(F.col("right"))).alias("right")))
    return (overall.select("column_name", F.lit("overall").alias("rule"), "right")
            .unionByName(companions.select("column_name", F.lit("companions").alias("rule"), "right")))
