"""Where a model errs: its accuracy, squared error and bias per segment of the scored rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfold.operators.metrics import with_decisions

RUN = ("model", "scheme")
UNKNOWN = "__NA__"


def segment_errors(scores: DataFrame, rows: DataFrame, dimensions: dict[str, Column], by: Sequence[str] = RUN,
                   id_col: str = "PassengerId") -> DataFrame:
    """``(*by, dimension, level, n, acc, acc_gap, brier, bias)`` at the deployed thresholds.

    ``dimensions`` are text expressions over ``rows``, one row for each id; a
    null or a scored id without a row has the level ``UNKNOWN``.  Scores meet
    their row once and are spread over the dimensions only on the way into the
    partial sums.
    """
    by = list(by)
    levels = F.array(*[F.struct(F.lit(name).alias("dimension"), F.coalesce(c.cast("string"), F.lit(UNKNOWN)).alias("level"))
                       for name, c in dimensions.items()])
    nowhere = F.array(*[F.struct(F.lit(name).alias("dimension"), F.lit(UNKNOWN).alias("level")) for name in dimensions])
    scored = with_decisions(scores).join(rows.select(id_col, levels.alias("levels")), id_col, "left")
    each = scored.select(*by, "correct", "proba", "y_true", F.explode(F.coalesce("levels", nowhere)).alias("at"))
    sums = each.groupBy(*by, "at.dimension", "at.level").agg(
        F.count("*").alias("n"), F.sum(F.col("correct").cast("long")).alias("right"), F.avg(F.pow(F.col("proba") - F.col("y_true"), 2)).alias("brier"),
        (F.avg("proba") - F.avg("y_true")).alias("bias"))
    # every dimension holds all rows of a run
    run = Window.partitionBy(*by, "dimension")
    acc, run_acc = F.col("right") / F.col("n"), F.sum("right").over(run) / F.sum("n").over(run)
    return sums.select(*by, "dimension", "level", "n", acc.alias("acc"), (acc - run_acc).alias("acc_gap"), "brier", "bias")
