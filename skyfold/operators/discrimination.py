"""How well probabilities tell the classes apart, whatever the threshold.

Rows are first counted per distinct probability, so ties are one row, and all
three measures follow from the counts below and above it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.operators.running import sums_before

RUN = ("model", "scheme")
LEAST_CHANCE = 1e-15


def discrimination(scores: DataFrame, by: Sequence[str] = RUN, proba: str = "proba", label: str = "y_true") -> DataFrame:
    """``(*by, n, positives, auc, average_precision, log_loss)``.

    ``auc`` counts a tie of a positive and a negative row as one half and is
    null if a class is missing; ``average_precision`` is null without positives.
    """
    by = list(by)
    y = F.col(label).cast("long")
    counts = scores.groupBy(*by, F.col(proba).alias("p")).agg(F.sum(y).alias("pos"), F.sum(1 - y).alias("neg"))
    whole = counts.groupBy(*by).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    rows = sums_before(counts, by, "p", ["pos", "neg"]).join(whole, by)
    above = F.col("positives") - F.col("pos_before")
    chosen = above + F.col("negatives") - F.col("neg_before")
    loss = (F.col("pos") * F.log(F.greatest("p", F.lit(LEAST_CHANCE)))
            + F.col("neg") * F.log(F.greatest(1 - F.col("p"), F.lit(LEAST_CHANCE))))
    sums = rows.groupBy(*by, "positives", "negatives").agg(
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2)).alias("won"),
        F.sum(F.col("pos") * (above / chosen)).alias("precision"), F.sum(loss).alias("loss"))
    n = F.col("positives") + F.col("negatives")
    return sums.select(*by, n.alias("n"), "positives",
                       F.try_divide(F.col("won"), F.col("positives").cast("double") * F.col("negatives")).alias("auc"),
                       F.try_divide("precision", "positives").alias("average_precision"), (-F.col("loss") / n).alias("log_loss"))
