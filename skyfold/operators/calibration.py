"""Reliability (calibration) tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bin_index(proba: str, n_bins: int = 10) -> F.Column:
    """Equal-width, left-closed bin of ``proba`` with 1.0 clipped into the last bin.

    Edges are the doubles ``i * (1 / n_bins)`` (so the edge 3 x 0.1 is
    0.30000000000000004 and 0.3 itself falls in the bin below it).  A first
    guess ``floor(p * n)`` is corrected by exact comparisons with the edges.
    """
    width = 1.0 / n_bins
    p = F.col(proba)
    guess = F.least(F.greatest(F.floor(p * F.lit(float(n_bins))), F.lit(0)), F.lit(n_bins - 1)).cast("int")
    lo = guess.cast("double") * F.lit(width)
    hi = (guess + 1).cast("double") * F.lit(width)
    return (F.when((guess > 0) & (p < lo), guess - 1)
            .when((guess < n_bins - 1) & (p >= hi), guess + 1)
            .otherwise(guess))


def calibration_bins(scores: DataFrame, by: Sequence[str] = ("model",), n_bins: int = 10) -> DataFrame:
    """Per group and non-empty bin: edges, count, mean probability, positive share."""
    by = list(by)
    width = 1.0 / n_bins
    binned = scores.withColumn("_bin", bin_index("proba", n_bins))
    return (binned.groupBy(*by, "_bin")
            .agg(F.count(F.lit(1)).alias("count"), F.avg("proba").alias("mean_pred"),
                 F.avg(F.col("y_true").cast("double")).alias("frac_pos"))
            .select(*by, (F.col("_bin").cast("double") * F.lit(width)).alias("bin_lo"),
                    ((F.col("_bin") + 1).cast("double") * F.lit(width)).alias("bin_hi"),
                    F.col("count").cast("long").alias("count"), "mean_pred", "frac_pos"))
