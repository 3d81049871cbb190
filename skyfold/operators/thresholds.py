"""Threshold sweeps, best thresholds and threshold rankings.

A sweep over G thresholds never multiplies the score table by G.  Each row is
placed once in the histogram bucket of the highest grid threshold it still
clears (``proba >= t``); sums over the at most G + 1 buckets of a run then give
the number of positive and negative rows predicted positive at every
threshold.  The table is read once and the shuffle carries at most G + 1 rows
per run, whatever the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfold.functions.columns import grid_index_at_or_below, grid_value

RUN = ["model", "scheme"]

# Fine sweep: 0.4000, 0.4005, ..., 0.5500 (301 points).
FINE_GRID = dict(start_units=4000, step_units=5, scale=10000, n_points=301)
# Coarse sweep: 0.400, 0.405, ..., 0.550 (31 points).
COARSE_GRID = dict(start_units=400, step_units=5, scale=1000, n_points=31)


def right_counts(scores: DataFrame, by: Sequence[str] = RUN, grid: dict = FINE_GRID,
                 proba: str = "proba", label: str = "y_true") -> DataFrame:
    """How many rows ``proba >= t`` decides as ``label`` says, at every grid threshold and per group.

    Returns ``(*by, k, threshold, n_right, n)``.  The rows are read once: the
    histogram holds at most G + 1 buckets per group, gathered into one list per
    group (bounded by the grid, not the data), and every threshold's counts are
    sums over that list.
    """
    by = list(by)
    g = grid
    bucket = grid_index_at_or_below(proba, g["start_units"], g["step_units"], g["scale"], g["n_points"])
    hist = (scores.select(*by, bucket.alias("k"), F.col(label).cast("long").alias("_y"))
            .groupBy(*by, "k")
            .agg(F.sum("_y").alias("pos"), F.sum(1 - F.col("_y")).alias("neg")))
    per_run = hist.groupBy(*by).agg(F.collect_list(F.struct("k", "pos", "neg")).alias("_h"),
                                    F.sum("pos").alias("pos_total"), F.sum("neg").alias("neg_total"))
    points = per_run.select(*by, "_h", "pos_total", "neg_total",
                            F.explode(F.sequence(F.lit(0), F.lit(g["n_points"] - 1))).alias("k"))
    # rows bucketed at k or above clear threshold k: they are predicted positive there
    cleared = F.filter("_h", lambda x: x["k"] >= F.col("k"))
    pos_ge = F.aggregate(cleared, F.lit(0).cast("long"), lambda acc, x: acc + x["pos"])
    neg_ge = F.aggregate(cleared, F.lit(0).cast("long"), lambda acc, x: acc + x["neg"])
    n = F.col("pos_total") + F.col("neg_total")
    return points.select(*by, F.col("k").cast("int").alias("k"),
                         grid_value("k", g["start_units"], g["step_units"], g["scale"]).alias("threshold"),
                         (pos_ge + F.col("neg_total") - neg_ge).alias("n_right"),
                         n.cast("long").alias("n"))


def sweep(scores: DataFrame, by: Sequence[str] = RUN, grid: dict = FINE_GRID,
          proba: str = "proba", label: str = "y_true") -> DataFrame:
    """Accuracy at every grid threshold, per group: ``(*by, k, threshold, oof_acc, n)``."""
    counts = right_counts(scores, by, grid, proba, label)
    return counts.select(*by, "k", "threshold", (F.col("n_right") / F.col("n")).alias("oof_acc"), "n")


def honest_thresholds(scores: DataFrame, by: Sequence[str] = RUN, fold: str = "fold", grid: dict = COARSE_GRID,
                      default: float = 0.5) -> DataFrame:
    """What tuning the threshold gains when it is chosen on other folds than those it is judged on.

    The counts of all other folds are the run's total less the fold's own, so
    the scores are read once.  Returns ``(*by, fold_thresholds, honest_acc,
    tuned_acc, default_acc, optimism)``; everything after the counts has as many
    rows as folds and grid points.
    """
    by = list(by)
    per_fold = right_counts(scores, [*by, fold], grid).withColumn("all_right", F.sum("n_right").over(Window.partitionBy(*by, "k")))
    chosen = per_fold.groupBy(*by, fold).agg(
        F.max_by(F.struct("threshold", "n_right"), F.struct(F.col("all_right") - F.col("n_right"), -F.col("k"))).alias("best"),
        F.first("n").alias("n"))
    honest = chosen.groupBy(*by).agg(F.count("*").alias("folds"), F.sum("n").alias("n"), F.sum("best.n_right").alias("n_right"),
                                     F.array_sort(F.collect_list(F.struct(fold, "best.threshold"))).alias("picks"))
    tuned = per_fold.groupBy(*by).agg(F.max("all_right").alias("tuned"),
                                      F.max(F.when(F.col("threshold") == default, F.col("all_right"))).alias("default"))
    several = F.col("folds") > 1
    honest_acc = F.when(several, F.col("n_right") / F.col("n"))
    return honest.join(tuned, by).select(
        *by, F.transform("picks", lambda x: F.when(several, x["threshold"])).alias("fold_thresholds"), honest_acc.alias("honest_acc"),
        (F.col("tuned") / F.col("n")).alias("tuned_acc"), (F.col("default") / F.col("n")).alias("default_acc"),
        (F.col("tuned") / F.col("n") - honest_acc).alias("optimism"))


def best_threshold(swept: DataFrame, by: Sequence[str] = RUN) -> DataFrame:
    """First maximum in ascending threshold order: ties go to the lowest threshold."""
    best = swept.groupBy(*by).agg(
        F.max_by(F.struct("threshold", "oof_acc"),
                 F.struct(F.col("oof_acc"), -F.col("threshold"))).alias("_b"))
    return best.select(*by, F.col("_b.threshold").alias("threshold"), F.col("_b.oof_acc").alias("oof_acc"))


def rank_report(swept: DataFrame, target: float = 0.4725, window=(0.4525, 0.4925),
                top: int = 10) -> DataFrame:
    """Rank one run's thresholds and locate ``target`` among them.

    rank: position after sorting by accuracy descending, ties by threshold
    ascending.  The sweep holds a fixed number of rows (the grid), so the
    un-partitioned windows below sort a few hundred rows.
    """
    n_points = F.count(F.lit(1)).over(Window.partitionBy())
    best = F.max("oof_acc").over(Window.partitionBy())
    order = Window.orderBy(F.col("oof_acc").desc(), F.col("threshold").asc())
    ranked = (swept.withColumn("rank", F.row_number().over(order))
              .withColumn("_points", n_points)
              .withColumn("gap_to_best", F.col("oof_acc") - best))
    lo, hi = window
    return ranked.select(
        "threshold", "oof_acc", F.col("rank").cast("int").alias("rank"),
        (F.lit(100.0) * F.col("rank") / F.col("_points")).alias("top_percent"),
        "gap_to_best",
        F.round(F.col("gap_to_best") * F.col("n"), 0).cast("long").alias("gap_rows"),
        (F.col("threshold") == F.lit(float(target))).alias("is_target"),
        (F.col("rank") <= top).alias("in_top10"),
        ((F.col("threshold") >= F.lit(float(lo))) & (F.col("threshold") <= F.lit(float(hi)))).alias("in_window"))


def landscape(swept: DataFrame, half_width: int = 2) -> DataFrame:
    """Competition rank of each threshold and its centred rolling mean."""
    ranked = swept.withColumn("rank_min", F.rank().over(Window.orderBy(F.col("oof_acc").desc())).cast("int"))
    roll = Window.orderBy("threshold").rowsBetween(-half_width, half_width)
    return ranked.select("threshold", "oof_acc", "rank_min",
                         F.avg("rank_min").over(roll).alias("rank_rolling"))
