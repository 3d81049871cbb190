"""Accuracy, confidence intervals, spreads, Brier scores and run summaries.

Inputs are long score tables ``(id, model, scheme, fold, y_true, proba)``.
Every aggregate groups by a handful of run keys, so Spark combines map-side
and a hot run never reaches one reducer as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.functions.columns import decide, threshold_for

RUN = ["model", "scheme"]
Z95 = 1.96


def with_decisions(scores: DataFrame, thresholds=None, default: float = 0.5,
                   model_col: str = "model") -> DataFrame:
    """Add ``pred`` (inclusive per-model threshold) and ``correct`` columns."""
    t = threshold_for(model_col, thresholds, default) if model_col in scores.columns else F.lit(default)
    return (scores.withColumn("pred", decide("proba", t))
            .withColumn("correct", (F.col("pred") == F.col("y_true")).cast("int")))


def fold_accuracy(scored: DataFrame, run: Sequence[str] = RUN) -> DataFrame:
    """Per (run, fold) accuracy and size, plus a pooled row per run with fold -1.

    Both levels come from one grouping-sets aggregation, so the table is read
    once; the pooled accuracy is the share over all rows of the run, not the
    mean of fold accuracies.  Ids are unique within a run after
    de-duplication, so ``n`` is a plain count.
    """
    run = list(run)
    agg = (scored.groupingSets([run + ["fold"], run], *run, "fold")
           .agg(F.count(F.lit(1)).alias("n"), F.avg("correct").alias("acc"),
                F.grouping("fold").alias("_pooled")))
    return agg.select(*run, F.when(F.col("_pooled") == 1, F.lit(-1)).otherwise(F.col("fold")).cast("int").alias("fold"),
                      F.col("n").cast("long").alias("n"), F.col("acc").cast("double").alias("acc"))


def per_fold_accuracy(scored: DataFrame, run: Sequence[str] = RUN) -> DataFrame:
    """Accuracy and size per (run, fold); ids are unique within a run."""
    keys = list(run) + ["fold"]
    return scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("correct").alias("acc"),
                                     F.sum("correct").alias("n_correct"))


def mean_ci95(folds: DataFrame, by: Sequence[str], value: str = "acc") -> DataFrame:
    """Mean of ``value`` per group and the normal 95% half-width 1.96 s / sqrt(k).

    s is the sample deviation (divisor k - 1); the half-width is 0 when k <= 1.
    """
    k = F.count(value)
    s = F.stddev_samp(value)
    return folds.groupBy(*by).agg(
        k.cast("int").alias("k"),
        F.avg(value).alias("mean_acc"),
        F.when(k <= 1, F.lit(0.0)).otherwise(F.lit(Z95) * s / F.sqrt(k)).alias("ci95_half"))


def mean_std(folds: DataFrame, by: Sequence[str], value: str = "acc", order: str = "fold") -> DataFrame:
    """Mean, population deviation (divisor k) and the values in ``order``."""
    return folds.groupBy(*by).agg(
        F.avg(value).alias("cv_mean"),
        F.stddev_pop(value).alias("cv_std"),
        F.transform(F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v")))),
                    lambda x: x["v"]).alias("cv_accs"))


def pooled_accuracy(scored: DataFrame, by: Sequence[str] = RUN) -> DataFrame:
    return scored.groupBy(*by).agg(F.avg("correct").alias("oof_acc"))


def brier(scores: DataFrame, by: Sequence[str] = RUN) -> DataFrame:
    """Mean squared probability error per group, with the ids scored (unique per run)."""
    return scores.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(F.col("proba") - F.col("y_true"), 2)).alias("brier"))


def latest_attempts(timings: DataFrame, keys: Sequence[str] = ("model", "scheme", "fold"),
                    order: str = "finished_at") -> DataFrame:
    """Keep the last attempt per key (earlier, stopped attempts are ignored).

    ``max_by`` over a struct is an ordinary hash aggregate, so no window sort
    is needed and a key with many attempts is combined map-side.
    """
    keys = list(keys)
    others = [c for c in timings.columns if c not in keys]
    latest = timings.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("_last"))
    return latest.select(*keys, *[F.col("_last")[c].alias(c) for c in others])


def cost_summary(timings: DataFrame, run: Sequence[str] = RUN) -> DataFrame:
    """Summed fit and scoring seconds and the largest memory growth (MiB) per run."""
    last = latest_attempts(timings, list(run) + ["fold"])
    return last.groupBy(*run).agg(
        F.sum("fit_seconds").alias("fit_total_seconds"),
        F.sum("infer_seconds").alias("infer_total_seconds"),
        (F.max("peak_rss_kb") / 1024.0).alias("peak_rss_delta_mib_max"))


def cv_summary(scored: DataFrame, timings: DataFrame, run: Sequence[str] = RUN) -> DataFrame:
    """Per run: mean fold accuracy with CI, pooled accuracy and fit/score costs.

    Runs without any logged attempt keep NULL costs (left join).  The right
    side holds one row per run, a size bounded by the number of runs.
    """
    folds = per_fold_accuracy(scored, run)
    # pooled accuracy from the per-fold counts: exact, and the scores are read once
    summary = folds.groupBy(*run).agg(
        F.avg("acc").alias("mean_acc"),
        F.when(F.count("acc") <= 1, F.lit(0.0))
         .otherwise(F.lit(Z95) * F.stddev_samp("acc") / F.sqrt(F.count("acc"))).alias("ci95_half"),
        (F.sum("n_correct") / F.sum("n")).alias("oof_acc"))
    costs = cost_summary(timings, run)
    return (summary.join(costs, list(run), "left")
            .select(*run, "mean_acc", "ci95_half", "oof_acc", "fit_total_seconds",
                    "infer_total_seconds", "peak_rss_delta_mib_max"))


def scheme_gap(scored: DataFrame, grouped: str = "group_aware", plain: str = "stratified") -> DataFrame:
    """Per model: stratified mean fold accuracy minus the grouped one.

    Only models run under both schemes appear (inner join on model).
    """
    folds = per_fold_accuracy(scored, RUN)
    means = folds.groupBy("model", "scheme").agg(F.avg("acc").alias("mean_acc"))
    g = means.where(F.col("scheme") == grouped).select("model", F.col("mean_acc").alias("group_aware_mean_acc"))
    s = means.where(F.col("scheme") == plain).select("model", F.col("mean_acc").alias("stratified_mean_acc"))
    return (g.join(s, "model", "inner")
            .withColumn("id_minus_ood_gap", F.col("stratified_mean_acc") - F.col("group_aware_mean_acc")))
