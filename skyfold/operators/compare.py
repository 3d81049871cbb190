"""Side-by-side model scores, soft votes, McNemar tests and ensemble reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.functions.columns import decide, mcnemar_chi2, mcnemar_exact_p, threshold_for
from skyfold.operators.metrics import with_decisions
from skyfold.operators.thresholds import COARSE_GRID, best_threshold, sweep
from skyfold.session import cut_lineage

ALL_MODELS = ["logistic_regression", "random_forest", "xgboost", "catboost", "lightgbm"]
VOTE_MODELS = ["logistic_regression", "random_forest", "xgboost", "catboost"]


def align(scores: DataFrame, models: Sequence[str] = ALL_MODELS, value: str = "proba",
          keys: Sequence[str] = ("PassengerId", "scheme"), id_col: str = "PassengerId") -> DataFrame:
    """One row per key with each model's ``value`` in its own column (NULL if unscored).

    A pivot with the model list given up front: one aggregation, no extra
    job to discover the levels.  Groups hold one row per model.
    """
    keys = list(keys)
    aggs = [F.max("y_true").alias("y_true")]
    aggs += [F.max(F.when(F.col("model") == m, F.col(value))).alias(m) for m in models]
    return scores.groupBy(*keys).agg(*aggs)


def soft_vote(scores: DataFrame, models: Sequence[str] = VOTE_MODELS, scheme: str = "group_aware",
              threshold: float = 0.5) -> DataFrame:
    """Unweighted mean probability of ``models`` for ids scored by all of them.

    The mean is summed in the fixed model order so that it is reproducible to
    the last bit whatever the partitioning.
    """
    wide = align(scores.where((F.col("scheme") == scheme) & F.col("model").isin(list(models))),
                 models, keys=["PassengerId"])
    complete = wide.where(F.greatest(*[F.col(m).isNull() for m in models]) == F.lit(False))
    total = F.col(models[0])
    for m in models[1:]:
        total = total + F.col(m)
    mean = total / F.lit(float(len(models)))
    return complete.select("PassengerId", F.col("y_true").cast("int").alias("y_true"), mean.alias("proba"),
                           decide(mean, threshold).alias("pred_05"))


def correctness_matrix(scored: DataFrame, models: Sequence[str]) -> DataFrame:
    """One row per id with a 0/1 correctness column per model (NULL if unscored)."""
    aggs = [F.max(F.when(F.col("model") == m, F.col("correct"))).alias(m) for m in models]
    return scored.groupBy("PassengerId").agg(*aggs)


def mcnemar_pairs(scored: DataFrame, models: Sequence[str]) -> DataFrame:
    """For every ordered pair of models: matched count, discordant counts, the
    continuity-corrected statistic, the exact p-value and both accuracies.

    All pairs come out of one aggregation over the per-id correctness row, so
    the score table is shuffled once (by id) whatever the number of models.
    """
    models = list(models)
    wide = correctness_matrix(scored, models)
    structs = []
    for a in models:
        for b in models:
            if a == b:
                continue
            ca, cb = F.col(a), F.col(b)
            both = ca.isNotNull() & cb.isNotNull()
            structs.append(F.struct(
                F.lit(a).alias("model_a"), F.lit(b).alias("model_b"),
                F.count_if(both).alias("n"),
                F.count_if(both & (ca == 1) & (cb == 0)).alias("a_right_b_wrong"),
                F.count_if(both & (ca == 0) & (cb == 1)).alias("a_wrong_b_right"),
                F.sum(F.when(both, ca)).alias("_a_right"),
                F.sum(F.when(both, cb)).alias("_b_right")))
    if not structs:
        return scored.sparkSession.createDataFrame(
            [], "model_a string, model_b string, n bigint, a_right_b_wrong bigint, a_wrong_b_right bigint, "
                "chi2_continuity double, p_value double, a_acc double, b_acc double")
    pairs = wide.agg(F.array(*structs).alias("_pairs")).select(F.explode("_pairs").alias("p")).select("p.*")
    b, c = F.col("a_right_b_wrong"), F.col("a_wrong_b_right")
    return pairs.select(
        "model_a", "model_b", F.col("n").cast("long").alias("n"),
        b.cast("long").alias("a_right_b_wrong"), c.cast("long").alias("a_wrong_b_right"),
        mcnemar_chi2(b, c).alias("chi2_continuity"),
        mcnemar_exact_p(b, c).alias("p_value"),
        (F.col("_a_right") / F.col("n")).alias("a_acc"),
        (F.col("_b_right") / F.col("n")).alias("b_acc"))


def pvalue_matrix(pairs: DataFrame, models: Sequence[str]) -> DataFrame:
    """Model x model matrix of p-values with 1.0 on the diagonal."""
    models = list(models)
    aggs = [F.coalesce(F.max(F.when(F.col("model_b") == m, F.col("p_value"))),
                       F.when(F.col("model_a") == m, F.lit(1.0))).alias(m) for m in models]
    present = pairs.select(F.col("model_a").alias("model")).distinct()
    wide = pairs.groupBy("model_a").agg(*aggs).withColumnRenamed("model_a", "model")
    return present.join(wide, "model", "left").select(
        "model", *[F.coalesce(F.col(m), F.when(F.col("model") == m, F.lit(1.0))).alias(m) for m in models])


def ensemble_report(scores: DataFrame, models: Sequence[str] = VOTE_MODELS, scheme: str = "group_aware",
                    thresholds=None, grid: dict = COARSE_GRID) -> tuple[DataFrame, DataFrame]:
    """Accuracy and Brier score per model at its own threshold, and of the soft
    vote at 0.5 and at its best grid threshold (chosen on the same rows, so the
    last figure is optimistic by construction).

    Returns ``(report, vote_sweep)``; the sweep is the vote's accuracy at every
    grid threshold.
    """
    run_rows = scores.where((F.col("scheme") == scheme) & F.col("model").isin(list(models)))
    scored = with_decisions(run_rows, thresholds)
    per_model = scored.groupBy("model").agg(
        F.avg("correct").alias("oof_acc"),
        F.avg(F.pow(F.col("proba") - F.col("y_true"), 2)).alias("oof_brier"),
        F.round(F.max(threshold_for("model", thresholds)), 4).alias("threshold"))
    # the vote feeds the sweep, the best threshold and the Brier score: compute it once
    vote = cut_lineage(soft_vote(scores, models, scheme).withColumn("model", F.lit("ensemble_mean")))
    vote_sweep = sweep(vote, by=["model"], grid=grid)
    best = best_threshold(vote_sweep, by=["model"])
    vote_stats = vote.groupBy("model").agg(
        F.avg((F.col("pred_05") == F.col("y_true")).cast("int")).alias("acc_half"),
        F.avg(F.pow(F.col("proba") - F.col("y_true"), 2)).alias("oof_brier"))
    both = vote_stats.join(best, "model", "inner")
    rows_half = both.select(F.lit("ensemble_mean_thr0.5").alias("model"), F.col("acc_half").alias("oof_acc"),
                            "oof_brier", F.lit(0.5).alias("threshold"))
    rows_best = both.select(F.lit("ensemble_mean_thr_best").alias("model"), "oof_acc", "oof_brier",
                            F.round("threshold", 4).alias("threshold"))
    report = per_model.unionByName(rows_half).unionByName(rows_best)
    return report, vote_sweep.select("threshold", "oof_acc")
