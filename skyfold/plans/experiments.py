"""Experiment jobs: cross-validated comparisons of families, recipe variants,
fold schemes, clustering radii and feature sets, plus refits that score the
unlabelled passengers.

Each job builds its feature frames once per recipe variant, runs the
cross-validations as distributed Spark ML fits and reports fold accuracies
with their mean, spread and 95% half-width (1.96 x sample sd / sqrt(k)).
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.operators import learners, recipes, thresholds, validation
from skyfold.operators.metrics import Z95
from skyfold.plans import clustering, models
from skyfold.operators.cluster import NOISE
from skyfold.plans.models import BOOSTING_ROUNDS, GROUP_AWARE, STRATIFIED
from skyfold.sources import tables

REPORT_FAMILIES = ("logistic_regression", "random_forest", "xgboost", "catboost")


def _fold_stats(result: validation.CVResult) -> dict:
    rows = sorted(result.folds.select("fold", "acc").collect(), key=lambda r: r["fold"])
    accs = [float(r["acc"]) for r in rows]
    k = len(accs)
    mean = sum(accs) / k
    pop = (sum((a - mean) ** 2 for a in accs) / k) ** 0.5
    samp = (sum((a - mean) ** 2 for a in accs) / (k - 1)) ** 0.5 if k > 1 else 0.0
    return {"accs": accs, "mean": mean, "std_pop": pop, "ci95": Z95 * samp / k ** 0.5 if k > 1 else 0.0}


def group_aware_cv_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          families: Sequence[str] = REPORT_FAMILIES, rounds: int = BOOSTING_ROUNDS) -> DataFrame:
    """Four families under cabin-grouped and stratified folds: per-model summary of
    mean, CI and pooled accuracy, fit and scoring costs, and the scheme gap."""
    frames = {"tree": models.build_frames(spark, data_dir, "tree"),
              "linear": models.build_frames(spark, data_dir, "linear")}
    rows, oofs, fold_tables = [], [], []
    for family in families:
        learner, recipe = models.family_learner(family, rounds)
        res = {s: models.run_cv(spark, data_dir, learner, recipe, s, frames=frames[recipe])
               for s in (GROUP_AWARE, STRATIFIED)}
        g, st = _fold_stats(res[GROUP_AWARE]), _fold_stats(res[STRATIFIED])
        cost = res[GROUP_AWARE].folds.agg(F.sum("fit_seconds"), F.sum("infer_seconds"), F.max("peak_rss_kb")).collect()[0]
        pooled = res[GROUP_AWARE].oof.agg(F.avg((F.col("pred") == F.col("y_true")).cast("int"))).collect()[0][0]
        rows.append((family, g["mean"], g["ci95"], float(pooled), float(cost[0]), float(cost[1]),
                     None if cost[2] is None else float(cost[2]) / 1024.0, st["mean"], st["mean"] - g["mean"]))
        for s, r in res.items():
            oofs.append(r.oof.withColumn("model", F.lit(family)).withColumn("scheme", F.lit(s)))
            fold_tables.append(r.folds.withColumn("scheme", F.lit(s)))
    summary = spark.createDataFrame(rows, "model string, group_aware_mean_acc double, group_aware_ci95_half double, "
                                          "group_aware_oof_acc double, fit_total_seconds double, "
                                          "infer_total_seconds double, peak_rss_delta_mib_max double, "
                                          "stratified_mean_acc double, id_minus_ood_gap double")
    if out_dir:
        base = out_dir.rstrip("/")
        union = oofs[0]
        for o in oofs[1:]:
            union = union.unionByName(o)
        union.write.partitionBy("model", "scheme").parquet(f"{base}/oof")
        ft = fold_tables[0]
        for f in fold_tables[1:]:
            ft = ft.unionByName(f)
        ft.write.parquet(f"{base}/fold_metrics")
        summary.write.parquet(f"{base}/summary")
    return summary


VARIANT_SCHEMA = ("label string, cv_mean double, cv_std double, cv_accs array<double>, n_test_rows bigint, "
                  "wall_sec double")


def _variant(spark, data_dir, label, learner, options, out_dir, threshold=0.5):
    t0 = time.perf_counter()
    frames = models.build_frames(spark, data_dir, "tree", options)
    res = models.run_cv(spark, data_dir, learner, "tree", STRATIFIED, options, frames, threshold=threshold)
    stats = _fold_stats(res)
    test = validation.fit_predict(frames.labelled, frames.test, frames.features, frames.categorical, learner,
                                  threshold=threshold)
    if out_dir:
        test.write.parquet(f"{out_dir.rstrip('/')}/predictions/variant={label}")
    n_test = test.select("PassengerId").distinct().count()
    return (label, stats["mean"], stats["std_pop"], stats["accs"], int(n_test), time.perf_counter() - t0), {
        "label": label, "features": frames.features, "categorical": frames.categorical,
        "learner": learner.params, "unmapped": learner.unmapped}


def _variants_report(spark, data_dir, variants, out_dir):
    rows, configs = [], []
    for label, learner, options in variants:
        row, config = _variant(spark, data_dir, label, learner, options, out_dir)
        rows.append(row)
        configs.append(config)
    report = spark.createDataFrame(rows, VARIANT_SCHEMA)
    if out_dir:
        import json
        summary = report.withColumn("config", F.lit(json.dumps(configs, default=str)))
        summary.coalesce(1).write.json(f"{out_dir.rstrip('/')}/summary")
    return report


def cryosleep_rule_experiment(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              rounds: int = BOOSTING_ROUNDS) -> DataFrame:
    """Baseline recipe against rule-imputed CryoSleep, stratified CV and refit."""
    learner = learners.categorical_boosted(rounds=rounds, threshold=0.5)
    return _variants_report(spark, data_dir, [
        ("baseline_cb_18", learner, recipes.RecipeOptions()),
        ("exp_cryo_spend_rule", learner, recipes.RecipeOptions(cryo_rule=True))], out_dir)


def family_zero_flags_experiment(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 rounds: int = BOOSTING_ROUNDS) -> DataFrame:
    """18-feature recipe against 24 features with family size and observed-zero flags."""
    learner = learners.categorical_boosted(rounds=rounds, threshold=0.5)
    return _variants_report(spark, data_dir, [
        ("baseline_cb_18", learner, recipes.RecipeOptions()),
        ("exp_family_zeroflags_24", learner, recipes.RecipeOptions(family_zero_flags=True))], out_dir)


def lightgbm_experiment(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        rounds: int = BOOSTING_ROUNDS) -> DataFrame:
    """Leaf-wise boosted trees with native categorical splits: stratified CV and refit."""
    return _variants_report(spark, data_dir, [("lightgbm", learners.leafwise(rounds=rounds),
                                               recipes.RecipeOptions())], out_dir)


def raw_cabin_leakage_study(spark: SparkSession, data_dir: str, rounds: int = BOOSTING_ROUNDS) -> DataFrame:
    """How much cabin-grouped folds lower accuracy against stratified folds, with the
    region bucket or the raw cabin key as a feature."""
    learner = learners.categorical_boosted(rounds=rounds, threshold=0.5)
    rows = []
    for mode, options in (("cabin_region", recipes.RecipeOptions()),
                          ("raw_cabin", recipes.RecipeOptions(raw_cabin=True))):
        frames = models.build_frames(spark, data_dir, "tree", options)
        levels = (frames.labelled.select("Cabin_Region").unionByName(frames.test.select("Cabin_Region"))
                  .distinct().count())
        g = _fold_stats(models.run_cv(spark, data_dir, learner, "tree", GROUP_AWARE, options, frames, 0.5))
        s = _fold_stats(models.run_cv(spark, data_dir, learner, "tree", STRATIFIED, options, frames, 0.5))
        rows.append((mode, len(frames.features), int(levels), g["mean"], g["ci95"], s["mean"], s["ci95"],
                     s["mean"] - g["mean"]))
    return spark.createDataFrame(rows, "mode string, n_features int, n_unique_cabin_levels bigint, "
                                       "group_aware_mean double, group_aware_ci95_half double, "
                                       "stratified_mean double, stratified_ci95_half double, "
                                       "gap_strat_minus_group double")


def eps_ablation_study(spark: SparkSession, data_dir: str, radii: Sequence[float] = clustering.RADII,
                       rounds: int = BOOSTING_ROUNDS) -> DataFrame:
    """Re-cluster at each radius: cluster and noise counts among labelled passengers,
    and group-aware accuracy of the catboost model (decided at 0.4725)."""
    learner = learners.categorical_boosted(rounds=rounds)
    rows = []
    for eps in radii:
        options = recipes.RecipeOptions(eps=eps)
        frames = models.build_frames(spark, data_dir, "tree", options)
        prof = frames.labelled.agg(F.count_distinct("_cluster_label").alias("n"),
                                   F.count_if(F.col("_cluster_label") == NOISE).alias("noise")).collect()[0]
        res = models.run_cv(spark, data_dir, learner, "tree", GROUP_AWARE, options, frames)
        st = _fold_stats(res)
        rows.append((float(eps), options.min_samples, int(prof["n"]), int(prof["noise"]),
                     st["mean"], st["ci95"], st["accs"]))
    return spark.createDataFrame(rows, "eps double, min_samples int, n_clusters_train bigint, n_noise_train bigint, "
                                       "group_aware_mean_acc double, group_aware_ci95_half double, "
                                       "fold_accs array<double>")


DROP_SETS = (
    ("none", ()),
    ("drop_topology_cluster", ("Topology_Cluster",)),
    ("drop_cryosleep", ("CryoSleep",)),
    ("drop_spending", tuple(recipes.SPENDING_BUNDLE)),
    ("drop_side", ("Side",)),
    ("drop_deck", ("Deck",)),
)


def feature_ablation_study(spark: SparkSession, data_dir: str, rounds: int = BOOSTING_ROUNDS) -> DataFrame:
    """Group-aware catboost accuracy with six named feature sets dropped, against the full recipe."""
    learner = learners.categorical_boosted(rounds=rounds)
    full = models.build_frames(spark, data_dir, "tree")
    rows = []
    for label, dropped in DROP_SETS:
        feats = [f for f in full.features if f not in dropped]
        frames = models.Frames(full.labelled, full.test, feats, [c for c in full.categorical if c in feats])
        st = _fold_stats(models.run_cv(spark, data_dir, learner, "tree", GROUP_AWARE, frames=frames))
        rows.append([label, list(dropped), len(feats), st["mean"], st["ci95"], st["accs"]])
    base = rows[0][3]
    out = [(r[0], r[1], r[2], r[3], r[4], r[3] - base, r[5]) for r in rows]
    return spark.createDataFrame(out, "drop_label string, drop_features array<string>, n_features int, "
                                      "group_aware_mean_acc double, group_aware_ci95_half double, "
                                      "delta_vs_baseline double, fold_accs array<double>")


def catboost_sweep_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       rounds: int = BOOSTING_ROUNDS) -> DataFrame:
    """Group-aware CV of the catboost model, then its accuracy at 301 thresholds 0.40..0.55."""
    res = models.run_cv(spark, data_dir, learners.categorical_boosted(rounds=rounds), "tree", GROUP_AWARE)
    if out_dir:
        models.write_cv(res, out_dir, "catboost", GROUP_AWARE)
    swept = thresholds.sweep(res.oof.withColumn("_run", F.lit("catboost")), by=["_run"])
    return swept.select("threshold", "oof_acc")


def ensemble_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        rounds: int = BOOSTING_ROUNDS) -> DataFrame:
    """Refit the four families, average their test probabilities and label at the
    vote threshold chosen on the stored out-of-fold scores."""
    from skyfold.operators.compare import ensemble_report

    report, _ = ensemble_report(tables.oof_scores(spark, data_dir))
    threshold = report.where(F.col("model") == "ensemble_mean_thr_best").collect()[0]["threshold"]
    frames = {"tree": models.build_frames(spark, data_dir, "tree"),
              "linear": models.build_frames(spark, data_dir, "linear")}
    wide = None
    for family in REPORT_FAMILIES:
        learner, recipe = models.family_learner(family, rounds)
        fr = frames[recipe]
        p = validation.fit_predict(fr.labelled, fr.test, fr.features, fr.categorical, learner).select(
            "PassengerId", F.col("proba").alias(family))
        wide = p if wide is None else wide.join(p, "PassengerId", "inner")
    total = None
    for family in REPORT_FAMILIES:
        total = F.col(family) if total is None else total + F.col(family)
    wide = wide.withColumn("proba", total / float(len(REPORT_FAMILIES)))
    if out_dir:
        wide.write.parquet(f"{out_dir.rstrip('/')}/test_probabilities")
    out = wide.select("PassengerId", (F.col("proba") >= F.lit(float(threshold))).alias("Transported"), "proba",
                      F.lit(float(threshold)).alias("threshold"))
    if out_dir:
        out.select("PassengerId", "Transported").write.parquet(f"{out_dir.rstrip('/')}/submission")
    return out


DEPTH_CONFIGS = (
    ("severe_overfitting", 9.373, 6),
    ("spatial_fragmentation", 3.154, 6),
    ("low_regularization_depth5", 2.537, 5),
    ("base_depth4", 8.036, 4),
    ("base_depth7", 8.036, 7),
    ("base_depth5", 8.036, 5),
)


def catboost_depth_ablation(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            rounds: int = BOOSTING_ROUNDS) -> DataFrame:
    """Refit six (leaf penalty, depth) configurations and label the test passengers
    (proba above 0.5).  Leaf L2 has no Spark equivalent: the minimum rows per
    leaf is set to round(L2) instead, and recorded."""
    frames = models.build_frames(spark, data_dir, "tree")
    parts, substitutions = [], []
    for name, l2, depth in DEPTH_CONFIGS:
        learner = learners.categorical_boosted(rounds=rounds, depth=depth, l2=l2, l2_as_min_leaf=True)
        substitutions.append((name, l2, depth, learner.substituted.get("l2_leaf_reg")))
        scored = validation.fit_predict(frames.labelled, frames.test, frames.features, frames.categorical, learner)
        part = scored.select(F.lit(name).alias("config"), F.lit(float(l2)).alias("l2"), F.lit(depth).alias("depth"),
                             "PassengerId", "proba", (F.col("proba") > 0.5).alias("Transported"))
        if out_dir:
            part.write.parquet(f"{out_dir.rstrip('/')}/submissions/config={name}")
        parts.append(part)
    if out_dir:
        spark.createDataFrame(substitutions, "config string, l2 double, depth int, substituted string").write.parquet(f"{out_dir.rstrip('/')}/substitutions")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
