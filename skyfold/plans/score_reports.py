"""Reports over stored out-of-fold scores, fit logs, search logs and attributions.

Each job reads the tables under ``data_dir``, removes repeated deliveries
once, and returns one report.  Predictions use the deployed inclusive
thresholds (0.4725 for the categorical boosted model, 0.5 otherwise).

Every ``*_SQL`` constant states, in DuckDB SQL over the raw tables registered
as views under their own names, what the job beside it returns; the tests run
both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.operators import calibration, compare, importance, metrics, thresholds, trials
from skyfold.session import output_folder, stored
from skyfold.sources import tables

_SCORED = """
WITH s AS (SELECT DISTINCT * FROM oof_scores),
d AS (
  SELECT *, CAST(proba >= CASE WHEN model = 'catboost' THEN 0.4725::DOUBLE ELSE 0.5::DOUBLE END AS INTEGER) AS pred
  FROM s)
"""

_FOLDS = _SCORED + """,
f AS (SELECT model, scheme, fold, COUNT(DISTINCT PassengerId) AS n,
             AVG(CAST(pred = y_true AS DOUBLE)) AS acc
      FROM d GROUP BY model, scheme, fold)
"""


def scored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated scores with ``pred`` and ``correct`` at the deployed thresholds."""
    return metrics.with_decisions(tables.oof_scores(spark, data_dir))


# ---------------------------------------------------------------- accuracy

FOLD_ACCURACY_SQL = _FOLDS + """
SELECT model, scheme, fold, n, acc FROM f
UNION ALL
SELECT model, scheme, -1 AS fold, COUNT(DISTINCT PassengerId) AS n, AVG(CAST(pred = y_true AS DOUBLE)) AS acc
FROM d GROUP BY model, scheme
"""


def fold_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per run and fold, plus the pooled accuracy of each run (fold -1)."""
    return metrics.fold_accuracy(scored_scores(spark, data_dir))


FOLD_ACCURACY_CI_SQL = _FOLDS + """
SELECT model, scheme, CAST(COUNT(*) AS INTEGER) AS k, AVG(acc) AS mean_acc,
       CASE WHEN COUNT(*) <= 1 THEN 0.0 ELSE 1.96 * STDDEV_SAMP(acc) / SQRT(COUNT(*)) END AS ci95_half
FROM f GROUP BY model, scheme
"""


def fold_accuracy_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fold accuracy per run with a 95% normal half-width (sample deviation)."""
    folds = metrics.per_fold_accuracy(scored_scores(spark, data_dir))
    return metrics.mean_ci95(folds, ["model", "scheme"])


FOLD_ACCURACY_SPREAD_SQL = _FOLDS + """
SELECT model, scheme, AVG(acc) AS cv_mean, STDDEV_POP(acc) AS cv_std, LIST(acc ORDER BY fold) AS cv_accs
FROM f GROUP BY model, scheme
"""


def fold_accuracy_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of fold accuracies per run, with the fold values."""
    folds = metrics.per_fold_accuracy(scored_scores(spark, data_dir))
    return metrics.mean_std(folds, ["model", "scheme"])


CV_SUMMARY_WITH_COSTS_SQL = _FOLDS + """,
ci AS (SELECT model, scheme, AVG(acc) AS mean_acc,
              CASE WHEN COUNT(*) <= 1 THEN 0.0 ELSE 1.96 * STDDEV_SAMP(acc) / SQRT(COUNT(*)) END AS ci95_half
       FROM f GROUP BY model, scheme),
pooled AS (SELECT model, scheme, AVG(CAST(pred = y_true AS DOUBLE)) AS oof_acc FROM d GROUP BY model, scheme),
t AS (SELECT * FROM fold_timings
      QUALIFY ROW_NUMBER() OVER (PARTITION BY model, scheme, fold ORDER BY finished_at DESC) = 1),
cost AS (SELECT model, scheme, SUM(fit_seconds) AS fit_total_seconds, SUM(infer_seconds) AS infer_total_seconds,
                MAX(peak_rss_kb) / 1024.0 AS peak_rss_delta_mib_max
         FROM t GROUP BY model, scheme)
SELECT ci.model, ci.scheme, mean_acc, ci95_half, oof_acc, fit_total_seconds, infer_total_seconds,
       peak_rss_delta_mib_max
FROM ci JOIN pooled USING (model, scheme) LEFT JOIN cost USING (model, scheme)
"""


def cv_summary_with_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run summary of fold accuracies joined with fit and scoring costs from the fit log."""
    return metrics.cv_summary(scored_scores(spark, data_dir), tables.fold_timings(spark, data_dir))


SCHEME_GAP_SQL = _FOLDS + """,
m AS (SELECT model, scheme, AVG(acc) AS mean_acc FROM f GROUP BY model, scheme)
SELECT g.model, g.mean_acc AS group_aware_mean_acc, s.mean_acc AS stratified_mean_acc,
       s.mean_acc - g.mean_acc AS id_minus_ood_gap
FROM m g JOIN m s ON g.model = s.model AND g.scheme = 'group_aware' AND s.scheme = 'stratified'
"""


def scheme_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, how much stratified folds overstate accuracy against cabin-grouped folds."""
    return metrics.scheme_gap(scored_scores(spark, data_dir))


BRIER_SCORES_SQL = """
WITH s AS (SELECT DISTINCT * FROM oof_scores)
SELECT model, scheme, COUNT(DISTINCT PassengerId) AS n, AVG((proba - y_true) * (proba - y_true)) AS brier
FROM s GROUP BY model, scheme
"""


def brier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brier score of each run's out-of-fold probabilities."""
    return metrics.brier(tables.oof_scores(spark, data_dir))


APPLY_THRESHOLD_SQL = _SCORED + """
SELECT PassengerId, model, scheme, proba, pred, CAST(pred = y_true AS INTEGER) AS correct FROM d
"""


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class predictions at the deployed thresholds, with a correctness flag."""
    return scored_scores(spark, data_dir).select("PassengerId", "model", "scheme", "proba", "pred", "correct")


# ---------------------------------------------------------------- thresholds

_SWEEP_301 = """
WITH s AS (SELECT DISTINCT * FROM oof_scores),
g AS (SELECT ROUND(0.4 + k * 0.0005, 4)::DOUBLE AS threshold FROM range(0, 301) r(k))
"""

THRESHOLD_SWEEP_SQL = _SWEEP_301 + """
SELECT model, scheme, threshold, AVG(CAST(CAST(proba >= threshold AS INTEGER) = y_true AS DOUBLE)) AS oof_acc
FROM s, g GROUP BY model, scheme, threshold
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold accuracy of every run at 301 thresholds 0.4000..0.5500."""
    swept = thresholds.sweep(tables.oof_scores(spark, data_dir))
    return swept.select("model", "scheme", "threshold", "oof_acc")


BEST_THRESHOLD_SQL = """
WITH s AS (SELECT DISTINCT * FROM oof_scores),
g AS (SELECT ROUND(0.4 + k * 0.005, 3)::DOUBLE AS threshold FROM range(0, 31) r(k)),
a AS (SELECT model, scheme, threshold, AVG(CAST(CAST(proba >= threshold AS INTEGER) = y_true AS DOUBLE)) AS oof_acc
      FROM s, g GROUP BY model, scheme, threshold)
SELECT model, scheme, threshold, oof_acc FROM a
QUALIFY ROW_NUMBER() OVER (PARTITION BY model, scheme ORDER BY oof_acc DESC, threshold ASC) = 1
"""


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the best of 31 thresholds 0.400..0.550 (lowest wins ties)."""
    swept = thresholds.sweep(tables.oof_scores(spark, data_dir), grid=thresholds.COARSE_GRID)
    return thresholds.best_threshold(swept)


def _catboost_sweep(spark: SparkSession, data_dir: str, model: str = "catboost",
                    scheme: str = "group_aware") -> DataFrame:
    scores = tables.oof_scores(spark, data_dir).where((F.col("model") == model) & (F.col("scheme") == scheme))
    return thresholds.sweep(scores)


_CATBOOST_SWEEP = _SWEEP_301 + """,
a AS (SELECT threshold, AVG(CAST(CAST(proba >= threshold AS INTEGER) = y_true AS DOUBLE)) AS oof_acc,
             COUNT(*) AS n
      FROM s, g WHERE model = 'catboost' AND scheme = 'group_aware' GROUP BY threshold)
"""

THRESHOLD_RANK_REPORT_SQL = _CATBOOST_SWEEP + """,
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY oof_acc DESC, threshold ASC) AS rnk,
             oof_acc - MAX(oof_acc) OVER () AS gap_to_best, COUNT(*) OVER () AS points FROM a)
SELECT threshold, oof_acc, CAST(rnk AS INTEGER) AS rank, 100.0 * rnk / points AS top_percent, gap_to_best,
       CAST(ROUND(gap_to_best * n) AS BIGINT) AS gap_rows, threshold = 0.4725::DOUBLE AS is_target,
       rnk <= 10 AS in_top10, threshold >= 0.4525::DOUBLE AND threshold <= 0.4925::DOUBLE AS in_window
FROM r
"""


def threshold_rank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 301 catboost thresholds (group-aware) and locate the deployed 0.4725."""
    return thresholds.rank_report(_catboost_sweep(spark, data_dir))


THRESHOLD_LANDSCAPE_SQL = _CATBOOST_SWEEP + """,
r AS (SELECT threshold, oof_acc, CAST(RANK() OVER (ORDER BY oof_acc DESC) AS INTEGER) AS rank_min FROM a)
SELECT threshold, oof_acc, rank_min,
       AVG(rank_min) OVER (ORDER BY threshold ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS rank_rolling
FROM r
"""


def threshold_landscape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catboost threshold: accuracy, competition rank and a centred 5-point rolling rank."""
    return thresholds.landscape(_catboost_sweep(spark, data_dir))


# ---------------------------------------------------------------- model comparison

ALIGN_MODEL_SCORES_SQL = """
WITH s AS (SELECT DISTINCT * FROM oof_scores)
SELECT PassengerId, scheme, MAX(y_true) AS y_true,
       MAX(CASE WHEN model = 'logistic_regression' THEN proba END) AS logistic_regression,
       MAX(CASE WHEN model = 'random_forest' THEN proba END) AS random_forest,
       MAX(CASE WHEN model = 'xgboost' THEN proba END) AS xgboost,
       MAX(CASE WHEN model = 'catboost' THEN proba END) AS catboost,
       MAX(CASE WHEN model = 'lightgbm' THEN proba END) AS lightgbm
FROM s GROUP BY PassengerId, scheme
"""


def align_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's out-of-fold probability for a passenger side by side, per scheme."""
    aligned = compare.align(tables.oof_scores(spark, data_dir))
    return aligned.withColumn("y_true", F.col("y_true").cast("int"))


SOFT_VOTE_SQL = """
WITH s AS (SELECT DISTINCT * FROM oof_scores WHERE scheme = 'group_aware'),
w AS (SELECT PassengerId, MAX(y_true) AS y_true,
             MAX(CASE WHEN model = 'logistic_regression' THEN proba END) AS lr,
             MAX(CASE WHEN model = 'random_forest' THEN proba END) AS rf,
             MAX(CASE WHEN model = 'xgboost' THEN proba END) AS xgb,
             MAX(CASE WHEN model = 'catboost' THEN proba END) AS cb
      FROM s GROUP BY PassengerId)
SELECT PassengerId, y_true, (lr + rf + xgb + cb) / 4.0 AS proba,
       CAST((lr + rf + xgb + cb) / 4.0 >= 0.5 AS INTEGER) AS pred_05
FROM w WHERE lr IS NOT NULL AND rf IS NOT NULL AND xgb IS NOT NULL AND cb IS NOT NULL
"""


def soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean probability of the four group-aware models per passenger."""
    return compare.soft_vote(tables.oof_scores(spark, data_dir))


_PAIRS = _SCORED + """,
p AS (
  SELECT a.model AS model_a, b.model AS model_b, COUNT(*) AS n,
         CAST(SUM(CASE WHEN a.pred = a.y_true AND b.pred <> b.y_true THEN 1 ELSE 0 END) AS BIGINT) AS b_,
         CAST(SUM(CASE WHEN a.pred <> a.y_true AND b.pred = b.y_true THEN 1 ELSE 0 END) AS BIGINT) AS c_,
         AVG(CAST(a.pred = a.y_true AS DOUBLE)) AS a_acc, AVG(CAST(b.pred = b.y_true AS DOUBLE)) AS b_acc
  FROM d a JOIN d b ON a.PassengerId = b.PassengerId AND a.scheme = b.scheme AND a.model <> b.model
  WHERE a.scheme = 'group_aware'
  GROUP BY a.model, b.model),
pv AS (
  SELECT *, CASE WHEN b_ + c_ = 0 THEN 1.0 ELSE LEAST(1.0, 2 * (
           SELECT SUM(EXP(LGAMMA(b_ + c_ + 1) - LGAMMA(i + 1) - LGAMMA(b_ + c_ - i + 1) - (b_ + c_) * LN(2)))
           FROM range(0, LEAST(b_, c_) + 1) t(i))) END AS p_value
  FROM p)
"""

MCNEMAR_STUDY_SQL = _PAIRS + """
SELECT model_a, model_b, n, CAST(b_ AS BIGINT) AS a_right_b_wrong, CAST(c_ AS BIGINT) AS a_wrong_b_right,
       CASE WHEN b_ + c_ = 0 THEN 0.0 ELSE POWER(ABS(b_ - c_) - 1, 2) / (b_ + c_) END AS chi2_continuity,
       p_value, a_acc, b_acc
FROM pv
"""

MCNEMAR_PVALUE_MATRIX_SQL = _PAIRS + """,
models AS (SELECT DISTINCT model_a AS model FROM pv)
SELECT m.model,
       COALESCE(MAX(CASE WHEN model_b = 'logistic_regression' THEN p_value END),
                CASE WHEN m.model = 'logistic_regression' THEN 1.0 END) AS logistic_regression,
       COALESCE(MAX(CASE WHEN model_b = 'random_forest' THEN p_value END),
                CASE WHEN m.model = 'random_forest' THEN 1.0 END) AS random_forest,
       COALESCE(MAX(CASE WHEN model_b = 'xgboost' THEN p_value END),
                CASE WHEN m.model = 'xgboost' THEN 1.0 END) AS xgboost,
       COALESCE(MAX(CASE WHEN model_b = 'catboost' THEN p_value END),
                CASE WHEN m.model = 'catboost' THEN 1.0 END) AS catboost
FROM models m LEFT JOIN pv ON pv.model_a = m.model
GROUP BY m.model
"""


def _scheme_models(spark: SparkSession, data_dir: str, scheme: str) -> list[str]:
    """Models scored under ``scheme``: a tiny list of names, sorted."""
    rows = (tables.read_table(spark, data_dir, "oof_scores").where(F.col("scheme") == scheme)
            .select("model").distinct().collect())
    return sorted(r["model"] for r in rows)


def _mcnemar_pairs(spark: SparkSession, data_dir: str, scheme: str) -> DataFrame:
    scored = scored_scores(spark, data_dir).where(F.col("scheme") == scheme)
    return stored(compare.mcnemar_pairs(scored, _scheme_models(spark, data_dir, scheme)), "mcnemar-pairs")


def mcnemar_study(spark: SparkSession, data_dir: str, scheme: str = "group_aware",
                  out_dir: str | None = None) -> DataFrame:
    """Continuity-corrected McNemar statistic and exact p-value for every ordered model pair.

    Writes the tables ``pairs`` and ``p_values``, the model x model matrix."""
    pairs = _mcnemar_pairs(spark, data_dir, scheme)
    base = output_folder(spark, out_dir, "mcnemar")
    pairs.write.parquet(f"{base}/pairs")
    compare.pvalue_matrix(pairs, compare.VOTE_MODELS).write.parquet(f"{base}/p_values")
    return pairs


def mcnemar_pvalue_matrix(spark: SparkSession, data_dir: str, scheme: str = "group_aware") -> DataFrame:
    """Model x model matrix of exact McNemar p-values with 1.0 on the diagonal."""
    pairs = _mcnemar_pairs(spark, data_dir, scheme)
    return compare.pvalue_matrix(pairs, compare.VOTE_MODELS)


CALIBRATION_STUDY_SQL = """
WITH s AS (SELECT DISTINCT * FROM oof_scores WHERE scheme = 'group_aware'),
b AS (SELECT *, LEAST(9, (SELECT MAX(i) FROM range(0, 10) t(i) WHERE proba >= i * 0.1::DOUBLE)) AS bin FROM s)
SELECT model, bin * 0.1::DOUBLE AS bin_lo, (bin + 1) * 0.1::DOUBLE AS bin_hi, COUNT(*) AS count,
       AVG(proba) AS mean_pred, AVG(y_true::DOUBLE) AS frac_pos
FROM b GROUP BY model, bin
"""


def calibration_study(spark: SparkSession, data_dir: str, scheme: str = "group_aware",
                      out_dir: str | None = None) -> DataFrame:
    """Ten equal-width reliability bins per model: counts, mean prediction, positive share.

    Writes the table ``brier``, the Brier score of each model."""
    calibration_brier(spark, data_dir, scheme).write.parquet(f"{output_folder(spark, out_dir, 'calibration')}/brier")
    scores = tables.oof_scores(spark, data_dir).where(F.col("scheme") == scheme)
    return calibration.calibration_bins(scores)


def calibration_brier(spark: SparkSession, data_dir: str, scheme: str = "group_aware") -> DataFrame:
    """Brier score per model."""
    scores = tables.oof_scores(spark, data_dir).where(F.col("scheme") == scheme)
    return metrics.brier(scores, ["model"])


ENSEMBLE_OOF_STUDY_SQL = _SCORED + """,
ga AS (SELECT * FROM d WHERE scheme = 'group_aware'
       AND model IN ('logistic_regression', 'random_forest', 'xgboost', 'catboost')),
per_model AS (
  SELECT model, AVG(CAST(pred = y_true AS DOUBLE)) AS oof_acc, AVG((proba - y_true) * (proba - y_true)) AS oof_brier,
         ROUND(CASE WHEN model = 'catboost' THEN 0.4725 ELSE 0.5 END, 4)::DOUBLE AS threshold
  FROM ga GROUP BY model),
w AS (SELECT PassengerId, MAX(y_true) AS y_true,
             MAX(CASE WHEN model = 'logistic_regression' THEN proba END) AS lr,
             MAX(CASE WHEN model = 'random_forest' THEN proba END) AS rf,
             MAX(CASE WHEN model = 'xgboost' THEN proba END) AS xgb,
             MAX(CASE WHEN model = 'catboost' THEN proba END) AS cb
      FROM ga GROUP BY PassengerId),
v AS (SELECT y_true, (lr + rf + xgb + cb) / 4.0 AS proba FROM w
      WHERE lr IS NOT NULL AND rf IS NOT NULL AND xgb IS NOT NULL AND cb IS NOT NULL),
g AS (SELECT ROUND(0.4 + k * 0.005, 3)::DOUBLE AS t FROM range(0, 31) r(k)),
sw AS (SELECT t, AVG(CAST(CAST(proba >= t AS INTEGER) = y_true AS DOUBLE)) AS acc FROM v, g GROUP BY t),
best AS (SELECT t, acc FROM sw QUALIFY ROW_NUMBER() OVER (ORDER BY acc DESC, t ASC) = 1),
vb AS (SELECT AVG((proba - y_true) * (proba - y_true)) AS brier,
              AVG(CAST(CAST(proba >= 0.5 AS INTEGER) = y_true AS DOUBLE)) AS acc_half FROM v)
SELECT * FROM per_model
UNION ALL SELECT 'ensemble_mean_thr0.5', acc_half, brier, 0.5 FROM vb
UNION ALL SELECT 'ensemble_mean_thr_best', best.acc, vb.brier, ROUND(best.t, 4) FROM best, vb
"""


def ensemble_oof_study(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each group-aware model and their soft vote (at 0.5 and at its best threshold).

    Writes the table ``vote_sweep``, the vote's accuracy at the 31 coarse thresholds."""
    report, swept = compare.ensemble_report(tables.oof_scores(spark, data_dir))
    swept.write.parquet(f"{output_folder(spark, out_dir, 'ensemble')}/vote_sweep")
    return report


def ensemble_vote_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The soft vote's accuracy at the 31 coarse thresholds."""
    _, swept = compare.ensemble_report(tables.oof_scores(spark, data_dir))
    return swept


# ---------------------------------------------------------------- attributions and search logs

GLOBAL_IMPORTANCE_SQL = """
WITH a AS (SELECT DISTINCT * FROM attributions),
g AS (SELECT model, feature, COUNT(DISTINCT PassengerId) AS n_rows, AVG(ABS(contribution)) AS mean_abs
      FROM a GROUP BY model, feature),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY model ORDER BY mean_abs DESC, feature ASC) AS INTEGER) AS rank
      FROM g)
SELECT model, feature, n_rows, mean_abs, rank, rank <= 10 AS in_top10 FROM r
"""


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by mean absolute attribution over the explained rows."""
    return importance.global_importance(tables.attributions(spark, data_dir))


TRIAL_RANK_PICKS_SQL = """
WITH t AS (SELECT DISTINCT trial_id, family, trial_no, cv_accuracy FROM search_trials WHERE cv_accuracy IS NOT NULL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY family ORDER BY cv_accuracy DESC, trial_no ASC, trial_id ASC) AS pos,
             COUNT(*) OVER (PARTITION BY family) AS cnt FROM t),
p AS (SELECT DISTINCT family, cnt, UNNEST([1, 10, 50]) AS pick_rank FROM r)
SELECT p.family, CAST(pick_rank AS INTEGER) AS pick_rank, CAST(LEAST(p.pick_rank, p.cnt) AS INTEGER) AS actual_rank,
       r.trial_id, r.trial_no, r.cv_accuracy
FROM p JOIN r ON r.family = p.family AND r.pos = LEAST(p.pick_rank, p.cnt)
"""


def trial_rank_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """From each family's search log, the trials ranked 1, 10 and 50 by score."""
    return trials.pick_ranks(tables.search_trials(spark, data_dir))
