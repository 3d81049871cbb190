"""Score-report jobs against their reference SQL on the sf0.01 tables."""

import pytest

from skyfold.plans import score_reports as sr
from tests.compare import assert_same, spark_pdf

CASES = [
    ("fold_accuracy", sr.fold_accuracy, sr.FOLD_ACCURACY_SQL, ["model", "scheme", "fold"]),
    ("fold_accuracy_ci", sr.fold_accuracy_ci, sr.FOLD_ACCURACY_CI_SQL, ["model", "scheme"]),
    ("fold_accuracy_spread", sr.fold_accuracy_spread, sr.FOLD_ACCURACY_SPREAD_SQL, ["model", "scheme"]),
    ("cv_summary_with_costs", sr.cv_summary_with_costs, sr.CV_SUMMARY_WITH_COSTS_SQL, ["model", "scheme"]),
    ("scheme_gap", sr.scheme_gap, sr.SCHEME_GAP_SQL, ["model"]),
    ("brier_scores", sr.brier_scores, sr.BRIER_SCORES_SQL, ["model", "scheme"]),
    ("apply_threshold", sr.apply_threshold, sr.APPLY_THRESHOLD_SQL, ["PassengerId", "model", "scheme"]),
    ("threshold_sweep", sr.threshold_sweep, sr.THRESHOLD_SWEEP_SQL, ["model", "scheme", "threshold"]),
    ("best_threshold", sr.best_threshold, sr.BEST_THRESHOLD_SQL, ["model", "scheme"]),
    ("threshold_rank_report", sr.threshold_rank_report, sr.THRESHOLD_RANK_REPORT_SQL, ["threshold"]),
    ("threshold_landscape", sr.threshold_landscape, sr.THRESHOLD_LANDSCAPE_SQL, ["threshold"]),
    ("align_model_scores", sr.align_model_scores, sr.ALIGN_MODEL_SCORES_SQL, ["PassengerId", "scheme"]),
    ("soft_vote", sr.soft_vote, sr.SOFT_VOTE_SQL, ["PassengerId"]),
    ("mcnemar_study", sr.mcnemar_study, sr.MCNEMAR_STUDY_SQL, ["model_a", "model_b"]),
    ("mcnemar_pvalue_matrix", sr.mcnemar_pvalue_matrix, sr.MCNEMAR_PVALUE_MATRIX_SQL, ["model"]),
    ("calibration_study", sr.calibration_study, sr.CALIBRATION_STUDY_SQL, ["model", "bin_lo"]),
    ("ensemble_oof_study", sr.ensemble_oof_study, sr.ENSEMBLE_OOF_STUDY_SQL, ["model"]),
    ("global_importance", sr.global_importance, sr.GLOBAL_IMPORTANCE_SQL, ["model", "feature"]),
    ("trial_rank_picks", sr.trial_rank_picks, sr.TRIAL_RANK_PICKS_SQL, ["family", "pick_rank"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, job, sql, key):
    actual = spark_pdf(job(spark, sf_dir))
    expected = duck.execute(sql).df()
    assert_same(actual, expected, key)


def test_studies_write_their_tables(spark, small_dir, tmp_path):
    out = str(tmp_path)
    pairs = sr.mcnemar_study(spark, small_dir, out_dir=f"{out}/a")
    assert_same(spark_pdf(spark.read.parquet(f"{out}/a/pairs")), spark_pdf(pairs), ["model_a", "model_b"])
    assert_same(spark_pdf(spark.read.parquet(f"{out}/a/p_values")),
                spark_pdf(sr.mcnemar_pvalue_matrix(spark, small_dir)), ["model"])
    sr.calibration_study(spark, small_dir, out_dir=f"{out}/b")
    assert_same(spark_pdf(spark.read.parquet(f"{out}/b/brier")),
                spark_pdf(sr.calibration_brier(spark, small_dir)), ["model"])
    sr.ensemble_oof_study(spark, small_dir, out_dir=f"{out}/c")
    assert spark.read.parquet(f"{out}/c/vote_sweep").count() == 31
