"""Attribution jobs: which features drive a fitted model's log-odds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfold.operators import attributions, learners
from skyfold.operators.folds import seeded_sample
from skyfold.operators.validation import inner_folds
from skyfold.plans import models
from skyfold.plans.models import BOOSTING_ROUNDS
from skyfold.plans.splits import SAMPLE_SEED, SAMPLE_SIZE

N_PERMUTATIONS = 10


def _sampled(frames: models.Frames) -> DataFrame:
    return seeded_sample(frames.labelled.select("PassengerId"), SAMPLE_SIZE, SAMPLE_SEED)


def linear_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact log-odds contributions of a logistic model fitted on all labelled
    passengers, for the seeded sample of min(2000, n) passengers."""
    frames = models.build_frames(spark, data_dir, "linear")
    fitted = learners.fit(learners.logistic(), frames.labelled, frames.features)
    rows = attributions.feature_rows(frames.labelled, _sampled(frames), frames.features)
    return attributions.linear_contributions(fitted, rows, frames.labelled)


def _tree_contributions(spark, data_dir, rounds, n_permutations):
    frames = models.build_frames(spark, data_dir, "tree")
    learner = learners.categorical_boosted(rounds=rounds)
    fitted = learners.fit(learner, inner_folds(frames.labelled, "PassengerId"), frames.features,
                          frames.categorical, inner_fold="_inner")
    sampled = _sampled(frames)
    rows = attributions.feature_rows(frames.labelled, sampled, frames.features)
    background = attributions.feature_rows(
        frames.labelled, attributions.background_sample(frames.labelled), frames.features)
    contribs = attributions.permutation_shapley(fitted, rows, background, n_permutations)
    return frames, rows, contribs


def tree_attributions(spark: SparkSession, data_dir: str, rounds: int = BOOSTING_ROUNDS,
                      n_permutations: int = N_PERMUTATIONS) -> DataFrame:
    """Permutation-sampled Shapley contributions of the catboost model for the sampled passengers."""
    _, _, contribs = _tree_contributions(spark, data_dir, rounds, n_permutations)
    return contribs


def attribution_study(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      rounds: int = BOOSTING_ROUNDS, n_permutations: int = N_PERMUTATIONS) -> DataFrame:
    """Features ranked by mean absolute contribution over the sampled rows."""
    _, rows, contribs = _tree_contributions(spark, data_dir, rounds, n_permutations)
    ranked = attributions.importance(contribs)
    if out_dir:
        base = out_dir.rstrip("/")
        contribs.write.parquet(f"{base}/attributions")
        rows.write.parquet(f"{base}/sampled_rows")
        ranked.write.parquet(f"{base}/importance")
    return ranked
