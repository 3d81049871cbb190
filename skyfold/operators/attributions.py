"""Per-row feature attributions in log-odds units.

Linear models: contribution_j = w_j (x_j - mean_j), exact; per row they sum to
the row's log-odds minus the log-odds at the mean input.

Any fitted model: Shapley values estimated by sampled feature permutations
against a background sample.  For every explained row and permutation, the
job builds the d + 1 hybrid rows that switch features one at a time from a
background row to the explained row, scores them with the model's own
``transform`` (a distributed job), and credits each feature with the change
in log-odds at its step.  Per row and permutation the credits sum to
f(x) - f(background row) exactly, so the averaged values sum to f(x) minus
the mean log-odds of the backgrounds used.  The background sample has a fixed
size and is broadcast; the hybrid table grows as rows x permutations x (d + 1).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfold.operators import learners
from skyfold.operators.folds import seeded_sample


def log_odds(proba: str = "proba") -> F.Column:
    p = F.least(F.greatest(F.col(proba), F.lit(1e-15)), F.lit(1 - 1e-15))
    return F.log(p) - F.log(1 - p)


def linear_contributions(fitted: learners.FittedModel, rows: DataFrame, reference: DataFrame,
                         id_col: str = "PassengerId") -> DataFrame:
    """``(id, feature, contribution)`` of a fitted logistic model, with feature means
    taken over ``reference`` (the rows the model was fitted on)."""
    coefs = fitted.model.stages[-1].coefficients.toArray().tolist()
    feats = fitted.features
    means = reference.agg(*[F.avg(c).alias(c) for c in feats]).collect()[0]
    cells = F.array(*[F.struct(F.lit(c).alias("feature"),
                               (F.lit(float(w)) * (F.col(c) - F.lit(float(means[c] or 0.0)))).alias("contribution"))
                      for c, w in zip(feats, coefs)])
    return rows.select(id_col, F.explode(cells).alias("_c")).select(id_col, "_c.feature", "_c.contribution")


def permutation_shapley(fitted: learners.FittedModel, rows: DataFrame, background: DataFrame,
                        n_permutations: int = 10, seed: int = 78, id_col: str = "PassengerId") -> DataFrame:
    """``(id, feature, contribution)`` estimated from ``n_permutations`` sampled orders.

    Every explained row meets the same background rows, one for each order, so
    its contributions sum to its log-odds minus one expected value for all rows.
    """
    feats = list(fitted.features)
    d = len(feats)
    bg = background.select(*feats)
    n_bg = bg.count()
    bg = bg.withColumn("_b", (F.row_number().over(Window.orderBy(*feats)) - 1).cast("long"))
    bg = F.broadcast(bg.select("_b", *[F.col(c).alias(f"_bg_{c}") for c in feats]))
    perms = rows.select(id_col, *feats, F.explode(F.sequence(F.lit(0), F.lit(n_permutations - 1))).alias("_p"))
    perms = perms.withColumn("_b", F.pmod(F.col("_p") + F.lit(seed), F.lit(n_bg)))
    keyed = perms.join(bg, "_b", "inner")
    hashes = {c: F.xxhash64(F.lit(seed + 1), F.col(id_col), F.col("_p"), F.lit(j)) for j, c in enumerate(feats)}
    keyed = keyed.withColumns({f"_h_{c}": h for c, h in hashes.items()})
    ranks = {}
    for j, c in enumerate(feats):
        terms = [(F.col(f"_h_{k}") < F.col(f"_h_{c}")) | ((F.col(f"_h_{k}") == F.col(f"_h_{c}")) & F.lit(i < j))
                 for i, k in enumerate(feats) if k != c]
        rank = F.lit(0)
        for t in terms:
            rank = rank + t.cast("int")
        ranks[f"_r_{c}"] = rank
    keyed = keyed.withColumns(ranks)
    order = F.array_sort(F.array(*[F.struct(F.col(f"_r_{c}").alias("r"), F.lit(c).alias("f")) for c in feats]))
    keyed = keyed.withColumn("_order", F.transform(order, lambda x: x["f"]))
    steps = keyed.withColumn("_s", F.explode(F.sequence(F.lit(0), F.lit(d))))
    hybrid = steps.select(id_col, "_p", "_s", "_order", *[
        F.when(F.col(f"_r_{c}") < F.col("_s"), F.col(c)).otherwise(F.col(f"_bg_{c}")).alias(c) for c in feats])
    scored = learners.predict_proba(fitted, hybrid).withColumn("_f", log_odds())
    w = Window.partitionBy(id_col, "_p").orderBy("_s")
    deltas = (scored.withColumn("_delta", F.col("_f") - F.lag("_f").over(w)).where(F.col("_s") >= 1)
              .withColumn("feature", F.element_at("_order", F.col("_s"))))
    return deltas.groupBy(id_col, "feature").agg(F.avg("_delta").alias("contribution"))


def background_sample(df: DataFrame, size: int = 100, seed: int = 7, id_col: str = "PassengerId") -> DataFrame:
    """A fixed-size seeded sample to play the 'absent feature' role."""
    return seeded_sample(df, size, seed, id_col)


def importance(contribs: DataFrame, name: str = "mean_abs_shap") -> DataFrame:
    """Mean absolute contribution per feature, ranked (ties by feature name)."""
    agg = contribs.groupBy("feature").agg(F.avg(F.abs("contribution")).alias(name))
    w = Window.orderBy(F.col(name).desc(), F.col("feature").asc())
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def feature_rows(frame: DataFrame, ids: DataFrame, features: Sequence[str], id_col: str = "PassengerId") -> DataFrame:
    return frame.join(ids.select(id_col), id_col, "inner").select(id_col, *features)
