"""Logistic models on top of other models' scores, one for each held-out fold, fitted side by side.

All models take a Newton step together: one aggregation over the rows gives
every model's loss, gradient and curvature, and the driver solves one small
system for each fold.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 60
TOLERANCE = 1e-10


def _linear(weights: Column, inputs: Sequence[str]) -> Column:
    total = weights[0]
    for i, name in enumerate(inputs, 1):
        total = total + weights[i] * F.col(name)
    return total


def _raw_weights(weights: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Weights for inputs as they are, from weights for z-scores."""
    own = weights[1:] * scale
    return np.concatenate([[weights[0] - own @ mean], own])


def _scalers(rows: DataFrame, inputs: Sequence[str], label: str, fold: str) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Mean and one over deviation of each input over all other folds, for the folds whose others hold both classes."""
    stats = rows.groupBy(fold).agg(
        F.count("*").alias("n"), F.sum(label).alias("pos"),
        *[f(c).alias(f"{name}_{c}") for c in inputs for name, f in (("sum", F.sum), ("min", F.min), ("max", F.max), ("mean", F.avg), ("var", F.var_pop))]
    ).collect()
    out = {}
    for held in stats:
        others = [r for r in stats if r[fold] != held[fold]]
        n, pos = sum(r["n"] for r in others), sum(r["pos"] for r in others)
        if not 0 < pos < n:
            continue
        mean = np.array([sum(r[f"sum_{c}"] for r in others) / n for c in inputs])
        spread = np.array([sum(r["n"] * (r[f"var_{c}"] + (r[f"mean_{c}"] - m) ** 2) for r in others) / n for c, m in zip(inputs, mean)])
        fixed = np.array([min(r[f"min_{c}"] for r in others) == max(r[f"max_{c}"] for r in others) for c in inputs])
        out[held[fold]] = mean, np.where(fixed, 0.0, 1 / np.sqrt(np.where(fixed, 1.0, spread)))
    return out


def fit_held_out(rows: DataFrame, inputs: Sequence[str], label: str, fold: str, penalty: float = 1.0) -> dict[int, np.ndarray]:
    """For each fold, intercept and weights fitted on all other folds.

    They minimise the summed log loss plus ``penalty / 2`` times the squared
    weights of the z-scored inputs.  A fold whose others lack a class is left out.
    """
    scalers = _scalers(rows, inputs, label, fold)
    d = len(inputs) + 1
    best = {f: (np.inf, np.zeros(d)) for f in scalers}
    trial = {f: np.zeros(d) for f in scalers}
    done: dict[int, np.ndarray] = {}
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    for _ in range(MAX_STEPS):
        if not trial:
            return {f: _raw_weights(w, *scalers[f]) for f, w in done.items()}
        models = F.array(*[F.struct(F.lit(int(f)).alias("held"), F.array(*[F.lit(float(v)) for v in w]).alias("w"),
                                    F.array(*[F.lit(float(v)) for v in scalers[f][0]]).alias("mean"),
                                    F.array(*[F.lit(float(v)) for v in scalers[f][1]]).alias("scale")) for f, w in trial.items()])
        # one row for each model that may learn from it; there are as many models as folds
        each = rows.select(F.col(label).cast("double").alias("y"), fold, *inputs, F.explode(models).alias("m")).where(F.col(fold) != F.col("m.held"))
        z = [F.lit(1.0)] + [(F.col(c) - F.col("m.mean")[i]) * F.col("m.scale")[i] for i, c in enumerate(inputs)]
        each = each.select("y", F.col("m.held").alias("held"), F.col("m.w").alias("w"), *[c.alias(f"z{i}") for i, c in enumerate(z)])
        each = each.withColumn("t", _linear(F.col("w"), [f"z{i}" for i in range(1, d)])).withColumn("q", 1 / (1 + F.exp(-F.col("t"))))
        loss = F.greatest("t", F.lit(0.0)) - F.col("y") * F.col("t") + F.log1p(F.exp(-F.abs("t")))
        sums = each.groupBy("held").agg(
            F.sum(loss).alias("loss"), *[F.sum((F.col("q") - F.col("y")) * F.col(f"z{i}")).alias(f"g{i}") for i in range(d)],
            *[F.sum(F.col("q") * (1 - F.col("q")) * F.col(f"z{i}") * F.col(f"z{j}")).alias(f"h{i}_{j}") for i, j in pairs]).collect()
        for r in sums:
            f, w = r["held"], trial[r["held"]]
            ridge = np.array([0.0] + [penalty] * (d - 1))
            total = r["loss"] + (ridge * w * w).sum() / 2
            if total > best[f][0] * (1 + 1e-12):
                trial[f] = (w + best[f][1]) / 2  # the step went too far
                continue
            gradient = np.array([r[f"g{i}"] for i in range(d)]) + ridge * w
            curve = np.diag(ridge)
            for i, j in pairs:
                curve[i, j] = curve[j, i] = r[f"h{i}_{j}"] + (ridge[i] if i == j else 0)
            step = np.linalg.solve(curve, gradient)
            best[f], trial[f] = (total, w), w - step
            if np.abs(step).max() < TOLERANCE * (1 + np.abs(w).max()):
                done[f] = trial.pop(f)
    raise RuntimeError(f"no convergence in {MAX_STEPS} steps")


def stacked(rows: DataFrame, inputs: Sequence[str], label: str = "y_true", fold: str = "fold", out_col: str = "stacked_proba") -> DataFrame:
    """``rows`` with the probability that the model fitted without their fold gives them, or null if there is none."""
    fitted = fit_held_out(rows, inputs, label, fold)
    chance = F.lit(None).cast("double")
    for f, w in fitted.items():
        own = 1 / (1 + F.exp(-_linear(F.array(*[F.lit(float(v)) for v in w]), inputs)))
        chance = F.when(F.col(fold) == int(f), own).otherwise(chance)
    return rows.withColumn(out_col, chance)
