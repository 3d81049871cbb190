"""Isotonic recalibration of out-of-fold probabilities by pooling adjacent violators across the cluster.

For each held-out fold a non-decreasing function with the least squared error is
fitted to the run's other folds.  Labels are counted per distinct probability and
dealt once, by ranges of it.  The task of a range pools its violators into blocks for
every held-out fold, and one task for each function pools the blocks of all ranges,
which gives the same blocks as pooling all rows at once.  Scores meet the blocks of
their own range, so they stay where they are while the blocks are few.

What reaches the task of a function is small.  The blocks of a range have rising positive
shares, so all shares differ, and only about d**2 fractions have a denominator up
to d: n rows form at most some n**(2/3) blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.operators.joins import attach
from skyfold.session import stored

RUN = ("model", "scheme")
ROWS_PER_RANGE = 1_000_000
FEW_FALLS = 8


def pool(rows: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """The first index of each block after pooling neighbours whose positive share does not rise."""
    # shares are compared as products of whole numbers, so equal ones are seen as equal
    index, rows, positives = np.arange(len(rows)), rows.astype(np.int64), positives.astype(np.int64)
    while len(index) > 1:
        falls = positives[:-1] * rows[1:] >= positives[1:] * rows[:-1]
        if falls.sum() * FEW_FALLS < len(index):
            break
        at = np.flatnonzero(np.append(True, ~falls))
        index, rows, positives = index[at], np.add.reduceat(rows, at), np.add.reduceat(positives, at)
    first, n, pos = [], [], []
    for start, w, p in zip(index.tolist(), rows.tolist(), positives.tolist()):
        while n and pos[-1] * w >= p * n[-1]:
            w, p, start = w + n.pop(), p + pos.pop(), first.pop()
        first.append(start)
        n.append(w)
        pos.append(p)
    return np.array(first, np.int64)


def _blocks(low: np.ndarray, high: np.ndarray, rows: np.ndarray, positives: np.ndarray) -> tuple[np.ndarray, ...]:
    if not len(rows):
        return low, high, rows, positives
    first = pool(rows, positives)
    last = np.append(first[1:], len(rows)) - 1
    return low[first], high[last], np.add.reduceat(rows, first), np.add.reduceat(positives, first)


def _sorted(table: pa.Table, *names: str) -> list[np.ndarray]:
    columns = [table[name].to_numpy() for name in names]
    order = np.argsort(columns[0], kind="stable")
    return [column[order] for column in columns]


def _pool_range(rows: pa.Table) -> pa.Table:
    """For each fold of the run the blocks of one range, from the labels of the other folds."""
    p, fold, n, pos = _sorted(rows, "p", "fold", "n", "pos")
    at = np.flatnonzero(np.append(True, p[1:] != p[:-1]))
    made = []
    for held in rows["folds"][0].as_py():
        others = fold != held
        size, hits = np.add.reduceat(n * others, at), np.add.reduceat(pos * others, at)
        seen = size > 0
        made.append((held, *_blocks(p[at][seen], p[at][seen], size[seen], hits[seen])))
    held = np.repeat(np.array([m[0] for m in made], np.int32), [len(m[1]) for m in made])
    low, high, size, hits = (np.concatenate([m[i] for m in made]) for i in range(1, 5))
    return pa.table({"run": pa.array([rows["run"][0].as_py()] * len(held), pa.string()), "held": held,
                     "low": low, "high": high, "n": size, "pos": hits})


def _pool_function(rows: pa.Table) -> pa.Table:
    """The pieces of a whole function: ``value`` from ``start`` up to ``flat_to``, then a straight line to the next piece."""
    low, high, n, pos = _blocks(*_sorted(rows, "low", "high", "n", "pos"))
    value = pos / n
    return pa.table({"run": rows["run"][:len(n)], "held": rows["held"][:len(n)], "start": np.append(-np.inf, low[1:]), "flat_to": high,
                     "next_start": np.append(low[1:], np.inf), "value": value, "next_value": np.append(value[1:], value[-1])})


def _range_limits(scores: DataFrame, proba: str) -> list[float]:
    """Limits that deal ``scores`` into ranges of about ``ROWS_PER_RANGE`` rows, two at least."""
    ranges = scores.count() // ROWS_PER_RANGE + 2
    cuts = scores.approxQuantile(proba, [i / ranges for i in range(1, ranges)], 0.25 / ranges)
    return [-np.inf, *(sorted(set(cuts)) or [0.5]), np.inf]


def _with_ranges(df: DataFrame, limits: list[float], **columns: str) -> DataFrame:
    """``df`` with the number of the range that each of the ``columns`` lies in, under the given names."""
    return Bucketizer(splitsArray=[limits] * len(columns), inputCols=list(columns.values()), outputCols=list(columns),
                      handleInvalid="keep").transform(df)


def recalibrate(scores: DataFrame, by: Sequence[str] = RUN, fold: str = "fold", proba: str = "proba", label: str = "y_true") -> DataFrame:
    """``scores`` with ``calibrated``: the value at each row's probability of the function fitted without the row's fold.

    Between two probabilities seen in the other folds the function is a
    straight line; it is null where a run has one fold only.
    """
    scores = stored(scores, "scores")
    limits = _range_limits(scores, proba)
    keyed = _with_ranges(scores, limits, _range=proba).withColumn("_run", F.to_json(F.array(*[F.col(c).cast("string") for c in by])))
    seen = keyed.dropna(subset=[fold, proba, label]).select(
        F.col("_run").alias("run"), "_range", F.col(fold).cast("int").alias("fold"), F.col(proba).alias("p"), F.col(label).cast("long").alias("y"))
    # dealt by run and range, so that neither the counts nor the pooling need another shuffle
    parts = max(len(limits), scores.sparkSession.sparkContext.defaultParallelism)
    counts = seen.repartition(parts, "run", "_range").groupBy("run", "_range", "fold", "p").agg(F.count("*").alias("n"), F.sum("y").alias("pos"))
    counts = attach(counts, seen.groupBy("run").agg(F.collect_set("fold").alias("folds")), ["run"])
    blocks = counts.groupBy("run", "_range").applyInArrow(_pool_range, "run string, held int, low double, high double, n long, pos long")
    pieces = blocks.groupBy("run", "held").applyInArrow(
        _pool_function, "run string, held int, start double, flat_to double, next_start double, value double, next_value double")
    placed = _with_ranges(pieces, limits, first="start", last="next_start")
    placed = stored(placed.withColumn("at", F.explode(F.sequence(F.col("first").cast("int"), F.col("last").cast("int")))).drop("first", "last"), "pieces")
    p, rise = keyed[proba], placed["next_value"] - placed["value"]
    line = placed["value"] + (p - placed["flat_to"]) / (placed["next_start"] - placed["flat_to"]) * rise
    met = ((keyed["_run"] == placed["run"]) & (keyed[fold] == placed["held"]) & (keyed["_range"].cast("int") == placed["at"])
           & (p >= placed["start"]) & (p < placed["next_start"]))
    return keyed.join(placed, met, "left").select(
        *[keyed[c] for c in scores.columns], F.when(p <= placed["flat_to"], placed["value"]).otherwise(F.least(line, "next_value")).alias("calibrated"))
