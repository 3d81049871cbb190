"""Toxicity scores from a sparse logistic regression over hashed word n-grams.

Features are the words of a text, pairs of neighbouring words and pairs with
one word between them, each present or not.  FTRL-proximal learns a rate per
coordinate and its L1 term leaves most weights at zero, so the fitted model is
a short list of hashes and weights that fits into a broadcast.

The fit takes at most about ``FIT_ROWS`` labelled ids, drawn by a hash of the
id, with one text each.  Their features are hashed in parallel; one task gets
only lists of 32-bit feature numbers and runs FTRL over all of them, on the
features that at least ``MIN_TEXTS`` of them contain.  Its size does not grow
with the number of labelled rows.

Defined results: a null or empty text gets the model's base rate.  Rows with a
null label teach nothing; without labelled rows every score is 0.  Repeated
rows score alike; of several texts under one id the first in order is learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.rows import sampled
from skyfold.llm.text_arrays import IS_BREAK, text_blocks, word_hashes

FIT_ROWS = 24_000
EPOCHS = 6
MIN_TEXTS = 4
COUNT_PARTS = 16
ALPHA, BETA, L1, L2 = 3.0, 1.0, 5.0, 0.0


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of words, pairs and skip-pairs, and the row of each."""
    words, ends = word_hashes(data, offsets, IS_BREAK)
    row = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    found, rows = [words], [row]
    for gap, salt in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
        same = row[gap:] == row[:-gap]
        found.append(((words[:-gap] * np.uint64(salt)) ^ (words[gap:] >> np.uint64(7)))[same])
        rows.append(row[gap:][same])
    return (np.concatenate(found) >> np.uint64(32)).astype(np.uint32), np.concatenate(rows)


def _feature_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(id, y, features)`` for rows ``(id, y, text)``: each text's different features as 32-bit numbers in order."""
    for batch in batches:
        for lo, hi, data, offsets in text_blocks(batch.column(2)):
            own, row = _features(data, offsets)
            both = np.unique(row.astype(np.uint64) << np.uint64(32) | own)
            ends = np.searchsorted(both >> np.uint64(32), np.arange(hi - lo + 1))
            short = both.astype("<u4")
            yield pa.record_batch([batch.column(0).slice(lo, hi - lo), batch.column(1).slice(lo, hi - lo),
                                   pa.array([short[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())],
                                  names=["id", "y", "features"])


def _common(lists: list[np.ndarray]) -> np.ndarray:
    """Features in order that at least ``MIN_TEXTS`` lists hold; they are counted by ranges, so that few are sorted at a time."""
    out, edges = [], np.linspace(0, 1 << 32, COUNT_PARTS + 1).astype(np.uint64)
    for least, end in zip(edges, edges[1:]):
        ordered = np.concatenate([own[np.searchsorted(own, least):np.searchsorted(own, end)] for own in lists])
        ordered.sort()
        again = ordered[MIN_TEXTS - 1:]
        out.append(np.unique(again[again == ordered[:len(again)]]))
    return np.concatenate(out)


@dataclass
class ToxicityModel:
    """Sorted feature numbers, their weights and the bias (None before any label was seen)."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float | None

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.keys >> np.uint32(12)] = True

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        if self.bias is None:
            return np.zeros(len(texts))
        total = np.full(len(texts), self.bias)
        for lo, _, data, offsets in text_blocks(texts):
            found, row = _features(data, offsets)
            at = np.flatnonzero(self.maybe[found >> np.uint32(12)])
            slot = np.searchsorted(self.keys, found[at])
            hit = self.keys[np.minimum(slot, len(self.keys) - 1)] == found[at] if len(self.keys) else slot < 0
            once = np.unique(row[at][hit] * (len(self.keys) + 1) + slot[hit])
            np.add.at(total, lo + once // (len(self.keys) + 1), self.weights[once % (len(self.keys) + 1)])
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def ftrl(rows: list[np.ndarray], labels: np.ndarray, size: int, epochs: int = EPOCHS) -> np.ndarray:
    """FTRL-proximal over rows of feature numbers below ``size``; the last weight is the bias, free of L1."""
    z, n, l1 = np.zeros(size + 1), np.zeros(size + 1), np.full(size + 1, L1)
    l1[size] = 0

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1[at], 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            at = np.append(rows[i], size)
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            sigma = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA
            z[at] += g - sigma * w
            n[at] += g * g
    return weights(np.arange(size + 1))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit on about ``fit_rows`` of the labelled ids (all, if fewer); their ids and labels are broadcast."""
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    share = min(1.0, fit_rows / max(1, known.count()))
    drawn = (known.where(sampled(id_col, "toxicity sample", share))
             .groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(label_col).cast("double")).alias("y")))
    # one text for each id, so that an id of many rows brings no more into the fit than any other
    rows = (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).join(F.broadcast(drawn), "id")
            .groupBy("id", "y").agg(F.min("text").alias("text")))
    kind = rows.schema["id"].dataType.simpleString()

    def train(batch: pa.Table) -> pa.Table:
        # rows arrive in any order, and the weights depend on it
        order = pc.sort_indices(batch["id"]).to_numpy()
        lists = [np.frombuffer(raw.as_buffer(), "<u4") for raw in batch["features"]]
        common = _common(lists)
        for i, own in enumerate(lists):
            at = np.searchsorted(common, own)
            lists[i] = at[common[np.minimum(at, len(common) - 1)] == own].astype(np.int32) if len(common) else at[:0]
        w = ftrl([lists[i] for i in order], batch["y"].to_numpy()[order], len(common))
        used = np.flatnonzero(w[:-1])
        return pa.table({"key": pa.array([*common[used].astype(np.int64), 0], pa.int64()),
                         "bias": pa.array([False] * len(used) + [True]), "w": pa.array([*w[used], w[-1]])})

    # the task holds at most about fit_rows lists
    learned: pd.DataFrame = (rows.mapInArrow(_feature_lists, f"id {kind}, y double, features binary")
                             .groupBy().applyInArrow(train, "key long, bias boolean, w double").toPandas())
    if learned.empty:
        return ToxicityModel(np.zeros(0, np.uint32), np.zeros(0), None)
    words = learned[~learned["bias"]].sort_values("key")
    return ToxicityModel(words["key"].to_numpy(np.uint32), words["w"].to_numpy(), float(learned.loc[learned["bias"], "w"].iloc[0]))


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", out_col: str = "score") -> DataFrame:
    """``docs`` with the score of each text in ``out_col``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(pa.array(texts, pa.large_string(), from_pandas=True)))

    return docs.withColumn(out_col, scored(F.col(text_col)))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents; a fifth, chosen by id, is held out of the fit."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit(docs, labels.where(~held_out))
    return (score(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
