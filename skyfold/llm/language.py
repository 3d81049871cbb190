"""Language identification with error-correcting output codes.

Every language gets a codeword of bits.  One binary classifier per bit (naive
Bayes over letter trigrams) says how far a text leans to the languages that
carry a one there.  Decoding takes the codeword with the smallest logistic
loss over all bits, each bit weighted by how well it separates its two sides;
``ambiguous`` marks texts whose second-best codeword comes close.

Trigram counts are summed in Spark over a sample of the labelled rows that is
drawn by a hash of the id and bounded by ``FIT_ROWS``; what reaches the driver
is one count per language and trigram bucket.

Defined results: a null text or one without a letter is ``und`` with score 0;
without any labelled row every text is.  Rows with a null label teach nothing.
Repeated rows are predicted alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.rows import sampled
from skyfold.llm.text_arrays import text_blocks

FIT_ROWS = 30_000
BUCKETS = 1 << 16
UNKNOWN = "und"
CLOSE = 0.1
_LETTER = np.arange(256, dtype=np.uint32)
_LETTER[:97] = 0
_LETTER[123:128] = 0


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the trigrams around each letter byte, and their offsets by row; a row's ends count as spaces."""
    here = _LETTER[data]
    before, after = np.roll(here, 1), np.roll(here, -1)
    full = offsets[:-1] < offsets[1:]
    before[offsets[:-1][full]] = 0
    after[offsets[1:][full] - 1] = 0
    at = np.flatnonzero(here)
    gram = (before[at] << np.uint32(16)) | (here[at] << np.uint32(8)) | after[at]
    return (gram * np.uint32(2654435761)) >> np.uint32(16), np.searchsorted(at, offsets)


def _codewords(n: int) -> np.ndarray:
    """``n`` rows of bits (-1 or 1): every way to split up to five languages in two, seeded random splits beyond."""
    if n <= 5:
        splits = [[(i >> j) & 1 for j in range(n)] for i in range(1, 1 << (n - 1))]
        return np.array(splits, np.int8).reshape(-1, n).T * 2 - 1
    rng, length = np.random.default_rng(n), 10 * int(np.ceil(np.log2(n)))
    while True:
        code = rng.integers(0, 2, (n, length), np.int8) * 2 - 1
        if len(np.unique(code, axis=0)) == n and (abs(code.sum(axis=0)) < n).all():
            return code


@dataclass
class LanguageModel:
    """Languages, their codewords, each bit's weight and log-odds per trigram bucket."""

    languages: list[str]
    code: np.ndarray
    bit_weight: np.ndarray
    log_odds: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score (0 to 1) and ambiguity of each text."""
        n, bits = len(texts), self.code.shape[1]
        margin, grams = np.zeros((n, bits)), np.zeros(n, np.int64)
        lowered = pc.utf8_lower(texts)
        for lo, hi, data, offsets in text_blocks(lowered):
            if not len(data):
                continue
            bucket, ends = _trigrams(data, offsets)
            grams[lo:hi] = np.diff(ends)
            full = np.flatnonzero(np.diff(ends))
            if len(full) and bits:
                margin[lo + full] = np.add.reduceat(self.log_odds[bucket], ends[full], axis=0, dtype=np.float64)
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        known = lettered & bool(self.languages)
        if not self.languages:
            return [UNKNOWN] * n, np.zeros(n), known
        margin /= np.maximum(grams, 1)[:, None]
        loss = np.logaddexp(0, -4 * margin[:, None, :] * self.code[None, :, :]) @ self.bit_weight
        chance = np.exp((loss.min(axis=1, keepdims=True) - loss) * np.minimum(grams, 60)[:, None])
        chance /= chance.sum(axis=1, keepdims=True)
        best = loss.argmin(axis=1)
        ranked = np.sort(loss, axis=1)
        close = (ranked[:, 1] - ranked[:, 0] < CLOSE) if len(self.languages) > 1 else np.zeros(n, bool)
        names = [self.languages[i] if k else UNKNOWN for i, k in zip(best, known)]
        return names, np.where(known, chance[np.arange(n), best], 0.0), close & known


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
        fit_rows: int = FIT_ROWS) -> LanguageModel:
    """Fit on about ``fit_rows`` of the labelled rows (all, if fewer)."""
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull())
    share = min(1.0, fit_rows / max(1, rows.count()))
    drawn = rows.where(sampled(id_col, "language sample", share))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = np.array(batch.column(0).to_pylist(), object)
            for lo, hi, data, offsets in text_blocks(pc.utf8_lower(batch.column(1))):
                if not len(data):
                    continue
                bucket, ends = _trigrams(data, offsets)
                owner = np.repeat(labels[lo:hi], np.diff(ends))
                for label in set(labels[lo:hi]):
                    seen = np.bincount(bucket[owner == label], minlength=BUCKETS)
                    total[label] = total.get(label, 0) + seen
        for label, seen in total.items():
            at = np.flatnonzero(seen)
            yield pa.record_batch({"label": pa.array([label] * len(at), pa.string()),
                                   "bucket": pa.array(at, pa.int32()), "n": pa.array(seen[at], pa.int64())})

    counts = (drawn.select(F.col(label_col).cast("string"), text_col)
              .mapInArrow(count, "label string, bucket int, n long")
              .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["label"].unique())
    code = _codewords(len(languages)) if languages else np.zeros((0, 0), np.int8)
    share_of = np.full((len(languages), BUCKETS), 0.1)
    for i, language in enumerate(languages):
        own = counts[counts["label"] == language]
        share_of[i, own["bucket"]] += own["n"]
    share_of /= share_of.sum(axis=1, keepdims=True)
    odds, weights = np.zeros((BUCKETS, code.shape[1]), np.float32), np.zeros(code.shape[1])
    for b in range(code.shape[1]):
        one, zero = share_of[code[:, b] > 0].mean(axis=0), share_of[code[:, b] < 0].mean(axis=0)
        odds[:, b] = np.log(one / zero)
        weights[b] = ((one - zero) * odds[:, b]).sum()
    return LanguageModel(languages, code, weights / weights.sum() if len(weights) else weights, odds)


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, lang_pred, score, ambiguous)`` for every row, from the text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, score, close = shared.value.predict(batch.column(1))
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(score), pa.array(close)],
                                  names=[id_col, "lang_pred", "score", "ambiguous"])

    rows = docs.select(id_col, text_col)
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, lang_pred string, score double, ambiguous boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of all documents; a quarter, chosen by id, is held out of the fit."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit(docs.where(~held_out))
    return predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
