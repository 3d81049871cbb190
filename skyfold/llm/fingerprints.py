"""Document fingerprints: MinHash signatures over five-word shingles.

A signature holds, for each of ``PERMUTATIONS`` universal hash functions
``a * x + b mod 2**32``, the smallest value over the shingles of a text, of
which the lowest eight bits are kept; it is written in hexadecimal.  The share
of equal positions, corrected for chance, estimates the Jaccard likeness of
two texts' shingle sets.

``near_pairs`` finds pairs of alike texts: signatures are cut into bands, texts
that agree in a band meet in a Spark join, and the exact Jaccard likeness of
their shingles decides.

Defined results: a null text counts as empty; texts without a word share one
signature of zeros, are wholly alike and unlike any other text.  Repeated rows
and ties keep one result row each.  Other columns are not read, so their names
cannot clash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.llm.text_arrays import shingles, text_blocks, word_hashes
from skyfold.session import stored

SHINGLE_WORDS = 5
PERMUTATIONS = 128
BANDS = 32
MIN_LIKENESS = 0.8
_CHANCE = 1 / 256
_rng = np.random.default_rng(20240229)
_A = _rng.integers(0, 1 << 31, PERMUTATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_B = _rng.integers(0, 1 << 32, PERMUTATIONS, dtype=np.uint32)


def signatures(texts: pa.Array) -> np.ndarray:
    """One row of ``PERMUTATIONS`` bytes per text; zeros for a text without a word."""
    out = np.zeros((len(texts), PERMUTATIONS), np.uint8)
    for lo, hi, data, offsets in text_blocks(texts):
        hashes, ends = shingles(*word_hashes(data, offsets), SHINGLE_WORDS)
        full = np.flatnonzero(np.diff(ends))
        if not len(full):
            continue
        x, begins = (hashes >> np.uint64(32)).astype(np.uint32), ends[full]
        block = np.empty((PERMUTATIONS, len(full)), np.uint32)
        for i in range(PERMUTATIONS):
            block[i] = np.minimum.reduceat(x * _A[i] + _B[i], begins)
        # the lowest bits of a smallest value are spread evenly; zero is left to texts without a word
        out[lo + full] = np.maximum((block ^ (block >> np.uint32(11))).T & np.uint32(255), 1)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard likeness (0 to 1) of the texts behind two arrays of signatures."""
    share = (a == b).mean(axis=1)
    estimate = np.clip((share - _CHANCE) / (1 - _CHANCE), 0, 1)
    return np.where(share == 1, 1.0, estimate)


def _hex(rows: np.ndarray) -> list[str]:
    text = rows.tobytes().hex()
    return [text[i:i + 2 * PERMUTATIONS] for i in range(0, len(text), 2 * PERMUTATIONS)]


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, fingerprint)`` for every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(_hex(signatures(batch.column(1))), pa.string())],
                                  names=[id_col, "fingerprint"])

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, fingerprint string")


def _text_key(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(text_col, F.lit("")))


def text_members(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, text_key)`` for every row: equal texts, and only they, share a key, by which ``near_pairs`` names them."""
    return docs.select(id_col, _text_key(text_col).alias("text_key"))


def near_pairs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               min_likeness: float = MIN_LIKENESS) -> DataFrame:
    """``(left_id, right_id, likeness, left_key, right_key)``: exact Jaccard likeness of at least ``min_likeness``.

    Equal texts are compared once, under their smallest id; ``text_members``
    has the rows behind each key.  All texts that meet in a band are compared
    with each other, so a group of alike texts has a row for each of its pairs.
    """
    keyed = docs.select(F.col(id_col).alias("id"), _text_key(text_col).alias("key"), F.coalesce(text_col, F.lit("")).alias("t"))
    first = keyed.groupBy("key").agg(F.min("id").alias("id"))
    width = 2 * PERMUTATIONS // BANDS
    bands = stored(fingerprints(keyed, "key", "t").dropDuplicates(["key"]).join(first, "key").select("id", "key", F.explode(
        F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                    lambda i: F.xxhash64(i, F.substring("fingerprint", i * width + 1, F.lit(width))))).alias("band")), "bands")
    left, right = (bands.select("band", F.struct("id", "key").alias(side)) for side in ("left", "right"))
    pairs = (left.join(right, "band").where("left < right")
             .select(F.col("left.id").alias("left_id"), F.col("right.id").alias("right_id"),
                     F.col("left.key").alias("left_key"), F.col("right.key").alias("right_key")).distinct())
    texts = keyed.select("key", "t").dropDuplicates(["key"])
    both = (pairs.join(texts.select(F.col("key").alias("left_key"), F.col("t").alias("a")), "left_key")
            .join(texts.select(F.col("key").alias("right_key"), F.col("t").alias("b")), "right_key"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [[set(h[e[i]:e[i + 1]].tolist()) for _, _, d, o in text_blocks(batch.column(c))
                     for h, e in [shingles(*word_hashes(d, o), SHINGLE_WORDS)] for i in range(len(e) - 1)]
                    for c in (2, 3)]
            share = [len(a & b) / len(a | b) if a or b else 1.0 for a, b in zip(*sets)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(share, pa.float64()),
                                   batch.column(4), batch.column(5)],
                                  names=["left_id", "right_id", "likeness", "left_key", "right_key"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (both.select("left_id", "right_id", "a", "b", "left_key", "right_key")
            .mapInArrow(verify, f"left_id {kind}, right_id {kind}, likeness double, left_key long, right_key long")
            .where(F.col("likeness") >= min_likeness))


def compare_texts(rows: DataFrame, others: Sequence[str], text_col: str = "text") -> DataFrame:
    """``rows`` with fingerprints in place of texts, for tables that hold several texts side by side.

    Adds ``fingerprint`` for ``text_col`` and, for each column in ``others``,
    ``<other>_fingerprint`` and ``near_<other>``: its likeness to ``text_col``.
    """
    kept = [c for c in rows.columns if c not in (text_col, *others)]
    added = ["fingerprint", *[name for c in others for name in (f"{c}_fingerprint", f"near_{c}")]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = signatures(batch.column(len(kept)))
            columns = [pa.array(_hex(own), pa.string())]
            for i in range(len(others)):
                marks = signatures(batch.column(len(kept) + 1 + i))
                columns += [pa.array(_hex(marks), pa.string()), pa.array(likeness(own, marks), pa.float64())]
            yield pa.record_batch([*batch.columns[:len(kept)], *columns], names=kept + added)

    kinds = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept]
    kinds += [f"`{c}` {'double' if c.startswith('near_') else 'string'}" for c in added]
    return rows.select(*kept, text_col, *others).mapInArrow(run, ", ".join(kinds))
