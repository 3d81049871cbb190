"""Stretches of a text that repeat the same few words over and over, found through its maximal pairs.

A run is a stretch of at least ``MIN_WORDS`` words whose smallest period ``q`` fits
``MIN_TURNS`` times and that no neighbouring word extends.  Two places of a text
are a maximal pair of length ``m`` if the ``m`` words from each on are equal,
but neither the words before nor the words after them are.  A pair whose
distance ``q`` is at most ``m / (MIN_TURNS - 1)`` overlaps so far that its two
stretches together are a run of ``q + m`` words, whole as it stands.

The pairs come from the text's suffixes in sorted order.  Suffixes with a long
common prefix form an interval; intervals are joined bottom-up, longest prefix
first.  Each keeps its places in text order and by the class of their left word.
Where two intervals join, the common length of their places is known, and only
neighbouring places of different classes are pairs worth a look: equal words
before both places would extend the pair, and no place lies between two starts
that are one smallest period apart.

Suffixes whose first words occur once in their text are in no interval that is
long enough and are left out before any sorting.

Defined results: null and empty texts have no words and no runs.  Every row is
judged by itself, so repeated rows have equal results.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.text_arrays import mix, shingles, text_blocks, word_hashes

MIN_WORDS = 6
MIN_TURNS = 4
# the shortest common prefix that a run's first two turns can have: six equal words
LEAST_COMMON = MIN_WORDS - 1


def repeated_starts(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions whose next ``LEAST_COMMON`` words also start elsewhere in the same row."""
    grams, gram_ends = shingles(words, ends, LEAST_COMMON)
    counts = np.diff(gram_ends)
    row = np.repeat(np.arange(len(counts)), counts)
    own = grams ^ mix(row.astype(np.uint64) + np.uint64(1))
    order = np.argsort(own)
    same = own[order][1:] == own[order][:-1]
    twin = np.zeros(len(own), bool)
    twin[order[1:][same]] = twin[order[:-1][same]] = True
    at = np.flatnonzero(twin)
    return at - gram_ends[row[at]] + ends[row[at]]


def sorted_suffixes(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` in the order of their suffixes, and the common prefix length of each neighbouring two."""
    n = len(words)
    ranks = [np.unique(words, return_inverse=True)[1] + 1]
    while ranks[-1].max() < n:
        width = 1 << (len(ranks) - 1)
        later = np.zeros(n, np.int64)
        later[:max(n - width, 0)] = ranks[-1][width:]
        ranks.append(np.unique(ranks[-1] * (n + 1) + later, return_inverse=True)[1] + 1)
    order = starts[np.argsort(ranks[-1][starts])]
    a, b = order[:-1].copy(), order[1:].copy()
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.maximum(a, b) < n
        equal = inside & (ranks[level][np.where(inside, a, 0)] == ranks[level][np.where(inside, b, 0)])
        a[equal] += 1 << level
        b[equal] += 1 << level
    return order, a - order[:-1]


def text_runs(words: np.ndarray, starts: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of a text, in order; ``starts`` holds all its ``repeated_starts``."""
    order, common = sorted_suffixes(words, starts)
    left = np.concatenate([[-1], np.unique(words, return_inverse=True)[1][:-1]]).tolist()
    top = list(range(len(order)))
    places = [[p] for p in order.tolist()]

    def interval(i: int) -> int:
        while top[i] != i:
            top[i] = i = top[top[i]]
        return i

    found: dict[tuple[int, int], int] = {}
    joins = np.argsort(-common, kind="stable")
    joins = joins[common[joins] >= LEAST_COMMON]
    for i, length in zip(joins.tolist(), common[joins].tolist()):
        few, many = interval(i), interval(i + 1)
        if len(places[few]) > len(places[many]):
            few, many = many, few
        held, added = places[many], places[few]
        for x in added:
            at = bisect(held, x)
            for y in held[max(at - 1, 0):at + 1]:
                period = abs(x - y)
                if period * (MIN_TURNS - 1) <= length and period + length >= MIN_WORDS and left[x] != left[y]:
                    run = min(x, y), period + length
                    found[run] = min(period, found.get(run, period))
        if len(added) < 8:
            for x in added:
                insort(held, x)
        else:
            held += added
            held.sort()
        top[few], places[few] = many, []
    return sorted((start, length, period) for (start, length), period in found.items())


def _collapsed(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    words = text.split()
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = [word for word, over in zip(words, np.cumsum(edges)) if not over]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, runs, collapsed)`` for every row.

    ``runs`` has the word number at which each run starts, its length and its
    period.  ``collapsed`` has the words that no run holds after its first turn,
    joined by one space.
    """
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_blocks(batch.column(1)):
                words, ends = word_hashes(data, offsets, cased=True)
                runs: list[list[tuple[int, int, int]]] = [[] for _ in range(hi - lo)]
                starts = repeated_starts(words, ends) if len(words) else np.zeros(0, np.int64)
                row = np.searchsorted(ends, starts, side="right") - 1
                for i in np.unique(row):
                    runs[i] = text_runs(words[ends[i]:ends[i + 1]], starts[row == i] - ends[i])
                raw = data.tobytes()
                kept = [_collapsed(raw[a:b], found) for a, b, found in zip(offsets, offsets[1:], runs)]
                yield pa.record_batch([batch.column(0).slice(lo, hi - lo),
                                       pa.array([[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs],
                                                pa.list_(run_type)), pa.array(kept, pa.binary()).cast(pa.string())],
                                      names=[id_col, "runs", "collapsed"])

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, "
                                "runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its longest one, and hashes of all its runs and of its collapsed text."""
    longest = F.get(F.array_sort("runs", lambda a, b: F.when(a["length"] != b["length"], b["length"] - a["length"])
                                 .when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
                                 .cast("int")), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return (collapse_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
                    F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
                    F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))
