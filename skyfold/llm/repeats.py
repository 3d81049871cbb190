"""Removal of long byte strings that repeat anywhere, by grouping hashes of ever longer strings.

A string of ``LENGTH`` bytes repeats if the same bytes start at another
position of any text.  Without sorting suffixes, the search ranks
positions by a short prefix, drops those whose rank is unique, and ranks the
rest again by longer strings until ``LENGTH`` is reached.  Two things keep the
tables small:

* Ranks are 64-bit hashes of the prefix, so Spark's grouping by rank takes the
  place of renumbering, and any longer prefix is ranked in one step.
* Neighbouring strings travel as one row.  All strings of ``LENGTH`` bytes that
  share their least ``PREFIX``-byte rank (a *run*) are compared as a whole:
  what they have in common (``core``) must repeat for any of them to repeat,
  and if all their bytes (``whole``) repeat, all of them do.  Only runs in
  between are split, first into blocks of ``BLOCK`` strings, then into single
  strings.

Equal strings have the same least rank at the same place, so no repeat is lost.

Defined results: a null text is empty; texts under ``LENGTH`` bytes lose
nothing.  Rows that repeat a document are copies of each other and both lose
the repeated bytes.  What is kept may end inside a character and is binary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.text_arrays import _powers, mix, text_blocks
from skyfold.session import stored

LENGTH = 200
PREFIX = 50
BLOCK = 16
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACE_BITS = np.uint64(28)
_RANKS = "core long, whole long, doc long, begin long, n long, least long"
_SNIPPETS = "doc long, begin long, n long, least long, bytes binary"
_ROWS_AT_ONCE = 8192


class _Ranker:
    """Ranks of any substrings of a block of texts."""

    def __init__(self, data: np.ndarray) -> None:
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=self.total[1:])

    def __call__(self, begin: np.ndarray, end: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
        raw = (self.total[end] - self.total[begin]) * _powers(_INVERSE, len(self.total))[begin]
        return mix(raw + np.asarray(salt).astype(np.uint64) * np.uint64(0x9FB21C651E98DF25))


def runs(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The runs of a block of texts.

    ``begin`` is the first string's start, ``n`` the number of strings and
    ``least`` how far their least prefix lies behind ``begin``; ``row`` is the text.
    """
    n, width = len(data), LENGTH - PREFIX + 1
    if n < LENGTH:
        return {}
    rank_of = _Ranker(data)
    grams = np.arange(n - PREFIX + 1)
    rank = rank_of(grams, grams + PREFIX)
    least, reach = (rank >> _PLACE_BITS << _PLACE_BITS) | grams.astype(np.uint64), 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    place = (least & np.uint64((1 << 28) - 1)).astype(np.int64)
    starts = np.arange(len(place))
    row = np.searchsorted(offsets, starts, side="right") - 1
    inside = starts + LENGTH <= offsets[row + 1]
    change = (place[1:] != place[:-1]) | (row[1:] != row[:-1])
    begin = np.flatnonzero(inside & np.concatenate([[True], change | ~inside[:-1]]))
    last = np.flatnonzero(inside & np.concatenate([change | ~inside[1:], [True]]))
    at = place[begin]
    return {"core": rank[at], "whole": rank_of(begin, last + LENGTH, at - begin), "row": row[begin],
            "begin": begin - offsets[row[begin]], "n": last - begin + 1, "least": at - begin}


def _blocks(data: np.ndarray, offsets: np.ndarray, n: np.ndarray, least: np.ndarray) -> dict[str, np.ndarray]:
    """Runs cut into blocks of strings that lie equally far before their least prefix."""
    low = (least - n + 1) // BLOCK
    count = least // BLOCK - low + 1
    row = np.repeat(np.arange(len(n)), count)
    j = low[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    base, far = offsets[row], least[row]
    begin = np.maximum(far - (BLOCK * j + BLOCK - 1), 0)
    last = np.minimum(far - BLOCK * j, n[row] - 1)
    rank_of = _Ranker(data)
    core = base + far - BLOCK * j
    return {"core": rank_of(core, core - BLOCK + 1 + LENGTH, j), "whole": rank_of(base + begin, base + last + LENGTH, far - begin),
            "row": row, "begin": begin, "n": last - begin + 1, "least": far - begin}


def _strings(data: np.ndarray, offsets: np.ndarray, n: np.ndarray, least: np.ndarray) -> dict[str, np.ndarray]:
    """Runs cut into single strings."""
    row = np.repeat(np.arange(len(n)), n)
    begin = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    rank = _Ranker(data)(offsets[row] + begin, offsets[row] + begin + LENGTH)
    return {"core": rank, "whole": rank, "row": row, "begin": begin, "n": np.ones_like(row), "least": least[row] - begin}


def _split(snippets: DataFrame, cut) -> DataFrame:
    """Rank rows for the parts into which ``cut`` takes each snippet ``(doc, begin, n, least, bytes)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, begin, n, least = (batch.column(i).to_numpy() for i in range(4))
            for lo, hi, data, offsets in text_blocks(batch.column(4)):
                part = cut(data, offsets, n[lo:hi], least[lo:hi])
                row = part.pop("row") + lo
                part["begin"] = part["begin"] + begin[row]
                part["doc"] = doc[row]
                yield _rank_batch(part)

    return snippets.select("doc", "begin", "n", "least", "bytes").mapInArrow(run, _RANKS)


def _rank_batch(part: dict[str, np.ndarray]) -> pa.RecordBatch:
    names = ("core", "whole", "doc", "begin", "n", "least")
    return pa.record_batch([pa.array(part[c].view(np.int64)) for c in names], names=names)


def _sift(ranked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(repeated, open)``: rows all of whose strings repeat, and one row for each text that has to be split.

    Groups are reduced to counts before they are joined back, so a rank that a
    third of all rows share is spread over tasks like any skewed join key.
    """
    cores = stored(ranked.groupBy("core").agg(F.count("*").alias("c"), F.min("whole").alias("lo"), F.max("whole").alias("hi"))
                   .where("c > 1").select("core", (F.col("lo") != F.col("hi")).alias("mixed")), "cores")
    found = stored(ranked.join(cores, "core").drop("core"), "ranked")
    mixed = found.where("mixed").drop("mixed")
    kinds = stored(mixed.groupBy("whole").agg(F.count("*").alias("c"), F.min(F.struct("doc", "begin", "n", "least")).alias("one")),
                   "kinds")
    alike = mixed.join(kinds.where("c > 1").select("whole"), "whole", "left_semi")
    return found.where("not mixed").select("doc", "begin", "n").unionByName(alike.select("doc", "begin", "n")), kinds.select("one.*")


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A snippet for each of the parts of ``(doc, bytes, begin, n, least)``; a text is taken up once, however many parts it has."""
    for batch in batches:
        parts = [batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 3, 4)]
        for doc, value, begin, n, least in zip(batch.column(0), batch.column(1), *parts):
            raw = value.as_py()
            for i in range(0, len(begin), _ROWS_AT_ONCE):
                first, size, far = (part[i:i + _ROWS_AT_ONCE] for part in (begin, n, least))
                cut = [raw[a:b] for a, b in zip(first.tolist(), (first + size + (LENGTH - 1)).tolist())]
                yield pa.record_batch([pa.array(np.full(len(first), doc.as_py())), pa.array(first), pa.array(size), pa.array(far),
                                       pa.array(cut, pa.binary())], names=["doc", "begin", "n", "least", "bytes"])


def _doc_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(id_col, text_col)


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc, begin, n)``: from byte ``begin`` of a text on, ``n`` successive positions start a repeated string."""
    texts = docs.select(_doc_key(id_col, text_col).alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch.column(0).to_numpy()
            for lo, _, data, offsets in text_blocks(batch.column(1)):
                if part := runs(data, offsets):
                    part["doc"] = doc[part.pop("row") + lo]
                    yield _rank_batch(part)

    repeated, open_runs = _sift(texts.mapInArrow(rank, _RANKS))
    wanted = open_runs.groupBy("doc").agg(F.collect_list(F.struct("begin", "n", "least")).alias("parts"))
    cut_out = texts.dropDuplicates(["doc"]).join(wanted, "doc").select(
        "doc", F.encode("text", "UTF-8").alias("bytes"), "parts.begin", "parts.n", "parts.least")
    place = (F.col("begin") + F.col("least")).alias("place")
    snippets = stored(cut_out.mapInArrow(_cut_out, _SNIPPETS).select("*", place), "snippets")
    in_blocks, open_blocks = _sift(_split(snippets, _blocks))
    inner = open_blocks.select("doc", F.col("begin").alias("at"), F.col("n").alias("m"), F.col("least").alias("far"), place)
    # a block belongs to the one snippet of its text that has the same least prefix and holds it
    held = (F.col("at") >= F.col("begin")) & (F.col("at") < F.col("begin") + F.col("n"))
    blocks = (snippets.join(inner, ["doc", "place"]).where(held)
              .select("doc", F.col("at").alias("begin"), F.col("m").alias("n"), F.col("far").alias("least"),
                      F.substring("bytes", (F.col("at") - F.col("begin") + 1).cast("int"), F.col("m").cast("int") + (LENGTH - 1)).alias("bytes")))
    single, _ = _sift(_split(blocks, _strings))
    return repeated.unionByName(in_blocks).unionByName(single)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, kept, n_bytes, n_removed, n_spans)``: each text's bytes without those that a repeated string covers."""
    spans = repeated_spans(docs, id_col, text_col).groupBy("doc").agg(F.collect_list(F.struct("begin", "n")).alias("spans"))
    rows = docs.select(F.col(id_col), F.col(text_col), _doc_key(id_col, text_col).alias("_doc"))
    joined = rows.join(spans, F.col("_doc") == F.col("doc"), "left").select(
        id_col, F.encode(F.coalesce(text_col, F.lit("")), "UTF-8").alias("bytes"), "spans.begin", "spans.n")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed, count = [], [], [], []
            begins, lengths = (batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 3))
            for value, begin, n in zip(batch.column(1), begins, lengths):
                raw = value.as_py()
                sizes.append(len(raw))
                if begin is None:
                    kept.append(raw)
                    removed.append(0)
                    count.append(0)
                    continue
                edges = np.zeros(len(raw) + 1, np.int32)
                np.add.at(edges, begin, 1)
                np.add.at(edges, begin + n + (LENGTH - 1), -1)
                covered = np.cumsum(edges[:-1]) > 0
                kept.append(np.frombuffer(raw, np.uint8)[~covered].tobytes())
                removed.append(int(covered.sum()))
                count.append(int(covered[0]) + int((covered[1:] & ~covered[:-1]).sum()))
            yield pa.record_batch([batch.column(0), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()),
                                   pa.array(removed, pa.int64()), pa.array(count, pa.int64())],
                                  names=[id_col, "kept", "n_bytes", "n_removed", "n_spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return joined.mapInArrow(cut, f"`{id_col}` {kind}, kept binary, n_bytes long, n_removed long, n_spans long")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, bytes removed as repeats of 200 bytes or more, and the hash of what is left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
