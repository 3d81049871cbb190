"""Removal of lines that many documents share, over levelled runs of line hashes.

``LineRuns`` keeps what is known about lines in runs sorted by hash, each row
holding a line's number of documents and its largest document id.  A batch of
documents adds a run of its own and can be looked up in the earlier ones;
when a level holds ``FANOUT`` runs they are merged into one run of the next
level, so a lookup reads few files however many batches came.

``drop_repeated_lines`` feeds a whole table through the runs and removes every
line found in at least ``MIN_DOCS`` documents except from the largest id.  A
line's key is the line without white space at its ends and with A-Z in lower
case; keys under ``MIN_CHARS`` code points always stay.

Defined results: a null or empty text is one empty line.  Rows that repeat an
id count as documents of their own and are cleaned alike; a row with a null id
is counted but keeps its lines.  The text column is replaced, and ``n_lines``
and ``n_dropped`` are added; other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.rows import packed, unpacked
from skyfold.llm.text_arrays import IS_SPACE, LOWER, _powers, mix, text_blocks
from skyfold.session import scratch_path

MIN_DOCS = 3
MIN_CHARS = 20
BATCHES = 4
FANOUT = 4
_BASE = 0xA24BAED4963EE407
_INVERSE = pow(_BASE, -1, 1 << 64)


def line_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each line's key (0 if it is too short to count), line starts, line ends and line offsets by row."""
    n = len(data)
    breaks = np.flatnonzero(data == 10)
    # each row begins a line; each newline ends one and begins the next
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    owner_starts = np.searchsorted(breaks, offsets)
    ends_by_row = owner_starts + np.arange(len(offsets))
    ends = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    if n == 0:
        return np.zeros(len(starts), np.uint64), starts, ends, ends_by_row
    solid = np.flatnonzero(~IS_SPACE[data])
    first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    full = first < last
    a = np.where(full, solid[np.minimum(first, max(len(solid) - 1, 0))] if len(solid) else 0, 0)
    b = np.where(full, (solid[last - 1] if len(solid) else 0) + 1, 0)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((LOWER[data] + np.uint64(1)) * _powers(_BASE, n), out=total[1:])
    hashes = mix((total[b] - total[a]) * _powers(_INVERSE, n)[np.minimum(a, n - 1)])
    return np.where(full & (chars[b] - chars[a] >= MIN_CHARS), np.maximum(hashes, 1), 0), starts, ends, ends_by_row


def line_entries(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(line, doc_id)``: each document's distinct line keys of at least ``MIN_CHARS`` code points."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, _, data, offsets in text_blocks(batch.column(1)):
                hashes, _, _, by_row = line_hashes(data, offsets)
                row = np.repeat(np.arange(len(by_row) - 1), np.diff(by_row))[hashes > 0]
                found = hashes[hashes > 0]
                order = np.lexsort((found, row))
                row, found = row[order], found[order]
                new = np.ones(len(row), bool)
                new[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
                yield pa.record_batch([pa.array(found[new].view(np.int64)),
                                       batch.column(0).take(pa.array(row[new] + lo))], names=["line", "doc_id"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, "line long, doc_id long")


class LineRuns:
    """Levels of sorted runs ``(line, n_docs, last_doc)`` in the session's shared folder."""

    def __init__(self, spark: SparkSession, fanout: int = FANOUT) -> None:
        self.spark, self.fanout = spark, fanout
        self.folder = scratch_path(spark, "line-runs")
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, level: int, rows: DataFrame) -> None:
        path = f"{self.folder}/{self.written}"
        self.written += 1
        (rows.groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))
         .sortWithinPartitions("line").write.parquet(path))
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema("line long, n_docs long, last_doc long").parquet(*paths)

    def add(self, entries: DataFrame) -> None:
        """Add a batch's ``(line, doc_id)`` rows as a run, merging levels that are full."""
        self._write(0, entries.select("line", F.lit(1).alias("n_docs"), F.col("doc_id").alias("last_doc")))
        level = 0
        while len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(level + 1, self._read(full))
            level += 1

    def merged(self) -> DataFrame | None:
        """All runs as one (None if nothing was added)."""
        held = [(level, path) for level, paths in enumerate(self.levels) for path in paths]
        if len(held) > 1:
            self.levels = [[] for _ in self.levels]
            self._write(held[-1][0] + 1, self._read([path for _, path in held]))
            held = [(0, path) for paths in self.levels for path in paths]
        return self._read([held[0][1]]) if held else None

    def unseen(self, entries: DataFrame) -> DataFrame:
        """The ``(line, doc_id)`` rows whose line no earlier batch held."""
        for paths in self.levels:
            for path in paths:
                entries = entries.join(self._read([path]), "line", "left_anti")
        return entries


def _cleaned(texts: pa.Array, drops: pd.Series) -> pd.DataFrame:
    out, lines, dropped = [], [], []
    for lo, hi, data, offsets in text_blocks(texts):
        hashes, starts, ends, by_row = line_hashes(data, offsets)
        raw = data.tobytes()
        for i in range(hi - lo):
            a, b, drop = by_row[i], by_row[i + 1], drops.iloc[lo + i]
            lines.append(b - a)
            if drop is None or not len(drop):
                dropped.append(0)
                out.append(raw[offsets[i]:offsets[i + 1]].decode())
                continue
            keep = np.flatnonzero(~np.isin(hashes[a:b].view(np.int64), np.asarray(drop, np.int64))) + a
            dropped.append(b - a - len(keep))
            out.append(b"\n".join(raw[starts[k]:ends[k]] for k in keep).decode())
    return pd.DataFrame({"text": out, "n_lines": lines, "n_dropped": dropped})


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_docs: int = MIN_DOCS, batches: int = BATCHES) -> DataFrame:
    """``docs`` with the lines that at least ``min_docs`` documents hold left in the largest id only."""
    spark = docs.sparkSession
    runs = LineRuns(spark)
    path = f"{runs.folder}/entries"
    (line_entries(docs, id_col, text_col).withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int"))
     .write.partitionBy("batch").parquet(path))
    entries = spark.read.schema("line long, doc_id long, batch int").parquet(path)
    for batch in range(batches):
        runs.add(entries.where(F.col("batch") == batch))
    shared = runs.merged().where(F.col("n_docs") >= min_docs)
    drops = (entries.join(shared, "line").where(F.col("doc_id") != F.col("last_doc"))
             .groupBy(F.col("doc_id").alias("_drop_id")).agg(F.collect_list("line").alias("_drops")))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def cleaned(texts: pd.Series, lines: pd.Series) -> pd.DataFrame:
        return _cleaned(pa.array(texts, pa.large_string(), from_pandas=True), lines)

    joined = packed(docs, text_col, id=id_col).join(drops, F.col("id").cast("long") == F.col("_drop_id"), "left")
    done = joined.withColumn("_clean", cleaned(F.col("text"), F.col("_drops")))
    kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return done.select(*unpacked(kept, text_col, "_clean.text"), "_clean.n_lines", "_clean.n_dropped")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines, lines dropped because other documents hold them, and the hash of what is left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                            F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
