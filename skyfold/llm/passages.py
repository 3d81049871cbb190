"""Removal of passages that stand anywhere else too, found by suffix automata.

A window is ``LENGTH`` consecutive words of one text; a word goes if a window that
covers it also starts at another place of any text.

Every window is named by an anchor, the ``ANCHOR`` words in it with the least hash,
so equal windows have equal anchors.  Neighbouring windows with the same anchor
place travel as one row (a *stretch*).  An anchor met once has nothing to match.
Where all stretches of an anchor read alike, all their windows repeat.  Only
anchors whose stretches differ need a closer look.  One copy of each different
stretch is a reference; references are dealt into shards by their anchor, and
for each shard a task builds a suffix automaton that knows which strings stand
in several references.  Streaming the texts' stretches through it gives, word by
word, the longest string that also stands elsewhere (matching statistics).
Shards hold about ``SHARD_STRETCHES`` references, so automata stay small however
large the corpus is.

An anchor with over ``COMMON`` different stretches, such as a licence line in
ever new surroundings, would fill a shard of its own.  Its stretches are split into
windows, which are counted by their hashes across all tasks.

Defined results: null and empty texts have no words; texts of fewer than
``LENGTH`` words lose nothing.  Rows that repeat a document are copies of each
other and both lose the repeated words.  Words differ if their case does, and
are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.text_arrays import _powers, mix, text_blocks, word_hashes
from skyfold.session import stored

LENGTH = 35
ANCHOR = 12
SHARD_STRETCHES = 1024
COMMON = 256
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACE_BITS = 28
_STRETCH = "anchor long, whole long, doc long, begin int, n int"


def _string_hashes(words: np.ndarray):
    """A function that hashes the words from ``begin`` up to ``end``, for arrays of both."""
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(_BASE, len(words)), out=total[1:])
    back = _powers(_INVERSE, len(total))
    return lambda begin, end: mix((total[end] - total[begin]) * back[begin])


def stretches(words: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
    """The stretches of a block of texts: anchor hash, hash of all their words, row, first window and number of windows."""
    width = LENGTH - ANCHOR + 1
    if len(words) < LENGTH:
        return {}
    hashed = _string_hashes(words)
    grams = np.arange(len(words) - ANCHOR + 1)
    anchor = hashed(grams, grams + ANCHOR)
    least, reach = anchor >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS) | grams.astype(np.uint64), 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    place = (least & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    starts = np.arange(len(place))
    row = np.searchsorted(ends, starts, side="right") - 1
    inside = starts + LENGTH <= ends[row + 1]
    change = (place[1:] != place[:-1]) | (row[1:] != row[:-1])
    begin = np.flatnonzero(inside & np.concatenate([[True], change | ~inside[:-1]]))
    last = np.flatnonzero(inside & np.concatenate([change | ~inside[1:], [True]]))
    at = place[begin]
    # stretches that read alike but hold their anchor at different places do not have the same windows
    whole = mix(hashed(begin, last + LENGTH) + (at - begin).astype(np.uint64))
    return {"anchor": anchor[at], "whole": whole, "row": row[begin], "begin": begin - ends[row[begin]], "n": last - begin + 1}


class SuffixAutomaton:
    """All strings of words that stand in some reference, and which of them stand in several."""

    def __init__(self, references: list[list[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for words in references:
            last = 0
            for word in words:
                last = self._extend(last, word)
        owner, self.owners = [-1] * len(self.next), [0] * len(self.next)
        for number, words in enumerate(references):
            state = 0
            for word in words:
                state = up = self.next[state][word]
                while up and owner[up] != number:
                    owner[up] = number
                    self.owners[up] += 1
                    up = self.link[up]

    def _state(self, length: int, link: int, after: dict[int, int]) -> int:
        self.next.append(after)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for ``word`` after ``state``'s longest string, taken out of a state with longer ones if need be."""
        after = self.next[state][word]
        length = self.length[state] + 1
        if self.length[after] == length:
            return after
        short = self._state(length, self.link[after], dict(self.next[after]))
        self.link[after] = short
        while state >= 0 and self.next[state].get(word) == after:
            self.next[state][word] = short
            state = self.link[state]
        return short

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def shared_lengths(self, words: list[int]) -> list[int]:
        """For each word, how many words up to it form a string that stands in several references."""
        state = length = 0
        out = []
        for word in words:
            after = self.next[state].get(word)
            while state and (after is None or self.owners[after] < 2):
                state = self.link[state]
                length = self.length[state]
                after = self.next[state].get(word)
            if after is not None and self.owners[after] > 1:
                state, length = after, length + 1
            out.append(length)
        return out


def _doc_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(id_col, text_col)


def _all_stretches(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch.column(0).to_numpy()
            for lo, _, data, offsets in text_blocks(batch.column(1)):
                if part := stretches(*word_hashes(data, offsets, cased=True)):
                    yield pa.record_batch({"anchor": part["anchor"].view(np.int64), "whole": part["whole"].view(np.int64),
                                           "doc": doc[part["row"] + lo], "begin": part["begin"].astype(np.int32),
                                           "n": part["n"].astype(np.int32)})

    return texts.mapInArrow(run, _STRETCH)


def _references(texts: DataFrame, one_each: DataFrame) -> DataFrame:
    """``(anchor, stretches, doc, begin, words)``: the word hashes of the stretches in ``one_each``."""
    wanted = one_each.groupBy("doc").agg(F.collect_list(F.struct("anchor", "stretches", "begin", "n")).alias("parts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_blocks(batch.column(1)):
                words, ends = word_hashes(data, offsets, cased=True)
                words = words.view(np.int64)
                rows = [(part["anchor"], part["stretches"], doc, part["begin"],
                         words[end + part["begin"]:end + part["begin"] + part["n"] + LENGTH - 1])
                        for doc, end, parts in zip(batch.column(0)[lo:hi].to_pylist(), ends, batch.column(2)[lo:hi].to_pylist())
                        for part in parts]
                names = ("anchor", "stretches", "doc", "begin", "words")
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    return (texts.dropDuplicates(["doc"]).join(wanted, "doc").select("doc", "text", "parts")
            .mapInArrow(run, "anchor long, stretches long, doc long, begin int, words array<long>"))


def _shard_windows(rows: pa.Table) -> pa.Table:
    """Repeated windows among the references of a shard."""
    references = rows["words"].to_pylist()
    automaton = SuffixAutomaton(references)
    doc, begin = [], []
    for d, b, words in zip(rows["doc"].to_pylist(), rows["begin"].to_pylist(), references):
        for end, length in enumerate(automaton.shared_lengths(words), 1):
            if length >= LENGTH:
                doc.append(d)
                begin.append(b + end - LENGTH)
    return pa.table({"doc": pa.array(doc, pa.int64()), "begin": pa.array(begin, pa.int32()), "n": pa.array([1] * len(doc), pa.int32())})


def _each_window(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(window, doc, begin)`` for all windows of rows ``(doc, begin, words)``."""
    for batch in batches:
        lists = batch.column(2)
        words, ends = lists.flatten().to_numpy().view(np.uint64), lists.offsets.to_numpy() - lists.offsets[0].as_py()
        count = np.diff(ends) - LENGTH + 1
        row = np.repeat(np.arange(len(count)), count)
        step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        at = ends[row] + step
        yield pa.record_batch({"window": _string_hashes(words)(at, at + LENGTH).view(np.int64),
                               "doc": batch.column(0).to_numpy()[row], "begin": (batch.column(1).to_numpy()[row] + step).astype(np.int32)})


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc, begin, n)``: from word ``begin`` of a text on, ``n`` successive words start a repeated window."""
    texts = docs.select(_doc_key(id_col, text_col).alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))
    found = _all_stretches(texts)
    anchors = stored(found.groupBy("anchor").agg(F.count("*").alias("c"), F.min("whole").alias("lo"), F.max("whole").alias("hi"))
                     .where("c > 1").select("anchor", (F.col("lo") != F.col("hi")).alias("mixed")), "anchors")
    shared = stored(found.join(anchors, "anchor"), "stretches")
    mixed = shared.where("mixed")
    # counted before the rows are met again, so that no group of copies comes together
    kinds = stored(mixed.groupBy("anchor", "whole").agg(F.count("*").alias("c"), F.min(F.struct("doc", "begin", "n")).alias("one")), "kinds")
    alike = mixed.join(kinds.where("c > 1").select("anchor", "whole"), ["anchor", "whole"], "left_semi")
    per_anchor = kinds.groupBy("anchor").agg(F.count("*").alias("stretches"))
    references = stored(_references(texts, kinds.join(per_anchor, "anchor").select("anchor", "stretches", "one.*")), "references")

    few = references.where(F.col("stretches") <= COMMON)
    shards = few.count() // SHARD_STRETCHES + 1
    in_shards = (few.select(F.pmod("anchor", F.lit(shards)).alias("shard"), "doc", "begin", "words").groupBy("shard")
                 .applyInArrow(_shard_windows, "doc long, begin int, n int"))
    windows = stored(references.where(F.col("stretches") > COMMON).select("doc", "begin", "words")
                     .mapInArrow(_each_window, "window long, doc long, begin int"), "windows")
    again = windows.groupBy("window").agg(F.count("*").alias("c")).where("c > 1")
    common = windows.join(again, "window", "left_semi").select("doc", "begin", F.lit(1).alias("n"))
    return (shared.where("not mixed").select("doc", "begin", "n").unionByName(alike.select("doc", "begin", "n"))
            .unionByName(in_shards).unionByName(common))


def remove_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, kept, n_words, n_removed)``: the words that no repeated window covers, joined by one space."""
    spans = (repeated_windows(docs, id_col, text_col).distinct().groupBy("doc")
             .agg(F.collect_list(F.struct("begin", "n")).alias("spans")))
    joined = (docs.select(F.col(id_col), F.col(text_col), _doc_key(id_col, text_col).alias("_doc"))
              .join(spans, F.col("_doc") == F.col("doc"), "left")
              .select(id_col, F.coalesce(text_col, F.lit("")).cast("binary").alias("raw"), "spans.begin", "spans.n"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed = [], [], []
            begins, counts = (batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 3))
            for raw, begin, n in zip(batch.column(1), begins, counts):
                words = raw.as_py().split()
                sizes.append(len(words))
                if begin is not None:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, begin, 1)
                    np.add.at(edges, begin + n + (LENGTH - 1), -1)
                    words = [word for word, over in zip(words, np.cumsum(edges)) if not over]
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.record_batch([batch.column(0), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()),
                                   pa.array(removed, pa.int64())], names=[id_col, "kept", "n_words", "n_removed"])

    kind = docs.schema[id_col].dataType.simpleString()
    return joined.mapInArrow(cut, f"`{id_col}` {kind}, kept string, n_words long, n_removed long")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words removed as part of a repeated passage, and the hash of what is left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
