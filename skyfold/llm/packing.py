"""Packing of tokenised documents into sequences of at most ``CAPACITY`` tokens.

Documents are tokenised once; only each piece's place, length and checksum
travel further.  Pieces are dealt to groups, and each group packs its own by
best-fit decreasing.  A lower bound from dual-feasible functions certifies
groups that cannot do with fewer sequences.  Where a group has a gap to its
bound, it gives up its emptiest sequences; their pieces are dealt anew to
fewer groups and packed again, until all groups are certified, one group
holds all that is left, or ``ROUNDS`` have passed.

Defined results: a null or empty text is the end token alone.  Rows that
repeat an id are packed each on its own.  An empty table packs into nothing.
Only the id and text columns are read.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyfold.session import cut_lineage

CAPACITY = 4096
END_ID = 1
GROUP_PIECES = 20_000
ROUNDS = 5
CACHE_WORDS = 700_000
CACHE_CHARS = 40
BATCH_BYTES = 1 << 21


class WordEncoder:
    """Token ids of whole texts from a vocabulary that drops white space between words.

    No piece of such a vocabulary spans a space or newline, so a text's ids are
    those of its words in turn.  Words seen before come from a bounded cache;
    the library encodes the others in one batch.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {"": b""}
        self.marks = {mark: self._piece(mark) for mark in ",."}

    def _piece(self, piece: str) -> bytes:
        tokens = self.model.tokenize(piece)
        return struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])

    def _lowered(self, text: str) -> str:
        """``text`` in lower case, as the vocabulary is, where that is sure not to change its ids.

        Only for ASCII is this the library's own lower case, and a special
        string in capitals has to stay the plain text that it is.
        """
        if not text.isascii():
            return text
        lower = text.lower()
        return text if any(mark in lower for mark in self.special) else lower

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit numbers."""
        split = [self._lowered(text).replace("\n", " ").split(" ") for text in texts]
        known = self.known
        fresh: dict[str, bytes] = {}
        others, stopped = [], []
        for w in set().union(*split).difference(known):
            stem = w[:-1] if w[-1] in ",." else w
            if stem.isascii() and stem.isalpha():
                # plain letters are one piece, and a comma or full stop behind them is another
                if stem not in known and stem not in fresh:
                    fresh[stem] = self._piece(stem.lower())
                if stem is not w:
                    stopped.append(w)
            else:
                others.append(w)
        for w in stopped:
            fresh[w] = (fresh[w[:-1]] if w[:-1] in fresh else known[w[:-1]]) + self.marks[w[-1]]
        ids = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        fresh.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(others, ids))
        if len(known) + len(fresh) <= CACHE_WORDS:
            known.update((w, i) for w, i in fresh.items() if len(w) <= CACHE_CHARS)
            fresh = {w: i for w, i in fresh.items() if len(w) > CACHE_CHARS}
        if fresh:
            return [b"".join([fresh[w] if w in fresh else known[w] for w in words]) for words in split]
        return [b"".join(map(known.__getitem__, words)) for words in split]


_encoders: dict[str, WordEncoder] = {}


def tokenised_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                     capacity: int = CAPACITY) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each text's ids and the end token, cut only above ``capacity``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # one encoder to a worker process, so that later tasks find its cache filled
        if tokenizer not in _encoders:
            _encoders[tokenizer] = WordEncoder(tokenizer)
        encoder = _encoders[tokenizer]
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            size = np.cumsum(pc.binary_length(texts).to_numpy())
            lo = 0
            while lo < len(texts):
                hi = max(lo + 1, int(np.searchsorted(size, (size[lo - 1] if lo else 0) + BATCH_BYTES, side="right")))
                rows = []
                for i, ids in enumerate(encoder.encode(texts.slice(lo, hi - lo).to_pylist()), lo):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start:start + 4 * capacity]
                        rows.append((i, piece, start // 4, len(part) // 4, zlib.crc32(part)))
                at, piece, start, length, crc = zip(*rows)
                yield pa.record_batch([batch.column(0).take(pa.array(at)), pa.array(piece, pa.int32()),
                                       pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                                      names=["doc_id", "piece", "start", "length", "ids_crc32"])
                lo = hi

    rows = docs.select(F.col(id_col).alias("doc_id"), text_col)
    return rows.mapInArrow(run, f"doc_id {rows.schema[0].dataType.simpleString()}, piece int, start long, "
                                "length long, ids_crc32 long")


def least_bins(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """A number of bins that no packing of ``lengths`` can do without.

    The best bound over dual-feasible functions that round an item above
    ``capacity - e`` up to a full bin and drop items of at most ``e``.
    """
    ordered = np.sort(lengths)
    sums = np.concatenate([[0], np.cumsum(ordered)])
    best = 0
    for e in np.unique(np.concatenate([[0], ordered[ordered <= capacity // 2]])):
        small, large = np.searchsorted(ordered, [e, capacity - e], side="right")
        small = small if e else 0
        best = max(best, (len(ordered) - large) + -(-int(sums[large] - sums[small]) // capacity))
    return int(best)


def best_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each item by best-fit decreasing, and the fill of each bin."""
    which, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    some, fills = 0, []  # bit r of ``some``: a bin with r tokens of room exists
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        fitting = some >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = bins[room].pop()
            if not bins[room]:
                some ^= 1 << room
        else:
            b, room = len(fills), capacity
            fills.append(0)
        which[i], offset[i] = b, capacity - room
        fills[b] += size
        if room > size:
            bins[room - size].append(b)
            some |= 1 << (room - size)
    return which, offset, np.array(fills, np.int64)


def _packer(names: list[str], capacity: int, round_: int, last: bool):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        which, offset, fills = best_fit(lengths, capacity)
        gap = len(fills) - least_bins(lengths, capacity)
        given = np.zeros(len(fills), bool)
        if gap > 0 and not last:
            given[np.argsort(fills, kind="stable")[:8 * gap + 8]] = True
        number = (round_ << 58) + (key[0].as_py() << 28) + which
        return (table.select(names).append_column("sequence_id", pa.array(number))
                .append_column("offset", pa.array(offset)).append_column("_open", pa.array(given[which])))

    return run


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``."""
    names = pieces.columns
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    done, pool = None, cut_lineage(pieces)
    for round_ in range(ROUNDS):
        left = pool.count()
        groups = max(1, -(-left // GROUP_PIECES))
        last = groups == 1 or round_ == ROUNDS - 1

        dealt = pool.withColumn("_group", F.pmod(F.xxhash64(F.lit(round_), *names), F.lit(groups)))
        packed = cut_lineage(dealt.groupBy("_group").applyInArrow(
            _packer(names, capacity, round_, last), f"{kinds}, sequence_id long, offset long, _open boolean"))
        closed = packed.where(~F.col("_open")).drop("_open")
        done = closed if done is None else done.unionByName(closed)
        if last:
            return done
        pool = packed.where("_open").select(names)
    return done


def pack_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise and pack every row of ``docs``."""
    return pack(tokenised_pieces(docs, tokenizer, id_col, text_col))


def document_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into as few sequences as can be."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(folder, "word_bpe_49k.json"))
