"""Token counts of whole texts under a byte-level BPE vocabulary.

The vocabulary is read from a ``tokenizers`` JSON file; the encoder runs in
Arrow functions that return lengths only.  Texts are encoded in batches of
about ``BATCH_BYTES``, and a text above ``LONG_CHARS`` is split where the
pre-tokenizer always starts a new piece: before a single space between two
other characters.  Special tokens written out in a text count as one token, as
the library has it by default; none are added.

Defined results: a null or empty text has 0 bytes and 0 tokens.  A long text
without such a space is encoded whole.  Repeated rows count alike.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: the split pattern that byte-level BPE files of this kind share
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BATCH_BYTES = 1 << 20
LONG_CHARS = 1 << 15
TOKEN_LIMIT = 512
_SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def load_encoder(path: str) -> tiktoken.Encoding:
    """An encoder with the ranks and special tokens of a byte-level BPE file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    alphabet = byte_alphabet()
    ranks = {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def safe_parts(text: str, size: int = LONG_CHARS) -> list[str]:
    """``text`` in parts of about ``size`` characters whose token counts add up to that of the whole."""
    parts, begin = [], 0
    while len(text) - begin > size:
        cut = _SAFE_SPACE.search(text, begin + size)
        if cut is None:
            break
        parts.append(text[begin:cut.start()])
        begin = cut.start()
    return [*parts, text[begin:]]


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_bytes, n_tokens)`` for every row; ``tokenizer`` is the path of the vocabulary file on every machine."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            size = pc.binary_length(texts).to_numpy()
            lo = 0
            while lo < len(texts):
                hi, held = lo + 1, size[lo]
                while hi < len(texts) and held + size[hi] <= BATCH_BYTES:
                    held += size[hi]
                    hi += 1
                lengths = [sum(len(encoder.encode(part, allowed_special="all")) for part in safe_parts(text))
                           for text in texts.slice(lo, hi - lo).to_pylist()]
                yield pa.record_batch([batch.column(0).slice(lo, hi - lo), pa.array(size[lo:hi], pa.int64()),
                                       pa.array(lengths, pa.int64())], names=[id_col, "n_bytes", "n_tokens"])
                lo = hi

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of all documents, and which exceed ``TOKEN_LIMIT`` tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return (count_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))
