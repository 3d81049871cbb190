"""Prepares a corpus for training: from raw documents to packed token sequences.

``run(spark, folder)`` takes ``documents`` through ``STAGES``.  Each stage works
on the rows that the one before it kept; its result is written to the
session's shared folder and read back, so a lost executor costs at most the
stage in progress.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm import line_runs, mixing, near_copies, packing, toxicity
from skyfold.session import stored


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``n_chars``, where it is a column, counted anew."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.char_length("text").cast("long"))
    return docs.select(*columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model learned from the ``labels`` table does not take for toxic."""
    model = toxicity.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic"))
    return toxicity.score(docs, model, out_col="_toxicity").where("_toxicity < 0.5").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that several of them hold."""
    return _with_length(line_runs.drop_repeated_lines(docs), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return _with_length(mixing.mixed_documents(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each document's tokens in training sequences."""
    return packing.pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
