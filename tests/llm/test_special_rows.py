"""Rows that are easy to get wrong: clashing column names, special strings, tiny samples."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyfold.llm import line_runs, mixing, near_copies, packing, top_k, toxicity
from skyfold.llm.rows import sampled

CLASHING = ["_id", "_key", "_source", "_size", "_drops", "_drop_id", "_clean", "_first", "_best", "_take", "row", "id", "n_docs"]


def test_columns_with_clashing_names_come_through(docs):
    clashing = docs.select("*", *[F.concat(F.lit(f"{c} "), F.coalesce(F.col("doc_id").cast("string"), F.lit("-"))).alias(c) for c in CLASHING])
    for stage in (mixing.mixed_documents, near_copies.one_of_each):
        out = stage(clashing)
        assert out.columns == clashing.columns
        assert all(r[c] == f"{c} {r.doc_id}" for r in out.collect() for c in CLASHING)
    out = line_runs.drop_repeated_lines(clashing)
    assert out.columns == clashing.columns + ["n_lines", "n_dropped"]
    assert all(r[c] == f"{c} {r.doc_id}" for r in out.collect() for c in CLASHING)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
def test_special_strings_in_capitals_are_plain_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["A<|ENDOFTEXT|>b", "A <|endoftext|> B", "Plain Words, and More.", "<|StartOfText|>"]
    expected = [np.array(e.ids, "<u4").tobytes() for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert packing.WordEncoder(path).encode(texts) == expected


def test_best_matches_with_strongly_negative_scores():
    rng = np.random.default_rng(1)
    for _ in range(20):
        q, v = -rng.integers(10**5, 10**6, (3, 2)).astype(float), rng.integers(10**5, 10**6, (9000, 2)).astype(float)
        ids = np.arange(10, 9010)
        _, found, scores = top_k.best_matches(np.arange(3), q, ids, v, 10)
        for i in range(3):
            exact = (v @ q[i]).astype(np.int64)
            best = np.lexsort((ids, -exact))[:10]
            assert (found[10 * i:10 * i + 10] == ids[best]).all() and (scores[10 * i:10 * i + 10] == exact[best]).all()


def test_a_very_small_share_still_draws_rows(spark):
    rows = spark.range(4_000_000)
    assert 10 < rows.where(sampled("id", "any", 1e-5)).count() < 90
    assert rows.where(sampled("id", "any", 1.0)).count() == 4_000_000


def test_an_id_of_many_rows_is_learned_once(spark):
    # made-up texts; half of them hold a word that marks them
    rows = [(i, f"plain words number {i} " + ("rude thing" if i % 2 else "kind thing")) for i in range(200)]
    docs = spark.createDataFrame(rows + [(1, "kind thing")] * 3000, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    scored = toxicity.score(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in scored)
