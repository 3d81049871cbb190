"""Operators that compare texts: repeats, near copies, shared lines, source mixes, nearest vectors."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from skyfold.llm import line_runs, mixing, near_copies, repeats, top_k

SPACE = " \t\n\x0b\x0c\r"


def test_repeats_match_brute_force(docs, rows, no_docs):
    raw = [(r[0], (r[1] or "").encode()) for r in rows]
    starts = Counter(b[i:i + 200] for _, b in raw for i in range(len(b) - 199))
    expected = []
    for i, b in raw:
        covered = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - 199):
            if starts[b[k:k + 200]] > 1:
                covered[k:k + 200] = True
        kept = bytes(c for c, gone in zip(b, covered) if not gone)
        spans = int((covered[1:] < covered[:-1]).sum())
        expected.append((i, len(b), int(covered.sum()), spans, hashlib.sha256(kept).hexdigest()))
    got = repeats.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256)).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert repeats.remove_repeats(no_docs).count() == 0


def test_near_copies(docs, rows, no_docs):
    classes = near_copies.copy_classes(docs).select("doc_id", "class_id").collect()
    assert len(classes) == len(rows)
    of = dict(map(tuple, classes))
    assert {of[i] for i in (60, 61, 62, 63)} == {60}
    empty = {r[0] for r in rows if not r[1]}
    alone = {i for i in of if i not in (60, 61, 62, 63) and i not in empty}
    assert {of[i] for i in empty} == {min(empty)} and all(of[i] == i for i in alone)
    kept = near_copies.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(of.values()))
    assert near_copies.one_of_each(no_docs).count() == 0


def test_edited_copies_without_their_original(spark):
    # a made-up text in 300 copies with three edits each; most pairs of copies are too unlike to be linked
    rng = np.random.default_rng(6)
    base = rng.integers(0, 5000, 200)
    texts = []
    for _ in range(300):
        copy = base.copy()
        copy[rng.choice(200, 3, replace=False)] = rng.integers(5000, 10**6, 3)
        texts.append(" ".join(f"w{x}" for x in copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kmers = [np.array([hash(tuple(w[i:i + 5])) for i in range(len(w) - 4)]) for w in map(str.split, texts)]
    sketches = {r.key: set(r.sketches) for r in near_copies._sketched(
        docs.select(F.col("doc_id").alias("key"), "text")).collect()}
    names = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (names[i] != names[j] and sketches[i] & sketches[j]
                    and near_copies.aligned_likeness(kmers[i], kmers[j]) >= near_copies.MIN_LIKENESS):
                low, high = sorted((names[i], names[j]))
                names = [low if n == high else n for n in names]
    got = {r.doc_id: r.class_id for r in near_copies.copy_classes(docs).collect()}
    assert got == dict(enumerate(names))


def test_unlike_texts_stay_under_null_and_equal_ids(spark):
    # made-up texts
    rows = [(None, "one two three four five six"), (None, "red green blue black white"), (None, "red green blue black white"),
            (7, "north east south west up down"), (7, "salt pepper sugar flour yeast"), (7, None), (8, "salt pepper sugar flour yeast")]
    kept = near_copies.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter({row: 1 for row in rows[:-1]})


def test_alignment_keeps_order():
    a = np.arange(100, dtype=np.uint32)
    assert near_copies.aligned_likeness(a, a) == 1
    assert near_copies.aligned_likeness(a, np.roll(a, 50)) < 0.5
    assert near_copies.aligned_likeness(a, np.delete(a, 7)) == 0.99


def test_shared_lines(docs, rows, no_docs):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(SPACE).translate(lower)
    held, count = defaultdict(set), Counter()
    for r in rows:
        for k in {key(x) for x in (r[1] or "").split("\n")}:
            if len(k) >= 20:
                held[k].add(r[0])
                count[k] += 1
    expected = []
    for r in rows:
        lines = (r[1] or "").split("\n")
        kept = [x for x in lines if count[key(x)] < 3 or max(held[key(x)]) == r[0]]
        expected.append((r[0], "\n".join(kept), len(lines), len(lines) - len(kept)))
    cleaned = line_runs.drop_repeated_lines(docs)
    assert cleaned.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert sorted(map(tuple, cleaned.select("doc_id", "text", "n_lines", "n_dropped").collect())) == sorted(expected)
    assert sum(e[3] for e in expected) == 4
    assert line_runs.drop_repeated_lines(no_docs).count() == 0


def test_runs_merge_by_level(spark):
    runs = line_runs.LineRuns(spark, fanout=2)
    for batch in range(5):
        lines = spark.createDataFrame([(x, 10 * batch) for x in (1, batch + 2)], "line long, doc_id long")
        assert {r.line for r in runs.unseen(lines).collect()} == ({1, 2} if batch == 0 else {batch + 2})
        runs.add(lines)
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    merged = {r.line: (r.n_docs, r.last_doc) for r in runs.merged().collect()}
    assert merged[1] == (5, 40) and merged[6] == (1, 40)


def test_source_mix(docs, rows, no_docs):
    mixed = mixing.mix_sources(docs).toPandas()
    mixed["taken"] = mixed.copies * mixed["size"] + mixed.part
    by_source = mixed.groupby("source", dropna=False).agg(
        size=("size", "sum"), told=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (by_source["size"] == by_source.told).all() and (abs(by_source.taken - by_source.target) <= 2).all()
    assert abs(by_source.target.sum() - 1.5 * by_source["size"].sum()) < 1e-6
    assert (by_source.target <= 2 * by_source["size"] + 1e-6).all() and (mixed.taken <= 2 * mixed["size"]).all()
    words = mixing.mixed_documents(docs).select(F.sum(mixing.word_count("text"))).first()[0]
    assert words == mixed.taken.sum()
    assert mixing.mixed_documents(no_docs).count() == 0


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = np.round(rng.normal(size=(900, 12)), 1)
    vectors[100:400] = vectors[0]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1100, [float("nan")] * 12), (1200, [None] * 12), (1300, [])]
    got = top_k.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 100 == 0).collect()
    whole = np.floor(1024 * vectors.astype(np.float32).astype(float)).astype(np.int64)
    expected = []
    for q in range(0, 900, 100):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(900), -score)) if i != q][:10]
        expected += [(q, rank, i, score[i]) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_all_parts_of_a_text_are_cut_out_of_it_in_one_go():
    text = bytes(range(256)) * 3
    batch = pa.record_batch([pa.array([7]), pa.array([text]), pa.array([[0, 5, 300]]), pa.array([[1, 3, 2]]), pa.array([[0, 1, 4]])],
                            names=["doc", "bytes", "begin", "n", "least"])
    rows = [r for part in repeats._cut_out(iter([batch])) for r in part.to_pylist()]
    assert [(r["doc"], r["begin"], r["n"], r["least"]) for r in rows] == [(7, 0, 1, 0), (7, 5, 3, 1), (7, 300, 2, 4)]
    assert [r["bytes"] for r in rows] == [text[0:200], text[5:207], text[300:501]]
