"""Operators that answer for each text: fingerprints, languages, token counts, toxicity, packing."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyfold.llm import fingerprints, language, packing, token_counts, toxicity

FOLDER = os.environ["TOKENIZER_DIR"]


def test_fingerprints_of_texts_side_by_side(spark, docs, rows):
    sides = docs.select("doc_id", "text", F.col("text").alias("same"), F.concat(F.coalesce("text", F.lit("")), F.lit(" more words")).alias("longer"))
    got = fingerprints.compare_texts(sides, ["same", "longer"]).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    by_text = {}
    for r in got:
        assert r.near_same == 1 and r.same_fingerprint == r.fingerprint
        words = (texts[r.doc_id] or "").lower().split()
        a, b = ({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set() for w in (words, words + ["more", "words"]))
        assert abs(r.near_longer - len(a & b) / len(a | b)) < 0.2
        by_text.setdefault(texts[r.doc_id], set()).add(r.fingerprint)
    assert all(len(marks) == 1 for marks in by_text.values())


def test_near_pairs_are_verified(docs):
    pairs = {(r.left_id, r.right_id): r.likeness for r in fingerprints.near_pairs(docs).collect()}
    assert (60, 62) in pairs and (60, 63) in pairs and all(v >= 0.8 for v in pairs.values())


def test_near_pairs_match_brute_force(spark):
    # made-up texts: edited copies without their original, a long text with one word changed, equal texts, null ids
    rng = random.Random(8)
    base, long = ([f"w{rng.randrange(5000)}" for _ in range(n)] for n in (200, 9000))
    texts = [" ".join(long), " ".join([*long[:-1], "other"])]
    for k in range(30):
        copy = list(base)
        for at in rng.sample(range(200), 1 + k % 3):
            copy[at] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    rows = [(None if i % 7 == 0 else i, t) for i, t in enumerate(texts + texts[:4])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    alike = {frozenset((texts[i], texts[j])) for i in range(len(texts)) for j in range(i)
             if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    members = fingerprints.text_members(table.select("text", "doc_id"), "text").distinct().collect()
    text = {r.text_key: r.text for r in members}
    pairs = fingerprints.near_pairs(table).collect()
    assert len(text) == len(texts) and len(pairs) == len(alike)
    assert {frozenset((text[r.left_key], text[r.right_key])) for r in pairs} == alike


def test_language_codes(spark, no_docs):
    rng = random.Random(1)
    # made-up languages with letters of their own
    letters = {"aa": "abcde", "bb": "efghi", "cc": "ijklm", "dd": "mnopa", "ee": "qrsta", "ff": "uvwxa"}
    rows = [(i, " ".join("".join(rng.choices(a, k=5)) for _ in range(20)), lang)
            for i, (lang, a) in enumerate(list(letters.items()) * 20)]
    table = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 - 3", "bb"), (902, "", None)],
                                  "doc_id long, text string, lang string")
    model = language.fit(table.where("doc_id < 90"))
    got = {r.doc_id: r for r in language.predict(table, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in got.values())
    untaught = language.predict(table, language.fit(no_docs)).collect()
    assert {r.lang_pred for r in untaught} == {"und"}


def test_token_counts_match_the_library(docs, rows, no_docs):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = {r[0]: r[1] or "" for r in rows}
    for r in token_counts.count_tokens(docs, path).collect():
        assert r.n_bytes == len(texts[r.doc_id].encode())
        assert r.n_tokens == len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)
    assert token_counts.count_tokens(no_docs, path).count() == 0


def test_long_texts_are_split_without_loss():
    text = "word  two\n three 'll  x" * 50
    parts = token_counts.safe_parts(text, 40)
    encoder = token_counts.load_encoder(os.path.join(FOLDER, "byte_bpe_50k.json"))
    assert "".join(parts) == text and len(parts) > 5
    assert sum(len(encoder.encode(p)) for p in parts) == len(encoder.encode(text))


def test_toxicity_is_learned_and_held_out(spark, docs, no_docs):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    rows = []
    for i in range(600):
        text = rng.choices(words, k=40)
        if i % 4 == 0:
            text[rng.randrange(40)] = rng.choice(["Vile", "nasty,"])  # made-up markers
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.select("doc_id", "text"), table.where("doc_id < 400").select("doc_id", "toxic"))
    right = [(r["score"] >= 0.5) == bool(r.toxic) for r in toxicity.score(table, model).where("doc_id >= 400").collect()]
    assert np.mean(right) > 0.95
    scored = toxicity.score(docs, model)
    assert scored.columns == [*docs.columns, "score"] and all(0 <= r["score"] <= 1 for r in scored.collect())
    empty = toxicity.fit(docs, table.where("false").select("doc_id", "toxic"))
    assert {r["score"] for r in toxicity.score(docs, empty).collect()} == {0.0}
    assert toxicity.score(no_docs, model).count() == 0


def test_packing(docs, rows, no_docs):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    packed = packing.pack_texts(docs, path).toPandas()
    expected = []
    for r in rows:
        ids = np.array([*library.encode(r[1] or "", add_special_tokens=False).ids, 1], "<u4")
        expected += [(r[0], k, s, len(ids[s:s + 4096]), zlib.crc32(ids[s:s + 4096].tobytes()))
                     for k, s in enumerate(range(0, len(ids), 4096))]
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert sorted(packed[columns].itertuples(index=False, name=None)) == sorted(expected)
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 4096
    assert packed.sequence_id.nunique() == packing.least_bins(packed.length.to_numpy())
    assert packing.pack_texts(no_docs, path).count() == 0


def test_lower_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(4)
    for _ in range(50):
        lengths = rng.integers(1, 101, rng.integers(1, 60))
        which, _, fills = packing.best_fit(lengths, 100)
        assert fills.max() <= 100 and np.bincount(which, lengths).tolist() == fills.tolist()
        assert packing.least_bins(lengths, 100) <= len(fills)


def test_signature_of_null_and_empty():
    marks = fingerprints.signatures(pa.array([None, "", "  ", "word"]))
    assert (marks[:3] == 0).all() and marks[3].any()


def test_toxicity_fit_ignores_row_order(spark):
    # made-up texts and labels
    made_up = [(i, f"{'vile' if i % 3 else 'kind'} words number {i % 7} here") for i in range(60)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(60)], "doc_id long, toxic int")
    one, other = (toxicity.fit(spark.createDataFrame(part, "doc_id long, text string"), labels)
                  for part in (made_up, made_up[::-1]))
    assert one.bias == other.bias and (one.keys == other.keys).all() and (one.weights == other.weights).all()


def test_toxicity_learns_rare_words_from_many_labels(spark):
    # made-up texts; each of 40 marker words stands in a dozen of 9600 labelled texts
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    rows = [(i, " ".join([*rng.choices(words, k=12), f"vile{i // 20 % 40}"] if i % 20 == 0 else rng.choices(words, k=13)),
             int(i % 20 == 0)) for i in range(9600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    unseen = pa.array([" ".join([*rng.choices(words, k=12), f"vile{k}"]) for k in range(40)])
    assert (model.score(unseen) >= 0.5).mean() > 0.9
