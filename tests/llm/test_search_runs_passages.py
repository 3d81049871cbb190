"""Ranked search, periodic runs and repeated passages against brute force on made-up texts."""

import math
import random
import re
from collections import Counter

from skyfold.llm import passages, periodic_runs, ranked_search

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return Counter(t.translate(LOWER) for t in TERM.findall(text or ""))


def best_by_scores(rows, queries, k):
    held = [(i, c) for i, c in ((r[0], terms(r[1])) for r in rows) if c]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for name, text in set(queries):
        scores = []
        for i, c in held:
            m = 25 + 75 * sum(c.values()) * n // total
            s = sum(r * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                    for t, r in terms(text).items() if t in c)
            if s > 0:
                scores.append((-s, i))
        out += [(name, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_ranked_search(spark, docs, rows, no_docs, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", 2000)
    monkeypatch.setattr(ranked_search, "QUERY_BLOCK", 3)
    queries = [(i, (r[1] or "")[:300]) for i, r in enumerate(rows[:70:7])] + [(90, "nothing like it"), (91, ""), (0, (rows[0][1])[:300])]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    for k in (1, 10):
        got = ranked_search.ranked_documents(docs, asked, k=k).collect()
        assert sorted(map(tuple, got)) == best_by_scores(rows, queries, k)
    assert ranked_search.ranked_documents(no_docs, asked).count() == 0
    assert ranked_search.ranked_documents(docs, asked.limit(0)).count() == 0


def runs_by_periods(w):
    found = {}
    for q in range(1, len(w) // 4 + 1):
        k = q
        while k < len(w):
            start = k
            while k < len(w) and w[k] == w[k - q]:
                k += 1
            length = k - start + q
            if length >= max(6, 4 * q) and k > start:
                found.setdefault((start - q, length), q)
            k += 1
    return sorted((s, n, q) for (s, n), q in found.items())


def test_periodic_runs(spark, docs, no_docs):
    rng = random.Random(4)
    texts = ["a " * 7, "A a " * 6, "", None, " \n ", "a b " * 9 + "a c", "x y z " * 4, "x y z " * 3 + "x y", "r " * 3000]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(150)]
    texts += [" ".join((rng.choices("abcd", k=rng.randint(1, 9)) * 9)[:40] + rng.choices("abc", k=20)) for _ in range(100)]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in periodic_runs.collapse_runs(made).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        w = WORD.findall(text or "")
        runs = runs_by_periods(w)
        over = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert [tuple(r) for r in got[i].runs] == runs, text
        assert got[i].collapsed == " ".join(x for k, x in enumerate(w) if k not in over)
    digests = {r.doc_id: r for r in periodic_runs.run_digests(made).collect()}
    assert (digests[5].n_runs, digests[5].start, digests[5].length, digests[5].period, digests[5].exponent_milli) == (1, 0, 19, 2, 9500)
    assert digests[2].start is None and digests[2].runs_sha256 == digests[3].collapsed_sha256
    assert periodic_runs.collapse_runs(docs).count() == docs.count()
    assert periodic_runs.collapse_runs(no_docs).count() == 0


def test_repeated_passages(spark, rows, no_docs, monkeypatch):
    rng = random.Random(8)
    prose = lambda n: " ".join(f"w{rng.randint(0, 400)}" for _ in range(n))
    shared, notice = prose(50), prose(38)
    # made-up texts: a passage in other surroundings each time, one twice in a text, a passage with one word changed, different case
    texts = [r[1] for r in rows] + [f"{prose(30)} {shared} {prose(rng.randint(0, 60))}" for _ in range(12)]
    texts += [f"{notice}\n{prose(40)}\t{notice}", shared.replace(" w1", " W1"), shared[:180] + " changed " + shared[180:], " ".join(shared.split()[:34])]
    texts += ["same " * 36, "again " * 35, "x y " * 40]
    ids = [r[0] for r in rows] + list(range(1000, 1000 + len(texts) - len(rows)))
    made = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(3)
    split = [WORD.findall(t or "") for t in texts]
    starts = Counter(tuple(w[k:k + 35]) for w in split for k in range(len(w) - 34))
    expected = []
    for i, w in zip(ids, split):
        gone = {j for k in range(len(w) - 34) if starts[tuple(w[k:k + 35])] > 1 for j in range(k, k + 35)}
        expected.append((i, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    for common in (passages.COMMON, 2):  # with 2, most anchors go by their windows' hashes
        monkeypatch.setattr(passages, "COMMON", common)
        assert sorted(map(tuple, passages.remove_passages(made).collect())) == sorted(expected)
    assert passages.remove_passages(no_docs).count() == 0


def test_suffix_automaton_knows_strings_of_several_references():
    rng = random.Random(2)
    references = [rng.choices(range(3), k=rng.randint(1, 14)) for _ in range(12)]
    automaton = passages.SuffixAutomaton(references)
    held = Counter(s for r in references for s in {tuple(r[a:b]) for a in range(len(r)) for b in range(a + 1, len(r) + 1)})
    for words in references + [rng.choices(range(4), k=20) for _ in range(9)]:
        longest = [max((e - a for a in range(e) if held[tuple(words[a:e])] > 1), default=0) for e in range(1, len(words) + 1)]
        assert automaton.shared_lengths(words) == longest
