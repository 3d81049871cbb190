"""Share of near copies found, against all pairs of texts compared in full."""

import random
from itertools import combinations

from skyfold.llm import near_copies


def _likeness(a: list, b: list) -> float:
    """Likeness of two word lists by the longest common subsequence of their five-word k-mers."""
    a, b = ([tuple(w[i:i + 5]) for i in range(len(w) - 4)] for w in (a, b))
    if len(set(a) & set(b)) < 0.8 * max(len(a), len(b)):
        return 0.0
    row = [0] * (len(b) + 1)
    for x in a:
        last = row
        row = [0]
        for j, y in enumerate(b):
            row.append(last[j] + 1 if x == y else max(last[j + 1], row[j]))
    return row[-1] / (len(a) + len(b) - row[-1])


def test_finds_copies_with_several_edits(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(60):     # made-up texts, each with copies that had words replaced, dropped and added
        base = rng.choices(words, k=rng.randint(60, 300))
        texts.append(base)
        for _ in range(4):
            copy = list(base)
            for _ in range(rng.randint(1, 5)):
                at = rng.randrange(len(copy))
                copy[at:at + rng.randint(0, 1)] = rng.choices(words, k=rng.randint(0, 1))
            texts.append(copy)
    alike = [(i, j) for i, j in combinations(range(len(texts)), 2) if _likeness(texts[i], texts[j]) >= 0.8]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_copies.copy_classes(docs).collect()}
    recall = sum(found[i] == found[j] for i, j in alike) / len(alike)
    print(f"{len(alike)} pairs, recall {recall:.4f}")
    assert len(alike) > 200 and recall >= 0.98
    assert all(i // 5 == c // 5 for i, c in found.items())
