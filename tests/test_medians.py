"""Exact medians by narrowing the middle."""

import random
import statistics

from skyfold.operators import impute


def test_medians_by_narrowing(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(rng.gauss(0, 1), float(rng.choice([0, 0, 0, 7])), None, rng.random() * 1e9 if i % 3 else None) for i in range(20_000)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(5)
    expected = {c: statistics.median([r[i] for r in rows if r[i] is not None]) if c != "c" else None for i, c in enumerate("abcd")}
    assert impute.median_values(df, list("abcd")) == expected
    monkeypatch.setattr(impute, "MIDDLE_ROWS", 10)
    monkeypatch.setattr(impute, "SKETCH_ACCURACY", 100)
    assert impute.median_values(df, list("abcd")) == expected
    two = spark.createDataFrame([(1.0,), (4.0,)], "a double")
    assert impute.median_values(two, ["a"]) == {"a": 2.5}
    assert impute.median_values(two.limit(0), ["a"]) == {"a": None}
