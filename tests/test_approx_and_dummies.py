"""Sketch-based jobs within their stated error, and the long dummy table."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from skyfold.plans import passenger_features as pf
from skyfold.sources import tables
from skyfold.sources.tables import NUMERIC
from tests.compare import spark_pdf


def test_approx_median_within_rank_error(spark, sf_dir):
    base = spark_pdf(tables.all_passengers(spark, sf_dir).select("PassengerId", *NUMERIC))
    filled = spark_pdf(pf.approx_median_imputation(spark, sf_dir)).set_index("PassengerId")
    for c in NUMERIC:
        values = np.sort(base[c].dropna().to_numpy())
        n = len(values)
        missing = base.loc[base[c].isna(), "PassengerId"]
        fills = set(filled.loc[missing, c])
        assert len(fills) == 1
        v = fills.pop()
        assert v in set(values)
        lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
        assert lo - 0.01 * n <= n / 2 <= hi + 0.01 * n
        kept = base.dropna(subset=[c]).set_index("PassengerId")[c]
        assert (filled.loc[kept.index, c] == kept).all()


def test_approx_distinct_within_five_percent(spark, sf_dir):
    got = spark_pdf(pf.approx_distinct_cabins(spark, sf_dir)).set_index("Deck")
    base = tables.all_passengers(spark, sf_dir).where(F.col("Cabin").isNotNull() & (F.col("Cabin") != ""))
    exact = spark_pdf(base.withColumn("Deck", F.split("Cabin", "/", -1)[0]).groupBy("Deck").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("Cabin").alias("n_cabins"),
        F.count_distinct(F.substring_index("PassengerId", "_", 1)).alias("n_groups"))).set_index("Deck")
    assert set(got.index) == set(exact.index)
    for deck in exact.index:
        assert got.loc[deck, "n_rows"] == exact.loc[deck, "n_rows"]
        for c in ("n_cabins", "n_groups"):
            assert abs(got.loc[deck, c] - exact.loc[deck, c]) <= 0.05 * exact.loc[deck, c] + 1


def test_approx_spend_quantiles_within_rank_error(spark, sf_dir):
    base = spark_pdf(tables.all_passengers(spark, sf_dir).select("HomePlanet", *NUMERIC[1:]))
    base["TotalSpend"] = base[NUMERIC[1:]].sum(axis=1, skipna=False)
    base = base.dropna(subset=["TotalSpend"])
    got = spark_pdf(pf.approx_spend_quantiles(spark, sf_dir))
    for r in got.itertuples(index=False):
        grp = base[base["HomePlanet"].isna()] if r.HomePlanet is None else base[base["HomePlanet"] == r.HomePlanet]
        values = np.sort(grp["TotalSpend"].to_numpy())
        n = len(values)
        assert r.n == n
        lo, hi = np.searchsorted(values, r.value, "left"), np.searchsorted(values, r.value, "right")
        assert lo - 0.01 * n - 1 <= r.q * n <= hi + 0.01 * n + 1
