"""Column functions: exact binomial tails, grids, key parsing, and stored golden values."""

import math

import pytest
from pyspark.sql import functions as F

from skyfold.functions import columns as C
from skyfold.operators import metrics


def _one(spark, expr):
    return spark.range(1).select(expr.alias("v")).collect()[0]["v"]


@pytest.mark.parametrize("b,c,chi2,p", [
    (241, 240, 0.0, 1.0),
    (598, 661, 3.0532168388, 0.0805362205),
    (372, 548, 33.2880434783, 7.179217281e-09),
    (0, 0, 0.0, 1.0),
])
def test_mcnemar_golden(spark, b, c, chi2, p):
    assert math.isclose(_one(spark, C.mcnemar_chi2(F.lit(b), F.lit(c))), chi2, rel_tol=1e-9, abs_tol=1e-12)
    assert math.isclose(_one(spark, C.mcnemar_exact_p(F.lit(b), F.lit(c))), p, rel_tol=1e-8)


def test_binomial_tail_past_underflow(spark):
    # 0.5 ** 3000 underflows a double; the log-space sum does not
    v = _one(spark, C.binomial_half_cdf(F.lit(1500), F.lit(3000)))
    assert 0.5 < v < 0.51


def test_binomial_tail_matches_integer_sums(spark):
    cases = [(k, n) for n in (1, 2, 15, 31, 32, 33, 64, 401) for k in {0, 1, n // 3, n // 2, n // 2 + 1, n - 1, n}]
    rows = spark.createDataFrame(cases, "k long, n long").select("k", "n", C.binomial_half_cdf("k", "n").alias("p"))
    for k, n, p in rows.collect():
        assert math.isclose(p, sum(math.comb(n, i) for i in range(k + 1)) / 2 ** n, rel_tol=1e-11), (k, n)


def test_mcnemar_with_billions_of_discordant_rows(spark):
    b, c = 3_000_000_000, 3_000_100_000
    p = _one(spark, C.mcnemar_exact_p(F.lit(b), F.lit(c)))
    # so many trials are normally distributed; half a row is the continuity correction
    assert math.isclose(p, math.erfc((c - b - 1) / math.sqrt(2 * (b + c))), rel_tol=1e-6)
    assert _one(spark, C.mcnemar_exact_p(F.lit(b), F.lit(2 * b))) == 0.0


def test_ci_golden(spark):
    accs = [0.8189655172413793, 0.8245109321058688, 0.8051724137931034, 0.796776050662061, 0.8153049482163406]
    df = spark.createDataFrame([("m", "s", i, a) for i, a in enumerate(accs)], "model string, scheme string, fold int, acc double")
    row = metrics.mean_ci95(df, ["model", "scheme"]).collect()[0]
    assert math.isclose(row["mean_acc"], 0.8121459724, abs_tol=1e-10)
    assert math.isclose(row["ci95_half"], 0.0097434137, abs_tol=1e-10)


def test_single_fold_has_zero_half_width(spark):
    df = spark.createDataFrame([("m", "s", 0, 0.8)], "model string, scheme string, fold int, acc double")
    assert metrics.mean_ci95(df, ["model", "scheme"]).collect()[0]["ci95_half"] == 0.0


def test_grid_index_is_exact_on_grid_points(spark):
    rows = spark.createDataFrame([(0.4725,), (0.47249999999999,), (0.4,), (0.39,), (0.55,), (1.0,), (0.0,)], "p double")
    got = [r[0] for r in rows.select(C.grid_index_at_or_below("p", 4000, 5, 10000, 301)).collect()]
    assert got == [145, 144, 0, -1, 300, 300, -1]


def test_calibration_edge_is_three_times_point_one(spark):
    from skyfold.operators.calibration import bin_index
    rows = spark.createDataFrame([(0.3,), (0.30000000000000004,), (1.0,), (0.0,), (0.99,)], "proba double")
    assert [r[0] for r in rows.select(bin_index("proba")).collect()] == [2, 3, 9, 0, 9]


def test_imputation_edge_cases(spark):
    from skyfold.operators import impute
    df = spark.createDataFrame([("a", 1.0, None), ("b", 2.0, None), ("b", 3.0, None), ("a", 4.0, None), (None, None, None)],
                               "k string, v double, empty double")
    assert impute.mode_values(df, ["k"]) == {"k": "a"}              # tie goes to the smallest value
    assert impute.median_values(df, ["v", "empty"]) == {"v": 2.5, "empty": None}
    rule = spark.createDataFrame([(None, 0.0, 0.0, 0.0, 0.0, None), (None, 0.0, 0.0, 0.0, 0.0, 0.0)],
                                 "CryoSleep boolean, RoomService double, FoodCourt double, ShoppingMall double, "
                                 "Spa double, VRDeck double")
    from skyfold.sources.tables import AMOUNTS
    assert [r[0] for r in rule.select(impute.flag_by_rule("CryoSleep", AMOUNTS)).collect()] == [0, 1]


def test_two_missing_keys_get_different_groups(spark):
    df = spark.createDataFrame([("1_01", None), ("1_02", None), ("2_01", "A/1/P")], "PassengerId string, Cabin string")
    got = [r[0] for r in df.select(C.group_key("Cabin", "PassengerId")).collect()]
    assert got == ["_NA_1_01", "_NA_1_02", "A/1/P"]


def test_category_codes_sort_as_text(spark):
    from skyfold.operators.encode import category_codes
    df = spark.createDataFrame([(2.0,), (10.0,), (None,), (2.0,)], "x double")
    assert [r[0] for r in category_codes(df, ["x"]).collect()] == [1, 0, 2, 1]
