"""Feature jobs over the stacked passenger tables.

Every job reads both passenger tables, keeps each distinct passenger once
(NaN read as NULL), stacks them and fits its statistics over both, as the
feature recipes do.  Output is one row per distinct PassengerId unless stated.
The ``*_SQL`` constants state the same results in DuckDB SQL over the raw
tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.functions.columns import group_key, key_prefix, observed_zero
from skyfold.operators import encode, impute, recipes, shift
from skyfold.sources import tables
from skyfold.sources.tables import AMOUNTS, NUMERIC

_RAW_COLUMNS = ("PassengerId, HomePlanet, CryoSleep, Cabin, Destination, CASE WHEN isnan(Age) THEN NULL ELSE Age END AS Age, VIP, "
                "CASE WHEN isnan(RoomService) THEN NULL ELSE RoomService END AS RoomService, CASE WHEN isnan(FoodCourt) THEN NULL ELSE FoodCourt END AS FoodCourt, "
                "CASE WHEN isnan(ShoppingMall) THEN NULL ELSE ShoppingMall END AS ShoppingMall, CASE WHEN isnan(Spa) THEN NULL ELSE Spa END AS Spa, "
                "CASE WHEN isnan(VRDeck) THEN NULL ELSE VRDeck END AS VRDeck, Name")

_BASE = f"""
WITH raw AS (
  SELECT DISTINCT {_RAW_COLUMNS}, Transported, 1 AS is_train FROM passenger_train
  UNION ALL
  SELECT DISTINCT {_RAW_COLUMNS}, NULL::BOOLEAN AS Transported, 0 AS is_train FROM passenger_test),
p AS (
  SELECT *,
    CASE WHEN Cabin IS NULL OR Cabin = '' THEN NULL ELSE string_split(Cabin, '/')[1] END AS Deck,
    CASE WHEN Cabin IS NULL OR Cabin = '' THEN NULL ELSE TRY_CAST(string_split(Cabin, '/')[2] AS DOUBLE) END AS Num,
    CASE WHEN Cabin IS NULL OR Cabin = '' THEN NULL ELSE string_split(Cabin, '/')[3] END AS Side
  FROM raw)
"""


def _mode_sql(col: str) -> str:
    return (f"(SELECT v FROM (SELECT {col} AS v, COUNT(*) AS c FROM p WHERE {col} IS NOT NULL GROUP BY 1) "
            f"ORDER BY c DESC, v ASC LIMIT 1)")


def _median_sql(col: str) -> str:
    return f"(SELECT MEDIAN({col}) FROM p)"


_FILLED = _BASE + f""",
filled AS (
  SELECT PassengerId, is_train, Transported, Cabin, Num, CryoSleep AS CryoSleep_raw,
    COALESCE(HomePlanet, {_mode_sql('HomePlanet')}) AS HomePlanet,
    COALESCE(Destination, {_mode_sql('Destination')}) AS Destination,
    COALESCE(Deck, {_mode_sql('Deck')}) AS Deck,
    COALESCE(Side, {_mode_sql('Side')}) AS Side,
    COALESCE(Age, {_median_sql('Age')}) AS Age,
    COALESCE(RoomService, {_median_sql('RoomService')}) AS RoomService,
    COALESCE(FoodCourt, {_median_sql('FoodCourt')}) AS FoodCourt,
    COALESCE(ShoppingMall, {_median_sql('ShoppingMall')}) AS ShoppingMall,
    COALESCE(Spa, {_median_sql('Spa')}) AS Spa,
    COALESCE(VRDeck, {_median_sql('VRDeck')}) AS VRDeck,
    CAST(COALESCE(CryoSleep, FALSE) AS INTEGER) AS CryoSleep
  FROM p),
derived AS (
  SELECT *, RoomService + FoodCourt + ShoppingMall + Spa + VRDeck AS TotalSpend,
         Spa + VRDeck + RoomService AS LuxurySpend,
         (RoomService + FoodCourt + ShoppingMall + Spa + VRDeck) / (Age + 1) AS Spend_per_Age,
         FLOOR(Age / 10)::DOUBLE AS Age_Group, FLOOR(Num / 300)::DOUBLE AS Cabin_Region
  FROM filled)
"""


def passenger_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct train and test passengers stacked (NaN as NULL), with cabin parts."""
    return recipes.with_cabin_parts(tables.all_passengers(spark, data_dir))


def filled_passengers(spark: SparkSession, data_dir: str, options=recipes.RecipeOptions()) -> DataFrame:
    return recipes.filled_base(tables.all_passengers(spark, data_dir), options)


STACK_PASSENGERS_SQL = """
SELECT *, 1 AS is_train FROM passenger_train
UNION ALL
SELECT *, NULL::BOOLEAN AS Transported, 0 AS is_train FROM passenger_test
"""


def stack_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled and unlabelled row, repeats kept, matched by column name, with is_train."""
    train = tables.read_table(spark, data_dir, "passenger_train")
    test = tables.read_table(spark, data_dir, "passenger_test")
    return tables.stack(train, test).withColumn("is_train", F.col("is_train").cast("int"))


CABIN_PARTS_SQL = _BASE + "SELECT PassengerId, Deck, Num, Side FROM p"


def cabin_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deck, number and side of the cabin key, NULL where a part is missing or malformed."""
    return passenger_base(spark, data_dir).select("PassengerId", "Deck", "Num", "Side")


MODE_IMPUTATION_SQL = _FILLED + "SELECT PassengerId, HomePlanet, Destination, Deck, Side FROM filled"


def mode_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing home planet, destination, deck and side filled with the most frequent value."""
    base = passenger_base(spark, data_dir)
    return impute.impute_mode(base, ["HomePlanet", "Destination", "Deck", "Side"]).select(
        "PassengerId", "HomePlanet", "Destination", "Deck", "Side")


MEDIAN_IMPUTATION_SQL = _FILLED + "SELECT PassengerId, Age, RoomService, FoodCourt, ShoppingMall, Spa, VRDeck FROM filled"


def median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing age and amounts filled with each column's exact median over train and test."""
    base = tables.all_passengers(spark, data_dir)
    return impute.impute_median(base, NUMERIC).select("PassengerId", *NUMERIC)


def approx_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """As median_imputation, with medians from a quantile sketch (rank error <= n / 10000)."""
    base = tables.all_passengers(spark, data_dir)
    return impute.impute_median(base, NUMERIC, exact=False).select("PassengerId", *NUMERIC)


CONSTANT_IMPUTATION_SQL = _FILLED + "SELECT PassengerId, CryoSleep FROM filled"


def constant_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """CryoSleep as 1/0 with a missing flag read as 0."""
    base = tables.all_passengers(spark, data_dir)
    return base.select("PassengerId", impute.flag_as_int("CryoSleep").alias("CryoSleep"))


CRYOSLEEP_RULE_IMPUTATION_SQL = _BASE + """,
r AS (SELECT PassengerId, CryoSleep AS raw_flag,
        CASE WHEN CryoSleep IS NOT NULL THEN CAST(CryoSleep AS INTEGER)
             WHEN RoomService = 0 AND FoodCourt = 0 AND ShoppingMall = 0 AND Spa = 0 AND VRDeck = 0 THEN 1
             ELSE 0 END AS CryoSleep
      FROM p)
SELECT PassengerId, CryoSleep, raw_flag IS NULL AND CryoSleep = 1 AS imputed_true FROM r
"""


def cryosleep_rule_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """A missing sleep flag becomes 1 exactly when all five amounts are observed zeros."""
    base = tables.all_passengers(spark, data_dir)
    flag = impute.flag_by_rule("CryoSleep", AMOUNTS)
    return base.select("PassengerId", flag.alias("CryoSleep"),
                       (F.col("CryoSleep").isNull() & (flag == 1)).alias("imputed_true"))


SPEND_ZERO_FLAGS_SQL = _BASE + """
SELECT PassengerId,
  CAST(COALESCE(RoomService = 0, FALSE) AS INTEGER) AS RoomService_Zero,
  CAST(COALESCE(FoodCourt = 0, FALSE) AS INTEGER) AS FoodCourt_Zero,
  CAST(COALESCE(ShoppingMall = 0, FALSE) AS INTEGER) AS ShoppingMall_Zero,
  CAST(COALESCE(Spa = 0, FALSE) AS INTEGER) AS Spa_Zero,
  CAST(COALESCE(VRDeck = 0, FALSE) AS INTEGER) AS VRDeck_Zero,
  CAST(COALESCE(RoomService = 0, FALSE) AS INTEGER) + CAST(COALESCE(FoodCourt = 0, FALSE) AS INTEGER)
  + CAST(COALESCE(ShoppingMall = 0, FALSE) AS INTEGER) + CAST(COALESCE(Spa = 0, FALSE) AS INTEGER)
  + CAST(COALESCE(VRDeck = 0, FALSE) AS INTEGER) AS n_zero
FROM p
"""


def spend_zero_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flag per amount: 1 iff it is an observed zero (a missing amount gives 0)."""
    base = tables.all_passengers(spark, data_dir)
    flags = impute.zero_flags(AMOUNTS)
    total = None
    for c in AMOUNTS:
        total = observed_zero(c) if total is None else total + observed_zero(c)
    return base.select("PassengerId", *[e.alias(n) for n, e in flags.items()], total.alias("n_zero"))


SPEND_TOTALS_SQL = _FILLED + ", d2 AS (SELECT * FROM derived) SELECT PassengerId, TotalSpend, LuxurySpend, Spend_per_Age FROM d2"


def spend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, luxury and per-age spending from median-filled amounts."""
    base = impute.impute_median(tables.all_passengers(spark, data_dir), NUMERIC)
    return recipes.with_spend(base).select("PassengerId", "TotalSpend", "LuxurySpend", "Spend_per_Age")


AGE_AND_REGION_BUCKETS_SQL = _FILLED + """
SELECT PassengerId, Age_Group, Cabin_Region,
       COALESCE(Cabin_Region, (SELECT MEDIAN(Cabin_Region) FROM derived)) AS Cabin_Region_filled
FROM derived
"""


def age_and_region_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decade of the filled age, block of 300 cabin numbers, and that block median-filled."""
    base = recipes.with_cabin_parts(tables.all_passengers(spark, data_dir))
    base = impute.impute_median(base, ["Age"])
    buckets = recipes.with_buckets(base).withColumn("Cabin_Region_filled", F.col("Cabin_Region"))
    filled = impute.impute_median(buckets, ["Cabin_Region_filled"])
    return filled.select("PassengerId", "Age_Group", "Cabin_Region", "Cabin_Region_filled")


LINEAR_SPEND_TRANSFORMS_SQL = _FILLED + """
SELECT PassengerId, LN(1 + RoomService) AS RoomService, LN(1 + ShoppingMall) AS ShoppingMall, LN(1 + Spa) AS Spa,
       LN(1 + TotalSpend) AS TotalSpend, LN(1 + LuxurySpend) AS LuxurySpend, LN(1 + Spend_per_Age) AS Spend_per_Age,
       CryoSleep * LN(1 + TotalSpend) AS CryoSleep_x_TotalSpend,
       CryoSleep * LN(1 + LuxurySpend) AS CryoSleep_x_LuxurySpend
FROM derived
"""


def linear_spend_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + x) of the skewed spending columns and sleep-by-spending interactions."""
    base = impute.impute_median(tables.all_passengers(spark, data_dir), NUMERIC)
    base = recipes.with_cryosleep(recipes.with_spend(base))
    logged = recipes.with_log_transforms(base)
    return logged.select("PassengerId", *recipes.LOG_COLUMNS, "CryoSleep_x_TotalSpend", "CryoSleep_x_LuxurySpend")


FAMILY_SIZE_SQL = _BASE + """
SELECT PassengerId, split_part(PassengerId, '_', 1) AS family_id,
       COUNT(*) OVER (PARTITION BY split_part(PassengerId, '_', 1)) AS Family_Size
FROM p
"""


def family_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers per travel group (the id text before '_') over train and test."""
    fam = recipes.with_family(tables.all_passengers(spark, data_dir))
    return fam.select("PassengerId", "family_id", F.col("Family_Size").cast("long").alias("Family_Size"))


FOLD_GROUP_KEY_SQL = """
SELECT DISTINCT PassengerId, COALESCE(Cabin, '_NA_' || PassengerId) AS group_key FROM passenger_train
"""


def fold_group_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group that keeps passengers together in group-aware folds: the raw cabin,
    or a singleton group for a missing cabin."""
    return tables.labelled(spark, data_dir).select("PassengerId", group_key("Cabin", "PassengerId").alias("group_key"))


DECK_SIDE_CODES_SQL = _FILLED + """
SELECT PassengerId, CAST(DENSE_RANK() OVER (ORDER BY Deck) - 1 AS INTEGER) AS Deck_Code,
       CASE Side WHEN 'P' THEN 0 WHEN 'S' THEN 1 END AS Side_Code
FROM filled
"""


def deck_side_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deck coded by its sorted position, side by the fixed map P 0, S 1."""
    base = recipes.fill_categoricals(passenger_base(spark, data_dir))
    return recipes.with_deck_side_codes(base).select("PassengerId", "Deck_Code", "Side_Code")


def _code_sql(expr: str, name: str) -> str:
    return (f"CAST(DENSE_RANK() OVER (ORDER BY CAST({expr} AS VARCHAR) ASC NULLS LAST) - 1 AS INTEGER) AS {name}")


CATEGORY_CODES_SQL = _FILLED + f"""
SELECT PassengerId, {_code_sql('CryoSleep', 'CryoSleep')}, {_code_sql('Cabin_Region', 'Cabin_Region')},
       {_code_sql('Age_Group', 'Age_Group')}, {_code_sql('Deck', 'Deck')}, {_code_sql('HomePlanet', 'HomePlanet')},
       {_code_sql('Side', 'Side')}
FROM derived
"""


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six categorical features coded by the string order of their values, NULL last."""
    base = filled_passengers(spark, data_dir)
    coded = encode.category_codes(base, recipes.CATEGORICAL_CODED)
    return coded.select("PassengerId", *recipes.CATEGORICAL_CODED)


STANDARDIZE_CABIN_COORDINATES_SQL = _FILLED + """,
codes AS (SELECT PassengerId, CAST(DENSE_RANK() OVER (ORDER BY Deck) - 1 AS DOUBLE) AS x_deck,
                 COALESCE(Num, 0.0) AS x_num, COALESCE(CASE Side WHEN 'P' THEN 0.0 WHEN 'S' THEN 1.0 END, 0.0) AS x_side
          FROM filled),
st AS (SELECT AVG(x_deck) AS md, COALESCE(NULLIF(STDDEV_POP(x_deck), 0), 1) AS sd,
              AVG(x_num) AS mn, COALESCE(NULLIF(STDDEV_POP(x_num), 0), 1) AS sn,
              AVG(x_side) AS ms, COALESCE(NULLIF(STDDEV_POP(x_side), 0), 1) AS ss FROM codes)
SELECT PassengerId, (x_deck - md) / sd AS z_deck, (x_num - mn) / sn AS z_num, (x_side - ms) / ss AS z_side
FROM codes, st
"""


def standardize_cabin_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of (deck code, cabin number, side code), NULL read as 0, over all passengers."""
    base = recipes.with_deck_side_codes(recipes.fill_categoricals(passenger_base(spark, data_dir)))
    return recipes.with_cabin_coordinates(base).select("PassengerId", "z_deck", "z_num", "z_side")


DECK_PLANET_GROUP_STATS_SQL = _FILLED + """
SELECT PassengerId,
  AVG(TotalSpend) OVER (PARTITION BY HomePlanet) AS Mean_Spend_by_HomePlanet,
  AVG(TotalSpend) OVER (PARTITION BY Deck) AS Mean_Spend_by_Deck,
  AVG(Age) OVER (PARTITION BY Deck) AS Mean_Age_by_Deck,
  MAX(Spa) OVER (PARTITION BY Deck) AS Max_Spa_by_Deck,
  MAX(Spa) OVER (PARTITION BY Destination) AS Max_Spa_by_Destination
FROM derived
"""


def deck_planet_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group means and maxima of spending and age by deck, home planet and destination."""
    base = recipes.with_spend(impute.impute_median(recipes.fill_categoricals(passenger_base(spark, data_dir)), NUMERIC))
    out = recipes.with_group_stats(base)
    return out.select("PassengerId", "Mean_Spend_by_HomePlanet", "Mean_Spend_by_Deck", "Mean_Age_by_Deck",
                      "Max_Spa_by_Deck", "Max_Spa_by_Destination")


_AUDIT_COLUMNS = {
    "passenger_train": [f.name for f in tables.PASSENGER_TRAIN_SCHEMA.fields],
    "passenger_test": [f.name for f in tables.PASSENGER_TEST_SCHEMA.fields],
}
_DOUBLE_COLUMNS = set(NUMERIC)


def _audit_sql() -> str:
    parts = []
    for table, cols in _AUDIT_COLUMNS.items():
        for c in cols:
            value = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c in _DOUBLE_COLUMNS else c
            zero = f"COUNT(*) FILTER (WHERE {c} = 0)" if c in _DOUBLE_COLUMNS else "NULL::BIGINT"
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) AS n_rows, "
                f"COUNT(*) FILTER (WHERE {value} IS NULL) AS n_null, COUNT(DISTINCT {value}) AS n_distinct, "
                f"{zero} AS n_zero FROM (SELECT DISTINCT * FROM {table})")
    return "\nUNION ALL\n".join(parts)


FEATURE_AUDIT_SQL = _audit_sql()


def feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, zero and distinct counts per raw column of each passenger table."""
    from skyfold.operators.audit import column_audit

    frames = []
    for table in ("passenger_train", "passenger_test"):
        df = tables.passengers(spark, data_dir, table)
        frames.append(column_audit(df, table, double_columns=[c for c in df.columns if c in _DOUBLE_COLUMNS]))
    return frames[0].unionByName(frames[1])


SHIFT_TEXTS = ["HomePlanet", "CryoSleep", "Destination", "VIP", "Deck", "Side"]


def _shift_sql() -> str:
    parts = []
    for c in SHIFT_TEXTS + NUMERIC:
        kind, gap = ("VARCHAR", "SUM(ABS(a - b)) / 2") if c in SHIFT_TEXTS else ("DOUBLE", "MAX(ABS(a_to - b_to))")
        parts.append(f"""
SELECT '{c}' AS column_name, (SELECT AVG(({c} IS NULL)::INTEGER) FROM p WHERE is_train = 1) AS missing_train,
       (SELECT AVG(({c} IS NULL)::INTEGER) FROM p WHERE is_train = 0) AS missing_test,
       (SELECT {gap} FROM (
          SELECT a, b, SUM(a) OVER (ORDER BY v) AS a_to, SUM(b) OVER (ORDER BY v) AS b_to FROM (
            SELECT {c}::{kind} AS v, SUM(is_train) / (SELECT COUNT({c}) FROM p WHERE is_train = 1) AS a,
                   SUM(1 - is_train) / (SELECT COUNT({c}) FROM p WHERE is_train = 0) AS b
            FROM p WHERE {c} IS NOT NULL GROUP BY 1))) AS distance""")
    return _BASE + "\nUNION ALL\n".join(parts)


PASSENGER_SHIFT_REPORT_SQL = _shift_sql()


def passenger_shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing shares of labelled and unlabelled passengers and the distance between their values, column by column."""
    parts = F.split(F.when(F.col("Cabin") != "", F.col("Cabin")), "/")
    texts = {c: F.col(c) for c in SHIFT_TEXTS[:4]} | {"Deck": F.get(parts, F.lit(0)), "Side": F.get(parts, F.lit(2))}
    report = shift.column_shift(tables.labelled(spark, data_dir), tables.unlabelled(spark, data_dir), texts, NUMERIC)
    return report.withColumnsRenamed({"missing_a": "missing_train", "missing_b": "missing_test"})


def approx_distinct_cabins(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per deck: exact row count and sketch estimates (HyperLogLog++, relative
    standard deviation ``rsd``) of distinct cabins and travel groups."""
    base = tables.all_passengers(spark, data_dir).where(F.col("Cabin").isNotNull() & (F.col("Cabin") != ""))
    base = base.withColumn("Deck", F.split(F.col("Cabin"), "/", -1)[0])
    return base.groupBy("Deck").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("Cabin", rsd).alias("n_cabins"),
        F.approx_count_distinct(key_prefix("PassengerId", "_"), rsd).alias("n_groups"))


SPEND_QUANTILES = (0.5, 0.9, 0.99)


def approx_spend_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Sketch quantiles (rank error <= n / accuracy) of total spending per home planet;
    rows with any missing amount are left out."""
    base = tables.all_passengers(spark, data_dir)
    total = F.col("RoomService") + F.col("FoodCourt") + F.col("ShoppingMall") + F.col("Spa") + F.col("VRDeck")
    spend = base.select("HomePlanet", total.alias("TotalSpend")).where(F.col("TotalSpend").isNotNull())
    qs = list(SPEND_QUANTILES)
    agg = spend.groupBy("HomePlanet").agg(F.count(F.lit(1)).alias("n"),
                                          F.percentile_approx("TotalSpend", qs, accuracy).alias("_v"))
    return agg.select("HomePlanet", F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                                           F.col("_v").alias("value"))).alias("z"), "n").select(
        "HomePlanet", F.col("z.q").alias("q"), "n", F.col("z.value").alias("value"))


def one_hot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-first dummies of deck, home planet, side and density cluster, in long form."""
    from skyfold.plans.clustering import CABIN_COORDINATES
    from skyfold.operators.cluster import density_clusters

    base = recipes.with_cabin_coordinates(recipes.with_deck_side_codes(
        recipes.fill_categoricals(passenger_base(spark, data_dir))))
    clusters = density_clusters(base.select("PassengerId", *CABIN_COORDINATES), CABIN_COORDINATES)
    rows = base.select("PassengerId", "Deck", "HomePlanet", "Side").join(clusters, "PassengerId", "inner")
    return encode.one_hot_long(rows, recipes.ONE_HOT_SOURCES)


def tree_feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18-column tree feature frame for train and test rows."""
    frame, features, _ = recipes.tree_frame(tables.all_passengers(spark, data_dir))
    return frame.select("PassengerId", "is_train", "Transported", *features)


def linear_feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The linear-model feature frame: numeric features and drop-first dummies."""
    frame, features = recipes.linear_frame(tables.all_passengers(spark, data_dir))
    return frame.select("PassengerId", "is_train", "Transported", *features)
