"""Studies of the passenger tables that help to choose fills, folds and features before a long model run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.functions.columns import key_prefix, observed_zero, split_part
from skyfold.operators import agreement, fill_rules, recipes
from skyfold.operators.running import sums_before
from skyfold.plans.passenger_features import _BASE
from skyfold.session import stored
from skyfold.sources import tables
from skyfold.sources.tables import AMOUNTS

CABIN_REGION = 300

FILL_RULE_STUDY_SQL = _BASE + """,
cells AS (
  SELECT PassengerId, is_train, string_split(PassengerId, '_')[1] AS party, column_name, v
  FROM (SELECT PassengerId, is_train, UNNEST([{'column_name': 'HomePlanet', 'v': HomePlanet}, {'column_name': 'Destination', 'v': Destination},
                                              {'column_name': 'Deck', 'v': Deck}, {'column_name': 'Side', 'v': Side}], recursive := true) FROM p)),
counts AS (SELECT column_name, v AS value, COUNT(*) AS n FROM cells WHERE v IS NOT NULL GROUP BY ALL),
party_counts AS (SELECT column_name, party, v AS value, COUNT(*) AS n FROM cells WHERE v IS NOT NULL GROUP BY ALL),
overall AS (
  SELECT c.*, FIRST(value ORDER BY n - (value = v)::INTEGER DESC, value) FILTER (n > (value = v)::INTEGER) AS guess
  FROM cells c JOIN counts USING (column_name) WHERE v IS NOT NULL GROUP BY ALL),
companions AS (
  SELECT o.*, FIRST(value ORDER BY n - (value = v)::INTEGER DESC, value) FILTER (n > (value = v)::INTEGER) AS near_guess
  FROM overall o JOIN party_counts USING (column_name, party) GROUP BY ALL),
guesses AS (
  SELECT column_name, 'overall' AS rule, COUNT(*) AS known, COUNT_IF(guess = v) AS hits FROM overall GROUP BY ALL
  UNION ALL
  SELECT column_name, 'companions', COUNT(*), COUNT_IF(COALESCE(near_guess, guess) = v) FROM companions GROUP BY ALL),
flags AS (
  SELECT CryoSleep AS v, COALESCE(RoomService = 0 AND FoodCourt = 0 AND ShoppingMall = 0 AND Spa = 0 AND VRDeck = 0, FALSE) AS zero FROM p),
rules AS (
  SELECT column_name, rule, COUNT_IF(v IS NULL) AS missing, COUNT(v) AS known, COALESCE(ANY_VALUE(hits), 0) AS hits
  FROM cells CROSS JOIN (VALUES ('overall'), ('companions')) AS r(rule)
  LEFT JOIN (SELECT column_name, rule, hits FROM guesses) USING (column_name, rule) GROUP BY ALL
  UNION ALL
  SELECT 'CryoSleep', 'always_false', COUNT_IF(v IS NULL), COUNT(v), COUNT_IF(NOT v) FROM flags
  UNION ALL
  SELECT 'CryoSleep', 'spend_rule', COUNT_IF(v IS NULL), COUNT(v), COUNT_IF(v = zero) FROM flags)
SELECT column_name, rule, missing, known, hits AS "right", CASE WHEN known > 0 THEN hits / known END AS accuracy FROM rules
"""


def fill_rule_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many known values each filling rule would recover: modes over all others or over travel companions, and two rules for CryoSleep."""
    people = tables.all_passengers(spark, data_dir)
    texts = {"HomePlanet": F.col("HomePlanet"), "Destination": F.col("Destination"), "Deck": split_part("Cabin", "/", 1),
             "Side": split_part("Cabin", "/", 3)}
    zero = sum((observed_zero(c) for c in AMOUNTS), F.lit(0)) == len(AMOUNTS)
    flag = F.col("CryoSleep")
    values = {**texts, "CryoSleep": flag}
    row = people.agg(F.count("*").alias("rows"), *[F.count(v).alias(c) for c, v in values.items()],
                     F.count_if(~flag).alias("always_false"), F.count_if(flag == zero).alias("spend_rule")).first()
    known = spark.createDataFrame([(c, rule, row["rows"] - row[c], row[c], row[rule] if c == "CryoSleep" else 0)
                                   for c in values for rule in (("always_false", "spend_rule") if c == "CryoSleep" else ("overall", "companions"))],
                                  "column_name string, rule string, missing long, known long, ruled long")
    recovered = fill_rules.mode_recovery(people, texts, key_prefix("PassengerId"))
    right = F.coalesce("right", "ruled")
    return (known.join(recovered, ["column_name", "rule"], "left")
            .select("column_name", "rule", "missing", "known", right.alias("right"),
                    F.when(F.col("known") > 0, right / F.col("known")).alias("accuracy")))


CABIN_LABEL_CORRELATION_SQL = f"""
WITH cabins AS (SELECT DISTINCT PassengerId, Transported, string_split(Cabin, '/') AS parts FROM passenger_train),
places AS (
  SELECT PassengerId, Transported, parts[1] AS deck, TRY_CAST(parts[2] AS BIGINT) AS num, parts[3] AS side FROM cabins
  WHERE len(parts) >= 3 AND regexp_full_match(parts[2], '[0-9]{{1,9}}')),
pairs AS (
  SELECT ABS(a.num - b.num) AS distance, COUNT(*) AS pairs, COUNT_IF(a.Transported = b.Transported) AS same
  FROM places a JOIN places b ON a.deck = b.deck AND a.side = b.side AND a.PassengerId < b.PassengerId GROUP BY 1)
SELECT range::INTEGER AS distance, COALESCE(pairs, 0) AS pairs, same / pairs AS same_share,
       (SELECT SUM(same) / SUM(pairs) FROM pairs) AS overall_share
FROM range({CABIN_REGION}) LEFT JOIN pairs ON range = distance
"""


def cabin_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often passengers on the same deck and side share their label, by the distance of their cabin numbers."""
    parts = F.split("Cabin", "/", -1)
    places = (tables.labelled(spark, data_dir).where((F.size(parts) >= 3) & F.get(parts, F.lit(1)).rlike(r"\A[0-9]{1,9}\z"))
              .select(F.get(parts, F.lit(0)).alias("deck"), F.get(parts, F.lit(1)).try_cast("long").alias("num"),
                      F.get(parts, F.lit(2)).alias("side"), "Transported"))
    return agreement.label_agreement(places, ["deck", "side"], "num", "Transported", CABIN_REGION)


def value_bins(rows: DataFrame, by: list[str], categorical: list[str], feature: str = "feature") -> DataFrame:
    """Mean ``contribution`` per range of ``x``: tenths by rank, equal values together, and each value of a categorical feature alone."""
    points = stored(rows.groupBy(*by, "x").agg(F.count("*").alias("n"), F.sum("contribution").alias("total")), "values")
    sizes = points.groupBy(*by).agg(F.sum("n").alias("size"))
    tenth = F.floor(10 * F.col("n_before") / F.col("size"))
    return (sums_before(points, by, "x", ["n"]).join(sizes, by)
            .withColumn("bin", F.when(F.col(feature).isin(categorical), F.col("x")).otherwise(tenth).cast("int"))
            .groupBy(*by, "bin").agg(F.sum("n").alias("passengers"), F.min("x").alias("min_x"), F.max("x").alias("max_x"),
                                     (F.sum("total") / F.sum("n")).alias("mean_contribution")))


def attribution_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean contribution of each tree feature per value range, as dependence plots show it."""
    frame, features, categorical = recipes.tree_frame(tables.all_passengers(spark, data_dir))
    values = F.create_map(*[part for c in features for part in (F.lit(c), F.col(c).cast("double"))])
    people = frame.where("is_train = 1").select("PassengerId", values.alias("values"))
    rows = (tables.attributions(spark, data_dir).where(F.col("feature").isin(features)).join(people, "PassengerId")
            .select("model", "feature", "contribution", F.element_at("values", F.col("feature")).alias("x")).where("x is not null"))
    return value_bins(rows, ["model", "feature"], categorical)
