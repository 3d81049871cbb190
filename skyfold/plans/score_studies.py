"""Studies that go beyond reporting stored out-of-fold scores: recalibrating them, stacking them, judging them honestly.

Tables that a study writes beside its result go to ``out_dir``, or to a new
folder in the session's shared folder.  ``*_SQL`` constants state in DuckDB SQL
what the job beside them returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.functions.columns import floor_bucket
from skyfold.operators import discrimination, isotonic, segments, stacking, thresholds, trials
from skyfold.operators.compare import VOTE_MODELS
from skyfold.session import output_folder, stored
from skyfold.sources import tables

# odds are taken of probabilities within these limits, as 0 and 1 have none
LOGIT_LIMITS = (0.001, 0.999)

DISCRIMINATION_REPORT_SQL = """
WITH s AS (SELECT DISTINCT * FROM oof_scores),
c AS (SELECT model, scheme, proba, SUM(y_true)::DOUBLE AS pos, SUM(1 - y_true)::DOUBLE AS neg FROM s GROUP BY ALL),
w AS (SELECT *, SUM(neg) OVER up - neg AS neg_below, SUM(pos) OVER down AS pos_from, SUM(pos + neg) OVER down AS n_from,
             SUM(pos) OVER run AS p, SUM(neg) OVER run AS q
      FROM c WINDOW run AS (PARTITION BY model, scheme), up AS (PARTITION BY model, scheme ORDER BY proba),
                    down AS (PARTITION BY model, scheme ORDER BY proba DESC))
SELECT model, scheme, (SUM(pos + neg))::BIGINT AS n, SUM(pos)::BIGINT AS positives,
       CASE WHEN MAX(p) > 0 AND MAX(q) > 0 THEN SUM(pos * (neg_below + neg / 2)) / (MAX(p) * MAX(q)) END AS auc,
       CASE WHEN MAX(p) > 0 THEN SUM(pos / p * pos_from / n_from) END AS average_precision,
       -SUM(pos * LN(GREATEST(proba, 1e-15)) + neg * LN(GREATEST(1 - proba, 1e-15))) / SUM(pos + neg) AS log_loss
FROM w GROUP BY model, scheme
"""


def discrimination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area, average precision and log loss of each run."""
    return discrimination.discrimination(tables.oof_scores(spark, data_dir))


HONEST_THRESHOLD_STUDY_SQL = """
WITH s AS (SELECT DISTINCT * FROM oof_scores),
g AS (SELECT k, ROUND(0.4 + k * 0.005, 3)::DOUBLE AS t FROM range(0, 31) r(k)),
f AS (SELECT model, scheme, fold, k, t, COUNT(*) AS n, SUM(((proba >= t)::INTEGER = y_true)::INTEGER) AS hits FROM s, g GROUP BY ALL),
a AS (SELECT *, SUM(hits) OVER (PARTITION BY model, scheme, k) AS all_hits FROM f),
b AS (SELECT * FROM a QUALIFY ROW_NUMBER() OVER (PARTITION BY model, scheme, fold ORDER BY all_hits - hits DESC, k) = 1),
h AS (SELECT model, scheme, COUNT(*) AS folds, SUM(n) AS n, SUM(hits) AS hits, LIST(t ORDER BY fold) AS ts FROM b GROUP BY ALL),
u AS (SELECT model, scheme, MAX(all_hits) AS tuned, MAX(CASE WHEN t = 0.5 THEN all_hits END) AS half FROM a GROUP BY ALL)
SELECT model, scheme, CASE WHEN folds > 1 THEN ts ELSE [NULL::DOUBLE] END AS fold_thresholds,
       CASE WHEN folds > 1 THEN hits / n END AS honest_acc, tuned / n AS tuned_acc, half / n AS default_acc,
       tuned / n - CASE WHEN folds > 1 THEN hits / n END AS optimism
FROM h JOIN u USING (model, scheme)
"""


def honest_threshold_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the accuracy at thresholds chosen on other folds, beside the best and the default threshold's."""
    return thresholds.honest_thresholds(tables.oof_scores(spark, data_dir))


def isotonic_recalibration(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every score beside its value after an isotonic correction learned from the run's other folds.

    Writes the table ``brier``: the Brier score of each run before and after."""
    out = stored(isotonic.recalibrate(tables.oof_scores(spark, data_dir)), "recalibrated")
    error = lambda p: F.avg(F.pow(F.col(p) - F.col("y_true"), 2))
    (out.groupBy("model", "scheme").agg(error("proba").alias("brier_before"), error("calibrated").alias("brier_after"))
     .write.parquet(f"{output_folder(spark, out_dir, 'recalibration')}/brier"))
    return out


def stacked_vote_study(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The group-aware models combined by an equal vote and by a logistic model that never saw the passenger's fold.

    Writes the table ``scores``: accuracy at 0.5 and Brier score of both."""
    scores = tables.oof_scores(spark, data_dir).where((F.col("scheme") == "group_aware") & F.col("model").isin(VOTE_MODELS))
    wide = scores.groupBy("PassengerId").agg(
        F.max(F.when(F.col("model") == "catboost", F.col("fold"))).alias("fold"), F.max("y_true").alias("y_true"),
        *[F.max(F.when(F.col("model") == m, F.col("proba"))).alias(m) for m in VOTE_MODELS]).dropna(subset=VOTE_MODELS)
    inputs = [f"{m}_log_odds" for m in VOTE_MODELS]
    limited = lambda m: F.least(F.greatest(F.col(m), F.lit(LOGIT_LIMITS[0])), F.lit(LOGIT_LIMITS[1]))
    vote = sum((F.col(m) for m in VOTE_MODELS[1:]), F.col(VOTE_MODELS[0])) / float(len(VOTE_MODELS))
    rows = stored(wide.select("PassengerId", "fold", "y_true", vote.alias("vote_proba"),
                              *[F.log(limited(m) / (1 - limited(m))).alias(i) for m, i in zip(VOTE_MODELS, inputs)]), "votes")
    out = stored(stacking.stacked(rows, inputs).select("PassengerId", "fold", "y_true", "vote_proba", "stacked_proba"), "stacked")
    measured = [c for p in ("vote", "stacked") for c in (
        F.avg(((F.col(f"{p}_proba") >= 0.5).cast("int") == F.col("y_true")).cast("int")).alias(f"{p}_acc"),
        F.avg(F.pow(F.col(f"{p}_proba") - F.col("y_true"), 2)).alias(f"{p}_brier"))]
    out.agg(*measured).write.parquet(f"{output_folder(spark, out_dir, 'stacking')}/scores")
    return out


ERROR_SEGMENT_REPORT_SQL = """
WITH s AS (SELECT DISTINCT * FROM oof_scores),
t AS (SELECT DISTINCT PassengerId, HomePlanet, Destination, CryoSleep::VARCHAR AS CryoSleep, VIP::VARCHAR AS VIP,
             CASE WHEN Cabin <> '' THEN split_part(Cabin, '/', 1) END AS Deck,
             CASE WHEN NOT isnan(Age) THEN FLOOR(Age / 10)::BIGINT::VARCHAR END AS Age_Group FROM passenger_train),
j AS (SELECT s.*, ((proba >= CASE WHEN model = 'catboost' THEN 0.4725::DOUBLE ELSE 0.5::DOUBLE END)::INTEGER = y_true)::INTEGER AS hit,
             t.* EXCLUDE (PassengerId) FROM s LEFT JOIN t USING (PassengerId)),
d AS (""" + "\nUNION ALL ".join(
    f"SELECT model, scheme, proba, y_true, hit, '{c}' AS dimension, COALESCE({c}, '__NA__') AS level FROM j"
    for c in ("HomePlanet", "Destination", "CryoSleep", "VIP", "Deck", "Age_Group")) + """),
r AS (SELECT model, scheme, AVG(hit) AS run_acc FROM j GROUP BY ALL)
SELECT model, scheme, dimension, level, COUNT(*) AS n, AVG(hit) AS acc, AVG(hit) - ANY_VALUE(run_acc) AS acc_gap,
       AVG((proba - y_true) * (proba - y_true)) AS brier, AVG(proba) - AVG(y_true) AS bias
FROM d JOIN r USING (model, scheme) GROUP BY model, scheme, dimension, level
"""


def error_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, Brier score and bias of each run per home planet, destination, sleep, VIP, deck and age group."""
    deck = F.get(F.split(F.when(F.col("Cabin") != "", F.col("Cabin")), "/"), F.lit(0))
    dimensions = {c: F.col(c) for c in ("HomePlanet", "Destination", "CryoSleep", "VIP")}
    dimensions |= {"Deck": deck, "Age_Group": floor_bucket("Age", 10).cast("long")}
    return segments.segment_errors(tables.oof_scores(spark, data_dir), tables.labelled(spark, data_dir), dimensions)


def search_budget_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model family, the best score to expect from every smaller number of search trials, and their duration."""
    return trials.budget_curve(tables.search_trials(spark, data_dir))
