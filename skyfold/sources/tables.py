"""Readers for the raw tables.

Every reader takes the folder holding the tables and returns a DataFrame with
an explicit schema (no inference).  Repeated deliveries are removed here once,
keyed on the columns that identify a row: exact repeats of a passenger or of a
(passenger, model, scheme) score are copies, so de-duplicating on the key is
the same as a full-row ``distinct`` but hashes far fewer bytes in the shuffle.
Rows are dealt by passenger into parts of a bounded size before their keys are
gathered, so the memory of a task does not grow with the table, and a later
grouping or join by passenger needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AMOUNTS = ["RoomService", "FoodCourt", "ShoppingMall", "Spa", "VRDeck"]
NUMERIC = ["Age"] + AMOUNTS
CATEGORICAL = ["HomePlanet", "Destination"]

_PASSENGER_FIELDS = [
    T.StructField("PassengerId", T.StringType(), False),
    T.StructField("HomePlanet", T.StringType(), True),
    T.StructField("CryoSleep", T.BooleanType(), True),
    T.StructField("Cabin", T.StringType(), True),
    T.StructField("Destination", T.StringType(), True),
    T.StructField("Age", T.DoubleType(), True),
    T.StructField("VIP", T.BooleanType(), True),
    T.StructField("RoomService", T.DoubleType(), True),
    T.StructField("FoodCourt", T.DoubleType(), True),
    T.StructField("ShoppingMall", T.DoubleType(), True),
    T.StructField("Spa", T.DoubleType(), True),
    T.StructField("VRDeck", T.DoubleType(), True),
    T.StructField("Name", T.StringType(), True),
]
PASSENGER_TEST_SCHEMA = T.StructType(_PASSENGER_FIELDS)
PASSENGER_TRAIN_SCHEMA = T.StructType(
    _PASSENGER_FIELDS + [T.StructField("Transported", T.BooleanType(), False)])

OOF_SCHEMA = T.StructType([
    T.StructField("PassengerId", T.StringType(), False),
    T.StructField("model", T.StringType(), False),
    T.StructField("scheme", T.StringType(), False),
    T.StructField("fold", T.IntegerType(), False),
    T.StructField("y_true", T.IntegerType(), False),
    T.StructField("proba", T.DoubleType(), False),
])

FOLD_TIMINGS_SCHEMA = T.StructType([
    T.StructField("model", T.StringType(), False),
    T.StructField("scheme", T.StringType(), False),
    T.StructField("fold", T.IntegerType(), False),
    T.StructField("fit_seconds", T.DoubleType(), False),
    T.StructField("infer_seconds", T.DoubleType(), True),
    T.StructField("peak_rss_kb", T.DoubleType(), True),
    T.StructField("finished_at", T.TimestampType(), False),
])

ATTRIBUTIONS_SCHEMA = T.StructType([
    T.StructField("PassengerId", T.StringType(), False),
    T.StructField("model", T.StringType(), False),
    T.StructField("feature", T.StringType(), False),
    T.StructField("contribution", T.DoubleType(), False),
])

TRIAL_PARAMS_SCHEMA = T.StructType([
    T.StructField("C", T.DoubleType()),
    T.StructField("penalty", T.StringType()),
    T.StructField("n_estimators", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("min_samples_split", T.IntegerType()),
    T.StructField("min_samples_leaf", T.IntegerType()),
    T.StructField("max_features", T.StringType()),
    T.StructField("subsample", T.DoubleType()),
    T.StructField("colsample_bytree", T.DoubleType()),
    T.StructField("max_bin", T.IntegerType()),
    T.StructField("min_child_weight", T.IntegerType()),
    T.StructField("reg_lambda", T.DoubleType()),
    T.StructField("reg_alpha", T.DoubleType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("l2_leaf_reg", T.DoubleType()),
    T.StructField("bagging_temperature", T.DoubleType()),
    T.StructField("border_count", T.IntegerType()),
])

SEARCH_TRIALS_SCHEMA = T.StructType([
    T.StructField("trial_id", T.LongType(), False),
    T.StructField("family", T.StringType(), False),
    T.StructField("trial_no", T.IntegerType(), False),
    T.StructField("params", TRIAL_PARAMS_SCHEMA, False),
    T.StructField("cv_accuracy", T.DoubleType(), True),
    T.StructField("fold_accuracies", T.ArrayType(T.DoubleType()), True),
    T.StructField("started_at", T.TimestampType(), False),
    T.StructField("finished_at", T.TimestampType(), True),
])

SCHEMAS = {
    "passenger_train": PASSENGER_TRAIN_SCHEMA,
    "passenger_test": PASSENGER_TEST_SCHEMA,
    "oof_scores": OOF_SCHEMA,
    "fold_timings": FOLD_TIMINGS_SCHEMA,
    "attributions": ATTRIBUTIONS_SCHEMA,
    "search_trials": SEARCH_TRIALS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema (no inference).

    ``fmt`` may be ``parquet`` or ``csv`` (header row); CSV files are read as
    ``<name>.csv`` beside the Parquet ones.
    """
    schema = SCHEMAS.get(name)
    if fmt == "csv":
        reader = spark.read.option("header", True)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.csv(f"{data_dir.rstrip('/')}/{name}.csv")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def null_if_nan(c: str | Column) -> Column:
    """NaN becomes NULL; other values (and NULL) pass through."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def nan_to_null(df: DataFrame, cols=NUMERIC) -> DataFrame:
    return df.withColumns({c: null_if_nan(c) for c in cols if c in df.columns})


ROWS_PER_PART = 250_000
FEW_ROWS = 10_000


def once(df: DataFrame, key: list[str]) -> DataFrame:
    """``df`` with one row for each ``key``, dealt by the first column of the key into parts of about ``ROWS_PER_PART`` rows."""
    rows = df.count()
    parts = max(rows // ROWS_PER_PART, min(rows // FEW_ROWS, df.sparkSession.sparkContext.defaultParallelism)) + 1
    return df.repartition(parts, key[0]).dropDuplicates(key)


def passengers(spark: SparkSession, data_dir: str, which: str) -> DataFrame:
    """Distinct passengers of ``passenger_train`` or ``passenger_test``, NaN as NULL.

    A PassengerId never comes with two different contents, so the distinct
    rows are the rows de-duplicated on PassengerId.
    """
    df = read_table(spark, data_dir, which)
    return once(nan_to_null(df), ["PassengerId"])


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return passengers(spark, data_dir, "passenger_train")


def unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return passengers(spark, data_dir, "passenger_test")


def stack(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union by name with an ``is_train`` flag; the test label is NULL."""
    return (train.withColumn("is_train", F.lit(1))
            .unionByName(test.withColumn("is_train", F.lit(0)), allowMissingColumns=True))


def all_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct train and test passengers stacked, NaN as NULL, with ``is_train``."""
    return stack(labelled(spark, data_dir), unlabelled(spark, data_dir))


def oof_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold scores with repeated deliveries removed."""
    return once(read_table(spark, data_dir, "oof_scores"), ["PassengerId", "model", "scheme"])


def attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return once(read_table(spark, data_dir, "attributions"), ["PassengerId", "model", "feature"])


def fold_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fold_timings")


def search_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search log with the twice-delivered trials counted once."""
    return read_table(spark, data_dir, "search_trials").dropDuplicates(["trial_id"])
