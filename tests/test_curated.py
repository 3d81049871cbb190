"""Curated ingest and idempotent upserts."""

import tempfile

from pyspark.sql import functions as F

from skyfold.sources import curated, tables
from tests.compare import assert_same, spark_pdf


def test_ingest_matches_sql_and_quarantines(spark, sf_dir, duck):
    out = tempfile.mkdtemp(prefix="curated-", dir="/tmp")
    table, quarantine = curated.ingest(spark, sf_dir, out)
    assert_same(spark_pdf(table), duck.execute(curated.CURATED_PASSENGERS_SQL).df(), ["PassengerId"])
    bad = duck.execute(f"""
        SELECT COUNT(*) FROM ({curated.CURATED_PASSENGERS_SQL}) t
        WHERE (Cabin IS NOT NULL AND NOT regexp_full_match(Cabin, '[A-Za-z]/[0-9]+/[PS]'))
           OR Age < 0 OR RoomService < 0 OR FoodCourt < 0 OR ShoppingMall < 0 OR Spa < 0 OR VRDeck < 0""").fetchone()[0]
    assert quarantine.count() == bad > 0
    assert quarantine.where(F.col("reason").contains("malformed_cabin")).count() > 0


def test_upsert_is_idempotent_and_resumes(spark, small_dir, duck):
    from tests.conftest import duck_for
    base = tempfile.mkdtemp(prefix="upsert-", dir="/tmp")
    train = tables.nan_to_null(tables.read_table(spark, small_dir, "passenger_train")).withColumn("is_train", F.lit(1))
    test = (tables.nan_to_null(tables.read_table(spark, small_dir, "passenger_test")).withColumn("is_train", F.lit(0))
            .withColumn("Transported", F.lit(None).cast("boolean")))
    half_a, half_b = train.where(F.col("PassengerId") < "000000500"), train.where(F.col("PassengerId") >= "000000500")
    curated.upsert(spark, base, test, "test")
    curated.upsert(spark, base, half_b, "train-b")
    # a stopped run: a version folder written without its progress record
    half_a.select(*curated.CURATED_COLUMNS).write.mode("overwrite").parquet(f"{base}/versions/v=000003")
    curated.upsert(spark, base, half_a, "train-a")     # resumes and overwrites the uncommitted version
    curated.upsert(spark, base, half_b, "train-b")     # replay: skipped
    curated.upsert(spark, base, train, "train-all")    # repeated rows, same values: unchanged
    result = curated.current_table(spark, base)
    expected = duck_for(small_dir).execute(curated.CURATED_PASSENGERS_SQL).df()
    assert_same(spark_pdf(result), expected, ["PassengerId"])
