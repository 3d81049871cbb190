"""Steps whose tasks must stay small however large the tables are."""

from pyspark.sql import functions as F

from skyfold.sources import tables


def _scores(spark, n):
    return spark.range(n).select((F.col("id") % (n // 2)).cast("string").alias("PassengerId"), F.lit("m").alias("model"), F.lit(0.5).alias("proba"))


def test_repeats_are_gathered_in_parts_that_grow_in_number_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_PART", 500)
    small, large = (tables.once(_scores(spark, n), ["PassengerId", "model"]) for n in (10_000, 40_000))
    assert (small.count(), large.count()) == (5_000, 20_000)
    assert large.rdd.getNumPartitions() > 3 * small.rdd.getNumPartitions()
    assert max(large.rdd.glom().map(len).collect()) < 600


def test_grouping_by_passenger_needs_no_second_shuffle(spark):
    rows = tables.once(_scores(spark, 40_000), ["PassengerId", "model"])
    plan = rows.groupBy("PassengerId").agg(F.max("proba"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
