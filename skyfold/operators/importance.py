"""Feature importance from per-row attributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_importance(attributions: DataFrame, by: Sequence[str] = ("model",), top: int = 10) -> DataFrame:
    """Mean absolute contribution per feature, ranked (ties by feature name).

    The aggregate holds one row per (group, feature); the ranking window then
    sorts only those rows.
    """
    by = list(by)
    agg = attributions.groupBy(*by, "feature").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(F.abs("contribution")).alias("mean_abs"))
    w = Window.partitionBy(*by).orderBy(F.col("mean_abs").desc(), F.col("feature").asc())
    return (agg.withColumn("rank", F.row_number().over(w).cast("int"))
            .withColumn("in_top10", F.col("rank") <= top)
            .select(*by, "feature", F.col("n_rows").cast("long").alias("n_rows"), "mean_abs", "rank", "in_top10"))
