"""Column audits: missing, zero and distinct counts per column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_audit(df: DataFrame, table_name: str, double_columns: Sequence[str] = ()) -> DataFrame:
    """One row per column: rows, NULLs, distinct non-NULL values and (for double
    columns) zeros.

    The rows are unpivoted to ``(column, value)`` once; the distinct count is
    planned as a two-level aggregate on ``(column, value)``, combined map-side,
    so the shuffle carries distinct levels rather than rows.
    """
    doubles = set(double_columns)
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 ((F.col(c) == 0).cast("int") if c in doubles else F.lit(None).cast("int")).alias("zero"),
                 F.lit(c in doubles).alias("is_double"))
        for c in df.columns])).alias("cell")).select("cell.*")
    return cells.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.count_distinct("value").alias("n_distinct"),
        F.when(F.max("is_double"), F.coalesce(F.sum("zero"), F.lit(0))).cast("long").alias("n_zero"),
    ).select(F.lit(table_name).alias("table_name"), "column_name", "n_rows", "n_null", "n_distinct", "n_zero")
