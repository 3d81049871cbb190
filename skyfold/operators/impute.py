"""Imputation: most frequent value, exact or approximate median, constants and rules.

Statistics follow the estimator pattern: ``fit`` runs one aggregation and
brings back one number per column (a few bytes), ``transform`` fills with
literals inside the scan's codegen stage.  No per-row join is needed.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.functions.columns import observed_zero


MIDDLE_ROWS = 100_000
SKETCH_ACCURACY = 10_000


def mode_values(df: DataFrame, cols: Sequence[str]) -> dict:
    """Most frequent non-NULL value per column; ties go to the smallest value.

    All columns are counted in one shuffle: the rows are unpivoted to
    ``(column, value)`` pairs and counted with map-side combining, so only
    distinct levels are shuffled; a column with no value maps to None.
    """
    cols = list(cols)
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])).alias("p"))
    counts = (pairs.select("p.column", "p.value").where(F.col("value").isNotNull())
              .groupBy("column", "value").count())
    best = counts.groupBy("column").agg(
        F.min_by("value", F.struct((-F.col("count")).alias("c"), F.col("value").alias("v"))).alias("mode"))
    found = {r["column"]: r["mode"] for r in best.collect()}
    return {c: found.get(c) for c in cols}


def fill_values(df: DataFrame, values: dict) -> DataFrame:
    """Replace NULLs by per-column literals (columns mapped to None are left as is)."""
    exprs = {}
    for c, v in values.items():
        if v is None:
            continue
        exprs[c] = F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
    return df.withColumns(exprs) if exprs else df


def impute_mode(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    return fill_values(df, mode_values(fit_on if fit_on is not None else df, cols))


def median_values(df: DataFrame, cols: Sequence[str]) -> dict:
    """Exact median per column (mean of the two middle values for an even count).

    While more than ``MIDDLE_ROWS`` rows may hold a column's median, one pass
    sketches the quantiles close to it and the next counts the rows below and
    between them.  Then only the values in between are counted and the driver
    reads off the middle, so no task holds all distinct values.
    """
    span = {c: (float("-inf"), float("inf")) for c in cols}
    below = dict.fromkeys(cols, 0)
    left = df.agg(*[F.count(c).alias(c) for c in cols]).first().asDict()
    total, wide = dict(left), list(cols)

    def inside(c: str) -> F.Column:
        return F.when(F.col(c).between(*map(F.lit, span[c])), F.col(c).cast("double"))

    while wide := [c for c in wide if left[c] > MIDDLE_ROWS]:
        near = {c: [min(max((total[c] / 2 - below[c]) / left[c] + d / SKETCH_ACCURACY, 0.0), 1.0) for d in (-2, 2)] for c in wide}
        ends = df.agg(*[F.percentile_approx(inside(c), near[c], SKETCH_ACCURACY).alias(c) for c in wide]).first()
        # limits that stay are values so frequent that hardly a row lies between them
        wide = [c for c in wide if tuple(ends[c]) != span[c]]
        if not wide:
            break
        span |= {c: tuple(ends[c]) for c in wide}
        counts = df.agg(*[F.count_if(F.col(c) < span[c][0]).alias(f"below_{c}") for c in wide],
                        *[F.count(inside(c)).alias(f"left_{c}") for c in wide]).first()
        below |= {c: counts[f"below_{c}"] for c in wide}
        left |= {c: counts[f"left_{c}"] for c in wide}
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), inside(c).alias("value")) for c in cols]))
    found: dict[str, list] = {c: [] for c in cols}
    for r in (df.select(cells.alias("cell")).where("cell.value is not null").groupBy("cell.column", "cell.value")
              .agg(F.count("*").alias("n")).collect()):
        found[r["column"]].append((r["value"], r["n"]))
    return {c: _middle(sorted(found[c]), total[c], below[c]) for c in cols}


def _middle(counts: list[tuple[float, int]], total: int, below: int) -> float | None:
    """The median of ``total`` rows, of which ``below`` lie under the counted values."""
    if not total:
        return None
    ends = list(accumulate(n for _, n in counts))
    low, high = (counts[bisect(ends, rank - below)][0] for rank in ((total - 1) // 2, total // 2))
    return (low + high) / 2


def approx_median_values(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> dict:
    """Median per column from a quantile sketch: rank error at most n / accuracy,
    and the value returned is one of the column's values."""
    row = df.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(c) for c in cols]).collect()[0]
    return {c: row[c] for c in cols}


def impute_median(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None,
                  exact: bool = True) -> DataFrame:
    source = fit_on if fit_on is not None else df
    values = median_values(source, cols) if exact else approx_median_values(source, cols)
    return fill_values(df, values)


def flag_as_int(c: str, fill: bool = False) -> F.Column:
    """Boolean flag as 0/1 with NULL replaced by ``fill``."""
    return F.coalesce(F.col(c), F.lit(fill)).cast("int")


def flag_by_rule(flag: str, evidence: Sequence[str]) -> F.Column:
    """A missing flag becomes 1 iff every evidence column is an observed zero.

    A missing evidence value is not a zero, so it keeps the flag at 0.  Must run
    before the evidence columns are imputed.
    """
    all_zero = None
    for c in evidence:
        z = observed_zero(c) == 1
        all_zero = z if all_zero is None else all_zero & z
    return F.when(F.col(flag).isNotNull(), F.col(flag).cast("int")).otherwise(all_zero.cast("int"))


def zero_flags(cols: Sequence[str], suffix: str = "_Zero") -> dict:
    """``<col>_Zero`` = 1 iff the value is an observed zero."""
    return {f"{c}{suffix}": observed_zero(c) for c in cols}
