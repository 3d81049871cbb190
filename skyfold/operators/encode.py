"""Encoding and scaling: dictionary codes, fixed maps, drop-first dummies, z-scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfold.operators.joins import attach


def as_text(c: str) -> F.Column:
    """A value written as text the way category levels are compared: whole doubles
    keep their '.0' (so '10.0' sorts before '2.0')."""
    return F.col(c).cast("string")


def level_dictionary(df: DataFrame, cols: Sequence[str], null_last: bool = True) -> DataFrame:
    """``(column, level, code)``: each column's distinct texts in code-point order, 0-based.

    With ``null_last`` a NULL is a level of its own, coded after every text.
    Distinct ``(column, level)`` pairs are range-partitioned on (column, level)
    and sorted within partitions; each partition numbers its rows locally and a
    table of per-partition counts (one row per partition and column) supplies
    the offsets.  No task holds a whole dictionary, however many levels a
    column has.
    """
    cols = list(cols)
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), as_text(c).alias("level")) for c in cols])).alias("p")).select("p.*")
    levels = pairs.distinct()
    if not null_last:
        levels = levels.where(F.col("level").isNotNull())
    # NULL sorts last within its column: order on (column, is_null, level)
    keyed = levels.withColumn("_null", F.col("level").isNull())
    n_parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    ordered = (keyed.repartitionByRange(n_parts, "column", "_null", "level")
               .sortWithinPartitions("column", "_null", "level")
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_row", F.monotonically_increasing_id()))
    # rows of one column inside one partition are contiguous and in order
    w_local = Window.partitionBy("_part", "column").orderBy("_row")
    local = ordered.withColumn("_local", F.row_number().over(w_local) - 1)
    counts = ordered.groupBy("column", "_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("column").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    return (local.join(offsets, ["column", "_part"], "inner")
            .select("column", "level", (F.col("_offset") + F.col("_local")).cast("int").alias("code")))


INLINE_MAX_LEVELS = 10_000


def category_codes(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None,
                   suffix: str = "", inline_max_levels: int = INLINE_MAX_LEVELS) -> DataFrame:
    """Replace (or add, with ``suffix``) each column by its dictionary code.

    When the dictionaries together hold at most ``inline_max_levels`` levels
    they are applied as literal map lookups inside the scan's codegen stage
    (no join at all).  Larger dictionaries, such as the codes of a raw cabin
    key, are joined on the level text, broadcast only when measured small.
    """
    cols = list(cols)
    dictionary = level_dictionary(fit_on if fit_on is not None else df, cols).cache()
    n_levels = dictionary.count()
    out = df
    if n_levels <= inline_max_levels:
        entries: dict[str, list] = {c: [] for c in cols}
        null_code: dict[str, int] = {}
        for r in dictionary.collect():
            if r["level"] is None:
                null_code[r["column"]] = r["code"]
            else:
                entries[r["column"]] += [F.lit(r["level"]), F.lit(r["code"])]
        exprs = {}
        for c in cols:
            lookup = F.try_element_at(F.create_map(*entries[c]), as_text(c)) if entries[c] else F.lit(None)
            if c in null_code:
                lookup = F.when(F.col(c).isNull(), F.lit(null_code[c])).otherwise(lookup)
            exprs[c + suffix] = lookup.cast("int")
        dictionary.unpersist()
        return out.withColumns(exprs)
    for c in cols:
        d = dictionary.where(F.col("column") == c).select(F.col("level").alias(f"_lvl_{c}"),
                                                         F.col("code").alias(f"_code_{c}"))
        out = attach(out.withColumn(f"_lvl_{c}", as_text(c)), d, [f"_lvl_{c}"])
        out = out.withColumn(c + suffix, F.col(f"_code_{c}")).drop(f"_lvl_{c}", f"_code_{c}")
    return out


def one_hot_long(df: DataFrame, cols: Sequence[str], id_col: str = "PassengerId",
                 fit_on: DataFrame | None = None, drop_first: bool = True) -> DataFrame:
    """Drop-first dummies in long form: ``(id, dummy, value)`` with dummy
    ``<column>_<level>`` for every level but the first in code-point order.

    Levels are texts of the non-NULL values.  The per-column level list is small
    and broadcast behind a size check; each row is joined to its column's levels
    (one output row per id and remaining level, the size of the dummy matrix).
    """
    cols = list(cols)
    dictionary = level_dictionary(fit_on if fit_on is not None else df, cols, null_last=False)
    if drop_first:
        dictionary = dictionary.where(F.col("code") > 0)
    dummies = dictionary.select(F.col("column"), F.concat_ws("_", "column", "level").alias("dummy"),
                                F.col("level").alias("_level"))
    values = df.select(id_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), as_text(c).alias("text")) for c in cols])).alias("p")).select(
        id_col, "p.column", "p.text")
    joined = attach(values, dummies, ["column"], how="inner", null_safe=False)
    return joined.select(id_col, "dummy", F.coalesce((F.col("text") == F.col("_level")).cast("int"),
                                                     F.lit(0)).alias("value"))


def standardize_stats(df: DataFrame, cols: Sequence[str]) -> dict:
    """Mean and population deviation per column; a constant column scales by 1."""
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                 *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).collect()[0]
    stats = {}
    for c in cols:
        sd = row[f"s_{c}"]
        stats[c] = (row[f"m_{c}"], sd if sd not in (None, 0.0) else 1.0)
    return stats


def standardize(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None,
                prefix: str = "z_", names: Sequence[str] | None = None) -> DataFrame:
    """Z-score ``cols`` with statistics fitted on ``fit_on`` (default: ``df``)."""
    stats = standardize_stats(fit_on if fit_on is not None else df, cols)
    names = list(names) if names else [prefix + c for c in cols]
    return df.withColumns({n: (F.col(c) - F.lit(stats[c][0])) / F.lit(stats[c][1]) for c, n in zip(cols, names)})


def with_one_hot_wide(df: DataFrame, cols: Sequence[str], drop_first: bool = True,
                      fit_on: DataFrame | None = None) -> tuple[DataFrame, list]:
    """Drop-first 0/1 dummy columns for model matrices, named ``oh_<column>_<code>``
    (level texts may differ only in case, which Spark column names do not
    distinguish); the code is the level's position in code-point order.

    The level lists (distinct texts of low-cardinality columns) are the only
    thing brought to the driver; each dummy is a ``when`` expression, so the
    rows are not shuffled.
    """
    dictionary = level_dictionary(fit_on if fit_on is not None else df, cols, null_last=False)
    levels: dict[str, list] = {c: [] for c in cols}
    for r in dictionary.collect():
        levels[r["column"]].append((r["code"], r["level"]))
    exprs, names = {}, []
    for c in cols:
        ordered = sorted(levels[c])
        for code, lvl in (ordered[1:] if drop_first else ordered):
            name = f"oh_{c}_{code}"
            exprs[name] = F.coalesce((as_text(c) == F.lit(lvl)).cast("int"), F.lit(0))
            names.append(name)
    return df.withColumns(exprs), names
