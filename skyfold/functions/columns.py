"""Scalar column expressions.

All of these stay inside Spark SQL (whole-stage codegen); none is a Python UDF.
Spark 4 runs in ANSI mode, where a bad cast or an out-of-range index raises,
so parsing uses ``try_cast`` and ``try_element_at``, which give NULL instead.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Deployed decision thresholds: the categorical boosted model ("catboost") was
# tuned to 0.4725, every other model decides at 0.5.
DEFAULT_THRESHOLD = 0.5
MODEL_THRESHOLDS = {"catboost": 0.4725}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_part(c: str | Column, sep: str, index: int) -> Column:
    """The ``index``-th (1-based) part of ``c`` split on ``sep``; NULL if absent.

    An empty string gives NULL parts, as a missing key does.
    """
    value = col(c)
    parts = F.split(value, F.lit(sep), -1)
    part = F.try_element_at(parts, F.lit(index))
    return F.when(value.isNull() | (value == ""), F.lit(None).cast("string")).otherwise(part)


def to_number(c: str | Column) -> Column:
    """Parse text as a double; junk becomes NULL (never raises)."""
    return col(c).try_cast("double")


def observed_zero(c: str | Column) -> Column:
    """1 iff the value is present and equal to 0; a missing value is not a zero."""
    return F.coalesce((col(c) == 0).cast("int"), F.lit(0))


def key_prefix(c: str | Column, sep: str = "_") -> Column:
    """Text before the first ``sep`` (the whole text when there is none)."""
    return F.substring_index(col(c), sep, 1)


def group_key(c: str | Column, id_col: str | Column, prefix: str = "_NA_") -> Column:
    """The raw key, or a singleton group ``prefix || id`` when the key is NULL."""
    return F.coalesce(col(c), F.concat(F.lit(prefix), col(id_col)))


def floor_bucket(c: str | Column, width: float) -> Column:
    """``floor(c / width)`` as a double; NULL stays NULL."""
    return F.floor(col(c) / F.lit(float(width))).cast("double")


def map_values(c: str | Column, mapping: Mapping) -> Column:
    """Fixed dictionary lookup; anything not in the dictionary is NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col(c))


def threshold_for(model: str | Column, thresholds: Mapping[str, float] | None = None,
                  default: float = DEFAULT_THRESHOLD) -> Column:
    """Per-model decision threshold as a column."""
    thresholds = MODEL_THRESHOLDS if thresholds is None else thresholds
    expr = None
    for name, t in thresholds.items():
        cond = col(model) == F.lit(name)
        expr = F.when(cond, F.lit(float(t))) if expr is None else expr.when(cond, F.lit(float(t)))
    return F.lit(float(default)) if expr is None else expr.otherwise(F.lit(float(default)))


def decide(proba: str | Column, threshold: float | Column) -> Column:
    """Inclusive decision ``proba >= threshold`` as 0/1."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return (col(proba) >= t).cast("int")


def grid_value(k: str | Column, start_units: int, step_units: int, scale: int) -> Column:
    """Grid point ``(start + k * step) / scale`` computed from integers.

    Dividing exact integers gives the double nearest to the decimal grid value
    (e.g. 0.4725), so grid points carry no accumulated float error and equal a
    value rounded to the grid's decimals.
    """
    return (F.lit(start_units) + col(k).cast("long") * F.lit(step_units)).cast("double") / F.lit(float(scale))


def grid_index_at_or_below(value: str | Column, start_units: int, step_units: int, scale: int,
                           n_points: int) -> Column:
    """Largest grid index k (0..n_points-1) with grid(k) <= value, or -1.

    A first guess from arithmetic is corrected by one step using exact
    comparisons against the grid points, so rounding never misplaces a value
    that sits exactly on a grid point.
    """
    v = col(value)
    guess = F.floor((v * F.lit(float(scale)) - F.lit(float(start_units))) / F.lit(float(step_units)))
    guess = F.least(F.greatest(guess, F.lit(-1)), F.lit(n_points - 1)).cast("long")
    up = guess + 1
    g_up = grid_value(up, start_units, step_units, scale)
    g_here = grid_value(guess, start_units, step_units, scale)
    return (F.when((up <= n_points - 1) & (g_up <= v), up)
            .when((guess >= 0) & (g_here > v), guess - 1)
            .otherwise(guess))


def binomial_half_cdf(k: str | Column, n: str | Column) -> Column:
    """P(X <= k) for X ~ Binomial(n, 1/2), to double precision.

    The terms of the shorter tail are summed from the largest one down.  Term m
    is at most exp(-2 m**2 / (n + 1)) times the largest, so about sqrt(20 n)
    terms settle every digit: 350,000 for six billion trials.  Runs as a Spark
    SQL higher-order function, not a Python UDF.
    """
    kk, nn = col(k).cast("long"), col(n).cast("long")
    upper = kk * 2 > nn
    last = F.when(upper, nn - kk - 1).otherwise(kk)
    terms = F.least(last, F.ceil(F.sqrt(nn * F.lit(20.0))))

    def step(acc, _):
        term = acc["term"] * acc["up"] / acc["down"]
        return F.struct(term.alias("term"), (acc["total"] + term).alias("total"),
                        (acc["up"] - 1.0).alias("up"), (acc["down"] + 1.0).alias("down"))

    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"), last.cast("double").alias("up"),
                     (nn - last + 1).cast("double").alias("down"))
    total = F.aggregate(_count_to(terms), start, step)["total"]
    tail = F.when(last < 0, F.lit(0.0)).otherwise(total * F.exp(_log_half_term(last, nn)))
    return F.when(upper, 1.0 - tail).otherwise(tail)


def _count_to(n: Column) -> Column:
    """The array 1..n, empty below 1."""
    return F.when(n >= 1, F.sequence(F.lit(1).cast("long"), n.cast("long"))).otherwise(F.array().cast("array<bigint>"))


def _log_half_term(k: Column, n: Column) -> Column:
    """ln(C(n, k) / 2**n) for k <= n / 2.

    Up to 15 the factors of C(n, k) are multiplied out.  From 16 on Stirling's
    series is exact to a double, and its large parts are cancelled beforehand, so
    that counts in the billions lose no digits.
    """
    direct = F.aggregate(_count_to(F.least(k, F.lit(15).cast("long"))), F.lit(0.0),
                         lambda acc, j: acc + F.log((n - j + 1).cast("double") / j.cast("double")))
    x, rest, whole = k.cast("double"), (n - k).cast("double"), n.cast("double")
    lean = (rest - x) / whole
    deviance = whole / 2.0 * (F.log1p(-lean * lean) + lean * F.log(rest / x))

    def stirling(v: Column) -> Column:
        return 1 / (12 * v) - 1 / (360 * F.pow(v, 3)) + 1 / (1260 * F.pow(v, 5)) - 1 / (1680 * F.pow(v, 7))

    series = (F.log(whole / (2 * math.pi * x * rest)) / 2.0 - deviance
              + stirling(whole) - stirling(x) - stirling(rest))
    return F.when(k < 16, direct - whole * math.log(2)).otherwise(series)


def mcnemar_exact_p(b: str | Column, c: str | Column) -> Column:
    """Two-sided exact McNemar p-value: min(1, 2 P(X <= min(b, c))), X ~ Bin(b + c, 1/2)."""
    bb, cc = col(b), col(c)
    n = bb + cc
    p = F.least(F.lit(1.0), F.lit(2.0) * binomial_half_cdf(F.least(bb, cc), n))
    return F.when(n == 0, F.lit(1.0)).otherwise(p)


def mcnemar_chi2(b: str | Column, c: str | Column) -> Column:
    """Continuity-corrected McNemar statistic, unclamped; 0 when b + c = 0."""
    bb, cc = col(b).cast("double"), col(c).cast("double")
    n = bb + cc
    return F.when(n == 0, F.lit(0.0)).otherwise(F.pow(F.abs(bb - cc) - 1.0, 2) / n)
