"""Attaching small per-key tables back to row-level tables.

A statistics table has one row per key level.  When the level count is known
to be small it is broadcast; otherwise the join is left to a shuffle join
(and AQE may still turn it into a broadcast once it has measured the side).
The count is taken on the aggregated table, never on the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 100_000


def attach(df: DataFrame, small: DataFrame, on: Sequence[str], how: str = "left",
           max_broadcast_rows: int = BROADCAST_MAX_ROWS, null_safe: bool = True) -> DataFrame:
    """Join ``small`` (one row per key) onto ``df``, broadcasting it only when its
    measured size is at most ``max_broadcast_rows`` rows.

    With ``null_safe`` a NULL key matches the NULL group, as a group-by treats
    NULL as a level of its own.
    """
    on = list(on)
    n = small.count()
    right = F.broadcast(small) if n <= max_broadcast_rows else small
    if not null_safe:
        return df.join(right, on, how)
    renamed = right.select(*[F.col(k).alias(f"_k_{k}") for k in on],
                           *[c for c in right.columns if c not in on])
    cond = None
    for k in on:
        c = df[k].eqNullSafe(renamed[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return df.join(renamed, cond, how).drop(*[f"_k_{k}" for k in on])
