"""Keeping a caller's columns apart from those that an operator adds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(docs: DataFrame, text_col: str, **named: str) -> DataFrame:
    """``row``, ``text`` and the ``named`` columns: ``row`` holds all columns but the text, so added names cannot clash with them."""
    others = F.struct(F.lit(None).alias("none"), *[F.col(f"`{c}`") for c in docs.columns if c != text_col])
    return docs.select(others.alias("row"), F.col(f"`{text_col}`").alias("text"),
                       *[F.col(f"`{c}`").alias(name) for name, c in named.items()])


def unpacked(columns: list[str], text_col: str, text: str | Column = "text") -> list[Column]:
    """The caller's columns out of packed rows, with ``text`` as their text."""
    text = F.col(text) if isinstance(text, str) else text
    return [text.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in columns]


def sampled(key: str | Column, salt: str, share: float) -> Column:
    """True for a ``share`` of all keys, chosen by the full range of a 64-bit hash, however small the share is."""
    if share >= 1:
        return F.lit(True)
    return F.xxhash64(F.lit(salt), key) < F.lit(int((share - 0.5) * 2**64)).cast("long")
