import random

import pytest
from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                       T.StructField("size", T.StringType()), T.StructField("key", T.StringType())])


def made_up_rows():
    """Made-up documents: copies, near copies, shared lines, nulls, empty and very long texts, repeated rows."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    texts = [prose(rng.randint(30, 160)) for _ in range(60)]
    base = prose(200).split()
    texts += [" ".join(base), " ".join(base), " ".join(base[:90] + ["edited"] + base[91:]), " ".join(base[:40] + base[41:])]
    line = "A line that Several documents share, word for word"
    texts += [prose(30) + "\n" + "  " + line.upper() + "\t\n" + prose(12) for _ in range(5)]
    texts += ["", None, " \n\t", "one", "...", "Ünïcödé – 日本語 👍", "x" * 5000, "ab " * 3000, prose(9000), "\n", "a<|endoftext|>b  c \n d"]
    rows = [(i, t, "en" if i % 3 else None, (None, "a", "b", "c", "é")[i % 5], "clash", "clash") for i, t in enumerate(texts)]
    return rows + rows[3:5]


@pytest.fixture(scope="session")
def rows():
    return made_up_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
