"""Mixing sources to target weights, in DataFrame operations only.

Sources share ``TOTAL_SHARE`` of all words by weight; no source gives more than
``MAX_EPOCHS`` times its own words, and what a full source cannot give is
shared among the others by weight.  Every document gets a hash-random key.
Within its source it goes by that key; prefix sums over ranges of keys find the
range, and a running sum inside that one range the document, in which the
source's budget runs out.  A budget above the source's words first takes whole
epochs.  Every later step compares keys with that cut, so texts never move.

Defined results: a null text has no words and a null source is a source of its
own, the last.  The document at the cut gives only its first words.  Rows that
repeat an id share the cut.  An empty table gives an empty mix.
``mix_sources`` adds ``size``, ``source_size``, ``target``, ``copies`` and
``part`` in place of columns with these names; ``mixed_documents`` returns the
given columns only, whatever their names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.llm.rows import packed, unpacked
from skyfold.session import cut_lineage

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2
KEY_RANGES = 1 << 12
BROADCAST_SOURCES = 10_000
ADDED = ("_size", "_source_size", "_target", "_copies", "_part")
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``(source, source_size, target)`` from one ``(source, source_size)`` row per source.

    Weights go to the sources in code-point order, over and over.  The common
    level of target per weight follows from one pass in the order in which
    sources fill up: it is the first level that the next source can hold.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    rows = (sizes.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
            .withColumn("_cap", max_epochs * F.col("source_size").cast("double"))
            .withColumn("_total", total_share * F.sum("source_size").over(Window.partitionBy())))
    filling = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    rows = (rows.withColumn("_full", F.coalesce(F.sum("_cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("_open", F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("_turn", F.row_number().over(filling))
            .withColumn("_level", (F.col("_total") - F.col("_full")) / F.col("_open")))
    level = F.min(F.when(F.col("_level") <= F.col("_cap") / F.col("_weight"), F.struct("_turn", "_level"))).over(Window.partitionBy())
    share = F.coalesce(level["_level"] * F.col("_weight"), F.col("_cap"))
    return rows.select("source", "source_size", F.least("_cap", share).alias("target"))


def _cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole epochs, and the key, id and words at which the rest of its budget runs out."""
    span = F.shiftrightunsigned("_key", 64 - (KEY_RANGES.bit_length() - 1))
    budget = F.round("target").cast("long")
    plan = targets.withColumns({
        "epochs": F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0)).cast("long")})
    plan = plan.withColumn("_rest", budget - F.col("epochs") * F.col("source_size"))
    ranged = sized.select("source", "_key", "_id", "size", (span + 0).alias("_span"))
    totals = ranged.groupBy("source", "_span").agg(F.sum("size").alias("_sum"))
    before = F.sum("_sum").over(Window.partitionBy("source").orderBy("_span")) - F.col("_sum")
    at = (totals.withColumn("_before", before).join(plan.withColumnRenamed("source", "_s"),
                                                    F.col("source").eqNullSafe(F.col("_s")))
          .where((F.col("_before") <= F.col("_rest")) & (F.col("_rest") < F.col("_before") + F.col("_sum")))
          .select(F.col("_s"), F.col("_span").alias("_cut_span"), "_before", "_rest"))
    units = (ranged.join(at, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_span") == F.col("_cut_span")))
             .groupBy("source", "_key", "_id", "_before", "_rest").agg(F.sum("size").alias("_unit")))
    start = (F.sum("_unit").over(Window.partitionBy("source").orderBy("_key", "_id")) - F.col("_unit") + F.col("_before"))
    cut = (units.withColumn("_start", start)
           .where((F.col("_start") <= F.col("_rest")) & (F.col("_rest") < F.col("_start") + F.col("_unit")))
           .select(F.col("source").alias("_s"), F.col("_key").alias("_cut_key"), F.col("_id").alias("_cut_id"),
                   (F.col("_rest") - F.col("_start")).alias("_cut_words"), F.col("_unit").alias("_cut_unit")))
    return (plan.join(cut, F.col("source").eqNullSafe(F.col("_s")), "left")
            .select(F.col("source").alias("_source"), F.col("source_size").alias("_source_size"),
                    F.col("target").alias("_target"), F.col("epochs").alias("_epochs"), "_cut_key", "_cut_id",
                    "_cut_words", "_cut_unit"))


def _keyed(docs: DataFrame, id_col: str, source_col: str, text_col: str, seed: int) -> DataFrame:
    return docs.withColumns({
        "_id": F.coalesce(F.col(id_col).cast("string"), F.lit("")),
        "_key": F.xxhash64(F.lit(seed), F.col(id_col)), "_src": F.col(source_col), "_size": word_count(text_col)})


def _takes(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                max_epochs: float = MAX_EPOCHS, seed: int = 7) -> DataFrame:
    """``docs`` with ``_size``, ``_source_size``, ``_target``, ``_copies`` and ``_part``."""
    keyed = _keyed(docs, id_col, source_col, text_col, seed)
    sized = cut_lineage(keyed.select(F.col("_src").alias("source"), "_id", "_key", F.col("_size").alias("size")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, total_share, max_epochs)
    cuts = cut_lineage(_cuts(sized, cut_lineage(targets)))
    cuts = F.broadcast(cuts) if cuts.count() <= BROADCAST_SOURCES else cuts
    unsigned = lambda c: F.shiftrightunsigned(c, 1)
    place, cut = F.struct(unsigned("_key"), "_key", "_id"), F.struct(unsigned("_cut_key"), "_cut_key", "_cut_id")
    inside = F.coalesce(place < cut, F.lit(False))
    at_cut = F.coalesce(place == cut, F.lit(False))
    return (keyed.join(cuts, F.col("_src").eqNullSafe(F.col("_source")))
            .withColumn("_copies", F.col("_epochs") + inside.cast("long"))
            .withColumn("_part", F.when(at_cut, F.expr("_size * _cut_words div _cut_unit")).otherwise(F.lit(0)).cast("long"))
            .select(*docs.columns, *ADDED))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``copies`` (whole takes) and ``part`` (words of a last, cut take)."""
    return _takes(docs, **options).withColumns({c[1:]: F.col(c) for c in ADDED}).drop(*ADDED)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, the one at a source's cut with its first words only."""
    names = {"doc_id": "id_col", "source": "source_col", "text": "text_col"}
    columns = {name: options.pop(option, name) for name, option in names.items()}
    text = columns.pop("text")
    takes = F.concat(F.array_repeat(F.lit(-1).cast("long"), F.col("_copies").cast("int")),
                     F.when(F.col("_part") > 0, F.array("_part")).otherwise(F.array().cast("array<long>")))
    words = F.slice(F.regexp_extract_all("text", F.lit(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)")), 1,
                    F.greatest(F.col("_take"), F.lit(0)).cast("int"))
    taken = F.when(F.col("_take") < 0, F.col("text")).otherwise(F.array_join(words, ""))
    return (_takes(packed(docs, text, **columns), **options).withColumn("_take", F.explode(takes))
            .select(*unpacked(docs.columns, text, taken)))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into the mix of all sources."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("copies") * F.col("size") + F.col("part")).alias("taken"))
