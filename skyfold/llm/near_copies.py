"""Near-copy detection by Order MinHash over five-word k-mers.

Each k-mer of a text is labelled with its occurrence, so that all are distinct.
For each of ``SKETCHES`` hash functions a sketch joins the ``PICKS`` k-mers with
the smallest values in the order in which the text has them; texts that share a
sketch are candidates.  Candidates are verified by a banded alignment of their
k-mers: likeness is ``m / (a + b - m)`` for ``m`` k-mers aligned in order, and
the band is as wide as a likeness of ``MIN_LIKENESS`` allows, so it loses none.

Texts that are equal go through as one.  In a bucket of up to ``SMALL_BUCKET``
texts all pairs are verified.  In a larger one every text is first verified
against the most central text, the one whose sketches agree with most others,
which links most copies at one pair per text.  Texts that are then still outside
their bucket's largest class are compared with the whole bucket, in blocks of
about ``BLOCK_KMERS`` k-mers, so no link between texts of a bucket is lost.
Linked texts form classes.

Defined results: null is an empty text, and equal texts (empty ones too) are
copies of each other.  A text of fewer than five words is one k-mer.  Rows that
repeat an id are copies if their texts are equal.  Only the id and text columns
are read; columns added inside begin with an underscore.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.rows import packed, unpacked
from skyfold.llm.text_arrays import mix, shingles, text_blocks, word_hashes
from skyfold.operators.cluster import connected_components
from skyfold.session import stored

KMER_WORDS = 5
SKETCHES = 16
PICKS = 3
MIN_LIKENESS = 0.8
SMALL_BUCKET = 8
BLOCK_KMERS = 1 << 19
MARKS = 1 << 24
_FACTORS = np.random.default_rng(5).integers(0, 1 << 62, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_NONE = np.uint64((1 << 64) - 1)


def labelled_kmers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's k-mers, each made distinct by its occurrence in the row, and their offsets."""
    kmers, ends = shingles(*word_hashes(data, offsets), KMER_WORDS)
    if not len(kmers):
        return kmers, ends
    own = kmers ^ mix(np.repeat(np.arange(1, len(ends), dtype=np.uint64), np.diff(ends)))
    order = np.argsort(own, kind="stable")
    new = np.concatenate([[True], own[order][1:] != own[order][:-1]])
    if not new.all():
        at = np.arange(len(order))
        occurrence = np.empty(len(order), np.uint64)
        occurrence[order] = at - np.maximum.accumulate(np.where(new, at, 0))
        kmers = np.where(occurrence > 0, mix(kmers + occurrence), kmers)
    return kmers, ends


def order_sketches(kmers: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``SKETCHES`` values for each row that has k-mers, in row order."""
    begins = ends[:-1][np.diff(ends) > 0]
    place = np.arange(len(kmers), dtype=np.uint64)
    out = np.empty((len(begins), SKETCHES), np.uint64)
    for s, factor in enumerate(_FACTORS):
        value = (kmers * factor) >> np.uint64(32) << np.uint64(32) | place
        picked = np.empty((len(begins), PICKS), np.uint64)
        for p in range(PICKS):
            least = np.minimum.reduceat(value, begins)
            picked[:, p] = np.where(least == _NONE, _NONE, least & np.uint64(0xFFFFFFFF))
            value[picked[least != _NONE, p].astype(np.int64)] = _NONE
        picked.sort(axis=1)
        joint = np.full(len(begins), s + 1, np.uint64)
        for p in range(PICKS):
            there = picked[:, p] != _NONE
            chosen = np.where(there, kmers[np.where(there, picked[:, p], 0).astype(np.int64)], 0)
            joint = mix(joint * np.uint64(0x9E3779B97F4A7C15) + chosen)
        out[:, s] = joint
    return out


def aligned_likeness(a: np.ndarray, b: np.ndarray, least: float = MIN_LIKENESS) -> float:
    """Likeness of two sequences of distinct k-mers by their longest common subsequence within the band."""
    common, i, j = np.intersect1d(a, b, assume_unique=False, return_indices=True)
    near = np.abs(i - j) <= (1 - least) * max(len(a), len(b)) + 1
    j = j[near][np.argsort(i[near])]
    if len(j) and not (np.diff(j) > 0).all():
        tails: list[int] = []
        for x in j.tolist():
            at = bisect_left(tails, x)
            tails[at:at + 1] = [x]
        matched = len(tails)
    else:
        matched = len(j)
    return matched / (len(a) + len(b) - matched) if len(a) or len(b) else 1.0


def _text_key(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(text_col, F.lit("")))


def _sketched(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_blocks(batch.column(1)):
                kmers, ends = labelled_kmers(data, offsets)
                size = np.diff(ends)
                values: list = [None] * (hi - lo)
                if len(kmers):
                    for i, row in zip(np.flatnonzero(size), order_sketches(kmers, ends).view(np.int64)):
                        values[i] = row
                yield pa.record_batch([batch.column(0).slice(lo, hi - lo), pa.array(size, pa.int32()),
                                       pa.array(values, pa.list_(pa.int64()))], names=["key", "size", "sketches"])

    return texts.mapInArrow(run, "key long, size int, sketches array<long>")


def shared_buckets(sketches: DataFrame) -> DataFrame:
    """``(bucket, key, size, texts)`` for each sketch that several texts share, from one ``(key, size, sketches)`` row per text."""
    rows = sketches.select("key", "size", F.explode("sketches").alias("bucket"))
    shared = stored(rows.groupBy("bucket").agg(F.count("*").cast("int").alias("texts")).where("texts > 1"), "buckets")
    return stored(rows.join(shared, "bucket"), "bucketed")


def candidate_pairs(held: DataFrame, least: float = MIN_LIKENESS) -> DataFrame:
    """``(left, right)`` keys to verify first: all pairs of small buckets, and each text of a large one with its head."""
    central = stored(held.groupBy("key").agg(F.sum("texts").alias("score")), "central")
    heads = stored(held.where(F.col("texts") > SMALL_BUCKET).join(central, "key").groupBy("bucket")
                   .agg(F.max(F.struct("score", "key", "size")).alias("head"))
                   .select("bucket", F.col("head.key").alias("other"), F.col("head.size").alias("other_size")), "heads")
    stars = held.join(heads, "bucket").select("key", "size", "other", "other_size")
    small = (held.where(F.col("texts") <= SMALL_BUCKET).groupBy("bucket")
             .agg(F.collect_list(F.struct("key", "size")).alias("all")).select(F.explode("all").alias("a"), "all")
             .select("a", F.explode("all").alias("b"))
             .select(F.col("a.key").alias("key"), F.col("a.size").alias("size"), F.col("b.key").alias("other"),
                     F.col("b.size").alias("other_size")).where("key < other"))
    # sizes further apart than the likeness allows cannot align well enough
    close = F.least("size", "other_size") >= least * F.greatest("size", "other_size")
    return (stars.unionByName(small).where((F.col("key") != F.col("other")) & close)
            .select(F.least("key", "other").alias("left"), F.greatest("key", "other").alias("right")).distinct())


def _unsettled(large: DataFrame, links: DataFrame) -> DataFrame:
    """Rows of the large buckets that hold several classes of linked texts, with each text's class.

    ``open`` marks texts outside the largest class of their bucket.  Of two texts
    in different classes at least one is open.
    """
    nodes = links.select(F.explode(F.array("src", "dst")).alias("key")).distinct()
    linked = connected_components(nodes.withColumnRenamed("key", "node"), links).withColumnRenamed("node", "key")
    rows = stored(large.join(linked, "key", "left")
                  .select("bucket", "key", "size", F.coalesce("component", "key").alias("component")), "classed")
    largest = (rows.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket")
               .agg(F.max(F.struct("n", "component")).alias("most"), F.count("*").alias("classes")).where("classes > 1")
               .select("bucket", F.col("most.component").alias("main")))
    return stored(rows.join(largest, "bucket").withColumn("open", F.col("component") != F.col("main")).drop("main"), "unsettled")


def _block_links(rows: DataFrame, kmers: DataFrame, least: float) -> DataFrame:
    """``(src, dst)`` links that join the classes of ``_unsettled`` rows: every open text against its whole bucket."""
    blocks = rows.groupBy("bucket").agg(
        F.ceil(F.sum(F.when(F.col("open"), F.col("size"))) / BLOCK_KMERS).alias("down"),
        F.ceil(F.sum("size") / BLOCK_KMERS).alias("across"))
    spread = rows.join(blocks, "bucket")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("key"), F.col(n))
    asking = spread.where("open").select("bucket", own("down").alias("i"), every("across").alias("j"), "key", "component", "open")
    asked = spread.select("bucket", every("down").alias("i"), own("across").alias("j"), "key", "component",
                          F.lit(False).alias("open"))

    def compare(block: pa.Table) -> pa.Table:
        block = block.sort_by([("open", "ascending"), ("key", "ascending")])
        key, opened = block["key"].to_numpy(), block["open"].to_numpy()
        texts = [np.frombuffer(v.as_py(), "<u4") for v in block["kmers"]]
        size = np.array([len(t) for t in texts])
        ends = np.concatenate([[0], np.cumsum(size)])
        number = np.unique(np.concatenate(texts), return_inverse=True)[1]
        part = np.unique(block["component"].to_numpy(), return_inverse=True)[1]
        others = int((~opened).sum())
        there, src, dst = np.zeros(len(number), bool), [], []
        for i in range(others, len(key)):
            far = part[:others] != part[i]
            far &= np.minimum(size[:others], size[i]) >= least * np.maximum(size[:others], size[i])
            if not far.any():
                continue
            mine = number[ends[i]:ends[i + 1]]
            there[mine] = True
            common = np.add.reduceat(there[number[:ends[others]]], ends[:others], dtype=np.int64)
            there[mine] = False
            # no alignment matches more k-mers than two texts have in common
            for j in np.flatnonzero(far & (common >= least * (size[:others] + size[i] - common))):
                if part[j] != part[i] and aligned_likeness(texts[i], texts[j], least) >= least:
                    src.append(key[i])
                    dst.append(key[j])
                    part[part == part[j]] = part[i]
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    return (asking.unionByName(asked).join(kmers, "key").groupBy("bucket", "i", "j")
            .applyInArrow(compare, "src long, dst long"))


def _marks(asked: DataFrame):
    """A broadcast bitmap of ``MARKS`` bits in which every asked key has its bit set.

    It lets tasks leave out most other texts before anything is shuffled; the
    join that follows removes the rest.  Its size is fixed.
    """
    slot = F.col("key").bitwiseAND(MARKS - 1)
    words = (asked.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toPandas())
    bitmap = np.zeros(MARKS // 64, np.uint64)
    bitmap[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return asked.sparkSession.sparkContext.broadcast(bitmap)


def near_copy_links(docs: DataFrame, text_col: str = "text", least: float = MIN_LIKENESS) -> DataFrame:
    """``(src, dst)``: keys of verified near copies, enough of them to join every class."""
    texts = docs.select(_text_key(text_col).alias("key"), F.coalesce(text_col, F.lit("")).alias("text"))
    held = shared_buckets(_sketched(texts).groupBy("key").agg(F.first("size").alias("size"),
                                                              F.first("sketches").alias("sketches")))
    pairs = stored(candidate_pairs(held, least), "pairs")
    large = held.where(F.col("texts") > SMALL_BUCKET)

    asked = stored(pairs.select(F.explode(F.array("left", "right")).alias("key")).unionByName(large.select("key"))
                   .distinct(), "asked")
    marks = _marks(asked)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column(0).to_numpy().view(np.uint64) % np.uint64(MARKS)
            batch = batch.filter(pa.array(marks.value[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1) > 0))
            for lo, hi, data, offsets in text_blocks(batch.column(1)):
                kmers, ends = labelled_kmers(data, offsets)
                short = (kmers >> np.uint64(32)).astype("<u4")
                yield pa.record_batch([batch.column(0).slice(lo, hi - lo),
                                       pa.array([short[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())],
                                      names=["key", "kmers"])

    kmers = stored(texts.mapInArrow(encode, "key long, kmers binary").join(asked, "key", "left_semi")
                   .groupBy("key").agg(F.first("kmers").alias("kmers")), "kmers")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = ([np.frombuffer(v.as_py(), "<u4") for v in batch.column(i)] for i in (2, 3))
            good = pa.array([aligned_likeness(x, y, least) >= least for x, y in zip(a, b)], pa.bool_())
            yield pa.record_batch([batch.column(0).filter(good), batch.column(1).filter(good)], names=["src", "dst"])

    left = kmers.select(F.col("key").alias("left"), F.col("kmers").alias("a"))
    right = kmers.select(F.col("key").alias("right"), F.col("kmers").alias("b"))
    links = stored(pairs.join(left, "left").join(right, "right").select("left", "right", "a", "b")
                   .mapInArrow(verify, "src long, dst long"), "links")
    return links.unionByName(_block_links(_unsettled(large, links), kmers, least))


def _classed_texts(docs: DataFrame, id_col: str, text_col: str, least: float = MIN_LIKENESS) -> DataFrame:
    """``(_key, first, component)``: each different text's key, its smallest id and its class."""
    links = stored(near_copy_links(docs, text_col, least), "links")
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    linked = connected_components(nodes, links)
    # one row per different text, so that a large class of equal texts is a single row here
    return stored(docs.select(F.col(id_col), _text_key(text_col).alias("_key")).groupBy("_key").agg(F.min(id_col).alias("first"))
                  .join(linked.select(F.col("node").alias("_key"), "component"), "_key", "left")
                  .select("_key", "first", F.coalesce("component", "_key").alias("component")), "texts")


def copy_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = MIN_LIKENESS) -> DataFrame:
    """``(id_col, _key, class_id)`` for every row; a class is named by its smallest id, and ``_key`` tells texts apart."""
    kinds = _classed_texts(docs, id_col, text_col, least)
    names = stored(kinds.groupBy("component").agg(F.min("first").alias("class_id")), "classes")
    named = stored(kinds.join(names, "component").select("_key", "class_id"), "named")
    return docs.select(F.col(id_col), _text_key(text_col).alias("_key")).join(named, "_key").select(id_col, "_key", "class_id")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the smallest id of each class of near copies; null comes after all ids.

    Classes are told apart by their texts, so unlike texts stay even if their ids are null or equal.
    """
    best = (_classed_texts(docs, id_col, text_col).groupBy("component")
            .agg(F.min(F.struct(F.col("first").isNull().alias("none"), "first", "_key")).alias("best"))
            .select(F.col("best._key").alias("_best"), F.col("best.first").alias("_first")))
    rows = packed(docs, text_col, id=id_col).withColumn("_key", _text_key("text"))
    kept = rows.join(best, (F.col("_key") == F.col("_best")) & F.col("id").eqNullSafe(F.col("_first")), "left_semi")
    # equal ids with equal texts are one document
    return kept.dropDuplicates(["id", "_key"]).select(*unpacked(docs.columns, text_col))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near copies of each document, named by its smallest id."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return copy_classes(docs).select("doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept"))
