"""Ranked lexical search: the best documents for each query text, by the Best Position Algorithm.

A text's terms are its runs of ASCII letters, digits and non-ASCII characters;
only A-Z are compared in lower case.  A document's score for a query is the sum
over the query's terms, repeats included, of ``weight * impact``: the weight
grows with the rarity of the term, and the impact with its share of the
document.  Both are whole numbers, so scores tie or differ exactly.

Documents are dealt into shards of about ``SHARD_POSTINGS`` postings.  In a shard
every term has a list of documents by falling impact.  A query reads its lists
from the top, and each document met is looked up in all the other lists, which
gives its whole score and its place in each list.  The first place of a list not
seen yet bounds all documents still unseen, however they were met; once these
bounds add up to less than the k-th best score, no other document can enter.  A
last ranking merges the shards.

Only terms that a query holds are kept, found by a bitmap of fixed size and an
exact join.  Terms are compared by 64-bit hashes.

Defined results: null and empty texts have no terms; documents without terms do
not count, and queries without terms find nothing.  Equal scores go by ascending
id.  Rows that repeat a document are documents each; rows that repeat a query are
one.  A document with a null id counts in the statistics and is never returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.llm.text_arrays import IS_BREAK, text_blocks, word_hashes
from skyfold.session import stored

K = 10
SHARD_POSTINGS = 1_000_000
QUERY_BLOCK = 1024
MARKS = 1 << 22
FIRST_DEPTH = 64
# impact = IMPACT * tf / (1000 * tf + SATURATION * m), with m = 100 for a document of average length
IMPACT, SATURATION, LENGTH_PERCENT = 1_000_000_000, 8, 75


def term_counts(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(first row, end row, terms per row, row of each different term, term, its count)`` for blocks of rows."""
    for lo, hi, data, offsets in text_blocks(column):
        terms, ends = word_hashes(data, offsets, IS_BREAK)
        row = np.repeat(np.arange(hi - lo), np.diff(ends))
        order = np.lexsort((terms, row))
        terms, row = terms[order], row[order]
        first = np.ones(len(terms), bool)
        first[1:] = (terms[1:] != terms[:-1]) | (row[1:] != row[:-1])
        at = np.flatnonzero(first)
        yield lo, hi, np.diff(ends), row[at], terms[at], np.diff(np.append(at, len(terms)))


def _lists(values: np.ndarray, row: np.ndarray, rows: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)), pa.array(values))


def _query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(query, term, repeats)`` for each different term of each different query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, _, _, row, terms, counts in term_counts(batch.column(1)):
                yield pa.record_batch([batch.column(0).take(pa.array(row + lo)), pa.array(terms.view(np.int64)), pa.array(counts)],
                                      names=["query", "term", "repeats"])

    texts = queries.select(F.xxhash64(id_col, text_col).alias("query"), text_col).dropDuplicates(["query"])
    return texts.mapInArrow(run, "query long, term long, repeats long")


def _marks(terms: DataFrame) -> np.ndarray:
    """``MARKS`` flags, set at the slot of every term; the driver sees at most ``MARKS / 64`` rows."""
    slot = F.col("term").bitwiseAND(MARKS - 1)
    words = (terms.groupBy(F.shiftright(slot, 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(term & 63 as int))")).alias("bits")).toPandas())
    bits = np.zeros(MARKS // 64, np.uint64)
    bits[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return np.unpackbits(bits.view(np.uint8), bitorder="little").astype(bool)


def _postings(docs: DataFrame, id_col: str, text_col: str, marks: np.ndarray) -> DataFrame:
    """``(doc, turn, n, terms, counts)`` for every document: its length and those of its terms that ``marks`` holds."""
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = 0
        for batch in batches:
            for lo, hi, n, row, terms, counts in term_counts(batch.column(1)):
                held = shared.value[(terms & np.uint64(MARKS - 1)).astype(np.int64)]
                row, terms, counts = row[held], terms[held], counts[held]
                yield pa.record_batch([batch.column(0).slice(lo, hi - lo), pa.array(np.arange(turn, turn + hi - lo)), pa.array(n),
                                       _lists(terms.view(np.int64), row, hi - lo), _lists(counts, row, hi - lo)],
                                      names=["doc", "turn", "n", "terms", "counts"])
                turn += hi - lo

    rows = docs.select(F.col(id_col).cast("long"), text_col)
    return rows.mapInArrow(run, "doc long, turn long, n long, terms array<long>, counts array<long>")


class ImpactLists:
    """The postings of a shard, as lists by falling impact and for direct access by document."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, terms: int, docs: int) -> None:
        self.docs = docs
        by_impact = np.lexsort((-impact, term))
        self.doc, self.impact = doc[by_impact], impact[by_impact]
        self.begin = np.searchsorted(term[by_impact], np.arange(terms + 1))
        key = term[by_impact] * docs + self.doc
        self.place = np.argsort(key)
        self.key = key[self.place]

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the ``k`` best and all that tie with the last of them."""
        begin, size = self.begin[terms], np.diff(self.begin)[terms]
        seen = [np.zeros(n + 1, bool) for n in size]
        front = np.zeros(len(terms), np.int64)
        met = np.zeros(self.docs, bool)
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth, step, kth = 0, FIRST_DEPTH, 0
        while depth < size.max(initial=0):
            read = np.concatenate([self.doc[b + min(depth, n):b + min(depth + step, n)] for b, n in zip(begin, size)])
            read = np.unique(read[~met[read]])
            met[read] = True
            score = np.zeros(len(read), np.int64)
            for i, term in enumerate(terms):
                key = term * self.docs + read
                at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
                there = self.key[at] == key
                place = self.place[at[there]]
                score[there] += weights[i] * self.impact[place]
                seen[i][place - begin[i]] = True
                front[i] += np.argmin(seen[i][front[i]:])
            found, scores = np.concatenate([found, read]), np.concatenate([scores, score])
            if len(scores) > k:
                kth = np.partition(scores, -k)[-k]
                found, scores = found[scores >= kth], scores[scores >= kth]
            elif len(scores) == k:
                kth = scores.min()
            more = front < size
            if (weights[more] * self.impact[(begin + front)[more]]).sum() < kth:
                break
            depth, step = depth + step, 2 * step
        return found, scores


def _search(asked: pa.Table, docs: pa.Table, k: int) -> pa.Table:
    """The ``k`` best documents of a shard for each query of a block."""
    names, term_of = np.unique(asked["term"].to_numpy(), return_inverse=True)
    lists = docs["terms"].combine_chunks()
    row = np.repeat(np.arange(len(docs)), np.diff(lists.offsets.to_numpy()))
    terms, counts = lists.flatten().to_numpy(), docs["counts"].combine_chunks().flatten().to_numpy()
    at = np.minimum(np.searchsorted(names, terms), len(names) - 1)
    held = names[at] == terms
    at, row, counts = at[held], row[held], counts[held]
    impact = IMPACT * counts // (1000 * counts + SATURATION * docs["m"].to_numpy()[row])
    lists = ImpactLists(at, row, impact, len(names), len(docs))
    order = np.argsort(asked["query"].to_numpy(), kind="stable")
    queries, begins = np.unique(asked["query"].to_numpy()[order], return_index=True)
    weights, ids = asked["weight"].to_numpy(), docs["doc"].to_numpy()
    out: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 3]
    for query, part in zip(queries, np.split(order, begins[1:])):
        found, scores = lists.best(term_of[part], weights[part], k)
        best = np.lexsort((ids[found], -scores))[:k]
        best = best[scores[best] > 0]
        out.append((np.full(len(best), query), ids[found[best]], scores[best]))
    return pa.table(dict(zip(("query", "doc", "score"), map(np.concatenate, zip(*out)))))


def ranked_documents(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     query_id_col: str = "item_id", query_text_col: str = "text", k: int = K) -> DataFrame:
    """``(query_id_col, rank, id_col, score)``: the ``k`` documents with the highest scores above 0 for each query."""
    wanted = stored(_query_terms(queries, query_id_col, query_text_col), "query-terms")
    held = stored(_postings(docs, id_col, text_col, _marks(wanted)), "postings")
    n_docs, n_terms, n_postings = held.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0)),
                                           F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    shards = n_postings // SHARD_POSTINGS + 1
    blocks = wanted.select("query").distinct().count() // QUERY_BLOCK + 1
    spread = held.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    rarity = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    asked = (wanted.join(spread, "term")
             .select(F.pmod("query", F.lit(blocks)).alias("block"), "query", "term", (rarity * F.col("repeats")).alias("weight"),
                     F.expr(f"explode(sequence(0L, {shards - 1}L))").alias("shard")))
    relative = F.expr(f"{100 - LENGTH_PERCENT} + ({LENGTH_PERCENT} * n * {n_docs}L) div {max(n_terms, 1)}L")
    dealt = (held.where(F.col("doc").isNotNull() & (F.size("terms") > 0))
             .select(F.expr(f"explode(sequence(0L, {blocks - 1}L))").alias("block"), "doc", relative.alias("m"),
                     "terms", "counts", F.pmod("turn", F.lit(shards)).alias("shard")))
    nothing = {name: pa.array([], pa.int64()) for name in ("query", "doc", "score")}

    def run(some_queries: pa.Table, some_docs: pa.Table) -> pa.Table:
        return _search(some_queries, some_docs, k) if len(some_queries) and len(some_docs) else pa.table(nothing)

    best = (asked.groupBy("shard", "block").cogroup(dealt.groupBy("shard", "block"))
            .applyInArrow(run, "query long, doc long, score long"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc"))
    names = (queries.select(F.col(query_id_col).alias("_name"), F.xxhash64(query_id_col, query_text_col).alias("query"))
             .dropDuplicates(["query"]))
    return (best.withColumn("rank", rank).where(F.col("rank") <= k).join(names, "query")
            .select(F.col("_name").alias(query_id_col), "rank", F.col("doc").alias(id_col), "score"))


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each ``benchmark`` text best, to see where it leaked into the corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return ranked_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
