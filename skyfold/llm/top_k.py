"""Exact top-k search by inner product with multi-resolution segment statistics.

A vector is summed up by the means and deviations of its segments, at ever
finer splits.  For two vectors these bound the inner product from above, which
is the same as a lower bound on their distance.  Each task scores a block of
candidates against a block of queries: bounds go from coarse to fine, a pair
falls out once its bound is under the query's k-th best score so far, and only
survivors are scored exactly, in integers.

Candidates are dealt by a hash of their id and meet every block of queries;
each task returns k rows per query, of which a last ranking keeps the best.

Defined results: vectors that are null, empty or hold null or non-finite
components take no part; shorter vectors are compared as if zeros followed.
Ties go to the smaller id.  Rows that repeat an id are candidates each, but no
row is its own query's answer.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 1024
K = 10
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 4096
LEVELS = (2, 8, 32)


def _vectors(column: pa.ChunkedArray, width: int) -> np.ndarray:
    out = np.zeros((len(column), width))
    for i, v in enumerate(column.to_numpy(zero_copy_only=False)):
        out[i, :len(v)] = v
    return out


def _summary(v: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of the segments, scaled so that a dot product of two summaries bounds that of the vectors."""
    width = v.shape[1]
    edges = np.unique(np.linspace(0, width, min(segments, width) + 1).astype(int))
    n = np.diff(edges)
    mean = np.add.reduceat(v, edges[:-1], axis=1) / n
    spread = np.add.reduceat(v * v, edges[:-1], axis=1) / n - mean * mean
    return np.hstack([mean * np.sqrt(n), np.sqrt(np.maximum(spread, 0) * n)])


def best_matches(q_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, v: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """``(query id, id, score)`` of each query's ``k`` best rows of ``v``, smaller ids first among ties."""
    exact = np.float64 if np.abs(q).sum(axis=1).max(initial=0) * np.abs(v).max(initial=0) < 2**53 else np.int64
    top = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(q)
    floor = np.full(len(q), -np.inf)
    q_levels = [_summary(q, s) for s in LEVELS]
    for lo in range(0, len(v), CANDIDATE_BLOCK):
        block, block_ids = v[lo:lo + CANDIDATE_BLOCK], ids[lo:lo + CANDIDATE_BLOCK]
        alive = np.ones((len(q), len(block)), bool)
        for own, segments in zip(q_levels, LEVELS):
            bound = own @ _summary(block, segments).T
            alive &= bound + np.abs(bound) * 1e-9 + 1e-3 >= floor[:, None]
            if segments == LEVELS[0] and not np.isfinite(floor).all():
                # a first threshold: exact scores of the rows with the highest coarse bounds
                bound[q_ids[:, None] == block_ids[None, :]] = -np.inf
                first = np.argpartition(-bound, min(k, len(block) - 1), axis=1)[:, :k]
                seen = np.einsum("qd,qkd->qk", q, block[first])
                seen[~np.isfinite(np.take_along_axis(bound, first, axis=1))] = -np.inf
                if len(block) > k:
                    floor = np.maximum(floor, seen.min(axis=1))
        for i in range(len(q)):
            at = np.flatnonzero(alive[i])
            at = at[block_ids[at] != q_ids[i]]
            if not len(at):
                continue
            score = (block[at].astype(exact) @ q[i].astype(exact)).astype(np.int64)
            both_s, both_i = np.concatenate([top[i][0], score]), np.concatenate([top[i][1], block_ids[at]])
            order = np.lexsort((both_i, -both_s))[:k]
            top[i] = both_s[order], both_i[order]
            if len(order) == k:
                floor[i] = max(floor[i], both_s[order[-1]])
    counts = [len(s) for s, _ in top]
    return np.repeat(q_ids, counts), np.concatenate([i for _, i in top]), np.concatenate([s for s, _ in top])


def top_k(vectors: DataFrame, is_query, id_col: str = "vec_id", vector_col: str = "embedding",
          k: int = K, scale: int = SCALE) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` best other rows.

    A query row is one for which the column expression ``is_query`` holds.
    Vectors are compared after ``floor(scale * component)``.
    """
    whole = F.expr(f"forall(`{vector_col}`, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")
    rows = (vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & whole)
            .select(F.col(id_col).cast("long").alias("id"), is_query.alias("is_query"),
                    F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v")))
    queries = rows.where("is_query")
    n_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    parts = 2 * int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    block = F.pmod(F.xxhash64(F.lit("query"), "id"), F.lit(n_blocks)).cast("int")
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), block.alias("block"), "id", "v")
    held = rows.select(part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"), "id", "v")

    def run(q: pa.Table, c: pa.Table) -> pa.Table:
        if not q.num_rows or not c.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.int64())})
        width = max(max(map(len, t["v"].to_numpy())) for t in (q, c))
        found = best_matches(q["id"].to_numpy(), _vectors(q["v"], width), c["id"].to_numpy(), _vectors(c["v"], width), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found))))

    partial = (asked.groupBy("part", "block").cogroup(held.groupBy("part", "block"))
               .applyInArrow(run, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return partial.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best other embeddings for each embedding whose id is divisible by 100."""
    return top_k(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
