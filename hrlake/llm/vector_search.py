"""Exact top-k search by inner product over an impact-ordered index.

Vectors are stored in blocks. A block's postings are ordered by impact, the
magnitude of a quantised component, and scored one impact level at a time over
all vectors at once. What the remaining levels can still add is bounded by the norms of
what is left, so scoring stops as soon as the bounds prove that few
vectors can be among the best. Those are then scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hrlake.llm.staging import read_corpus

BLOCK, CHUNK = 4096, 1024  # vectors per index block, queries scored together
# Stop once at most this many vectors per wanted result are possible.
POSSIBLE_PER_RESULT = 4


def quantised(vector: Column, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def _matrix(rows: pa.ListScalar, width: int) -> np.ndarray:
    """Vectors of one block; shorter ones end in zeros."""
    vectors = rows.values
    sizes = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(sizes), width), np.int64)
    matrix[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix


def possible_members(queries: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Which vectors may be among each query's k best: a superset, by proof."""
    k = min(k, len(vectors))
    exact = float(np.abs(queries).max(initial=0)) * np.abs(vectors).max(initial=0) * vectors.shape[1]
    kind = np.float32 if exact < 2**23 else np.float64
    queries = queries.astype(kind)
    norms = np.sqrt((queries.astype(float) ** 2).sum(axis=1, keepdims=True))
    slack = 0.01 + exact * np.finfo(kind).eps * vectors.shape[1]
    levels = np.frexp(np.abs(vectors).astype(float))[1]
    left = (vectors.astype(float) ** 2).sum(axis=1)
    whole, scores = left.max(initial=0), np.zeros((len(queries), len(vectors)), kind)
    for level in np.unique(levels)[::-1]:
        segment = np.where(levels == level, vectors, 0)
        scores += queries @ segment.T.astype(kind)
        left = left - (segment.astype(float) ** 2).sum(axis=1)
        if left.max(initial=0) > whole / 16:
            continue  # too much is open for a proof
        reach = (norms * np.sqrt(np.maximum(left, 0)) + slack).astype(kind)
        least = np.partition(scores - reach, len(vectors) - k, axis=1)[:, len(vectors) - k]
        possible = scores + reach >= least[:, None]
        if possible.sum() <= POSSIBLE_PER_RESULT * k * len(queries):
            return possible
    reach = slack
    least = np.partition(scores, len(vectors) - k, axis=1)[:, len(vectors) - k]
    return scores + 2 * reach >= least[:, None]


def _best(batches: Iterator[pa.RecordBatch], k: int, width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for query_ids, query_rows, ids, rows in zip(*(batch[c] for c in ("query_ids", "queries", "ids", "vectors"))):
            query_ids, ids = query_ids.values.to_numpy(), ids.values.to_numpy()
            queries, vectors = _matrix(query_rows, width), _matrix(rows, width)
            # One more than asked for, as the query's own row may be among them.
            query, member = np.nonzero(possible_members(queries, vectors, k + 1))
            other = query_ids[query] != ids[member]
            query, member = query[other], member[other]
            score = np.concatenate(
                [(queries[query[i : i + BLOCK]] * vectors[member[i : i + BLOCK]]).sum(axis=1) for i in range(0, len(query), BLOCK)]
                or [np.empty(0, np.int64)]
            )
            order = np.lexsort((ids[member], -score, query))
            query, member, score = query[order], member[order], score[order]
            top = np.arange(len(query)) - np.searchsorted(query, query) < k
            yield pa.record_batch(
                [pa.array(query_ids[query[top]]), pa.array(ids[member[top]]), pa.array(score[top])],
                names=["query_id", "vec_id", "score"],
            )


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query.

    Both tables have a long ``vec_id`` and an array<long> ``impacts``. Ties go to the smaller
    vec_id, and a vector with the query's own id is no result. Vectors of different
    lengths are compared as if the shorter ended in zeros. Scores have to fit into a
    long. Rows with equal ids are one vector; the greatest of them counts.
    """
    one_each = lambda df: df.groupBy("vec_id").agg(F.max("impacts").alias("impacts"))
    vectors, queries = one_each(vectors), one_each(queries)
    n, width = vectors.agg(F.count("*"), F.max(F.size("impacts"))).first()
    chunks = max(1, -(-queries.count() // CHUNK))
    # Few queries would keep few tasks busy, so each chunk meets the blocks in several groups.
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(1, -(-n // BLOCK))
    groups = min(blocks, -(-4 * partitions // chunks))
    # Ids are distinct here, so their hashes fill blocks evenly.
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    packed = vectors.groupBy(block.alias("block")).agg(
        F.collect_list(F.struct("vec_id", "impacts")).alias("rows")
    )
    asked = queries.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).alias("chunk")).agg(
        F.collect_list(F.struct("vec_id", "impacts")).alias("asked")
    )
    asked = asked.withColumn("group", F.explode(F.expr(f"sequence(0L, {groups - 1}L)")))
    scored = (
        packed.withColumn("chunk", F.explode(F.expr(f"sequence(0L, {chunks - 1}L)")))
        .withColumn("group", F.col("block") % groups)
        .join(asked, ["chunk", "group"])
        .select(
            F.col("asked.vec_id").alias("query_ids"),
            F.col("asked.impacts").alias("queries"),
            F.col("rows.vec_id").alias("ids"),
            F.col("rows.impacts").alias("vectors"),
        )
        .mapInArrow(partial(_best, k=k, width=max(width or 0, 1)), "query_id long, vec_id long, score long")
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        scored.withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(
    spark: SparkSession, tables: str, k: int = 20, scale: int = 64, every: int = 20
) -> DataFrame:
    """Neighbours of the embeddings whose vec_id is divisible by ``every``.

    Vectors that are NULL or hold a NULL or non-finite component take no part.
    """
    usable = F.col("vec_id").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    )
    vectors = (
        read_corpus(spark, tables, "embeddings")
        .where(usable)
        .select(F.col("vec_id").cast("long").alias("vec_id"), quantised(F.col("embedding"), scale).alias("impacts"))
    )
    return top_k(vectors, vectors.where(F.col("vec_id") % every == 0), k)
