"""Exact top-k search by inner product with MaxScore (Turtle and Flood, "Query evaluation", 1995).

Each dimension is a term, and the vector components in that dimension are its postings. A query's terms are sorted by
their score upper bound. Terms whose combined bound can't exceed the current k-th best score are non-essential. Only
the postings of essential terms are traversed. Non-essential terms are then probed per vector, highest bound first,
stopping once the vector can no longer reach the top k.

Vectors are hash-partitioned into shards and queries into blocks. Every block searches every shard, and the results
are merged.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from asknown.llm.arrays import RaggedArray, ragged_arange, lengths_to_row_indices
from asknown.llm.workers import prepare_workers

# Each shard is shuffled once per block and each block once per shard, so equal sizes minimize shuffle volume.
SHARD_VECTORS = BLOCK_QUERIES = 16_384

# Number of queries searched against a shard at once. Bounds the size of a task's partial score matrix.
QUERY_BATCH_SIZE = 256

# Shards are scanned in batches that double up to this size. Each batch recomputes essential terms as thresholds rise.
MAX_VECTOR_BATCH_SIZE = 512

NO_SCORE = np.iinfo(np.int64).min


def quantize_vector(vector_col: str, scale: int = 1024) -> Column:
    """Quantize each component x to floor(scale * x). Return null if any component is null or non-finite."""
    is_finite = F.forall(vector_col, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    shard_vectors: int = SHARD_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's top k vectors by inner product, as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Each input has an id (`query_id` or `vec_id`) and an integer array `weights`. Ties are broken by the smaller id,
    and all candidates are returned if there are fewer than k. Rows with a null id, null weights or a null element are
    skipped. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically greatest
    vector. Other columns are ignored. An error is raised if the weights are large enough that a score could overflow
    64 bits.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = vectors.sparkSession
    prepare_workers(spark)
    num_blocks = queries.count() // block_queries + 1
    num_shards = max(
        vectors.count() // shard_vectors + 1,
        2 * spark.sparkContext.defaultParallelism // num_blocks,
    )

    def bucket_and_replicate(
        df: DataFrame,
        id_col: str,
        hash_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        valid = df.where(
            F.col(id_col).isNotNull()
            & F.forall("weights", lambda weight: weight.isNotNull())
        )
        deduplicated = valid.groupBy(F.col(id_col).cast("bigint").alias("id")).agg(
            F.max("weights").alias("weights")
        )
        return deduplicated.select(
            "id",
            F.col("weights").cast("array<bigint>"),
            F.pmod(F.xxhash64("id"), num_buckets).cast("int").alias(hash_col),
            F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_col),
        )

    query_groups = bucket_and_replicate(
        queries, "query_id", "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    vector_groups = bucket_and_replicate(
        vectors, "vec_id", "shard", num_shards, "block", num_blocks
    ).groupBy("block", "shard")
    hits = query_groups.cogroup(vector_groups).applyInArrow(
        lambda block, shard: _search_shard(block, shard, k, skip_own_id),
        "query_id bigint, vec_id bigint, score bigint",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


class Hits(NamedTuple):
    """Scored (query, vector) pairs, with both identified by positional index."""

    query: np.ndarray
    vector: np.ndarray
    score: np.ndarray

    @classmethod
    def joined(cls, *parts: Hits) -> Hits:
        return cls(*np.concatenate([np.empty((3, 0), np.int64), *parts], axis=1))

    def where(self, indexer: np.ndarray) -> Hits:
        return Hits(*(field[indexer] for field in self))


def max_score_search(
    weights: np.ndarray, postings: np.ndarray, thresholds: np.ndarray
) -> Hits:
    """Return pairs scoring above their query's threshold. `weights` has one row per query, `postings` one per term."""
    bounds = np.maximum(
        weights * postings.max(axis=1, initial=0),
        weights * postings.min(axis=1, initial=0),
    )
    term_order = np.argsort(bounds, axis=1)
    cumulative_bounds = np.pad(
        np.take_along_axis(bounds, term_order, axis=1), ((0, 0), (1, 0))
    ).cumsum(axis=1)
    num_non_essential = (cumulative_bounds[:, 1:] <= thresholds[:, None]).sum(axis=1)
    is_essential = (np.argsort(term_order, axis=1) >= num_non_essential[:, None]) & (
        weights != 0
    )

    partial_scores = np.zeros((len(weights), postings.shape[1]), np.int64)
    for term, posting in enumerate(postings):
        active_queries = np.flatnonzero(is_essential[:, term])
        partial_scores[active_queries] += weights[active_queries, term, None] * posting

    unprobed_bound = cumulative_bounds[np.arange(len(weights)), num_non_essential]
    query, vector = np.nonzero(
        partial_scores + unprobed_bound[:, None] > thresholds[:, None]
    )
    hits = Hits(query, vector, partial_scores[query, vector])
    unprobed = num_non_essential[query]
    fully_scored = []
    while len(unprobed):
        fully_scored.append(hits.where(unprobed == 0))
        hits = hits.where(unprobed > 0)
        unprobed = unprobed[unprobed > 0] - 1
        term = term_order[hits.query, unprobed]
        hits = hits._replace(
            score=hits.score + weights[hits.query, term] * postings[term, hits.vector]
        )
        is_competitive = (
            hits.score + cumulative_bounds[hits.query, unprobed]
            > thresholds[hits.query]
        )
        hits = hits.where(is_competitive)
        unprobed = unprobed[is_competitive]
    return Hits.joined(*fully_scored)


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    # Scan in ascending id order, so a vector that only equals the threshold loses the tie-break and can be pruned.
    shard = shard.sort_by("id")
    query_ids = block["id"].to_numpy()
    vec_ids = shard["id"].to_numpy()
    weights, vectors = _to_padded_matrices(block["weights"], shard["weights"])
    postings = vectors.T.copy()
    if (
        np.abs(weights, dtype=float)
        @ np.abs(postings, dtype=float).max(axis=1, initial=0)
        >= 2.0**62
    ).any():
        raise OverflowError("the weights are too large for 64-bit scores")

    excluded_indices = np.where(
        np.isin(query_ids, vec_ids) & skip_own_id,
        np.searchsorted(vec_ids, query_ids),
        -1,
    )
    batch_hits = []
    for start in range(0, len(query_ids), QUERY_BATCH_SIZE):
        batch = slice(start, start + QUERY_BATCH_SIZE)
        hits = _top_k_hits(weights[batch], postings, k, excluded_indices[batch])
        batch_hits.append(hits._replace(query=hits.query + start))
    best = Hits.joined(*batch_hits)
    return pa.table(
        {
            "query_id": query_ids[best.query],
            "vec_id": vec_ids[best.vector],
            "score": best.score,
        }
    )


def _top_k_hits(
    weights: np.ndarray, postings: np.ndarray, k: int, excluded_indices: np.ndarray
) -> Hits:
    """Return each query's top k vectors in a shard, skipping the vector given for it in `excluded_indices`."""
    best = Hits.joined()
    thresholds = np.full(len(weights), NO_SCORE)
    start = 0
    while start < postings.shape[1]:
        end = start + min(max(start, 2 * k), MAX_VECTOR_BATCH_SIZE)
        hits = max_score_search(weights, postings[:, start:end], thresholds)
        hits = hits._replace(vector=hits.vector + start)
        best = Hits.joined(
            best, hits.where(hits.vector != excluded_indices[hits.query])
        )
        best = best.where(np.lexsort((best.vector, -best.score, best.query)))
        rank = ragged_arange(np.bincount(best.query), 1)
        thresholds[best.query[rank == k]] = best.score[rank == k]
        best, start = best.where(rank <= k), end
    return best


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert array columns to zero-padded matrices of equal width."""
    arrays = [RaggedArray.of_lists(column) for column in columns]
    width = max(array.lengths.max(initial=0) for array in arrays)
    matrices = [np.zeros((len(array.lengths), width), np.int64) for array in arrays]
    for matrix, array in zip(matrices, arrays):
        matrix[lengths_to_row_indices(array.lengths), ragged_arange(array.lengths)] = (
            array.values
        )
    return matrices
