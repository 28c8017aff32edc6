"""Tests for MaxScore search against brute-force scoring of all pairs."""

import math
import random

import numpy as np
import pytest

from asknown.crosscheck import statement
from asknown.llm import jobs
from asknown.llm.top_k import (
    NO_SCORE,
    QUERY_BATCH_SIZE,
    max_score_search,
    quantize_vector,
    top_k,
)
from tests.support import assert_same_rows, assert_same_table, run_duckdb_query


def _search(spark, rows, **options):
    vectors = spark.createDataFrame(
        rows, "vec_id bigint, weights array<bigint>"
    ).selectExpr("*", "1 shard", "2 score")
    return list(
        map(
            tuple,
            top_k(
                vectors.withColumnRenamed("vec_id", "query_id"), vectors, **options
            ).collect(),
        )
    )


def test_pruning_keeps_all_pairs_above_threshold():
    rng = np.random.default_rng(0)
    weights = rng.integers(-9, 10, (40, 12))
    postings = rng.integers(-9, 10, (12, 300)) * (rng.random((12, 300)) < 0.5)
    thresholds = np.array([NO_SCORE, 0, 10**6, *rng.integers(-50, 250, 37)])
    scores = weights @ postings
    expected = [
        (query, vector, scores[query, vector])
        for query, vector in np.argwhere(scores > thresholds[:, None])
    ]
    assert sorted(zip(*max_score_search(weights, postings, thresholds))) == expected


@pytest.mark.parametrize("shard_vectors, block_queries", [(1_000, 1_000), (40, 70)])
def test_breaks_ties_by_lowest_id_regardless_of_partitioning(
    spark, shard_vectors, block_queries
):
    rng = random.Random(1)
    weights = [rng.choices(range(-2, 3), k=rng.randint(0, 5)) for _ in range(120)] + [
        [2, 2, -1]
    ] * 60
    rows = list(zip(rng.sample(range(-300, 300), len(weights)), weights))
    expected = []
    for query_id, query in rows:
        ranked = sorted(
            (-sum(map(math.prod, zip(query, vector))), n)
            for n, vector in rows
            if n != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:10], 1)
        ]
    assert_same_rows(
        _search(spark, rows, shard_vectors=shard_vectors, block_queries=block_queries),
        expected,
    )


def test_large_query_block_is_searched_in_batches(spark):
    weights = np.random.default_rng(2).integers(-20, 21, (2 * QUERY_BATCH_SIZE + 7, 6))
    scores = weights @ weights.T
    np.fill_diagonal(scores, NO_SCORE)
    expected = [
        (query, 1, int(row.argmax()), int(row.max()))
        for query, row in enumerate(scores)
    ]
    assert_same_rows(_search(spark, list(enumerate(weights.tolist())), k=1), expected)


def test_skips_invalid_rows_and_deduplicates_ids(spark):
    rows = [
        (1, [1, 2]),
        (2, [-3, 1]),
        (2, [-3, 1]),
        (2, [-4, 9]),
        (3, None),
        (4, [1, None]),
        (None, [5, 5]),
    ]
    assert sorted(_search(spark, rows)) == [(1, 1, 2, -1), (2, 1, 1, -1)]
    assert sorted(_search(spark, rows, k=1, skip_own_id=False)) == [
        (1, 1, 1, 5),
        (2, 1, 2, 10),
    ]
    assert _search(spark, []) == []


def test_only_finite_vectors_are_quantized(spark):
    vectors = [[0.5, -0.0001], [], None, [0.1, None], [math.nan], [-math.inf]]
    df = spark.createDataFrame(
        [(vector,) for vector in vectors], "embedding array<float>"
    )
    assert [row[0] for row in df.select(quantize_vector("embedding")).collect()] == [
        [512, -1],
        [],
        None,
        None,
        None,
        None,
    ]


def test_nearest_vectors_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(statement("highest_inner_products"), sample_dir)
    assert_same_table(jobs.nearest_vectors(spark, sample_dir).toArrow(), expected)
