"""Test exact deduplication: duplicate groups, edge cases, and Bloom filter selectivity before the shuffle."""

from hashlib import sha256

import pytest

from asknown.crosscheck import statement
from asknown.llm import exact_dedup, jobs
from asknown.llm.exact_dedup import copy_groups, drop_exact_duplicates
from tests.llm.corpora import make_documents, runs_python
from tests.support import assert_same_rows, assert_same_table, run_duckdb_query

LONG_TEXT = "long " * 400_000
ROWS = [
    *[(1, "a"), (5, "a"), (None, "a"), (2, "A"), (3, "a ")],
    *[(6, None), (4, ""), (7, "twice"), (7, "twice"), (None, "no id")],
    *[(8, LONG_TEXT), (9, LONG_TEXT), (10, LONG_TEXT + "!")],
]


def test_job_matches_reference_sql_without_python_udfs(spark, sample_dir):
    result_df = jobs.exact_copies(spark, sample_dir)
    assert_same_table(
        result_df.toArrow(), run_duckdb_query(statement("copy_groups"), sample_dir)
    )
    assert not runs_python(result_df)


@pytest.mark.parametrize("filter_words", [1, exact_dedup.MAX_FILTER_WORDS])
def test_handles_edge_cases_and_hot_key_for_any_bloom_filter_size(
    spark, monkeypatch, as_if_huge, filter_words
):
    monkeypatch.setattr(exact_dedup, "MAX_FILTER_WORDS", filter_words)
    groups = copy_groups(
        make_documents(
            spark, ROWS + [(doc_id, "hot") for doc_id in range(100, 140)], kept="x"
        )
    ).collect()
    assert_same_rows(
        [row[:4] for row in groups],
        [
            *[
                (1, 5, 3, False),
                (5, 5, 3, True),
                (None, 5, 3, False),
                (2, 2, 1, True),
                (3, 3, 1, True),
            ],
            *[
                (6, 6, 2, True),
                (4, 6, 2, False),
                (7, 7, 2, True),
                (7, 7, 2, True),
                (None, None, 1, True),
            ],
            *[(8, 9, 2, False), (9, 9, 2, True), (10, 10, 1, True)],
            *[(doc_id, 139, 40, doc_id == 139) for doc_id in range(100, 140)],
        ],
    )
    assert {row.text_sha256 for row in groups if row.keep_id == 6} == {
        sha256().hexdigest()
    }


def test_keeps_one_complete_row_per_group(spark):
    docs_df = make_documents(
        spark, ROWS, text_sha256="mine", rank=0, filter_bits=-1, _0="x"
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(doc_id, "mine", 0, -1, "x") for doc_id in (5, 2, 3, 6, 7, None, 9, 10)]
    assert_same_rows(list(map(tuple, deduped_df.drop("text").collect())), expected)


def test_bloom_filter_excludes_most_unique_rows_from_shuffle(spark):
    hashes_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "sha2(string(greatest(id, 999)), 256) AS text_sha256"
    )
    _, candidates_df = exact_dedup._split_duplicate_candidates(hashes_df)
    assert 1_000 <= candidates_df.count() < 1_100


def test_empty_input_returns_no_rows(spark):
    assert (
        copy_groups(make_documents(spark, [])).collect()
        == drop_exact_duplicates(make_documents(spark, [])).collect()
        == []
    )
