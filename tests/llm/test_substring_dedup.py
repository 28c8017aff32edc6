"""Test word-level substring deduplication against a reference that stores every sliding window in a set."""

import random

import pytest

from asknown.crosscheck import statement
from asknown.llm import jobs
from asknown.llm.substring_dedup import remove_repeated_words
from tests.llm.corpora import (
    WORD,
    mark_repeated_tokens,
    make_documents,
    get_executed_plan,
    make_repetitive_corpus,
    find_covered_spans,
)
from tests.support import assert_same_rows, assert_same_table, run_duckdb_query


def _words(text):
    return tuple(WORD.findall(text or ""))


def _make_heavily_branching_corpus():
    rng = random.Random(5)
    return [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(60))))
        for doc_id in range(80)
    ]


@pytest.mark.parametrize(
    "rows, window",
    [
        (make_repetitive_corpus(1), 20),
        (make_repetitive_corpus(2), 2),
        (_make_heavily_branching_corpus(), 7),
    ],
)
def test_deduplication_matches_reference(spark, rows, window):
    deduped_rows = remove_repeated_words(make_documents(spark, rows), window).collect()
    assert_same_rows(
        [
            (row.doc_id, _words(row.text), row.n_words, tuple(map(tuple, row.removed)))
            for row in deduped_rows
        ],
        [
            (
                doc_id,
                tuple(
                    word
                    for word, is_duplicate in zip(words, duplicate_mask)
                    if not is_duplicate
                ),
                len(words),
                find_covered_spans(duplicate_mask),
            )
            for doc_id, _, words, duplicate_mask in mark_repeated_tokens(
                rows, _words, window
            )
        ],
    )


def test_preserves_whitespace_nulls_and_passthrough_columns(spark):
    rows = [(1, " a b\tc \n"), (2, "x\n\na  b c\ty "), (3, "a b c"), (4, None)]
    deduped_df = remove_repeated_words(
        make_documents(spark, rows, parcel="p", digest="d", N_WORDS=-1), window=3
    )
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "parcel",
        "digest",
        "n_words",
        "removed",
    ]
    assert sorted(row[:3] for row in deduped_df.collect()) == [
        (1, " a b\tc \n", "p"),
        (2, "x\n\ny ", "p"),
        (3, "", "p"),
        (4, None, "p"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_words(make_documents(spark, [])).collect() == []


def test_job_matches_reference_sql_and_shuffles_text_once(spark, sample_dir):
    result_df = jobs.repeated_word_windows(spark, sample_dir)
    assert_same_table(
        result_df.toArrow(),
        run_duckdb_query(statement("words_left_after_repeats"), sample_dir),
    )
    plan = get_executed_plan(result_df)
    assert (plan.count("FileScan"), plan.count("FlatMapCoGroupsInArrow")) == (1, 3)
