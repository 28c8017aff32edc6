"""Test suffix arrays against a naive sort, and byte-level deduplication against a set of all substrings."""

from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from asknown.llm import jobs, suffix_dedup
from asknown.llm.suffix_array import build_lcp_array, build_suffix_array
from asknown.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    mark_repeated_tokens,
    make_documents,
    get_executed_plan,
    make_repetitive_corpus,
    find_covered_spans,
)
from tests.support import assert_same_rows


def _remove_covered_bytes(data: bytes, duplicate_mask) -> bytes:
    return bytes(
        byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab" * 20, b"\0" * 17]),
        max_size=40,
    ).map(b"".join)
)
def test_suffix_and_lcp_arrays_match_reference(data):
    text = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    expected = [
        len(commonprefix([data[a:], data[b:]]))
        for a, b in zip([len(data), *suffix_array], suffix_array)
    ]
    assert build_lcp_array(text, suffix_array).tolist() == expected


def test_merge_keeps_first_occurrence_across_blocks(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "MERGE_BLOCK", 7)
    rng = np.random.default_rng(0)
    strings = rng.integers(0, 30, 100).astype("S2")
    occurrences = np.zeros(100, suffix_dedup.OCCURRENCE_DTYPE)
    occurrences["doc_id"] = rng.permutation(100)
    duplicate_ids = np.concatenate(
        list(suffix_dedup._MergedSuffixes(strings.dtype).add(strings, occurrences))
    )["doc_id"]
    first_ids = [
        occurrences["doc_id"][strings == string].min() for string in set(strings)
    ]
    assert sorted([*duplicate_ids, *first_ids]) == list(range(100))


@pytest.mark.parametrize(
    "length, shard_bytes, max_excerpts",
    [(100, 1 << 17, 20_000), (100, 700, 3), (7, 5_000, 50)],
)
def test_deduplication_matches_reference_regardless_of_sharding(
    spark, monkeypatch, length, shard_bytes, max_excerpts
):
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(suffix_dedup, "MAX_EXCERPTS_PER_ANCHOR", max_excerpts)
    rows = make_repetitive_corpus(seed=shard_bytes)
    deduped_rows = remove_repeated_bytes(
        make_documents(spark, rows), length, whole_characters=False
    ).collect()
    assert_same_rows(
        [
            (row.doc_id, row.text, row.n_bytes, tuple(map(tuple, row.removed)))
            for row in deduped_rows
        ],
        [
            (
                doc_id,
                None if text is None else _remove_covered_bytes(data, duplicate_mask),
                len(data),
                find_covered_spans(duplicate_mask),
            )
            for doc_id, text, data, duplicate_mask in mark_repeated_tokens(
                rows, str.encode, length
            )
        ],
    )


def test_preserves_partially_matched_characters_and_passthrough_columns(spark):
    docs_df = make_documents(
        spark,
        [(1, "ä shared ä"), (2, "Ĥ shared ö")],
        parcel="p",
        rest=1.5,
        removed="old",
    )
    deduped_df = remove_repeated_bytes(docs_df, length=8)
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "parcel",
        "rest",
        "n_bytes",
        "removed",
    ]
    assert sorted(row[:4] for row in deduped_df.collect()) == [
        (1, "ä shared ä", "p", 1.5),
        (2, "Ĥö", "p", 1.5),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(make_documents(spark, [])).collect() == []


def test_job_hashes_remaining_bytes_and_shuffles_text_once(
    spark, sample_dir, sample_texts
):
    result_df = jobs.repeated_byte_strings(spark, sample_dir)
    expected = [
        (
            doc_id,
            len(data),
            sum(duplicate_mask),
            len(find_covered_spans(duplicate_mask)),
            sha256(_remove_covered_bytes(data, duplicate_mask)).hexdigest(),
        )
        for doc_id, _, data, duplicate_mask in mark_repeated_tokens(
            sample_texts.items(), str.encode, 100
        )
    ]
    assert_same_rows(list(map(tuple, result_df.collect())), expected)
    assert get_executed_plan(result_df).count("FileScan") == 1
