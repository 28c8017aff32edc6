"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from asknown.llm import golay, jobs, simhash
from asknown.llm.simhash import (
    drop_near_duplicates,
    fingerprint_groups,
    near_duplicate_groups,
    with_fingerprints,
)
from tests.llm.corpora import (
    make_documents,
    brute_force_connected_components,
    plain_fingerprint,
    make_random_text,
)
from tests.support import assert_same_rows


def test_golay_word_has_one_or_six_keys_covering_its_neighbours():
    words = np.random.default_rng(0).integers(0, 1 << 23, 3_000)
    row_indices, codeword_indices = golay.neighbour_codeword_indices(words)
    assert set(np.bincount(row_indices, minlength=len(words))) == {0, 5}
    keys = {
        *enumerate(golay.codeword_index(words)),
        *zip(row_indices, codeword_indices),
    }
    assert keys == {
        key
        for bit in range(23)
        for key in enumerate(golay.codeword_index(words ^ 1 << bit))
    }


@pytest.mark.parametrize(
    "fingerprint", [0, *map(random.Random(0).getrandbits, [64] * 4)]
)
def test_fingerprints_within_hamming_distance_three_share_blocking_key(fingerprint):
    flip_masks = [
        sum(1 << bit for bit in bits)
        for distance in (1, 2, 3)
        for bits in combinations(range(64), distance)
    ]
    query, masks = (
        np.array(values, np.uint64).view(np.int64)
        for values in ([fingerprint], flip_masks)
    )
    probe_keys = [
        key
        for case, _, bits, _ in simhash._generate_blocking_keys(query)
        for key in bits << 4 | case
    ]
    matches = [
        np.isin(bits << 4 | case, probe_keys)
        for case, _, bits, is_index_key in simhash._generate_blocking_keys(
            query ^ masks
        )
        if is_index_key
    ]
    assert np.any(matches, axis=0).all()


def test_fingerprints_match_reference_for_edge_cases(spark):
    texts = [
        None,
        "",
        " \t",
        "One",
        "one  TWO",
        "a b c",
        "Ä b\x0bc d",
        "a\xa0b c",
        "x y " * 40_000,
        "w" * 100_000,
    ]
    result_rows = with_fingerprints(
        make_documents(spark, list(enumerate(texts)), fingerprint="old")
    ).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in result_rows} == dict(
        enumerate(map(plain_fingerprint, texts))
    )


@pytest.mark.parametrize("block_size, max_distance", [(1024, 3), (4, 3), (1024, 1)])
def test_components_match_brute_force_for_chains_and_dense_clusters(
    spark, monkeypatch, as_if_huge, block_size, max_distance
):
    monkeypatch.setattr(simhash, "BLOCK_SIZE", block_size)
    rng = random.Random(block_size)

    def flip_random_bits(fingerprint, num_bits):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    values = centres + [
        flip_random_bits(centre, rng.choice([1, 2, 3, 3, 3, 4])) for centre in centres
    ]
    values += [flip_random_bits(centres[2], rng.randint(0, 4)) for _ in range(60)]
    for _ in range(12):
        values.append(flip_random_bits(values[-1], 3))
    fingerprints = dict(zip(rng.sample(range(10_000), len(values)), values))
    table = pa.table(
        {
            "doc_id": list(fingerprints),
            "fingerprint": np.array(values, np.uint64).view(np.int64),
        }
    )
    groups = fingerprint_groups(spark.createDataFrame(table), max_distance).collect()
    expected = brute_force_connected_components(fingerprints, max_distance)
    assert_same_rows(
        [(row.doc_id, row.component_id) for row in groups], list(expected.items())
    )


def test_keeps_smallest_id_per_group(spark):
    text = make_random_text(random.Random(1), 3_000)
    rows = [
        (5, text),
        (2, text + " more"),
        (None, text),
        (3, None),
        (4, " "),
        (4, " "),
        (6, "other"),
        (6, "other"),
    ]
    docs_df = make_documents(spark, rows, component_id="mine", _share=1)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(doc_id, "mine") for doc_id in (2, None, 3, 6, 6)]
    assert_same_rows(
        [(row.doc_id, row.component_id) for row in deduped_df.collect()], expected
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_dir, sample_texts):
    fingerprints = {
        doc_id: plain_fingerprint(text) for doc_id, text in sample_texts.items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in brute_force_connected_components(fingerprints).items()
    ]
    result_df = jobs.near_duplicates(spark, sample_dir)
    assert result_df.columns == ["doc_id", "fingerprint", "component_id"]
    assert_same_rows(list(map(tuple, result_df.collect())), expected)
