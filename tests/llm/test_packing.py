"""Test that sequence packing places each token exactly once, leaves no gaps, and clusters similar documents."""

import random
from collections import defaultdict
from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from asknown.llm import jobs
from asknown.llm.hilbert import hilbert_keys
from asknown.llm.packing import assemble_sequences, pack_documents
from asknown.llm.vocabulary import Vocabulary, tokenizer_file
from tests.llm.corpora import make_documents, make_random_text
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def closed_ids():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


def _sort_and_validate_pieces(pieces_df, sequence_length):
    """Return the pieces sorted by position, asserting that none leaves a gap or overflows its sequence."""
    sorted_pieces = sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    position = 0
    for piece in sorted_pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length
    return sorted_pieces


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_vocabulary_matches_across_formats_and_rejects_unsupported_tokenizers(
    vocabulary,
):
    assert dict(
        Vocabulary.from_tokenizer_file(tokenizer_file("byte_bpe_50k.json")).ranks
    ) == dict(vocabulary.ranks)
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Vocabulary.from_tokenizer_file(tokenizer_file("word_bpe_49k.json"))


def test_edge_case_rows_round_trip_and_pack_identically_after_repartition(
    spark, vocabulary, closed_ids
):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (3, "<|endoftext|> é\n\n"),
    ]
    rows += [
        (4, make_random_text(random.Random(0), 20_000)),
        *((doc_id, "a tie") for doc_id in range(10, 60)),
    ]
    docs_df = make_documents(spark, rows, ids="x", row=1, position=2)
    pieces = _sort_and_validate_pieces(
        pack_documents(docs_df, vocabulary, length=64), 64
    )
    reconstructed = []
    for piece in pieces:
        prefix = reconstructed.pop()[1] if piece.start else b""
        assert len(prefix) == 4 * piece.start
        reconstructed.append((piece.doc_id, prefix + piece.ids))
    assert_same_rows(
        reconstructed, [(doc_id, closed_ids(text).tobytes()) for doc_id, text in rows]
    )
    assert (
        _sort_and_validate_pieces(
            pack_documents(docs_df.repartition(3), vocabulary, length=64), 64
        )
        == pieces
    )


def test_clusters_documents_by_topic(spark, vocabulary):
    rng = random.Random(0)
    topics = [
        words.split()
        for words in (
            "oven salt flour",
            "goal team coach",
            "bond rate yield",
            "star moon orbit",
        )
    ]
    rows = [
        (doc_id, " ".join(rng.choices(topics[doc_id % 4], k=200)))
        for doc_id in range(200)
    ]
    topic_order = [
        piece.doc_id % 4
        for piece in _sort_and_validate_pieces(
            pack_documents(make_documents(spark, rows), vocabulary), 1024
        )
    ]
    assert sum(a != b for a, b in pairwise(topic_order)) < 20


@pytest.mark.parametrize(
    "text, last",
    [("a b c d e f g", [308, 0]), ("a b c d e f g h", [308, 289, 0, 9, 9, 9])],
)
def test_pads_last_sequence_unless_length_is_power_of_two(
    spark, vocabulary, closed_ids, text, last
):
    pieces_df = pack_documents(make_documents(spark, [(7, text)]), vocabulary, length=6)
    sequences = (
        assemble_sequences(pieces_df, length=6, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == [
        closed_ids(text)[:6].tolist(),
        last,
    ]
    assert [(row.doc_ids, row.offsets) for row in sequences] == [([7], [0])] * 2


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        assemble_sequences(
            pack_documents(make_documents(spark, []), vocabulary)
        ).collect()
        == []
    )


def test_job_packs_every_token_exactly_once(
    spark, sample_dir, sample_texts, closed_ids
):
    token_ids_by_doc = {
        doc_id: closed_ids(text) for doc_id, text in sample_texts.items()
    }
    packed_counts = defaultdict(int)
    for piece in _sort_and_validate_pieces(jobs.packed_pieces(spark, sample_dir), 1024):
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
