"""Test the BPE transducer against tiktoken and the stream decoder against Python's UTF-8 decoder."""

import random
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from asknown.llm import bpe, jobs
from asknown.llm.arrays import RaggedArray
from asknown.llm.pieces import SPLIT_PATTERN, pretokenize_offsets
from asknown.llm.transducer import Transducer
from asknown.llm.utf8 import StreamDecoder
from asknown.llm.vocabulary import Vocabulary, tokenizer_file
from tests.llm.corpora import make_documents
from tests.support import assert_same_rows

FRAGMENTS = [
    *"'''   \n\t\r\x1c\x85\xa0　stmdl1٣.-\0é中😀́",
    "re",
    "ve",
    "ll",
    "S",
    " the",
    "<|endoftext|>",
    "ing",
]
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def _make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=dict(ranks), special_tokens={}
    )


def _encode(transducer, texts):
    return transducer.encode(pa.array(texts, pa.string())).to_lists().to_pylist()


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=5)
)
def test_pretokenization_matches_split_pattern(texts):
    data = RaggedArray.of_bytes(pa.array(texts, pa.string()))
    pretokens = [
        data.values[start:end].tobytes().decode()
        for start, end in pairwise(pretokenize_offsets(data))
    ]
    assert pretokens == [
        pretoken for text in texts for pretoken in regex.findall(SPLIT_PATTERN, text)
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_with_state_eviction(name):
    ranks = dict(Vocabulary.from_rank_file(tokenizer_file(name)).ranks)
    rng = random.Random(0)
    fragments = FRAGMENTS * 20 + [
        token.decode(errors="ignore").strip()
        for token in rng.sample(list(ranks), 3_000)
    ]
    transducer = Transducer(ranks, max_transitions=5_000)
    reference_encoding = _make_tiktoken_encoding(ranks)
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(300)
        ]
        assert _encode(transducer, texts) == list(
            map(reference_encoding.encode_ordinary, texts)
        )


@pytest.mark.parametrize("seed", range(20))
def test_encoding_matches_tiktoken_with_arbitrary_merge_ranks(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        "".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(25)
    )
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    texts = ["".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(200)]
    assert _encode(Transducer(ranks), texts) == list(
        map(_make_tiktoken_encoding(ranks).encode_ordinary, texts)
    )


def test_lookahead_does_not_grow_with_pretoken_length(vocabulary):
    transducer = Transducer(dict(vocabulary.ranks))
    patterns = ["a", "-", "=-", " ", "\n", "0", "ÃÂ", "haha"]
    texts = [pattern * 2_001 for pattern in patterns]
    assert _encode(transducer, texts) == list(
        map(_make_tiktoken_encoding(vocabulary.ranks).encode_ordinary, texts)
    )
    lookahead = transducer.lookahead()
    _encode(transducer, [pattern * 20_000 for pattern in patterns])
    assert transducer.lookahead() == lookahead < 512


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe2\xed\xf0\xf4\xf5"),
        max_size=8,
    )
)
def test_invalid_utf8_replacement_matches_python(data):
    assert "".join(StreamDecoder(BYTE_RANKS).decode(data)) == bytes(data).decode(
        errors="replace"
    )


def test_decoder_emits_character_on_final_byte():
    assert list(StreamDecoder(BYTE_RANKS).decode("a€!".encode())) == [
        "a",
        "",
        "",
        "€",
        "!",
    ]


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (None, "😀 it's"),
        (3, "twice"),
        (3, "twice"),
        (4, "x" * 300_000 + " " * 300_000),
    ]
    encoded_df = bpe.encode(
        make_documents(spark, rows, ids="old", decoded=1), vocabulary
    )
    decoded_rows = bpe.decode(encoded_df, vocabulary, text="decoded").collect()
    assert_same_rows(
        [(row.doc_id, row.decoded) for row in decoded_rows],
        [(doc_id, text or "") for doc_id, text in rows],
    )
    single_pass_rows = bpe.round_trip(
        make_documents(spark, rows, ids="old", decoded=1), vocabulary
    ).collect()
    assert_same_rows(
        [
            (tuple(np.frombuffer(row.ids, "<u4")), row.decoded)
            for row in single_pass_rows
        ],
        [(tuple(row.ids), row.decoded) for row in decoded_rows],
    )
    assert (
        bpe.decode(
            bpe.encode(make_documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_null_and_unknown_ids_decode_to_replacement_character(spark, vocabulary):
    ids_df = spark.sql("VALUES (array(64, NULL, 99999, 65)), (NULL) AS rows(ids)")
    assert [row.text for row in bpe.decode(ids_df, vocabulary).collect()] == [
        "a��b",
        "",
    ]


def test_job_digests_match_tiktoken(spark, sample_dir, sample_texts, vocabulary):
    reference_encoding = _make_tiktoken_encoding(vocabulary.ranks)
    expected = []
    for doc_id, text in sample_texts.items():
        token_ids = np.array(reference_encoding.encode_ordinary(text), "<u4")
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(token_ids).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    assert_same_rows(
        list(map(tuple, jobs.token_round_trip(spark, sample_dir).collect())), expected
    )
