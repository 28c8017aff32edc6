"""Byte-level BPE encoding and decoding of a column. Neither operation requires a shuffle."""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asknown.llm.arrays import RaggedArray, lengths_to_offsets
from asknown.llm.vocabulary import ID_TYPE, Vocabulary, decoder_of, transducer_of
from asknown.llm.workers import apply_arrow_udf


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids"
) -> DataFrame:
    """Tokenize each text without truncation, adding or replacing the `ids` column with an array of token ids.

    Each match of `pieces.SPLIT_PATTERN` is encoded separately. Null or empty text produces no tokens, and invalid
    UTF-8 is read as U+FFFD. Rows are independent, so duplicates are preserved and empty input gives empty output.
    Runtime is linear in the text length, even for text without whitespace.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        return transducer_of(vocabulary).encode(texts).to_lists()

    return docs.withColumn(
        ids,
        apply_arrow_udf(
            docs.sparkSession, encode_batch, F.make_valid_utf8(text), "array<int>"
        ),
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids: str = "ids", text: str = "text"
) -> DataFrame:
    """Decode each array of token ids, adding or replacing the `text` column.

    A null or empty array decodes to an empty string. Invalid UTF-8 and null or unknown ids become U+FFFD.
    """

    def decode_batch(sequences: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
        return _decode_token_ids(
            RaggedArray(sequences.flatten().fill_null(-1).to_numpy(), offsets),
            vocabulary,
        )

    return df.withColumn(
        text, apply_arrow_udf(df.sparkSession, decode_batch, F.col(ids), "string")
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode each `text`, so callers can verify that a vocabulary is lossless for a corpus.

    Adds or replaces `ids`, packed as little-endian uint32 values, and the `decoded` text. Both steps run in
    the same Python worker, whereas chaining `encode` and `decode` would need two workers per task.
    """

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        ids = transducer_of(vocabulary).encode(texts)
        packed = RaggedArray(ids.values.astype(ID_TYPE), ids.offsets).to_binary()
        return pa.StructArray.from_arrays(
            [packed, _decode_token_ids(ids, vocabulary)], ["ids", "text"]
        )

    result = apply_arrow_udf(
        docs.sparkSession,
        round_trip_batch,
        F.make_valid_utf8("text"),
        "struct<ids: binary, text: string>",
    )
    return docs.withColumn("ids", result).withColumns(
        {"ids": F.col("ids.ids"), "decoded": F.col("ids.text")}
    )


def _decode_token_ids(ids: RaggedArray, vocabulary: Vocabulary) -> pa.Array:
    decoder = decoder_of(vocabulary)
    tokens = memoryview(ids.values)
    return pa.array(
        [
            "".join(decoder.decode(tokens[start:end]))
            for start, end in pairwise(ids.offsets)
        ],
        pa.string(),
    )
