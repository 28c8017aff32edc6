"""Sequence packing for training data, placing similar documents next to each other.

Each document's token counts are reduced to a few dimensions by a hash-based random projection. Documents are then
range-sorted by Hilbert index, concatenated and split every `length` tokens, so only the final sequence needs padding.
The sort and cumulative sum use only a few numbers per document; the tokens are shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asknown.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    ragged_arange,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    row_sums,
)
from asknown.llm.hilbert import hilbert_keys
from asknown.llm.vocabulary import ID_TYPE, Vocabulary, transducer_of
from asknown.llm.workers import prepare_workers
from asknown.operators.running import OrderedBlocks
from asknown.sources.tables import materialize

# Hilbert curve grid: four dimensions of 15 bits each.
DIMENSIONS, GRID_BITS = 4, 15

# Typical magnitude of a document's mean token projection, used to scale coordinates to fill the grid.
TYPICAL_PROJECTION_SPREAD = 0.1

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, length: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split it into chunks that fill sequences of `length` tokens.

    Each chunk has a `doc_id`, a `start` within the document's `doc_tokens` tokens, a `length`, its `ids` as
    little-endian uint32 values, and an `offset` within sequence `sequence_id`. Offsets and sequence ids are zero-based
    with no gaps, and the layout is independent of input partitioning.

    Null or empty text produces only `end_id`, and long documents span multiple sequences. Documents with the same
    Hilbert index are ordered by id, nulls first. Every row is packed, including duplicates. Other columns are
    ignored, and empty input produces empty output.
    """
    if length < 1:
        raise ValueError("length must be positive")
    prepare_workers(docs.sparkSession)
    packer = _Packer(
        length, end_id, np.min_scalar_type(max(vocabulary.largest_id(), end_id))
    )
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    tokenized_df = texts_df.mapInArrow(
        lambda batches: (packer.tokenize(batch, vocabulary) for batch in batches),
        "doc_id bigint, ids binary, doc_tokens bigint, curve_key bigint",
    )
    indexed_df = tokenized_df.withColumns(
        {"content": F.xxhash64("ids"), "row": F.monotonically_increasing_id()}
    )
    staged_df = materialize(indexed_df, compression="zstd")

    sorted_blocks = OrderedBlocks.of_even_size(
        staged_df.drop("ids"), [], ["curve_key", "doc_id", "content", "row"]
    )
    positions_df = sorted_blocks.running_sum({"end": "doc_tokens"}).selectExpr(
        "row", "end - doc_tokens AS position"
    )
    return (
        staged_df.select("row", "doc_id", "ids")
        .join(positions_df, "row")
        .mapInArrow(packer.cut, PIECE_SCHEMA)
    )


def assemble_sequences(
    chunks: DataFrame, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Combine chunks from `pack_documents` into one row per sequence, with `ids`, `n_tokens`, `doc_ids` and `offsets`.

    A short sequence is padded to `length`, unless its token count is a power of two.
    """
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        length
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences_df.select(
        "sequence_id",
        F.call_function(
            "rpad", ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding
        ).alias("ids"),
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def document_hilbert_keys(ids: RaggedArray) -> np.ndarray:
    """Compute each document's Hilbert index from the mean of its token ids' hash-based projection vectors."""
    hashes = mix64(
        np.arange(1, ids.values.max(initial=0) + 2, dtype=np.uint64) * GOLDEN_GAMMA
    )
    projection_matrix = hashes.view(np.int16).reshape(-1, DIMENSIONS).T.copy()
    sums = np.column_stack(
        [
            row_sums(weights.take(ids.values), ids.offsets)
            for weights in projection_matrix
        ]
    )
    coords = sums / (
        np.maximum(ids.lengths, 1)[:, None]
        * np.iinfo(np.int16).max
        * TYPICAL_PROJECTION_SPREAD
    )
    grid_coords = (np.tanh(coords) + 1) / 2 * ((1 << GRID_BITS) - 1)
    return hilbert_keys(grid_coords.astype(np.int64), GRID_BITS)


@dataclass(frozen=True)
class _Packer:
    """Executor-side packing steps. Intermediate token ids are stored in the smallest dtype that fits them all."""

    length: int
    end_id: int
    stored_type: np.dtype

    def tokenize(self, batch: pa.RecordBatch, vocabulary: Vocabulary) -> pa.RecordBatch:
        ids = transducer_of(vocabulary).encode(batch["text"])
        flat_ids = np.insert(
            ids.values.astype(self.stored_type), ids.offsets[1:], self.end_id
        )
        ids_with_eos = RaggedArray(flat_ids, lengths_to_offsets(ids.lengths + 1))
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": ids_with_eos.to_binary(),
                "doc_tokens": ids_with_eos.lengths,
                "curve_key": document_hilbert_keys(ids),
            }
        )

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split each document at sequence boundaries, given its start `position` in the global token stream."""
        for batch in batches:
            ids = RaggedArray.of_bytes(batch["ids"], self.stored_type)
            doc_starts = batch["position"].to_numpy()
            doc_ends = doc_starts + ids.lengths
            n_chunks = (doc_ends - 1) // self.length - doc_starts // self.length + 1
            doc_idx = lengths_to_row_indices(n_chunks)
            sequence_ids = ragged_arange(n_chunks, doc_starts // self.length)
            chunk_starts = np.maximum(doc_starts[doc_idx], sequence_ids * self.length)
            chunk_lengths = (
                np.minimum(doc_ends[doc_idx], (sequence_ids + 1) * self.length)
                - chunk_starts
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": chunk_starts - doc_starts[doc_idx],
                    "length": chunk_lengths,
                    "ids": RaggedArray(
                        ids.values.astype(ID_TYPE), lengths_to_offsets(chunk_lengths)
                    ).to_binary(),
                    "doc_tokens": ids.lengths[doc_idx],
                    "sequence_id": sequence_ids,
                    "offset": chunk_starts % self.length,
                }
            )
