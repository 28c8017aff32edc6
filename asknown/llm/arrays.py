"""NumPy views of Arrow columns, and vectorised helpers shared by several operators."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class RaggedArray(NamedTuple):
    """Variable-length rows: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(
        cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> RaggedArray:
        """View a string or binary column as elements of `dtype`. Null rows become empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Convert a list column that has no null elements. Null rows become empty."""
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        return cls(
            column.flatten().to_numpy(),
            lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy()),
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving the number of rows."""
        return RaggedArray(
            self.values[mask], lengths_to_offsets(row_sums(mask, self.offsets))
        )

    def to_binary(self) -> pa.Array:
        offsets_buffer = pa.array(
            self.offsets * self.values.itemsize, pa.int32()
        ).buffers()[1]
        data_buffer = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(
            pa.binary(), len(self.offsets) - 1, [None, offsets_buffer, data_buffer]
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


class WordSpans(NamedTuple):
    """Byte ranges of the words in a batch of texts. Text i contains words `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray, word_mask: np.ndarray | None = None) -> WordSpans:
        """Find the maximal runs of bytes selected by `word_mask`, which defaults to all but ASCII whitespace."""
        word_mask = ~is_space(texts.values) if word_mask is None else word_mask
        starts, ends = find_true_runs(word_mask, breaks=texts.offsets)
        return cls(starts, ends, np.searchsorted(starts, texts.offsets))

    def spaced(self, texts: RaggedArray) -> RaggedArray:
        """Return one row per word with a single trailing space, so equal word sequences have identical bytes."""
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        word_mask = np.ones(offsets[-1], bool)
        word_mask[offsets[1:] - 1] = False
        normalized = np.full(offsets[-1], ord(" "), np.uint8)
        normalized[word_mask] = texts.values[
            ranges_to_mask(self.starts, self.ends, len(texts.values))
        ]
        return RaggedArray(normalized, offsets)

    def hashes(self, texts: RaggedArray) -> np.ndarray:
        """Compute a 64-bit hash of each word by summing the hashes of its 8-byte chunks."""
        chunk_counts = (self.ends - self.starts + 7) >> 3
        chunk_starts = np.repeat(self.starts, chunk_counts) + 8 * ragged_arange(
            chunk_counts
        )
        remaining = (np.repeat(self.ends, chunk_counts) - chunk_starts).astype(
            np.uint64
        )
        chunks = read_uint64_windows(texts.values)[chunk_starts] << (
            64 - 8 * np.minimum(remaining, 8)
        )
        return row_sums(
            mix64(chunks ^ (remaining * GOLDEN_GAMMA)),
            lengths_to_offsets(chunk_counts),
            np.uint64,
        )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element: lengths 2, 3 give 0, 0, 1, 1, 1."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ragged_arange(lengths: np.ndarray, starts: np.ndarray | int = 0) -> np.ndarray:
    """Concatenate integer ranges with the given lengths and starts: lengths 2, 3 give 0, 1, 0, 1, 2."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: DTypeLike = np.int64
) -> np.ndarray:
    """Sum the values of each row. Empty rows sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def value_change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first element is always true."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def find_true_runs(
    mask: np.ndarray, breaks: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of a mask's maximal true runs, split before each position in `breaks`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    if breaks is not None:
        continues_run[breaks] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions covered by the ranges, which may overlap and be unsorted."""
    starts, ends = np.sort(starts), np.sort(ends)
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset, including `len(data)`."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def window_hashes(tokens: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each sliding window of `length` tokens by repeatedly doubling the width."""
    if len(tokens) < length:
        return np.empty(0, np.uint64)
    hashes, width = tokens.astype(np.uint64), 1
    for bit in bin(length)[3:]:
        doubled = hashes[:-width] * pow(GOLDEN_GAMMA, width, 1 << 64)
        doubled += hashes[width:]
        hashes, width = doubled, 2 * width
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_GAMMA
            hashes += tokens[width:]
            width += 1
    return mix64(hashes)
