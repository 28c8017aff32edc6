"""Build the suffix array and longest common prefix (LCP) array for one shard of text."""

from __future__ import annotations

import numpy as np

from asknown.llm.arrays import value_change_mask, read_uint64_windows

# Two ranks and a position are packed into one 64-bit sort key, which limits the text size.
POSITION_BITS = 21
MAX_BYTES = (1 << POSITION_BITS) - 1

# Prefix length for the initial sort. Three more bits store the actual length, since a suffix may be shorter.
INITIAL_PREFIX_BYTES = 5


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the suffix start offsets in lexicographic order, for a text of at most `MAX_BYTES` bytes.

    Uses the prefix doubling algorithm of Larsson and Sadakane ("Faster suffix sorting", 2007). Suffixes that share a
    prefix of the current length form a group. Sorting each group by the ranks of the suffixes that many bytes ahead
    doubles the prefix length. Singleton groups are skipped in later rounds.
    """
    size = len(text)
    if size > MAX_BYTES:
        raise ValueError(f"a shard holds at most {MAX_BYTES} bytes, not {size}")
    suffix_array = np.empty(size, np.int32)
    rank = np.zeros(size + 1, np.int32)
    unsorted = np.arange(size, dtype=np.int32)
    keys = _initial_sort_keys(text)
    prefix_length = INITIAL_PREFIX_BYTES
    while len(keys):
        keys.sort()
        starts = (keys & MAX_BYTES).view(np.int64)
        is_group_start = value_change_mask(keys >> POSITION_BITS)
        group = np.maximum.accumulate(unsorted * is_group_start) + 1
        suffix_array[unsorted], rank[starts] = starts, group

        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        unsorted = unsorted[tied]
        starts = starts[tied]
        group = group[tied].astype(np.int64)
        next_rank = rank[np.minimum(starts + prefix_length, size)]
        keys = ((group << POSITION_BITS | next_rank) << POSITION_BITS | starts).view(
            np.uint64
        )
        prefix_length *= 2
    return suffix_array


def build_lcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the common prefix length, in bytes, of each suffix in `suffix_array` and its predecessor.

    As in Kasai et al. (2001), suffixes are processed in text order, where a match carries over to the next position
    minus one byte. Only positions where the match can grow are compared, in a single vectorized batch.
    """
    size = len(text)
    if size < 2:
        return np.zeros(size, np.int32)
    predecessor = np.empty(size, np.int32)
    predecessor[suffix_array[1:]], predecessor[suffix_array[0]] = (
        suffix_array[:-1],
        size,
    )
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (predecessor[1:] == predecessor[:-1] + 1) & (
        text[:-1] == text[predecessor[1:] - 1]
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_end = np.zeros(size, np.int32)
    match_end[irreducible] = irreducible + _match_lengths(
        text, irreducible, predecessor[irreducible]
    )
    return np.maximum.accumulate(match_end)[suffix_array] - suffix_array


def _initial_sort_keys(text: np.ndarray) -> np.ndarray:
    starts = np.arange(len(text), dtype=np.uint64)
    spare_bits = 64 - 8 * INITIAL_PREFIX_BYTES
    prefixes = read_uint64_windows(text)[:-1].byteswap() >> spare_bits << spare_bits
    return (
        prefixes
        | np.minimum(len(text) - starts, INITIAL_PREFIX_BYTES) << POSITION_BITS
        | starts
    )


def _match_lengths(text: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length for each pair of offsets, scanning long matches in doubling strides."""
    words = read_uint64_windows(text)
    max_lengths = len(text) - np.maximum(left, right)
    lengths = _count_equal_leading_bytes(words[left] ^ words[right]).astype(np.int32)
    pending = np.flatnonzero(lengths == 8)
    bytes_compared = 8
    while len(pending := pending[max_lengths[pending] > bytes_compared]):
        offsets = np.minimum(
            np.arange(bytes_compared, 2 * bytes_compared, 8), max_lengths[pending, None]
        )
        equal_bytes = _count_equal_leading_bytes(
            words[left[pending, None] + offsets] ^ words[right[pending, None] + offsets]
        )
        differs = equal_bytes < 8
        differs[:, -1] = True
        last_word = differs.argmax(axis=1)
        lengths[pending] = (
            bytes_compared
            + 8 * last_word
            + equal_bytes[np.arange(len(pending)), last_word]
        )
        bytes_compared *= 2
        pending = pending[lengths[pending] == bytes_compared]
    return np.minimum(lengths, max_lengths)


def _count_equal_leading_bytes(xor_bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(~xor_bits & (xor_bits - 1)) >> 3
