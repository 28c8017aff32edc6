"""Anchors for finding all candidate duplicate windows without shuffling a hash per window.

A window's anchor is its minimizer (Roberts et al., 2004): the lowest-hash substring one third as long as the window.
Identical windows have the same anchor, so a window whose anchor occurs only once cannot be a duplicate.
Adjacent windows usually share an anchor, so a text has few of them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from asknown.llm.arrays import (
    value_change_mask,
    ranges_to_mask,
    find_true_runs,
    window_hashes,
)

POSITION_MASK = np.uint64(0xFFFFFFFF)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor.

    A run's windows start at positions in `[start, end)`. `context` is a hash of all the tokens they cover.
    """

    anchor: np.ndarray
    context: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(
        cls, tokens: np.ndarray, is_window_start: np.ndarray, length: int
    ) -> AnchorRuns:
        """Compute the runs for windows of `length` tokens that start where `is_window_start` is true."""
        num_candidates = max_run_length(length)
        hashes = window_hashes(tokens, length - num_candidates + 1)
        sort_keys = (hashes & ~POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_minimum(sort_keys, num_candidates)
        start, end = find_true_runs(
            is_window_start[: len(minimizers)],
            breaks=np.flatnonzero(value_change_mask(minimizers)),
        )
        prefix_sums = np.cumsum(hashes)
        context = (
            prefix_sums[end + num_candidates - 2] - prefix_sums[start] + hashes[start]
        )
        return cls(hashes[minimizers[start] & POSITION_MASK], context, start, end)

    def where(self, mask: np.ndarray) -> AnchorRuns:
        return AnchorRuns(*(field[mask] for field in self))


def max_run_length(length: int) -> int:
    """Return the maximum number of windows of this length that can share one occurrence of an anchor."""
    return length - (length + 2) // 3 + 1


def window_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return a mask over concatenated rows, true where a `length`-token window can start and fit within its row."""
    return ranges_to_mask(
        offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - length + 1), offsets[-1]
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
