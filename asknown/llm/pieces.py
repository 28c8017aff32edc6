"""Vectorized pre-tokenization for byte-level BPE. Merges never cross pre-token boundaries."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import regex

from asknown.llm.arrays import RaggedArray, value_change_mask

# Each match of this pattern is one pre-token.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
OTHER, LETTER, NUMBER, SPACE = range(4)


def pretokenize_offsets(texts: RaggedArray) -> np.ndarray:
    """Return each pre-token's starting byte offset, plus the final end offset. Texts must be valid UTF-8."""
    code_points = np.frombuffer(
        texts.values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    byte_offsets = np.flatnonzero(np.append(texts.values >> 6 != 0b10, True))
    is_text_boundary = np.zeros(len(byte_offsets), bool)
    is_text_boundary[np.searchsorted(byte_offsets, texts.offsets)] = True

    # A pre-token is a run of one character class. The last whitespace character before non-whitespace is split
    # from its run and, if it is a plain space, becomes the prefix of the next run.
    char_classes = _build_character_classes().take(code_points)
    is_last_whitespace = (
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~is_text_boundary[1:-1]
    )
    is_start = np.append(value_change_mask(char_classes), True)
    is_start[:-2] |= is_last_whitespace
    is_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))
    is_start |= is_text_boundary

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for contraction in CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            positions = positions[~is_text_boundary[positions + offset]]
            positions = positions[code_points[positions + offset] == ord(letter)]
        is_start[positions + 1], is_start[positions + len(contraction)] = False, True
    return byte_offsets[np.flatnonzero(is_start)]


@cache
def _build_character_classes() -> np.ndarray:
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    char_classes = np.full(len(all_chars), OTHER, np.uint8)
    for char_class, pattern in (
        (LETTER, r"\p{L}+"),
        (NUMBER, r"\p{N}+"),
        (SPACE, r"\p{White_Space}+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = char_class
    return char_classes
