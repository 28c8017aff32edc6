"""Byte-pair encoding as a lazily determinised finite-state transducer.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent pair (Berglund,
Martens and van der Merwe, "Constructing a BPE tokenization DFA", 2024). This defines a nondeterministic transducer: at
each byte it either continues the current token or ends a token that can follow the previous one. The deterministic
version tracks all candidate tokenizations at once and emits a token as soon as they agree on it. Lookahead depends only
on the vocabulary, so a pre-tokenized piece of any length is encoded in linear time. States are built on first use.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from asknown.llm.arrays import RaggedArray
from asknown.llm.pieces import pretokenize_offsets

# The input alphabet is the 256 byte values plus an end-of-piece marker.
END, SYMBOLS = 256, 257
START_STATE = 0

# Above this many cached transitions (about 330 bytes each), the transducer is reset before the next batch.
MAX_TRANSITIONS = 750_000

# Pieces are processed in vectorized steps, one byte from each, until at most this many are unfinished.
MIN_VECTORIZED_BATCH_SIZE = 32


class Transducer:
    """BPE encoder for `ranks`, where a token's id is also its merge priority.

    A state holds the pending bytes whose tokens are not yet final and, for each byte, the size of the last token if
    the piece ended there. Backtracking through these sizes reconstructs any candidate tokenization.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ) -> None:
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = ranks
        self._max_transitions = max_transitions
        self._unfinished = {token[:end] for token in ranks for end in range(len(token))}
        self._tokens = pa.array(ranks, pa.binary())
        self._ids = RaggedArray(
            np.fromiter(ranks.values(), np.int32), np.arange(len(ranks) + 1)
        ).to_binary()
        self._forget()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the 32-bit token ids of each text (empty for null). Each distinct piece is encoded once per batch."""
        if len(self._targets) > self._max_transitions:
            self._forget()
        texts = RaggedArray.of_bytes(texts)
        offsets = pretokenize_offsets(texts)
        pieces = RaggedArray(texts.values, offsets).to_binary().dictionary_encode()
        # A piece found in the vocabulary maps directly to that token, even if no merge sequence produces it.
        exact_matches = self._ids.take(pc.index_in(pieces.dictionary, self._tokens))
        encoded = pc.coalesce(
            exact_matches,
            self._transduce(RaggedArray.of_bytes(pieces.dictionary)).to_binary(),
        )
        ids = RaggedArray.of_bytes(encoded.take(pieces.indices), np.int32)
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(offsets, texts.offsets)]
        )

    def lookahead(self) -> int:
        """Return the maximum number of pending bytes in any state built so far."""
        return max(map(len, self._pending))

    def _forget(self) -> None:
        self._state_numbers, self._pending, self._sizes = (
            {b"": START_STATE},
            [b""],
            [()],
        )
        self._transition_numbers: dict[int, int] = {}
        self._targets, self._outputs, self._output_offsets = (
            array("q"),
            array("i"),
            array("q", [0]),
        )
        self._may_follow_cache: dict[tuple[bytes, bytes], bool] = {}

    def _transduce(self, pieces: RaggedArray) -> RaggedArray:
        symbols = np.insert(pieces.values.astype(np.int16), pieces.offsets[1:], END)
        offsets = pieces.offsets + np.arange(len(pieces.offsets))
        transitions = np.empty(len(symbols), np.int32)
        positions = offsets[:-1]
        states = np.full(len(offsets) - 1, START_STATE)
        while len(positions) > MIN_VECTORIZED_BATCH_SIZE:
            keys = pa.array(states * SYMBOLS + symbols[positions]).dictionary_encode()
            transition_ids = np.fromiter(
                map(self._transition, memoryview(keys.dictionary.to_numpy())), np.int32
            )
            transitions[positions] = transition_ids[keys.indices.to_numpy()]
            positions = positions[symbols[positions] != END]
            positions, states = (
                positions + 1,
                np.asarray(self._targets)[transitions[positions]],
            )
        for start, state in zip(positions.tolist(), states.tolist()):
            for position in range(
                start, offsets[np.searchsorted(offsets, start, "right")]
            ):
                transitions[position] = transition_id = self._transition(
                    state * SYMBOLS + symbols.item(position)
                )
                state = self._targets[transition_id]

        outputs = RaggedArray(
            np.array(self._outputs), np.array(self._output_offsets)
        ).to_binary()
        emitted = RaggedArray.of_bytes(outputs.take(transitions), np.int32)
        return RaggedArray(emitted.values, emitted.offsets[offsets])

    def _transition(self, key: int) -> int:
        """Return the transition id for a packed (state, symbol) key, building the transition on first use."""
        transition_id = self._transition_numbers.get(key)
        if transition_id is None:
            transition_id = self._transition_numbers[key] = len(self._targets)
            self._build_transition(*divmod(key, SYMBOLS))
        return transition_id

    def _build_transition(self, state: int, symbol: int) -> None:
        buffer = self._pending[state]
        sizes = self._sizes[state]
        boundary = len(buffer)
        if symbol != END:
            buffer += bytes((symbol,))
            sizes += (self._last_token_size(buffer, sizes),)
            boundary = self._agreed_border(buffer, sizes)

        emitted, end = [], boundary
        while end:
            start = end - sizes[end - 1]
            emitted.append(self._ranks[buffer[start:end]])
            end = start
        self._outputs.extend(reversed(emitted))
        self._output_offsets.append(len(self._outputs))

        pending = buffer[boundary:]
        self._targets.append(
            self._state_numbers.setdefault(pending, len(self._pending))
        )
        if len(self._state_numbers) > len(self._pending):
            self._pending.append(pending)
            self._sizes.append(self._sizes_of(pending) if boundary else sizes)

    def _sizes_of(self, pending: bytes) -> tuple[int, ...]:
        """Compute token sizes for the bytes after a finalized boundary, treating them as the start of a piece."""
        cached_length = next(
            end
            for end in reversed(range(len(pending)))
            if pending[:end] in self._state_numbers
        )
        sizes = self._sizes[self._state_numbers[pending[:cached_length]]]
        for end in range(cached_length + 1, len(pending) + 1):
            sizes += (self._last_token_size(pending[:end], sizes),)
        return sizes

    def _last_token_size(self, buffer: bytes, sizes: tuple[int, ...]) -> int:
        """Return the size of the only token that ends at the last byte and can follow the preceding tokenization."""
        for start in range(len(buffer) - 1):
            if (token := buffer[start:]) in self._ranks:
                if self._may_follow(
                    buffer[start - sizes[start - 1] : start] if start else b"", token
                ):
                    return len(token)
        return 1

    def _agreed_border(self, buffer: bytes, sizes: tuple[int, ...]) -> int:
        """Return the last token boundary shared by all candidates (offsets where an incomplete token could start)."""
        boundary = len(buffer)
        for candidate in range(len(buffer)):
            if buffer[candidate:] in self._unfinished:
                while candidate != boundary:
                    if candidate > boundary:
                        candidate -= sizes[candidate - 1]
                    else:
                        boundary -= sizes[boundary - 1]
                if not boundary:
                    break
        return boundary

    def _may_follow(self, left: bytes, right: bytes) -> bool:
        """Return whether BPE encodes `left + right` as exactly these tokens. `left` is empty for the first token."""
        allowed = self._may_follow_cache.get((left, right))
        if allowed is None:
            parts = [bytes((byte,)) for byte in left + right]
            while len(parts) > 1:
                ranks = [
                    self._ranks.get(first + second, math.inf)
                    for first, second in pairwise(parts)
                ]
                if (min_rank := min(ranks)) == math.inf:
                    break
                i = ranks.index(min_rank)
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            allowed = self._may_follow_cache[left, right] = parts == (
                [left, right] if left else [right]
            )
        return allowed
