"""Streaming token decoding with an incremental UTF-8 state machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"

# In well-formed UTF-8, these lead bytes restrict the second byte to a narrower range than 0x80 to 0xBF.
SECOND_BYTE_RANGES = {
    0xE0: (0xA0, 0xBF),
    0xED: (0x80, 0x9F),
    0xF0: (0x90, 0xBF),
    0xF4: (0x80, 0x8F),
}


class StreamDecoder:
    """Incremental token decoder that handles characters split across multiple tokens.

    The state holds the bytes of the current incomplete character. Malformed bytes and unknown ids decode to U+FFFD.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._spelling = {
            token_id: token_bytes for token_bytes, token_id in ranks.items()
        }
        decoded = {
            token_id: _feed_utf8(b"", token_bytes)
            for token_id, token_bytes in self._spelling.items()
        }
        self._whole_characters = {
            token_id: text
            for token_id, (text, pending) in decoded.items()
            if not pending
        }

    def decode(self, token_ids: Iterable[int]) -> Iterator[str]:
        """Yield the characters completed by each token."""
        pending, text_by_id = b"", self._whole_characters
        for token_id in token_ids:
            if pending or (text := text_by_id.get(token_id)) is None:
                text, pending = _feed_utf8(
                    pending,
                    self._spelling.get(token_id, REPLACEMENT_CHARACTER.encode()),
                )
            yield text
        if pending:
            yield REPLACEMENT_CHARACTER


def _feed_utf8(pending: bytes, data: bytes) -> tuple[str, bytes]:
    text = ""
    for byte in data:
        if pending and not _is_valid_continuation(pending, byte):
            text, pending = text + REPLACEMENT_CHARACTER, b""
        pending += bytes([byte])
        if len(pending) >= (size := _character_size(pending[0])):
            text = text + (pending.decode() if size else REPLACEMENT_CHARACTER)
            pending = b""
    return text, pending


def _is_valid_continuation(pending: bytes, byte: int) -> bool:
    low, high = SECOND_BYTE_RANGES.get(pending[-1], (0x80, 0xBF))
    return low <= byte <= high


def _character_size(lead_byte: int) -> int:
    """Return the UTF-8 sequence length for a lead byte, or 0 if the byte cannot start a character."""
    if lead_byte < 0x80:
        return 1
    return (
        2 + (lead_byte >= 0xE0) + (lead_byte >= 0xF0)
        if 0xC2 <= lead_byte <= 0xF4
        else 0
    )
