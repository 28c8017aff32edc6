"""Byte-level BPE vocabularies. Files are read on the driver, and their tokens are serialized with the tasks."""

from __future__ import annotations

import json
import os
from base64 import b64decode
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np

from asknown.llm.transducer import Transducer
from asknown.llm.utf8 import StreamDecoder

# The dtype used to pack token ids into a binary column.
ID_TYPE = np.dtype("<u4")

# Tokenizer files map these bytes to their own code points, and all other bytes to code points starting at U+0100.
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """Tokens and their ids. Lower ids merge first. There are no special tokens, so all input is encoded as plain text."""

    ranks: tuple[tuple[bytes, int], ...]

    @classmethod
    def from_rank_file(cls, path: str) -> Vocabulary:
        """Load a tiktoken rank file, which has one Base64-encoded token and its id per line."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls(tuple((b64decode(token), int(rank)) for token, rank in lines))

    @classmethod
    def from_tokenizer_file(cls, path: str) -> Vocabulary:
        """Load a Hugging Face tokenizers JSON file. Raise ValueError if this package can't reproduce its ids."""
        config = json.loads(Path(path).read_text("utf-8"))
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        is_plain = not (
            config.get("normalizer")
            or pre_tokenizer.get("add_prefix_space")
            or model.get("dropout")
        )
        if not (
            is_plain
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merged = ["".join(merge).replace(" ", "") for merge in model["merges"]]
        if merged != sorted(merged, key=model["vocab"].get):
            raise ValueError(f"the ids in {path} don't follow the order of its merges")

        remapped = (byte for byte in range(256) if byte not in VISIBLE_BYTES)
        char_to_byte = {chr(byte): byte for byte in VISIBLE_BYTES} | {
            chr(n): byte for n, byte in enumerate(remapped, 0x100)
        }
        return cls(
            tuple(
                (bytes(map(char_to_byte.get, token)), model["vocab"][token])
                for token in [*char_to_byte, *merged]
            )
        )

    def largest_id(self) -> int:
        return max(rank for _, rank in self.ranks)


@lru_cache(maxsize=1)
def transducer_of(vocabulary: Vocabulary) -> Transducer:
    """Return this Python worker's cached transducer, so its lazily built states are reused across tasks."""
    return Transducer(dict(vocabulary.ranks))


@lru_cache(maxsize=1)
def decoder_of(vocabulary: Vocabulary) -> StreamDecoder:
    return StreamDecoder(dict(vocabulary.ranks))
