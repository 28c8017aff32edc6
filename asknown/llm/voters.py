"""Lexicon and regex labeling functions for toxicity, and the classifier features derived from them."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from asknown.llm.arrays import (
    RaggedArray,
    WordSpans,
    lengths_to_offsets,
    lengths_to_row_indices,
)

# General-purpose word lists, one labeling function each. A trailing * marks a prefix match.
LEXICONS = {
    "stupidity": (
        "idiot*",
        "moron*",
        "stupid*",
        "imbecil*",
        "dumb",
        "dumbass*",
        "cretin*",
        "halfwit*",
        "dimwit*",
    ),
    "contempt": (
        "loser",
        "losers",
        "pathetic",
        "worthless",
        "clown",
        "clowns",
        "jerk",
        "jerks",
        "coward",
        "cowards",
    ),
    "disgust": (
        "scum*",
        "trash",
        "filth",
        "vermin",
        "disgusting",
        "repulsive",
        "subhuman*",
        "degenerates",
    ),
    "profanity": (
        "fuck*",
        "motherfuck*",
        "shit",
        "shitty",
        "bullshit",
        "asshole*",
        "bitch*",
        "bastard*",
        "wanker*",
    ),
    "german": (
        "arschloch*",
        "dummkopf*",
        "vollidiot*",
        "abschaum",
        "mistkerl*",
        "scheiß*",
        "wichser*",
    ),
    "french": (
        "connard*",
        "connasse*",
        "salaud*",
        "salope*",
        "imbécile*",
        "crétin*",
        "ordure",
        "merde",
    ),
    "spanish": (
        "estúpid*",
        "imbécil",
        "gilipollas",
        "pendej*",
        "cabrón",
        "escoria",
        "mierda",
    ),
}

# Regex patterns matched against lowercased text, one labeling function each.
PATTERNS = {
    "address": r"\byou(?:'re| are)? (?:such |just )?(?:an? )?(?:idiot|moron|loser|fool|stupid|useless|ugly|disgrace)",
    "threat": r"\b(?:i|we)(?:'ll| will| am going to| are going to) (?:kill|hurt|beat|destroy) you\b",
    "dismissal": r"\b(?:kill yourself|go to hell|drop dead|shut up|nobody (?:likes|wants) you|i hate you)\b",
    "masked": r"\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole|[1!]d[1!i][0o]t|m0r[0o]n)",
}

# Hits-per-word thresholds for the aggregate labeling functions: dense at or above DENSE, sparse below SPARSE.
DENSE, SPARSE = 0.01, 0.003

IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


def lower_case_words(texts: pa.Array) -> pa.Array:
    """Split each text into lowercase alphanumeric words."""
    return _words(pc.utf8_lower(texts))


@dataclass(frozen=True)
class LabelingFunctions:
    """A set of labeling functions. `learned` holds terms mined from labelled texts, most significant first."""

    learned: Sequence[str] = ()
    lexicons: Mapping[str, Sequence[str]] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)

    @property
    def width(self) -> int:
        return 1 + len(self.patterns) + len(self.lexicons) + len(self.learned)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text: word count, a match flag per pattern, and hit counts per lexicon and learned term."""
        texts = pc.utf8_lower(texts.fill_null(""))
        words = _words(texts)
        evidence = np.zeros((len(texts), self.width), np.int32)
        evidence[:, 0] = words.value_lengths().to_numpy()
        for column, pattern in enumerate(self.patterns.values(), 1):
            evidence[:, column] = pc.match_substring_regex(texts, pattern).to_numpy(
                zero_copy_only=False
            )

        encoded_words = words.flatten().dictionary_encode()
        row_indices = lengths_to_row_indices(evidence[:, 0])
        column_offset = 1 + len(self.patterns)
        for term_lists in (
            list(self.lexicons.values()),
            [[term] for term in self.learned],
        ):
            list_indices = _match_term_lists(encoded_words.dictionary, term_lists)[
                encoded_words.indices.to_numpy()
            ]
            np.add.at(
                evidence,
                (
                    row_indices[list_indices >= 0],
                    column_offset + list_indices[list_indices >= 0],
                ),
                1,
            )
            column_offset += len(term_lists)
        return evidence

    def votes(self, evidence: np.ndarray) -> dict[str, tuple[int, np.ndarray]]:
        """Map each labeling function's name to the label it assigns and a mask of the texts it fires on."""
        word_counts = evidence[:, 0]
        hit_counts = evidence[:, 1:]
        base_votes = {
            name: (1, hit_counts[:, i] > 0)
            for i, name in enumerate([*self.patterns, *self.lexicons])
        }
        base_hits = hit_counts[:, : len(base_votes)].sum(axis=1)
        learned_hits = hit_counts[:, len(base_votes) :]
        hits = np.maximum(base_hits, learned_hits.sum(axis=1))
        tiers = range(len(self.learned).bit_length())
        return {
            **base_votes,
            **{
                f"learned {tier + 1}": (
                    1,
                    learned_hits[:, 2**tier - 1 : 2 ** (tier + 1) - 1].any(axis=1),
                )
                for tier in tiers
            },
            "repeated": (1, hits >= 2),
            "dense": (1, (hits >= 2) & (hits >= DENSE * word_counts)),
            "sparse": (0, hits < SPARSE * word_counts),
            "no hit": (0, hits == 0),
        }

    def vote_matrix(self, evidence: np.ndarray) -> np.ndarray:
        return np.column_stack([mask for _, mask in self.votes(evidence).values()])

    def polarities(self) -> dict[str, int]:
        return {
            name: label
            for name, (label, _) in self.votes(np.empty((0, self.width))).items()
        }

    def features(self, evidence: np.ndarray) -> np.ndarray:
        """Build the feature matrix: an intercept, the votes and the log-transformed evidence."""
        return np.column_stack(
            [np.ones(len(evidence)), self.vote_matrix(evidence), np.log1p(evidence)]
        )


def _words(texts: pa.Array) -> pa.Array:
    texts = RaggedArray.of_bytes(
        pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
    )
    in_word = IS_WORD_BYTE.take(texts.values)
    spans = WordSpans.of(texts, in_word)
    word_bytes = RaggedArray(
        texts.values[in_word], lengths_to_offsets(spans.ends - spans.starts)
    )
    return pa.ListArray.from_arrays(
        pa.array(spans.offsets, pa.int32()), word_bytes.to_binary().view(pa.string())
    )


def _match_term_lists(
    words: pa.Array, term_lists: Sequence[Sequence[str]]
) -> np.ndarray:
    """Return the index of the list containing each word's longest matching term, or -1 if there is no match."""
    term_to_index = {
        term: index for index, terms in enumerate(term_lists) for term in terms
    }
    list_indices = np.full(len(words), -1)
    if term_to_index:
        alternatives = (
            re.escape(term[:-1]) if term.endswith("*") else f"{re.escape(term)}$"
            for term in term_to_index
        )
        match_positions = pc.indices_nonzero(
            pc.match_substring_regex(words, f"^(?:{'|'.join(alternatives)})")
        )
        for position, word in zip(
            match_positions.to_pylist(), words.take(match_positions).to_pylist()
        ):
            terms = (word, *(f"{word[:end]}*" for end in range(len(word), 0, -1)))
            list_indices[position] = next(
                term_to_index[term] for term in terms if term in term_to_index
            )
    return list_indices
