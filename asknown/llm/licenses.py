"""License detection by sentence matching, using built-in Spark functions and no shuffle.

Each document is split into sentences, which are normalized and mapped to reference sentence ids. The resulting id
sequence is matched against each license's rules (German, Manabe and Inoue, "A sentence-matching method for
automatic license identification of source code files", 2010). A license name alone is therefore not a match.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asknown.llm.license_rules import CATEGORIES, LICENSES, PROPRIETARY, License

# These patterns expect lowercase text and behave the same in Python (for rules) and Java (for documents).
SENTENCE_END = r"[.!?;:](?<!\bv\.)(?:\s|$)|,(?=\W{1,8}either\W)|\n[^a-z0-9\n]*\n"
COPYRIGHT_LINE = r"(?m)^[^a-z\n]{0,8}copyright (?:\(c\)|©|[0-9]).*"

# (pattern, replacement) pairs, applied to each sentence in order.
NORMALISATION = (
    (r"[^a-z0-9]+", " "),
    # Strip leading clause numbers, words that are optional in notices, and a minor version of 0.
    (
        r"^ ?[0-9] |v(?=[0-9])|\b(?:the|an?|licen[cs]e|version|v|only|or later|international|unported|0)\b",
        " ",
    ),
    (r"^ +| +(?= |$)", ""),
    # Canonicalize license grant phrases unless they are negated.
    (
        r"^(?!.*\b(?:not|never|no longer|isn t|wasn t)\b).*?"
        r"\b(?:licen[cs]ed|released|distributed|published|available|provided|modify it) under (?:terms of )?",
        "under ",
    ),
    # Strip copyright holder names.
    (
        r"^(?:copyright|c|[0-9]{4}) .*(?=all rights reserved$)|^neither name of .*(?=may be used to endorse)",
        "",
    ),
)

UNKNOWN_SENTENCE = 0


def scan_licenses(
    docs: DataFrame, licenses: Sequence[License] = LICENSES, max_gap: int = 2
) -> DataFrame:
    """Scan each full `text` and add or replace the `licenses` (sorted identifiers) and `license_category` columns.

    A rule's sentences must appear in order, with at most `max_gap` other sentences between consecutive ones. Matching
    ignores case, punctuation, comment markers and line wrapping. The category is the most restrictive one found,
    or "none". Null or empty text has no licenses, and a repeated license is listed once. Rows are processed
    independently, so duplicate rows are preserved and empty input produces empty output.
    """
    templates = [
        template
        for license in licenses
        for template in (*license.wordings(), license.unless)
        if template
    ]
    sentences = dict.fromkeys(
        sentence
        for template in templates
        for sentence in _split_normalised_sentences(template)
    )
    sentence_ids = {
        sentence: index
        for index, sentence in enumerate(sentences, UNKNOWN_SENTENCE + 1)
    }

    # Reuse the output column for intermediate values, so each is computed once and no other column is overwritten.
    text = F.col("licenses")
    id_sequence = F.when(
        _may_match(text, templates), _identifier_sequence(text, sentence_ids)
    )
    encoded_df = docs.withColumn("licenses", F.lower("text")).withColumn(
        "licenses", id_sequence
    )
    matches = (
        F.when(
            F.col("licenses").rlike(_rule_pattern(license, sentence_ids, max_gap)),
            license.identifier,
        )
        for license in sorted(licenses, key=lambda license: license.identifier)
    )
    scanned_df = encoded_df.withColumn("licenses", F.array_compact(F.array(*matches)))

    def match_category(category: str) -> Column:
        license_ids = [
            license.identifier for license in licenses if license.category == category
        ]
        return F.when(
            F.exists("licenses", lambda license_id: license_id.isin(license_ids)),
            category,
        )

    return scanned_df.withColumn(
        "license_category",
        F.coalesce(*map(match_category, (*CATEGORIES, PROPRIETARY)), F.lit("none")),
    )


def _split_normalised_sentences(template: str) -> list[str]:
    sentences = re.split(SENTENCE_END, template.lower())
    normalized = (
        reduce(lambda text, step: re.sub(*step, text), NORMALISATION, sentence)
        for sentence in sentences
    )
    return [sentence for sentence in normalized if sentence]


def _may_match(text: Column, templates: Sequence[str]) -> Column:
    """Prefilter for text containing any template's longest word. Safe because normalization adds no words."""
    keywords = {
        max(" ".join(_split_normalised_sentences(template)).split(), key=len)
        for template in templates
    }
    return reduce(or_, (text.contains(keyword) for keyword in sorted(keywords)))


def _identifier_sequence(text: Column, sentence_ids: dict[str, int]) -> Column:
    """Encode text as a string of sentence ids, each in angle brackets.

    A line break may wrap a sentence or end it, so the text is split both ways and the results are concatenated.
    """
    id_map = F.map_from_arrays(
        F.lit(list(sentence_ids)),
        F.lit([f"<{index}>" for index in sentence_ids.values()]),
    )

    def lookup_id(sentence: Column) -> Column:
        normalized = reduce(
            lambda text, step: F.regexp_replace(text, *step), NORMALISATION, sentence
        )
        return F.when(
            sentence.rlike("[a-z]"),
            F.coalesce(id_map[normalized], F.lit(f"<{UNKNOWN_SENTENCE}>")),
        )

    by_sentence = F.split(F.regexp_replace(text, COPYRIGHT_LINE, "$0."), SENTENCE_END)
    by_line = F.split(text, rf"{SENTENCE_END}|\n")
    return F.concat_ws(
        "|",
        *(
            F.array_join(F.transform(parts, lookup_id), "")
            for parts in (by_sentence, by_line)
        ),
    )


def _rule_pattern(license: License, sentence_ids: dict[str, int], max_gap: int) -> str:
    gap = rf"(?:<\d+>){{0,{max_gap}}}"

    def build_pattern(template: str) -> str:
        return gap.join(
            f"<{sentence_ids[sentence]}>"
            for sentence in _split_normalised_sentences(template)
        )

    negative_lookahead = (
        f"(?!{gap}{build_pattern(license.unless)})" if license.unless else ""
    )
    return f"(?:{'|'.join(map(build_pattern, license.wordings()))}){negative_lookahead}"
