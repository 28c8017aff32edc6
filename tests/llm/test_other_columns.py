"""Test that operators returning documents preserve passthrough columns, regardless of type or name."""

import pytest

from asknown.llm import bpe
from asknown.llm.exact_dedup import drop_exact_duplicates
from asknown.llm.licenses import scan_licenses
from asknown.llm.simhash import drop_near_duplicates
from asknown.llm.substring_dedup import remove_repeated_words
from asknown.llm.suffix_dedup import remove_repeated_bytes
from asknown.llm.toxicity import ToxicityModel

COLUMNS = (
    "int(id) AS doc_id",
    # Simulate corrupt data: the text ends with an invalid UTF-8 byte.
    "concat('some text ', string(X'FF')) AS text",
    "TIMESTAMP '2023-01-02 03:04:05Z' AS parcel",
    "array(struct(TIMESTAMP_NTZ '2023-01-02 03:04:05' AS at, TIMESTAMP '2023-01-03' AS until)) AS rest",
    "map('a', 1.50) AS `odd.name`",
    "NULL AS _0",
    "parse_json('[1]') AS rank",
    "1 AS twice",
    "2 AS twice",
)

OPERATORS = {
    "exact": lambda docs_df, _: drop_exact_duplicates(docs_df),
    "licences": lambda docs_df, _: scan_licenses(docs_df),
    "bpe": bpe.encode,
    "bytes": lambda docs_df, _: remove_repeated_bytes(docs_df),
    "words": lambda docs_df, _: remove_repeated_words(docs_df),
    "toxicity": lambda docs_df, _: ToxicityModel.fit(docs_df).keep_clean(docs_df),
    "simhash": lambda docs_df, _: drop_near_duplicates(docs_df),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_preserves_passthrough_columns(spark, vocabulary, operator):
    docs_df = spark.range(1).selectExpr(*COLUMNS)
    result_df = operator(docs_df, vocabulary)
    assert result_df.dtypes[: len(COLUMNS)] == docs_df.dtypes
    assert repr(result_df.first()[: len(COLUMNS)]) == repr(docs_df.first()[:])
