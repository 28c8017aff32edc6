"""Two-pass exact deduplication, with a Bloom filter that keeps most rows out of the shuffle.

The first pass counts how often each Bloom filter bit is set and keeps those set at least twice, which include every bit
of a duplicated text. In the second pass, rows that do not match the filter are unique and skip the shuffle.
Only the remaining duplicate candidates are shuffled and compared by the SHA-256 of their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from asknown.operators.skew import HotKeys, salted_join
from asknown.sources.tables import materialize

# All bits for a text are in one 64-bit word, so a single lookup tests them. With one word
# per row, the false positive rate is about 0.1%.
BITS_PER_TEXT = 3

# The filter is folded into at most this many words, which caps the broadcast at 64 MB of rows. It saturates beyond
# about 50 million duplicated texts. More rows are then shuffled, but the result is unchanged.
MAX_FILTER_WORDS = 1 << 22


def copy_groups(docs: DataFrame) -> DataFrame:
    """Assign each row to a duplicate group, returning `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Rows with identical text form a group, and the largest `doc_id` is kept. Null text is treated as empty, and texts
    are compared in full regardless of length. Null ids rank last. Rows with the same id and text each count towards
    the group size and get the same result. Other columns are ignored, and empty input gives empty output.
    """
    unique, candidates = _split_duplicate_candidates(
        materialize(docs.select("doc_id", _text_digest()))
    )
    stats = candidates.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    groups = materialize(stats)
    joined = salted_join(
        candidates,
        groups,
        HotKeys.of_counts(groups, F.col("group_size"), "text_sha256"),
        "inner",
    )
    singletons = unique.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("bigint")}
    )
    return singletons.unionByName(joined).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest `doc_id` per group (see `copy_groups`).

    All input columns are preserved, regardless of their names.
    """
    temp_columns = [f"_{position}" for position in range(len(docs.columns))]
    hashed_docs = docs.select("*", "doc_id", _text_digest()).toDF(
        *temp_columns, "doc_id", "text_sha256"
    )
    unique, candidates = _split_duplicate_candidates(hashed_docs)
    # Spark also applies this top-1 filter before the shuffle, so each task sends one row per group of any size.
    rank = F.row_number().over(
        Window.partitionBy("text_sha256").orderBy(F.desc_nulls_last("doc_id"))
    )
    deduplicated = candidates.withColumn("rank", rank).where("rank = 1")
    return (
        unique.select(*temp_columns)
        .union(deduplicated.select(*temp_columns))
        .toDF(*docs.columns)
    )


def _text_digest() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")


def _split_duplicate_candidates(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a definitely unique `text_sha256` and duplicate candidates, shuffling neither."""
    num_words = max(rows.count(), 1)
    word_idx = F.pmod(F.xxhash64("text_sha256"), num_words)
    bits = [
        f"shiftleft(1L, pmod(hash(text_sha256, {seed}), 64))"
        for seed in range(BITS_PER_TEXT)
    ]

    set_bits = rows.select(
        word_idx.alias("word"),
        F.expr(f"explode(array_distinct(array({', '.join(bits)}))) AS bit"),
    )
    repeated_bits = set_bits.groupBy("word", "bit").count().where("count > 1")
    bits_by_word = repeated_bits.groupBy(
        (F.col("word") % MAX_FILTER_WORDS).alias("filter_word")
    )
    bloom_filter = materialize(bits_by_word.agg(F.bit_or("bit").alias("filter_bits")))

    mask = F.expr(" | ".join(bits))
    probed = rows.join(
        F.broadcast(bloom_filter),
        word_idx % MAX_FILTER_WORDS == F.col("filter_word"),
        "left",
    )
    is_candidate = F.col("filter_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.where(~is_candidate).select(*rows.columns), probed.where(
        is_candidate
    ).select(*rows.columns)
