"""Jobs that run each operator on a full table in a data directory, using production settings.

The jobs output hashes instead of text and tokens, so runs on different clusters or versions can be compared row by row
without storing a second copy of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from asknown.llm import bpe, chat
from asknown.llm.exact_dedup import copy_groups
from asknown.llm.licenses import scan_licenses
from asknown.llm.packing import pack_documents
from asknown.llm.simhash import near_duplicate_groups
from asknown.llm.substring_dedup import remove_repeated_words
from asknown.llm.suffix_dedup import remove_repeated_bytes
from asknown.llm.tables import is_held_out, read, read_training_labels
from asknown.llm.top_k import quantize_vector, top_k
from asknown.llm.toxicity import ToxicityModel
from asknown.llm.vocabulary import ID_TYPE, Vocabulary, tokenizer_file
from asknown.sources.tables import materialize


def conversation_digests(events: DataFrame) -> DataFrame:
    """Format a chat event log, then extract and hash each conversation's turns and loss text.

    SHA-256 can't be combined from partial hashes, so unlike formatting, this report needs each conversation in one row.
    Text is reshuffled only for conversations that may span rows. The rest are hashed map-side.
    """
    formatted_df = chat.format_conversations(events).withColumn(
        "parsed", chat.parse_turns(F.col("text"))
    )
    parts_df = formatted_df.withColumns(
        {
            "turns": F.expr(
                r"array_join(transform(parsed, turn -> turn.role || '\n' || turn.text || '\n'), '')"
            ),
            "learned": chat.extract_loss_text(F.col("text"), F.col("loss_spans")),
        }
    )
    split_df = materialize(chat.find_split_conversations(events)).selectExpr(
        "conv_id AS split_id", "true AS is_split"
    )
    flagged_df = parts_df.join(split_df, F.expr("conv_id <=> split_id"), "left")

    def sha256_agg(column: str) -> Column:
        part_expr = f"struct(isnull(part), part, section, {column})"
        parts_expr = (
            f"array_sort(collect_list(IF(is_split, {part_expr}, NULL))).{column}"
        )
        return F.expr(
            f"nvl(max(IF(is_split, NULL, sha2({column}, 256))), sha2(array_join({parts_expr}, ''), 256))"
        )

    return flagged_df.groupBy("conv_id").agg(
        F.sum(F.size("parsed")).alias("n_turns"),
        sha256_agg("turns").alias("turns_sha256"),
        F.sum(F.length("learned")).alias("loss_chars"),
        sha256_agg("learned").alias("loss_sha256"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    return copy_groups(read(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and their most restrictive category."""
    return scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id", "licenses", "license_category"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, then hash both the token ids and the decoded text."""
    vocabulary = Vocabulary.from_rank_file(
        tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return bpe.round_trip(read(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings seen earlier in the corpus, and report removal counts and a hash per document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs, length=100, whole_characters=False).select(
        "doc_id",
        "n_bytes",
        _total_removed_length().alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2(F.coalesce("text", F.lit(b"")), 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences, and report each chunk's position and token id checksum."""
    vocabulary = Vocabulary.from_tokenizer_file(
        tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    )
    chunks_df = pack_documents(
        read(spark, data_dir, "documents"), vocabulary, length=1024, end_id=0
    )
    return chunks_df.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word sequences seen earlier in the corpus, and report removal counts and a hash per document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    clean_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s\s+|[\t-\r]", " ")
    )
    return remove_repeated_words(docs, window=20).select(
        "doc_id",
        "n_words",
        _total_removed_length().alias("n_removed"),
        F.sha2(clean_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a toxicity model trained without the held-out labels."""
    docs = read(spark, data_dir, "documents")
    scored_df = ToxicityModel.fit(docs, read_training_labels(spark, data_dir)).score(
        docs
    )
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 3)."""
    groups_df = near_duplicate_groups(
        read(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, query_every: int = 100
) -> DataFrame:
    """Return the top 10 neighbors by inner product for each embedding whose id is a multiple of `query_every`."""
    vectors_df = read(spark, data_dir, "embeddings").select(
        "vec_id", quantize_vector("embedding").alias("weights")
    )
    queries_df = vectors_df.where(F.col("vec_id") % query_every == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_k(queries_df, vectors_df, k=10)


def _total_removed_length() -> Column:
    return F.expr(
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
