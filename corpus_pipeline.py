"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. Its result is written as Parquet
and read back, so no stage is recomputed. Null text is treated as empty throughout.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asknown.llm.exact_dedup import drop_exact_duplicates
from asknown.llm.packing import pack_documents
from asknown.llm.simhash import drop_near_duplicates
from asknown.llm.substring_dedup import remove_repeated_words
from asknown.llm.tables import read, read_training_labels
from asknown.llm.toxicity import ToxicityModel
from asknown.llm.vocabulary import Vocabulary, tokenizer_file
from asknown.session import passing_scratch, new_scratch_path, ship_library
from asknown.sources.files import CommitRecords, claim_folder
from asknown.sources.tables import store


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the documents and the training labels in `sf_dir`, then drop documents it flags."""
    return ToxicityModel.fit(docs, read_training_labels(spark, sf_dir)).keep_clean(docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster linked by SimHash Hamming distance <= 3."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen 20-word sequences and update `n_chars`. Drop documents whose words are all removed."""
    aliases = [
        name if name in ("doc_id", "text", "n_chars") else f"_{i}"
        for i, name in enumerate(docs.columns)
    ]
    deduplicated = remove_repeated_words(docs.toDF(*aliases), window=20)
    retained_docs = deduplicated.where(
        "NOT exists(removed, span -> span.end - span.start = n_words)"
    )
    if "n_chars" in aliases:
        retained_docs = retained_docs.withColumn(
            "n_chars", F.expr("IF(size(removed) > 0, length(text), n_chars)")
        )
    return retained_docs.select(*aliases).toDF(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 1,024-token sequences, returning the chunks with their ids and positions."""
    return pack_documents(
        docs,
        Vocabulary.from_tokenizer_file(tokenizer_file("byte_bpe_50k.json")),
        length=1024,
        end_id=0,
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("simhash_near_dedup", without_near_copies),
    ("substring_dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Results are persisted in `work_dir`, which all executors must share. A rerun with the same two directories resumes
    after the last completed stage, so changed documents need a new `work_dir`. Without one, results last for the
    lifetime of the application. Either way, a stage's intermediate tables are deleted as soon as it finishes.
    """
    output_dir = work_dir or new_scratch_path(spark, "corpus")
    claim_folder(spark, output_dir, f"the corpus in {sf_dir}")
    # Executors that start later still fetch the library, so it must not be shipped from a stage's scratch space.
    ship_library(spark)
    commit_log = CommitRecords(spark, f"{output_dir}/_commits")
    num_completed, last_commit = commit_log.last()
    docs = (
        spark.read.parquet(f"{output_dir}/{last_commit['table']}")
        if num_completed
        else read(spark, sf_dir, "documents")
    )
    for stage_index, (name, stage) in enumerate(STAGES[num_completed:], num_completed):
        table = f"{name}-{uuid.uuid4().hex}"
        with passing_scratch(spark):
            docs = store(
                stage(spark, docs, sf_dir), f"{output_dir}/{table}", compression="zstd"
            )
        commit_log.append(stage_index, {"stage": name, "table": table})
    return docs
