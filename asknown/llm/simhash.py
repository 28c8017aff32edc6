"""Near-duplicate detection with SimHash, using Golay codes to generate blocking keys for similar fingerprints.

If two fingerprints differ in at most three bits, then either one of their 32-bit halves matches, or one half differs
in a single bit and the other, with at most two differences, matches in one of its three bands. Each half consists of
a 23-bit segment and a 9-bit prefix. With a single differing bit, either the segments match, or the prefixes match and
one segment's codeword is among the other's neighbouring codewords.

Each case produces a blocking key, so joining on the keys has no false negatives. Every key covers more than 30 bits,
so few unrelated fingerprints become candidates, even among billions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise, permutations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from asknown.llm import golay
from asknown.llm.arrays import (
    RaggedArray,
    WordSpans,
    ragged_arange,
    lengths_to_offsets,
    lengths_to_row_indices,
    row_sums,
)
from asknown.llm.workers import apply_arrow_udf, prepare_workers
from asknown.operators.components import label_connected_components
from asknown.operators.skew import HotKeys, KeySet, salted_join
from asknown.sources.tables import materialize

HASH_SEED = 42

# Maximum Hamming distance at which the blocking keys are guaranteed to find every pair.
MAX_DISTANCE = 3

# Keys with more fingerprints than this are split into blocks of about this size, and all block pairs are compared.
BLOCK_SIZE = 1024

# Approximate number of fingerprints sampled per block to estimate key frequencies. Does not affect results.
SAMPLED_PER_BLOCK = 32

# A fingerprint is 8 bytes on disk but expands to about 40 key rows, so splitting by file size gives far too few tasks.
FINGERPRINTS_PER_TASK = 100_000

# Bit offsets that split a 32-bit half into three bands.
BAND_BOUNDARIES = (0, 11, 22, 32)

COMPARISON_BATCH_SIZE = 1 << 20


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add or replace `fingerprint`, the 64-bit SimHash of the full `text`.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if more than half of the XXH64
    shingle hashes have it set, counting duplicates. A text shorter than `shingle_words` is a single shingle; null or
    blank text gets 0.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return docs.withColumn(
        "fingerprint",
        apply_arrow_udf(docs.sparkSession, fingerprint_fn, F.col("text"), "bigint"),
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (see `fingerprint_groups`) for each input row.

    Null and blank texts are matched like any other text. Duplicate rows are preserved, other columns are ignored,
    and empty input produces empty output.
    """
    return fingerprint_groups(
        with_fingerprints(docs.select("doc_id", "text"), shingle_words), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Rows with a null id are kept. Rows that share an id are kept or dropped together.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_ids = materialize(groups.where("doc_id > component_id").select("doc_id"))
    temp_columns = [
        "doc_id" if name == "doc_id" else f"_{position}"
        for position, name in enumerate(docs.columns)
    ]
    return (
        KeySet.of("doc_id", duplicate_ids)
        .exclude(docs.toDF(*temp_columns))
        .toDF(*docs.columns)
    )


def fingerprint_groups(rows: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Assign each (`doc_id`, `fingerprint`) row a `component_id`: the smallest id in its connected component.

    Fingerprints within Hamming distance `max_distance` are connected. A component with only null ids gets null.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    prepare_workers(rows.sparkSession)
    rows = materialize(rows.select("doc_id", "fingerprint"))
    fingerprint_stats = rows.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    distinct = materialize(fingerprint_stats)

    labels = label_connected_components(
        _build_similarity_edges(distinct.select("fingerprint"), max_distance)
    )
    labelled = materialize(
        distinct.join(
            labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
    )
    connected = labelled.where("label IS NOT NULL")
    component_ids = connected.groupBy("label").agg(
        F.min("first_id").alias("component_id")
    )
    grouped = salted_join(
        connected,
        component_ids,
        HotKeys.of(connected, "label", at_most=labels.count()),
        "inner",
    )
    singletons = labelled.where("label IS NULL").withColumn(
        "component_id", F.col("first_id")
    )
    components = grouped.unionByName(singletons).select("fingerprint", "component_id")
    return salted_join(
        rows,
        components,
        HotKeys.of_counts(distinct, F.col("copies"), "fingerprint"),
        "inner",
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    texts = RaggedArray.of_bytes(texts)
    words = WordSpans.of(texts)
    normalized = words.spaced(texts)
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    starts = ragged_arange(shingle_counts, words.offsets[:-1])
    ends = starts + np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)

    slices = map(
        slice,
        memoryview(normalized.offsets[starts]),
        memoryview(normalized.offsets[ends] - 1),
    )
    shingles = map(normalized.values.tobytes().lower().__getitem__, slices)
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(starts)
    )

    fingerprints = np.zeros(len(word_counts), np.uint64)
    offsets = lengths_to_offsets(shingle_counts)
    for bit in range(64):
        bit_counts = row_sums(hashes >> bit & 1, offsets, np.uint64)
        fingerprints |= (2 * bit_counts > shingle_counts).astype(np.uint64) << bit
    return pa.array(fingerprints.view(np.int64))


def _build_similarity_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`a`, `b`) between distinct fingerprints, with the same components as the full similarity graph."""
    fraction = min(SAMPLED_PER_BLOCK / BLOCK_SIZE, 1.0)
    cores = fingerprints.sparkSession.sparkContext.defaultParallelism
    repartitioned = fingerprints.repartition(
        max(fingerprints.count() // FINGERPRINTS_PER_TASK, cores), "fingerprint"
    )
    keyed, sampled = (
        df.mapInArrow(_keys, "fingerprint bigint, key bigint, is_own boolean")
        for df in (repartitioned, fingerprints.sample(fraction, seed=0))
    )
    key_counts = sampled.groupBy("key").agg((F.count("*") / fraction).alias("count"))
    skewed_keys = materialize(key_counts.where(F.col("count") > BLOCK_SIZE))
    keyed = salted_join(
        keyed,
        skewed_keys,
        HotKeys.of_counts(skewed_keys, F.col("count"), "key"),
        "left",
    )

    num_blocks = F.coalesce(F.ceil(F.col("count") / BLOCK_SIZE), F.lit(1))
    block_id = F.pmod(F.xxhash64("fingerprint"), num_blocks)
    all_block_ids = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    join_keys = ["key", "row", "column"]

    def group_into_tiles(
        df: DataFrame, hash_col: str, replica_col: str, output_col: str
    ) -> DataFrame:
        replicated = df.withColumn(hash_col, block_id).withColumn(
            replica_col, all_block_ids
        )
        return replicated.groupBy(*join_keys).agg(
            F.collect_list("fingerprint").alias(output_col)
        )

    indexed = group_into_tiles(keyed.where("is_own"), "row", "column", "residents")
    probes = group_into_tiles(keyed, "column", "row", "visitors")
    tiles = indexed.join(probes, join_keys).where(
        "residents <> visitors OR size(residents) > 1"
    )
    verify_fn = partial(_verify_candidate_pairs, max_distance=max_distance)
    # A retried task may emit different star edges. Materialize before any shuffle to avoid mixing two attempts.
    return materialize(
        tiles.select("residents", "visitors").mapInArrow(
            verify_fn, "a bigint, b bigint"
        )
    ).distinct()


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each fingerprint's 14 index keys, plus up to 30 probe keys under which its neighbours may be indexed."""
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for case_id, rows, key_bits, is_index_key in _generate_blocking_keys(
            fingerprints
        ):
            yield pa.record_batch(
                {
                    "fingerprint": fingerprints[rows],
                    "key": key_bits << 4 | case_id,
                    "is_own": np.full(len(rows), is_index_key),
                }
            )


def _generate_blocking_keys(
    fingerprints: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, bool]]:
    """Yield the case id, row indices, key bits, and whether the keys are index keys rather than probe-only keys."""
    all_rows = np.arange(len(fingerprints))
    case_ids = count()
    for half, other_half in permutations(
        [fingerprints & 0xFFFFFFFF, fingerprints >> 32 & 0xFFFFFFFF]
    ):
        yield next(case_ids), all_rows, half, True
        prefix, segment = np.divmod(half, 1 << golay.WORD_BITS)
        index, (probe_rows, neighbour_index) = golay.codeword_index(
            segment
        ), golay.neighbour_codeword_indices(segment)
        for low, high in pairwise(BAND_BOUNDARIES):
            band = other_half % (1 << high) >> low << golay.WORD_BITS
            yield next(case_ids), all_rows, band | segment, True
            fuzzy_case_id = next(case_ids)
            exact_bits = band | prefix << golay.INDEX_BITS
            yield fuzzy_case_id, all_rows, exact_bits | index, True
            yield fuzzy_case_id, probe_rows, exact_bits[
                probe_rows
            ] | neighbour_index, False


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each tile's indexed fingerprints with its probes, emitting matches as star edges instead of all pairs."""
    for batch in batches:
        indexed = RaggedArray.of_lists(batch["residents"])
        probes = RaggedArray.of_lists(batch["visitors"])
        tile_ids = lengths_to_row_indices(indexed.lengths)
        pair_counts = probes.lengths[tile_ids]
        splits = np.searchsorted(
            lengths_to_offsets(pair_counts),
            np.arange(0, pair_counts.sum(), COMPARISON_BATCH_SIZE),
        )
        for start, end in pairwise([*splits, len(tile_ids)]):
            a = np.repeat(indexed.values[start:end], pair_counts[start:end])
            b = probes.values[
                ragged_arange(
                    pair_counts[start:end], probes.offsets[tile_ids[start:end]]
                )
            ]
            is_match = (a != b) & (
                np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            )
            yield _to_star_edges(a[is_match], b[is_match])


def _to_star_edges(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Reduce each connected component to a star, with one edge from its smallest node to every other node."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    is_leaf = nodes[root] != nodes
    return pa.record_batch({"a": nodes[root][is_leaf], "b": nodes[is_leaf]})
