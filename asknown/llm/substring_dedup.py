"""Deduplicate long word sequences by compacting the corpus's de Bruijn graph.

Every window of k words is an edge from the node for its first k - 1 words to the node for its last k - 1 words, and
a document is a walk along these edges.

1. Filter out edges whose anchor occurs only once, since they can't be duplicates.
2. Find the junctions: nodes that walks enter or leave in more than one way.
3. Join the junctions back to the walks to split them into nonbranching paths. A walk that enters such a path
   follows it to its end, so a single join compacts paths of any length.
4. Read back the words of each occurrence and compute their digest. The earliest occurrence of a digest is kept,
   and every other occurrence is a verified duplicate.

The graph is built on 64-bit hashes, but words are removed only when their SHA-256 digests match.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from asknown.llm.anchors import AnchorRuns
from asknown.llm.arrays import (
    WordSpans,
    ranges_to_mask,
    mix64,
    find_true_runs,
    window_hashes,
)
from asknown.llm.parcels import (
    PARTITION_BYTES,
    SPANS_TYPE,
    DocumentPartition,
    PartitionedDocuments,
    SharedKeys,
    spans_per_row,
)

# One row per path occurrence. `start` is a word offset within the partition. A null digest marks a known duplicate.
PATH_SCHEMA = "digest binary, doc_id bigint, parcel int, start bigint, words bigint"


def remove_repeated_words(
    docs: DataFrame, window: int = 20, partition_bytes: int = PARTITION_BYTES
) -> DataFrame:
    """Remove from `text` every word covered by a sequence of `window` words that also occurs earlier.

    Earlier means in a document with a smaller `doc_id`, or at a lower offset in the same one. Words are split on ASCII
    whitespace and compared without normalization. Windows may overlap but never span documents, and all are evaluated
    against the original input. Each word is removed with its trailing whitespace; all other bytes are preserved. Adds
    `n_words`, the original word count, and `removed`, the maximal ranges of removed words.

    All rows and other columns are preserved; existing `n_words` and `removed` columns are overwritten. Null and short
    texts are unchanged, and rows with a null id are excluded from matching. Rows that share an id are ordered by text,
    so the second of two identical rows is a duplicate. Task memory grows with the longest text, which is read in full.
    """
    if window < 2:
        raise ValueError("window must be at least 2")
    partitions = PartitionedDocuments.of(docs, partition_bytes)
    anchors = partitions.shared_keys(
        lambda parcel: _DocumentWalks(parcel, window).anchors(), np.uint8
    )
    anchors = anchors.withColumn("is_junction", F.lit(False))
    junctions = partitions.shared_keys(
        lambda parcel, keys: _DocumentWalks(parcel, window).crossings(keys),
        np.uint64,
        min_variants=2,
        inbox=anchors,
    )
    graph = anchors.unionByName(junctions.withColumn("is_junction", F.lit(True)))
    paths = partitions.visit(
        lambda parcel, keys: _DocumentWalks(parcel, window).paths(keys),
        PATH_SCHEMA,
        graph,
    )
    return partitions.rewritten(
        _remove_repeated_spans,
        f"text string, n_words bigint, removed {SPANS_TYPE}",
        _find_duplicate_occurrences(paths),
    )


class _DocumentWalks:
    """A partition's documents as graph walks. Edge i and node i both start at word i, so edge i leads to node i + 1."""

    def __init__(self, parcel: DocumentPartition, window: int) -> None:
        self._parcel, self._window = parcel, window
        self._words = WordSpans.of(parcel.texts)
        self._tokens = self._words.hashes(parcel.texts)
        self._runs = AnchorRuns.of(
            self._tokens, parcel.window_starts(self._words.offsets, window), window
        )

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        return self._runs.anchor, np.zeros(len(self._runs.anchor), np.uint8)

    def crossings(self, shared_anchors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each node occurrence with a hash of its incoming and outgoing edges."""
        edges = np.flatnonzero(self._is_edge(shared_anchors))
        transition_hashes = np.zeros(len(self._tokens), np.uint64)
        transition_hashes[edges] = self._tokens[edges + self._window - 1]
        transition_hashes[edges + 1] += mix64(self._tokens[edges])
        visited = np.flatnonzero(
            ranges_to_mask(edges, edges + 2, len(transition_hashes))
        )
        return self._nodes()[visited], transition_hashes[visited]

    def paths(self, graph: pa.Table) -> pa.Table:
        """Return the partition's first occurrence of each nonbranching path, plus the spans its duplicates cover."""
        is_junction = graph["is_junction"].to_numpy()
        is_edge = self._is_edge(graph.filter(~is_junction))
        edges = np.flatnonzero(is_edge)
        branches = edges[
            SharedKeys(graph.filter(is_junction)).variants(self._nodes()[edges]) > 0
        ]
        starts, last_nodes = find_true_runs(is_edge, breaks=branches)
        ends = last_nodes + self._window - 1

        text, offsets = self._words.spaced(self._parcel.texts)
        spans = zip(offsets[starts].tolist(), offsets[ends].tolist())
        first_by_digest: dict[bytes, int] = {}
        for index, (start, end) in enumerate(spans):
            first_by_digest.setdefault(sha256(text[start:end]).digest(), index)
        first_idx = np.fromiter(first_by_digest.values(), np.int64)
        duplicate_spans = find_true_runs(
            ranges_to_mask(
                np.delete(starts, first_idx),
                np.delete(ends, first_idx),
                len(self._tokens),
            )
        )
        starts, ends = np.concatenate(
            [(starts[first_idx], ends[first_idx]), duplicate_spans], axis=1
        )
        return pa.table(
            {
                "digest": pa.array(
                    [*first_by_digest, *[None] * (len(starts) - len(first_idx))],
                    pa.binary(),
                ),
                "doc_id": self._parcel.doc_ids(self._words.offsets, starts),
                "parcel": np.full(len(starts), self._parcel.number, np.int32),
                "start": starts,
                "words": ends - starts,
            }
        )

    def _nodes(self) -> np.ndarray:
        return window_hashes(self._tokens, self._window - 1)

    def _is_edge(self, shared_anchors: pa.Table) -> np.ndarray:
        runs = self._runs.where(
            SharedKeys(shared_anchors).variants(self._runs.anchor) > 0
        )
        return ranges_to_mask(runs.start, runs.end, len(self._tokens))


def _find_duplicate_occurrences(paths: DataFrame) -> DataFrame:
    """Return all but the earliest occurrence of each path. A partition emits each digest once, which limits skew."""
    digest_window = Window.partitionBy(
        "digest", F.when(F.isnull("digest"), F.col("start"))
    ).orderBy("doc_id")
    ranked = paths.withColumn("nth", F.row_number().over(digest_window))
    return ranked.where("nth > 1 OR digest IS NULL").select("parcel", "start", "words")


def _remove_repeated_spans(
    parcel: DocumentPartition, repeats: pa.Table
) -> dict[str, pa.Array]:
    words = WordSpans.of(parcel.texts)
    start = repeats["start"].to_numpy()
    word_mask = ranges_to_mask(
        start, start + repeats["words"].to_numpy(), len(words.starts)
    )
    run_starts, run_ends = find_true_runs(word_mask, breaks=words.offsets)
    text_end = parcel.texts.offsets[np.searchsorted(words.offsets, run_starts, "right")]
    next_word = np.append(words.starts, len(parcel.texts.values))[run_ends]
    byte_mask = ranges_to_mask(
        words.starts[run_starts],
        np.minimum(next_word, text_end),
        len(parcel.texts.values),
    )
    return {
        "text": parcel.texts_without(byte_mask).view(pa.string()),
        "n_words": np.diff(words.offsets),
        "removed": spans_per_row(word_mask, words.offsets),
    }
