"""Deduplicate long byte substrings using suffix arrays.

1. Build a suffix array for each shard of text. Its LCP array identifies duplicate substrings within the shard.
2. Sample each suffix array, taking one suffix per run of substrings whose anchor also occurs in another shard. The
   suffix, truncated at the end of the run, is called an excerpt.
3. Merge the samples by binary search, one bucket of anchors per task, keeping the earliest occurrence of each excerpt.
   Distinct excerpts with the same anchor may still overlap, so their individual substrings are merged the same way.

Shards are never compared pairwise, so the work scales linearly with corpus size. Hashes are only used for routing:
a substring is removed only after a byte-for-byte match with an earlier one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from asknown.llm.anchors import AnchorRuns, max_run_length
from asknown.llm.arrays import (
    RaggedArray,
    value_change_mask,
    ragged_arange,
    ranges_to_mask,
    lengths_to_offsets,
    find_true_runs,
    window_hashes,
)
from asknown.llm.parcels import (
    PARTITION_BYTES,
    SPANS_TYPE,
    DocumentPartition,
    PartitionedDocuments,
    SharedKeys,
    pack_by_destination,
    build_records,
    spans_per_row,
)
from asknown.llm.suffix_array import build_lcp_array, build_suffix_array

# Small enough for a shard's arrays to fit in the CPU cache.
SHARD_BYTES = 1 << 17

# An anchor with more distinct excerpts would overload one task, so its substrings are hash-partitioned individually.
MAX_EXCERPTS_PER_ANCHOR = 20_000

# Number of strings per merge batch, and the approximate number of individual substrings per merged list.
MERGE_BLOCK = 1 << 15
MERGE_CAPACITY = 1 << 18

# A run of `count` consecutive substrings, beginning at byte offset `start` within its partition.
OCCURRENCE_DTYPE = np.dtype(
    [
        ("start", "i8"),
        ("count", "i4"),
        ("parcel", "i4"),
        ("doc_id", "i8"),
        ("anchor", "u8"),
    ]
)
REPEAT_DTYPE = np.dtype([("start", "i8"), ("count", "i4")])


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 100,
    whole_characters: bool = True,
    partition_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Remove from `text` every byte covered by a substring of `length` UTF-8 bytes that also occurs earlier.

    Earlier means in a document with a smaller `doc_id`, or at a lower offset in the same one. Substrings may overlap
    but never span documents, and all are evaluated against the original input. Adds `n_bytes`, the original text size,
    and `removed`, the maximal ranges of removed bytes. If `whole_characters` is true, partially covered characters are
    preserved. Otherwise, the exact bytes are removed and `text` becomes binary.

    All rows and other columns are preserved; existing `n_bytes` and `removed` columns are overwritten. Null and short
    texts are unchanged, and rows with a null id are excluded from matching. Rows that share an id are ordered by text,
    so the second of two identical rows is a duplicate. Texts of any size are split across as many shards as needed.
    """
    if length < 2:
        raise ValueError("length must be at least 2")
    partitions = PartitionedDocuments.of(docs, partition_bytes)
    search = _DuplicateSubstringSearch(
        length, whole_characters, partitions.count, SHARD_BYTES, MAX_EXCERPTS_PER_ANCHOR
    )

    def merge_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for occurrences in search.merge(batches):
            duplicates = build_records(
                REPEAT_DTYPE, occurrences["start"], occurrences["count"]
            )
            yield from pack_by_destination(
                duplicates, occurrences["parcel"], "parcel"
            ).to_batches()

    shared_anchors = partitions.shared_keys(search.anchors, np.uint32)
    samples = partitions.visit(
        search.sample, "bucket int, records binary", shared_anchors
    )
    duplicates = samples.groupBy("bucket").applyInArrow(
        merge_bucket, "parcel int, records binary"
    )
    text_type = "string" if whole_characters else "binary"
    return partitions.rewritten(
        search.cut,
        f"text {text_type}, n_bytes bigint, removed {SPANS_TYPE}",
        duplicates,
    )


class _Shard(NamedTuple):
    """A slice of a partition's bytes starting at offset `origin`, with a mask of valid substring start positions."""

    origin: int
    text: np.ndarray
    is_start: np.ndarray

    def first_occurrences(self, order: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of each substring's first occurrence in the shard, given the suffix array `order`."""
        group = np.cumsum(build_lcp_array(self.text, order) < length, dtype=np.int32)
        is_valid = self.is_start[order]
        is_first = np.zeros(len(order), bool)
        is_first[
            np.minimum.reduceat(
                order[is_valid], np.flatnonzero(value_change_mask(group[is_valid]))
            )
        ] = True
        return is_first


class _MergedSuffixes:
    """Distinct strings in lexicographic order, each with its earliest occurrence so far."""

    def __init__(self, string_dtype: np.dtype) -> None:
        self.strings = np.empty(0, string_dtype)
        self.places = np.empty(0, OCCURRENCE_DTYPE)

    def add(self, strings: np.ndarray, occurrences: np.ndarray) -> Iterator[np.ndarray]:
        """Upsert strings and yield the occurrences, new or existing, that duplicate an earlier one."""
        for offset in range(0, len(strings), MERGE_BLOCK):
            yield self._add_block(
                strings[offset : offset + MERGE_BLOCK],
                occurrences[offset : offset + MERGE_BLOCK],
            )

    def _add_block(self, strings: np.ndarray, occurrences: np.ndarray) -> np.ndarray:
        # Shard samples arrive as consecutive sorted runs, so a stable sort only has to merge them.
        order = np.argsort(strings, kind="stable")
        strings = strings[order]
        occurrences = occurrences.take(order)
        is_group_start = value_change_mask(strings)
        distinct = strings[is_group_start]
        positions = np.searchsorted(self.strings, distinct)
        exists = positions < len(self.strings)
        exists[exists] = self.strings[positions[exists]] == distinct[exists]

        candidates = np.concatenate([occurrences, self.places[positions[exists]]])
        string_ids = np.concatenate(
            [np.cumsum(is_group_start) - 1, np.flatnonzero(exists)]
        )
        order = np.lexsort((candidates["start"], candidates["doc_id"], string_ids))
        is_earliest = value_change_mask(string_ids[order])
        earliest = candidates.take(order[is_earliest])
        self.places[positions[exists]] = earliest[exists]
        self.places = np.insert(self.places, positions[~exists], earliest[~exists])
        self.strings = np.insert(self.strings, positions[~exists], distinct[~exists])
        return candidates.take(order[~is_earliest])


@dataclass(frozen=True)
class _DuplicateSubstringSearch:
    """Executor-side steps of the duplicate substring search, in execution order."""

    length: int
    whole_characters: bool
    buckets: int
    shard_bytes: int
    max_excerpts: int

    @property
    def excerpt_type(self) -> np.dtype:
        """Excerpt dtype. Text ends in 0x01 to distinguish zero bytes from padding; empty text is a known duplicate."""
        return np.dtype(
            [
                ("place", OCCURRENCE_DTYPE),
                ("text", f"S{self.length + max_run_length(self.length)}"),
            ]
        )

    def anchors(self, parcel: DocumentPartition) -> tuple[np.ndarray, np.ndarray]:
        """Return the partition's anchors and excerpt hashes, one pair per distinct excerpt in each shard."""
        anchors = [np.empty(0, np.uint64)]
        excerpt_hashes = [np.empty(0, np.uint32)]
        for shard in self._shards(parcel):
            runs = AnchorRuns.of(shard.text, shard.is_start, self.length)
            runs = runs.where(np.argsort(runs.context))
            runs = runs.where(
                value_change_mask(runs.context) | value_change_mask(runs.anchor)
            )
            anchors.append(runs.anchor)
            excerpt_hashes.append(runs.context.astype(np.uint32))
        return np.concatenate(anchors), np.concatenate(excerpt_hashes)

    def sample(self, parcel: DocumentPartition, inbox: pa.Table) -> pa.Table:
        """Sample excerpts from the partition's shards and bucket them by anchor for the merge step."""
        shared = SharedKeys(inbox)
        samples = [
            excerpts
            for shard in self._shards(parcel)
            for excerpts in self._sample_shard(parcel, shard, shared)
        ]
        excerpts = np.concatenate([np.empty(0, self.excerpt_type), *samples])
        return pack_by_destination(
            excerpts, excerpts["place"]["anchor"] % self.buckets, "bucket"
        )

    def merge(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Stream out duplicate occurrences, holding only distinct excerpts in memory."""
        merged = _MergedSuffixes(self.excerpt_type["text"])
        for batch in batches:
            excerpts = RaggedArray.of_bytes(batch["records"], self.excerpt_type).values
            is_known_duplicate = excerpts["text"] == b""
            yield excerpts["place"][is_known_duplicate]
            yield from merged.add(
                excerpts["text"][~is_known_duplicate],
                excerpts["place"][~is_known_duplicate],
            )
        shares_anchor = _is_duplicated(merged.places["anchor"])
        yield from self._merge_single_strings(
            merged.strings[shares_anchor], merged.places[shares_anchor]
        )

    def cut(self, parcel: DocumentPartition, inbox: pa.Table) -> dict[str, pa.Array]:
        duplicates = RaggedArray.of_bytes(inbox["records"], REPEAT_DTYPE).values
        texts = parcel.texts
        mask = ranges_to_mask(
            duplicates["start"],
            duplicates["start"] + duplicates["count"] + self.length - 1,
            len(texts.values),
        )
        if self.whole_characters:
            _unmask_split_characters(mask, texts.values)
        deduplicated = parcel.texts_without(mask)
        return {
            "text": (
                deduplicated.view(pa.string())
                if self.whole_characters
                else deduplicated
            ),
            "n_bytes": texts.lengths,
            "removed": spans_per_row(mask, texts.offsets),
        }

    def _shards(self, parcel: DocumentPartition) -> Iterator[_Shard]:
        """Yield shards that overlap by `length - 1` bytes, so each substring belongs to exactly one."""
        is_start = parcel.window_starts(parcel.texts.offsets, self.length)
        for offset in range(0, len(is_start), self.shard_bytes):
            shard_slice = slice(offset, offset + self.shard_bytes + self.length - 1)
            start_mask = is_start[shard_slice].copy()
            start_mask[self.shard_bytes :] = False
            if start_mask.any():
                yield _Shard(offset, parcel.texts.values[shard_slice], start_mask)

    def _sample_shard(
        self, parcel: DocumentPartition, shard: _Shard, shared: SharedKeys
    ) -> Iterator[np.ndarray]:
        """Yield the duplicates within a shard, then the excerpts that other shards may share, in suffix order."""

        def build_occurrences(
            start: np.ndarray, end: np.ndarray, anchor: np.ndarray | int
        ) -> np.ndarray:
            offsets = shard.origin + start
            return build_records(
                OCCURRENCE_DTYPE,
                offsets,
                end - start,
                parcel.number,
                parcel.doc_ids(parcel.texts.offsets, offsets),
                anchor,
            )

        suffix_array = build_suffix_array(shard.text)
        is_first = shard.first_occurrences(suffix_array, self.length)
        yield build_records(
            self.excerpt_type,
            build_occurrences(
                *find_true_runs(shard.is_start & ~is_first), anchor=parcel.number
            ),
        )

        runs = AnchorRuns.of(shard.text, shard.is_start, self.length)
        variant_counts = shared.variants(runs.anchor)
        cumulative_firsts = lengths_to_offsets(is_first)
        is_candidate = (variant_counts > 0) & (
            cumulative_firsts[runs.end] > cumulative_firsts[runs.start]
        )
        is_skewed = variant_counts > self.max_excerpts
        anchor, _, start, end = runs.where(is_candidate & ~is_skewed)
        if is_skewed.any():
            skewed_starts = np.flatnonzero(
                is_first
                & ranges_to_mask(
                    runs.start[is_skewed], runs.end[is_skewed], len(is_first)
                )
            )
            anchor = np.concatenate(
                [anchor, window_hashes(shard.text, self.length)[skewed_starts]]
            )
            start, end = np.concatenate([start, skewed_starts]), np.concatenate(
                [end, skewed_starts + 1]
            )

        sample_indices = np.full(len(suffix_array), -1, np.int32)
        sample_indices[start] = np.arange(len(start))
        sample_indices = sample_indices[suffix_array]
        start, end, anchor = (
            field[sample_indices[sample_indices >= 0]] for field in (start, end, anchor)
        )
        yield build_records(
            self.excerpt_type,
            build_occurrences(start, end, anchor),
            self._excerpt_texts(shard.text, start, end),
        )

    def _excerpt_texts(
        self, text: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        width = self.excerpt_type["text"].itemsize
        size = end - start + self.length - 1
        rows = sliding_window_view(
            np.concatenate([text, np.zeros(width, np.uint8)]), width
        )[start]
        rows *= np.arange(width) < size[:, None]
        rows[np.arange(len(rows)), size] = 1
        return rows.view(f"S{width}").ravel()

    def _merge_single_strings(
        self, excerpts: np.ndarray, occurrences: np.ndarray
    ) -> Iterator[np.ndarray]:
        if not len(occurrences):
            return
        text = excerpts.view(np.uint8)
        starts = ragged_arange(
            occurrences["count"], np.arange(len(occurrences)) * excerpts.itemsize
        )
        hashes = window_hashes(text, self.length)[starts]
        is_candidate = _is_duplicated(hashes)
        starts = starts[is_candidate]
        hashes = hashes[is_candidate]
        num_buckets = len(starts) // MERGE_CAPACITY + 1
        for bucket in range(num_buckets):
            offsets = starts[hashes % num_buckets == bucket]
            substring_occurrences = occurrences.take(offsets // excerpts.itemsize)
            substring_occurrences["start"] += offsets % excerpts.itemsize
            substring_occurrences["count"] = 1
            substrings = (
                sliding_window_view(text, self.length)[offsets]
                .view(f"S{self.length}")
                .ravel()
            )
            yield from _MergedSuffixes(substrings.dtype).add(
                substrings, substring_occurrences
            )


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _unmask_split_characters(mask: np.ndarray, text: np.ndarray) -> None:
    continuations = np.flatnonzero(text[1:] >> 6 == 0b10) + 1
    for _ in range(3):
        split = continuations[mask[continuations] != mask[continuations - 1]]
        mask[split] = mask[split - 1] = False
