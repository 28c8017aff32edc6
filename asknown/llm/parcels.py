"""Hash partitioning of a corpus into logical partitions (`parcel`) of a few megabytes, for multi-pass operators.

The text is shuffled once. Each pass cogroups the partitions with the previous pass's output (`inbox`). All passes are
part of one query plan, so they reuse the same shuffle files. Nothing is cached: if an executor is lost, Spark
recomputes its data.

Per-token results are too numerous for one row each, so they are shuffled as packed records, one row per destination.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from asknown.llm.anchors import window_starts
from asknown.llm.arrays import RaggedArray, value_change_mask, find_true_runs
from asknown.llm.workers import prepare_workers

PARTITION_BYTES = 4 << 20

# Estimated per-row overhead, so partitions of empty texts are also bounded in size.
ROW_BYTES = 64

SHARED_KEY_DTYPE = np.dtype([("key", "u8"), ("variants", "u4")])

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


class DocumentPartition(NamedTuple):
    """The documents in one partition, in corpus order: sorted by doc_id (nulls last), then by text."""

    number: int
    rows: pa.Table
    texts: RaggedArray

    @classmethod
    def of(cls, rows: pa.Table) -> DocumentPartition:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return cls(rows["parcel"][0].as_py(), rows, RaggedArray.of_bytes(rows["text"]))

    def window_starts(self, offsets: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of `length`-token window starts, given document token offsets. Null doc_ids are excluded."""
        is_start = window_starts(offsets, length)
        is_start[offsets[len(self.rows) - self.rows["doc_id"].null_count] :] = False
        return is_start

    def doc_ids(self, offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the id of the document containing each window start position."""
        return (
            self.rows["doc_id"]
            .drop_null()
            .to_numpy()[np.searchsorted(offsets, positions, "right") - 1]
        )

    def texts_without(self, removal_mask: np.ndarray) -> pa.Array:
        """Return the texts as binary values with the masked bytes removed. Nulls are preserved."""
        row_indices = pa.array(
            np.arange(len(self.rows)), mask=self.rows["text"].is_null().to_numpy()
        )
        return self.texts.where(~removal_mask).to_binary().take(row_indices)


class SharedKeys:
    """Lookup table over one partition's results from `PartitionedDocuments.shared_keys`."""

    def __init__(self, inbox: pa.Table) -> None:
        records = RaggedArray.of_bytes(inbox["records"], SHARED_KEY_DTYPE).values
        order = np.argsort(records["key"])
        self._keys = records["key"][order]
        self._variants = records["variants"][order]

    def variants(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's distinct variant count across the corpus, or 0 if the key isn't shared."""
        if not len(self._keys):
            return np.zeros(len(keys), np.uint32)
        indices = np.searchsorted(self._keys[:-1], keys)
        return np.where(self._keys[indices] == keys, self._variants[indices], 0)


@dataclass(frozen=True)
class PartitionedDocuments:
    """Documents with columns `parcel` (partition id), `doc_id`, `text` and `rest` (other columns, by position)."""

    rows: DataFrame
    count: int
    columns: list[str]

    @classmethod
    def of(
        cls, docs: DataFrame, partition_bytes: int = PARTITION_BYTES
    ) -> PartitionedDocuments:
        """Hash-partition documents by id to spread duplicates and sources evenly. Documents are never split."""
        spark = docs.sparkSession
        prepare_workers(spark)
        positional_df = docs.toDF(
            *(f"_{position}" for position in range(len(docs.columns)))
        )
        id_col, text_col = (
            f"_{docs.columns.index(name)}" for name in ("doc_id", "text")
        )
        df = positional_df.select(
            F.col(id_col).cast("bigint").alias("doc_id"),
            F.col(text_col).cast("string").alias("text"),
            F.struct(
                *(name for name in positional_df.columns if name != text_col)
            ).alias("rest"),
        )
        total_bytes = (
            df.select(
                F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES)
            ).first()[0]
            or 0
        )
        n_partitions = max(
            math.ceil(total_bytes / partition_bytes),
            2 * spark.sparkContext.defaultParallelism,
        )
        partition_id = F.pmod(
            F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), n_partitions
        ).cast("int")
        return cls(
            df.withColumn("parcel", partition_id).repartition("parcel"),
            n_partitions,
            docs.columns,
        )

    def visit(
        self,
        func: Callable[..., pa.Table],
        schema: StructType | str,
        inbox: DataFrame | None,
    ) -> DataFrame:
        """Apply `func` to each partition, also passing that partition's `inbox` rows if `inbox` is given."""
        grouped = self.rows.groupBy("parcel")
        if inbox is None:
            return grouped.applyInArrow(
                lambda rows: func(DocumentPartition.of(rows)), schema
            )
        cogrouped = grouped.cogroup(inbox.groupBy("parcel"))
        return cogrouped.applyInArrow(
            lambda rows, messages: func(DocumentPartition.of(rows), messages), schema
        )

    def shared_keys(
        self,
        extract_keys: Callable[..., tuple[np.ndarray, np.ndarray]],
        variant_type: DTypeLike,
        min_variants: int = 1,
        inbox: DataFrame | None = None,
    ) -> DataFrame:
        """Return an `inbox` of each partition's keys that repeat in the corpus with at least `min_variants` variants.

        `extract_keys` is called like `func` in `visit`, and returns 64-bit keys and the variant of each occurrence.
        A partition emits each (key, variant) pair at most twice, which reduces hot keys before the shuffle.
        """
        record_dtype = np.dtype([("key", "u8"), ("variant", variant_type)])
        n_buckets = self.count

        def emit_keys(partition: DocumentPartition, *messages: pa.Table) -> pa.Table:
            keys, variants = extract_keys(partition, *messages)
            order = np.lexsort((variants, keys))
            keys, variants = keys[order], variants[order]
            is_first = value_change_mask(keys) | value_change_mask(variants)
            records = build_records(record_dtype, keys, variants)[
                is_first | np.roll(is_first, 1)
            ]
            messages = pack_by_destination(
                records, records["key"] % n_buckets, "bucket"
            )
            return messages.append_column(
                "parcel", pa.array(np.full(len(messages), partition.number, np.int32))
            )

        def reduce_keys(bucket: pa.Table) -> pa.Table:
            records = RaggedArray.of_bytes(bucket["records"], record_dtype)
            order = np.lexsort((records.values["variant"], records.values["key"]))
            keys = records.values["key"][order]
            sources = np.repeat(bucket["parcel"].to_numpy(), records.lengths)[order]
            group = np.cumsum(value_change_mask(keys))
            n_variants = np.bincount(
                group,
                value_change_mask(keys)
                | value_change_mask(records.values["variant"][order]),
            )[group]
            is_shared = (np.bincount(group)[group] > 1) & (n_variants >= min_variants)
            return pack_by_destination(
                build_records(SHARED_KEY_DTYPE, keys[is_shared], n_variants[is_shared]),
                sources[is_shared],
                "parcel",
            )

        keys_df = self.visit(emit_keys, "bucket int, records binary, parcel int", inbox)
        return keys_df.groupBy("bucket").applyInArrow(
            reduce_keys, "parcel int, records binary"
        )

    def rewritten(
        self,
        func: Callable[[DocumentPartition, pa.Table], dict],
        schema: str,
        inbox: DataFrame,
    ) -> DataFrame:
        """Return the documents with the columns from `func` added or replaced. These columns must include `text`."""
        update_schema = StructType.fromDDL(schema)
        rest_field = self.rows.schema["rest"]
        # Arrow timestamps arrive tagged with the session time zone and must be returned tagged as UTC.
        rest_type = to_arrow_type(rest_field.dataType)
        updated_df = self.visit(
            lambda part, messages: pa.table(
                {**func(part, messages), "rest": part.rows["rest"].cast(rest_type)}
            ),
            StructType([*update_schema, rest_field]),
            inbox,
        )
        retained_cols = [
            F.col("text") if name == "text" else F.col(f"rest._{position}").alias(name)
            for position, name in enumerate(self.columns)
            if name == "text" or name.lower() not in update_schema.names
        ]
        return updated_df.select(
            *retained_cols, *(name for name in update_schema.names if name != "text")
        )


def build_records(
    dtype: np.dtype, first_field: np.ndarray, *other_fields: np.ndarray | int
) -> np.ndarray:
    """Build a structured array from field values given in `dtype` order."""
    records = np.zeros(len(first_field), dtype)
    for name, values in zip(dtype.names, (first_field, *other_fields)):
        records[name] = values
    return records


def pack_by_destination(
    records: np.ndarray, destinations: np.ndarray, key_col: str
) -> pa.Table:
    """Pack `records` into one row per destination, preserving their order. `key_col` holds the destination id."""
    order = np.argsort(destinations, kind="stable")
    group_starts = np.flatnonzero(value_change_mask(destinations[order]))
    groups = RaggedArray(records.take(order), np.append(group_starts, len(order)))
    return pa.table(
        {
            key_col: destinations[order[group_starts]].astype(np.int32),
            "records": groups.to_binary(),
        }
    )


def spans_per_row(mask: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the maximal runs of True in each row of a ragged mask, as `SPANS_TYPE` values."""
    starts, ends = find_true_runs(mask, breaks=offsets)
    span_offsets = np.searchsorted(starts, offsets)
    row_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - row_starts, ends - row_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(pa.array(span_offsets, pa.int32()), spans)
