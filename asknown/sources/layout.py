"""Bucketed storage layouts for tables that are looked up by key."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from asknown.functions.scalars import text_literal
from asknown.session import is_local
from asknown.sources.encoding import COMPACT_PARQUET_OPTIONS, compact_timestamps
from asknown.sources.files import HadoopPath
from asknown.sources.tables import create_empty_df

# A task processes one bucket at a time, and can sort or hash about this many rows in memory.
ROWS_PER_BUCKET = 1_000_000

# Parquet readers can only skip whole pages, so range scans need small pages.
_RANGE_READ_PAGE_OPTIONS = {"parquet.page.row.count.limit": "5000"}


@dataclass(frozen=True)
class Layout:
    """A file format and bucket count. If `buckets` is unset, a new table derives it from the session.

    Bucketing lets a batch of any size join to the table by key without shuffling the table.
    """

    file_format: str = "parquet"
    buckets: int | None = None

    def sized_for(self, spark: SparkSession, rows: int = 0) -> Layout:
        """Return a layout whose bucket count defaults to one per core, or one per shuffle partition on a cluster.

        Uses multiple buckets per core if the expected row count, `rows`, would make them too large for memory.
        """
        num_cores = spark.sparkContext.defaultParallelism
        min_buckets = (
            1
            if is_local(spark)
            else int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        buckets_per_core = math.ceil(rows / (ROWS_PER_BUCKET * num_cores)) or 1
        return Layout(
            self.file_format,
            self.buckets or max(min_buckets, buckets_per_core * num_cores),
        )

    def has_room_for(self, rows: int) -> bool:
        """Return whether each bucket fits in a task's memory, given the total row count."""
        return rows <= self.buckets * ROWS_PER_BUCKET

    def write(
        self,
        rows: DataFrame,
        path: str,
        key: str,
        order: Sequence[str] = (),
        **options: str,
    ) -> None:
        """Write rows to a new directory, bucketed by `key`, with each file sorted by `order` and then `key`.

        Input whose partitioning already matches the bucketing is not shuffled again.
        """
        spark = rows.sparkSession
        writer = (
            rows.repartition(self.buckets, key)
            .write.bucketBy(self.buckets, key)
            .sortBy(*order, key)
        )
        writer = writer.options(**COMPACT_PARQUET_OPTIONS, **options)
        with _temporary_external_table(spark) as table, compact_timestamps(spark):
            writer.saveAsTable(
                table, self.file_format, path=HadoopPath(spark, path).absolute()
            )

    def read(
        self, spark: SparkSession, paths: Sequence[str], schema: StructType, key: str
    ) -> DataFrame:
        """Read directories that were written with this layout and key as a single bucketed table."""
        if not paths:
            return create_empty_df(spark, schema)

        # All paths must be read in one scan. Spark 4.1 treats a union of bucketed scans as bucketed without
        # merging their buckets, which makes subsequent grouping incorrect.
        with _temporary_external_table(spark) as table:
            spark.sql(
                f"""CREATE TABLE {table} ({schema.toDDL()}) USING {self.file_format}
                    CLUSTERED BY ({key}) INTO {self.buckets} BUCKETS
                    LOCATION {text_literal(_paths_to_glob(spark, paths))}"""
            )
            return spark.table(table)


@dataclass(frozen=True)
class SortedBucketedTable:
    """A Parquet table that supports both lookups by `key` and range scans on `sorted_by` without a shuffle."""

    buckets: int
    key: str
    sorted_by: str

    def store(self, rows: DataFrame, path: str) -> DataFrame:
        """Write rows to a new directory and return a DataFrame that reads them back."""
        layout = Layout(buckets=self.buckets)
        layout.write(rows, path, self.key, [self.sorted_by], **_RANGE_READ_PAGE_OPTIONS)
        return layout.read(
            rows.sparkSession, [path], rows.schema.toNullable(), self.key
        )


def _paths_to_glob(spark: SparkSession, paths: Sequence[str]) -> str:
    qualified_paths = [HadoopPath(spark, path).absolute() for path in paths]
    if len(qualified_paths) == 1:
        return qualified_paths[0]
    parent = commonprefix(qualified_paths).rpartition("/")[0] + "/"
    return (
        parent
        + "{"
        + ",".join(
            qualified_path.removeprefix(parent) for qualified_path in qualified_paths
        )
        + "}"
    )


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its files in place.

    Spark reads bucketing metadata only from the catalog, and needs it only to plan the read or write.
    """
    name = f"asknown_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
