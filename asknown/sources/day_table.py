"""Tables partitioned by ingestion day."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from asknown.session import is_local, run_concurrently, session_defaults
from asknown.sources.encoding import compact_timestamps
from asknown.sources.files import HadoopPath
from asknown.sources.tables import (
    ingested,
    create_empty_df,
    read_files,
    read_if_exists,
    union_all,
)

# Splitting a shuffle partition splits the files of every day in it, so days should rarely share one.
DAY_PARTITIONS = 512

# Approximate row limit for a task that writes a date range, so that its sort fits in memory.
ROWS_PER_TASK = 1_000_000

# The shuffle can be skipped if the output has at most this many times as many files as a date-ordered write.
MAX_SCATTER = 2

_PARTITION_PREFIX = "transaction_date="

DeriveColumnsFn = Callable[[DataFrame], DataFrame]
DaySizes = Mapping[date, int]


def day_write_defaults(spark: SparkSession) -> dict[str, str]:
    """Return AQE settings that keep all cores busy during a day-partitioned write.

    Opening a file has a fixed cost regardless of its size, so avoid coalescing many small partitions into
    one task. In local mode, partitions also need to be split well below Spark's default of 64 MB.
    """
    defaults = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    if is_local(spark):
        defaults["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = "4m"
    return defaults


def grouped_by_day(rows: DataFrame) -> DataFrame:
    """Rebalance rows by day before writing. AQE splits skewed days across multiple tasks."""
    return rows.hint("rebalance", DAY_PARTITIONS, "transaction_date")


def is_clustered_by_day(rows: DataFrame) -> bool:
    """Return whether stored rows are already clustered by day across multiple tasks, as in a date-ordered feed."""
    pairs_df = rows.selectExpr(
        "spark_partition_id() AS task", "transaction_date"
    ).distinct()
    num_files, num_tasks, num_days = pairs_df.selectExpr(
        "count(*)", *(f"count(DISTINCT {c})" for c in pairs_df.columns)
    ).first()
    return num_tasks > 1 and num_files <= MAX_SCATTER * (num_tasks + num_days)


def partition_by_day_ranges(rows: DataFrame, row_counts: DaySizes) -> DataFrame:
    """Partition by date range: a shuffle-free alternative to `grouped_by_day` for files sorted by day.

    Each task reads the pages for its date range from every file, and large days are split across tasks.
    `row_counts` gives the rows per day. It only affects how ranges are split; they always cover every day.
    """
    target_size = min(
        ROWS_PER_TASK,
        sum(row_counts.values()) / rows.sparkSession.sparkContext.defaultParallelism,
    )
    starts, range_sizes = [None], [0]
    for day, row_count in sorted(row_counts.items()):
        if range_sizes[-1] and (
            range_sizes[-1] >= target_size
            or range_sizes[-1] + row_count > ROWS_PER_TASK
        ):
            starts.append(day)
            range_sizes.append(0)
        range_sizes[-1] += row_count
    ends = [*(start - timedelta(days=1) for start in starts[1:]), None]
    task_counts = [math.ceil(size / ROWS_PER_TASK) or 1 for size in range_sizes]
    range_dfs = [
        ingested(rows, start, end).coalesce(count)
        for start, end, count in zip(starts, ends, task_counts)
    ]
    # Spark runs a union of only single-partition inputs as one task. Adding an empty range prevents that.
    return union_all([*range_dfs, rows.sparkSession.range(0, numPartitions=2).select()])


@dataclass(frozen=True)
class DayTable:
    """A table partitioned by `transaction_date`, with each file sorted by `purchase_id`.

    Writes accept an optional `derive_columns` function. It is applied after the shuffle by day,
    so the columns it adds are never shuffled or sorted.
    For input stored in date order, pass the rows per day as `row_counts` to skip the shuffle.
    """

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"
    write_options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read a date range (all days by default). Return an empty DataFrame if the table does not exist."""
        # Read a single partition directly to avoid listing the files of all the others.
        read_path = (
            self.folder(first_day) if first_day and first_day == last_day else self.path
        )
        rows = read_if_exists(
            self.spark, read_path, self.schema, self.file_format, basePath=self.path
        )
        return ingested(rows, first_day, last_day)

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the partitions for the given days without listing files in other partitions."""
        partition_paths = [
            path
            for path in map(self.folder, days)
            if HadoopPath(self.spark, path).exists()
        ]
        return read_files(
            self.spark,
            partition_paths,
            self.schema,
            self.file_format,
            basePath=self.path,
        )

    def replace(
        self,
        rows: DataFrame,
        derive_columns: DeriveColumnsFn | None = None,
        row_counts: DaySizes | None = None,
    ) -> None:
        """Overwrite the entire table with `rows`."""
        self._write(_cluster_by_day(rows, row_counts), derive_columns, "static")

    def replace_days(
        self,
        rows: DataFrame,
        derive_columns: DeriveColumnsFn | None = None,
        row_counts: DaySizes | None = None,
    ) -> None:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
        self._write(_cluster_by_day(rows, row_counts), derive_columns, "dynamic")

    def copy_days(self, source_df: DataFrame) -> None:
        """Like `replace_days`, for input that is cheap to scan twice. Shuffles only if it is not clustered by day."""
        self._write(
            source_df if is_clustered_by_day(source_df) else grouped_by_day(source_df),
            None,
            "dynamic",
        )

    def empty_days(self, days: Iterable[date]) -> None:
        """Truncate the partitions for the given days, which `replace_days` cannot do."""
        run_concurrently(self.spark, *(partial(self._empty, day) for day in days))

    def days(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> list[date]:
        """List the existing partition dates within a range."""
        if first_day and first_day == last_day:
            return (
                [first_day]
                if HadoopPath(self.spark, self.folder(first_day)).exists()
                else []
            )
        names = HadoopPath(self.spark, self.path).children()
        days = (
            date.fromisoformat(name.removeprefix(_PARTITION_PREFIX))
            for name in names
            if name.startswith(_PARTITION_PREFIX)
        )
        return sorted(
            day for day in days if (first_day or day) <= day <= (last_day or day)
        )

    def folder(self, day: date) -> str:
        return f"{self.path}/{_PARTITION_PREFIX}{day.isoformat()}"

    def _empty(self, day: date) -> None:
        empty_df = create_empty_df(self.spark, self.schema).drop("transaction_date")
        empty_df.write.save(self.folder(day), self.file_format, "overwrite")

    def _write(
        self,
        rows: DataFrame,
        derive_columns: DeriveColumnsFn | None,
        overwrite_mode: str,
    ) -> None:
        sorted_df = rows.sortWithinPartitions("transaction_date", "purchase_id")
        if derive_columns:
            sorted_df = derive_columns(sorted_df)
        writer = sorted_df.selectExpr(*self.schema.names).write.partitionBy(
            "transaction_date"
        )
        writer = writer.options(
            partitionOverwriteMode=overwrite_mode, **self.write_options
        )
        with session_defaults(
            rows.sparkSession, day_write_defaults(self.spark)
        ), compact_timestamps(rows.sparkSession):
            writer.save(self.path, self.file_format, "overwrite")


def _cluster_by_day(rows: DataFrame, row_counts: DaySizes | None) -> DataFrame:
    return (
        partition_by_day_ranges(rows, row_counts)
        if row_counts
        else grouped_by_day(rows)
    )
