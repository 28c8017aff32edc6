"""Readers for the input tables. Each is stored in a data directory as `<name>.<format>`, a file or a directory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import reduce
from typing import TYPE_CHECKING, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from asknown.functions.scalars import date_literal
from asknown.session import new_scratch_path, session_defaults
from asknown.sources.encoding import COMPACT_PARQUET_OPTIONS, compact_timestamps
from asknown.sources.files import HadoopPath
from asknown.sources.schemas import (
    FEED_TABLES,
    HISTORY,
    OUTLET_FEEDS,
    OUTLET_HISTORY,
    Table,
)

if TYPE_CHECKING:
    from asknown.sources.layout import SortedBucketedTable


def table_path(data_dir: str, table: Table, file_format: str = "parquet") -> str:
    return f"{data_dir}/{table.name}.{file_format}"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can prune joins and unions with it."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read files or directories with an explicit schema. Return an empty DataFrame if `paths` is empty."""
    if not paths:
        return create_empty_df(spark, schema)
    # By default, partition discovery launches one task per partition directory; one per core is enough.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism
    }
    with session_defaults(spark, listing_conf):
        return spark.read.load(list(paths), file_format, schema, **options)


def read_if_exists(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a table, or return an empty DataFrame if its path does not exist yet."""
    return read_files(
        spark,
        [path] if HadoopPath(spark, path).exists() else [],
        schema,
        file_format,
        **options,
    )


def read_table(
    spark: SparkSession, data_dir: str, table: Table, file_format: str = "parquet"
) -> DataFrame:
    return read_files(
        spark, [table_path(data_dir, table, file_format)], table.schema, file_format
    )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HISTORY)


def from_records(
    spark: SparkSession, records: Iterable[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few metadata records, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def store(
    rows: DataFrame,
    path: str,
    mode: str = "errorifexists",
    buckets: SortedBucketedTable | None = None,
    **options: str,
) -> DataFrame:
    """Write rows as a Parquet table and return a DataFrame that reads them back.

    If `buckets` is set, `path` must be a new directory and `options` are ignored.
    """
    if buckets:
        return buckets.store(rows, path)
    rows.write.options(**options).parquet(path, mode)
    return read_files(rows.sparkSession, [path], rows.schema)


def materialize(
    rows: DataFrame, buckets: SortedBucketedTable | None = None, **options: str
) -> DataFrame:
    """Materialize rows as a new table in the shared scratch space. `options` are passed to the Parquet writer.

    This truncates the lineage and, unlike caching, survives executor loss.
    """
    return store(
        rows,
        new_scratch_path(rows.sparkSession, "intermediate"),
        "errorifexists",
        buckets,
        **options,
    )


def materialize_compact(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but with a compact Parquet encoding tuned for events and versions."""
    with compact_timestamps(rows.sparkSession):
        return materialize(rows, **COMPACT_PARQUET_OPTIONS)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def group_copartitioned(
    rows: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate a union by key, avoiding a shuffle if all of its inputs are co-partitioned on that key.

    Spark detects co-partitioning only if each input's key attribute exactly matches the one in its partitioning,
    including qualifier and nullability. Temporarily setting column metadata regenerates both attributes.
    """
    return aggregate(rows.withMetadata(key, {"grouped": True})).withMetadata(key, {})


def ingested(
    rows: DataFrame, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Filter rows to a range of ingestion days. Both bounds are inclusive, and None means unbounded."""
    if first_day:
        rows = rows.where(f"transaction_date >= {date_literal(first_day)}")
    if last_day:
        rows = rows.where(f"transaction_date <= {date_literal(last_day)}")
    return rows


class Feeds(NamedTuple):
    """The three change feeds of a purchase, as batch or streaming DataFrames."""

    purchase: DataFrame
    product_item: DataFrame
    purchase_extra_info: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, file_format: str = "parquet"
    ) -> Feeds:
        return cls(
            **{
                feed: read_table(spark, data_dir, table, file_format)
                for feed, table in FEED_TABLES.items()
            }
        )

    @classmethod
    def from_frames(
        cls,
        purchase: DataFrame,
        product_item: DataFrame,
        purchase_extra_info: DataFrame,
    ) -> Feeds:
        """Build feeds from arbitrary DataFrames, such as catalog tables, conforming them to the declared schemas.

        Columns are also reordered to match the schema, because column order breaks ties between events.
        """
        dfs = (purchase, product_item, purchase_extra_info)
        return cls(
            *(
                df.select(*t.schema.names).to(t.schema)
                for df, t in zip(dfs, FEED_TABLES.values())
            )
        )

    def by_name(self) -> dict[str, DataFrame]:
        return self._asdict()

    def each(self, transform: Callable[[DataFrame], DataFrame]) -> Feeds:
        return Feeds(*map(transform, self))

    def ingested(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> Feeds:
        return self.each(lambda events: ingested(events, first_day, last_day))

    def union(self, other: Feeds) -> Feeds:
        return Feeds(*(left.unionByName(right) for left, right in zip(self, other)))

    def event_count(self) -> int:
        """Count the events in all three feeds without reading any columns."""
        return union_all(events.select() for events in self).count()

    def stacked(self) -> DataFrame:
        """Union the feeds into one DataFrame, with a `feed` column identifying each row's source."""
        return union_all(
            events.withColumn("feed", F.lit(feed))
            for feed, events in self.by_name().items()
        )

    @classmethod
    def unstacked(cls, rows: DataFrame) -> Feeds:
        """Split rows into feeds by the `feed` column. This is the inverse of `stacked`."""
        return cls(
            **{
                feed: rows.where(f"feed = '{feed}'").selectExpr(*t.schema.names)
                for feed, t in FEED_TABLES.items()
            }
        )


def read_outlet(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Feeds]:
    """Read the outlet's stored history and its current feeds."""
    return read_table(spark, data_dir, OUTLET_HISTORY), Feeds(
        *(read_table(spark, data_dir, t) for t in OUTLET_FEEDS)
    )
