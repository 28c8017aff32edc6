"""Base classes and helpers for streaming jobs: file sources, checkpoints and idempotent sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from asknown.session import is_local, run_concurrently, session_defaults
from asknown.sources.day_table import day_write_defaults
from asknown.sources.encoding import COMPACT_PARQUET_OPTIONS
from asknown.sources.files import claim_folder
from asknown.sources.keyed_table import KeyedTable
from asknown.sources.layout import Layout
from asknown.sources.schemas import FEED_TABLES, Table
from asknown.sources.tables import Feeds, read_if_exists, store, table_path

# Without a watermark, state grows with the number of keys, so keep it on disk and use changelog checkpointing.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass
class StreamJob(ABC):
    """A streaming job that processes files as they arrive in the data directory `inbox`.

    Its tables and checkpoints are stored under `folder`. Restarting with the same `folder` resumes the job.
    `layout` applies to its keyed tables.
    """

    inputs: ClassVar[tuple[Table, ...]]

    spark: SparkSession
    inbox: str
    folder: str
    files_per_batch: int | None = None
    layout: Layout | None = None

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, ready to start and keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def keyed_tables(self) -> list[KeyedTable]:
        """Return the keyed tables, which gain a layer with every batch."""
        return []

    def compact(self) -> list[str]:
        """Compact the job's keyed tables and return the obsolete directories.

        Batches never trigger compaction. Run it periodically while the stream is stopped.
        """
        tables = self.keyed_tables()
        run_concurrently(self.spark, *(table.compact for table in tables))
        return [folder for table in tables for folder in table.obsolete_folders()]

    def start(self, **trigger: Any) -> list[StreamingQuery]:
        """Start the queries with an optional trigger, such as `processingTime="1 minute"`."""
        claim_folder(self.spark, self.folder, f"the stream {type(self).__name__}")
        defaults = {**_ROCKSDB_STATE_STORE_CONF, **day_write_defaults(self.spark)}
        if is_local(self.spark):
            # Spark never coalesces state partitions, and 200 state stores would overload a single machine.
            defaults["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with session_defaults(self.spark, defaults):
            return [
                (writer.trigger(**trigger) if trigger else writer).start(
                    checkpointLocation=f"{self.folder}/checkpoints/{name}"
                )
                for name, writer in self.writers().items()
            ]

    def run_available(self) -> None:
        """Process the files that have arrived so far, then stop."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def stream(self, table: Table) -> DataFrame:
        reader = self.spark.readStream.schema(table.schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(table_path(self.inbox, table))

    def feed_streams(self) -> Feeds:
        return Feeds(*map(self.stream, FEED_TABLES.values()))

    def computed_once(self, rows: DataFrame) -> DataFrame:
        """Materialize rows for reuse within a batch. The next call overwrites them."""
        return store(
            rows,
            f"{self.folder}/batch_in_progress",
            "overwrite",
            **COMPACT_PARQUET_OPTIONS,
        )

    def computed_last(self, schema: StructType) -> DataFrame:
        """Read the rows last materialized by `computed_once`, even after a restart."""
        return read_if_exists(self.spark, f"{self.folder}/batch_in_progress", schema)


class UpsertJob(StreamJob):
    """A streaming aggregation whose changed rows are upserted into a keyed table after each batch."""

    key: ClassVar[tuple[str, ...]]

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the streaming aggregation, with one row per key."""

    def writers(self) -> dict[str, DataStreamWriter]:
        # A replayed batch contains the same rows, so the upsert is idempotent.
        def upsert(changes: DataFrame, batch: int) -> None:
            self._table(changes.schema).upsert(changes, {"batch": batch})

        return {
            "upserts": self.rows().writeStream.outputMode("update").foreachBatch(upsert)
        }

    def result(self) -> DataFrame:
        return self._table(self.rows().schema).read()

    def keyed_tables(self) -> list[KeyedTable]:
        return [self._table(self.rows().schema)]

    def _table(self, schema: StructType) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/table", schema, self.key, self.layout
        )


def append_batch(rows: DataFrame, path: str, batch: int) -> DataFrame:
    """Write rows to a per-batch partition, so a replayed batch overwrites only its own output.

    Returns the rows read back from that partition.
    """
    return store(rows, f"{path}/batch={batch}", "overwrite")


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all rows written to a table by `append_batch`."""
    return read_if_exists(spark, path, schema).selectExpr(*schema.names)
