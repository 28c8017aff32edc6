"""Streaming jobs for feed ingestion, event deduplication and activity monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from asknown.functions.scalars import utc_date, utc_hour
from asknown.sources.day_table import grouped_by_day
from asknown.sources.landing import get_accepted_events, parse_lines, get_rejected_lines
from asknown.sources.schemas import (
    BIGINT,
    FEED_TABLES,
    LANDING_LINES,
    PURCHASES,
    QUARANTINED_LINES,
    Table,
    schema_of,
)
from asknown.sources.tables import Feeds, read_files, read_table, table_path, union_all
from asknown.streaming.base import StreamJob, UpsertJob, append_batch, read_batches


class LandingIngest(StreamJob):
    """Parses raw landing lines into the three typed feeds and a quarantine table.

    Spark's file sink logs the files it has committed, so every line is written exactly once.
    `folder` becomes a data directory that batch loads and other streams can read.
    """

    inputs = (LANDING_LINES,)

    def writers(self) -> dict[str, DataStreamWriter]:
        parsed = parse_lines(self.stream(LANDING_LINES))
        writers = {
            table: grouped_by_day(
                get_accepted_events(parsed, feed)
            ).writeStream.partitionBy("transaction_date")
            for feed, table in FEED_TABLES.items()
        }
        writers[QUARANTINED_LINES] = get_rejected_lines(parsed).writeStream
        return {
            table.name: writer.format("parquet").option(
                "path", table_path(self.folder, table)
            )
            for table, writer in writers.items()
        }

    def result(self) -> DataFrame:
        """Return one row per line with its `outcome`: ACCEPTED or the quarantine reason."""
        feeds = Feeds(*map(self._stored_events, FEED_TABLES.values()))
        accepted = feeds.stacked().selectExpr(
            "line_id",
            "feed",
            "'ACCEPTED' AS outcome",
            "purchase_id",
            "transaction_datetime",
            "transaction_date",
        )
        rejected = read_table(self.spark, self.folder, QUARANTINED_LINES)
        return union_all(
            [accepted, rejected.selectExpr("line_id", "feed", "reason AS outcome")]
        )

    def _stored_events(self, feed: Table) -> DataFrame:
        schema_with_line_id = StructType([*schema_of(line_id=BIGINT), *feed.schema])
        return read_files(
            self.spark, [table_path(self.folder, feed)], schema_with_line_id
        )


class EventDeduplication(StreamJob):
    """Deduplicates purchase events, no matter how late a duplicate arrives.

    `dropDuplicates` would send all duplicates of an event to one task, whereas an aggregation combines
    them before the shuffle. The state tracks the timestamps of the first and latest batches containing
    the event, and the event is new exactly when the two are equal.
    """

    inputs = (PURCHASES,)
    _EVENT = StructType(
        [field for field in PURCHASES.schema if field.name != "transaction_date"]
    )

    def writers(self) -> dict[str, DataStreamWriter]:
        timestamped = self.stream(PURCHASES).withColumn(
            "batch_time", F.current_timestamp()
        )
        deduplicated = timestamped.groupBy(*self._EVENT.names).agg(
            F.expr("min(batch_time) = max(batch_time) AS is_new")
        )

        def append_new_events(events: DataFrame, batch_id: int) -> None:
            append_batch(
                events.where("is_new").drop("is_new"), f"{self.folder}/events", batch_id
            )

        return {
            "events": deduplicated.writeStream.outputMode("update").foreachBatch(
                append_new_events
            )
        }

    def result(self) -> DataFrame:
        return read_batches(self.spark, f"{self.folder}/events", self._EVENT)


class HourlyActivity(UpsertJob):
    """Counts purchase events by event-time hour (UTC) and status. Late events update their original hour."""

    inputs = (PURCHASES,)
    key = ("hour_start", "purchase_status")

    def rows(self) -> DataFrame:
        events = self.stream(PURCHASES).withColumn(
            "hour_start", F.expr(utc_hour("transaction_datetime"))
        )
        return events.groupBy(*self.key).agg(
            F.expr("count(*) AS event_count"),
            F.expr(
                f"count_if(transaction_date > {utc_date('transaction_datetime')}) AS late_events"
            ),
            F.expr("max(transaction_date) AS last_ingested"),
        )
