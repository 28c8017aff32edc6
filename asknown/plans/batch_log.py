"""The warehouse's batch log of load metrics. It has one row per loaded day, regardless of data volume."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asknown.functions.identity import batch_id
from asknown.functions.scalars import date_literal
from asknown.operators.touched import count_daily_purchases, count_daily_events
from asknown.plans.progress import Progress
from asknown.session import run_concurrently
from asknown.sources.schemas import BIGINT, DATE, FEED_TABLES, TEXT, schema_of
from asknown.sources.tables import (
    Feeds,
    from_records,
    ingested,
    create_empty_df,
    read_files,
)

LOG_FOLDER = "batch_log"

# Maps each version count column in the log to the SQL predicate that it counts.
_VERSION_COUNTS = {
    "versions": "true",
    "initial_versions": "version_type = 'INITIAL'",
    "late_arrivals": "version_type = 'LATE_ARRIVAL'",
    "restatements": "version_type = 'RESTATEMENT'",
}

# The last columns count the rows that were loaded from each feed.
_COUNTS = ("touched_purchases", *_VERSION_COUNTS, *FEED_TABLES)
_SCHEMA = schema_of(batch_date=DATE, batch_id=TEXT, **dict.fromkeys(_COUNTS, BIGINT))

DailyCounts = dict[date, dict[str, int]]


def collect_daily_counts(counts_df: DataFrame) -> DailyCounts:
    """Collect a DataFrame with one row per day into a dict keyed by date."""
    return {
        day: dict(zip(counts_df.columns[1:], counts))
        for day, *counts in counts_df.collect()
    }


def count_daily_inputs(feeds: Feeds, affected_keys: Feeds) -> DailyCounts:
    """Count each feed's rows and the distinct purchases per day.

    `affected_keys` must reference the same purchases on the same days as `feeds`.
    """
    event_counts, purchase_counts = run_concurrently(
        feeds.purchase.sparkSession,
        lambda: collect_daily_counts(count_daily_events(feeds)),
        lambda: collect_daily_counts(count_daily_purchases(affected_keys)),
    )
    return {
        day: {**purchase_counts[day], **counts} for day, counts in event_counts.items()
    }


def count_versions(versions: DataFrame) -> DailyCounts:
    count_exprs = (
        F.expr(f"count_if({predicate}) AS {name}")
        for name, predicate in _VERSION_COUNTS.items()
    )
    return collect_daily_counts(versions.groupBy("transaction_date").agg(*count_exprs))


@dataclass(frozen=True)
class BatchLog:
    """Reads and writes the batch log. Each load writes a new snapshot, and the progress record points to the current one."""

    spark: SparkSession
    root: str
    file_format: str

    def read(self, progress: Progress) -> DataFrame:
        if not (progress.loaded_through and progress.batch_log):
            return create_empty_df(self.spark, _SCHEMA)
        log_df = read_files(
            self.spark, [f"{self.root}/{progress.batch_log}"], _SCHEMA, self.file_format
        )
        return log_df.where(f"batch_date <= {date_literal(progress.loaded_through)}")

    def extend(
        self, progress: Progress, input_counts: DailyCounts, version_counts: DailyCounts
    ) -> str:
        """Write a new log snapshot with a row appended for each day in `input_counts`, and return its folder."""
        zero_counts = dict.fromkeys(_VERSION_COUNTS, 0)
        entries = [
            {
                "batch_date": day,
                **input_counts[day],
                **version_counts.get(day, zero_counts),
            }
            for day in sorted(input_counts)
        ]
        entries_df = from_records(self.spark, entries, _SCHEMA).withColumn(
            "batch_id", F.expr(batch_id("batch_date"))
        )
        folder = f"{LOG_FOLDER}/{uuid.uuid4().hex}"
        self.read(progress).union(entries_df).coalesce(1).write.save(
            f"{self.root}/{folder}", self.file_format
        )
        return folder

    def first_changed_day(
        self, progress: Progress, feeds: Feeds, required_from: date = date.max
    ) -> date | None:
        """Return the earliest closed day on which a feed's row count differs from the log. Contents are not compared.

        A feed's oldest days may have expired, so days before its first remaining one are checked only from
        `required_from` on.
        """
        if progress.loaded_through is None:
            return None
        closed_feeds = feeds.ingested(progress.replayable_from, progress.loaded_through)
        log_df = self.read(progress).selectExpr(
            "batch_date AS transaction_date", *FEED_TABLES
        )
        logged, current = run_concurrently(
            self.spark,
            lambda: collect_daily_counts(ingested(log_df, progress.replayable_from)),
            lambda: collect_daily_counts(count_daily_events(closed_feeds)),
        )
        changed_days = []
        for feed in FEED_TABLES:
            expected, actual = (
                {(day, counts[feed]) for day, counts in by_day.items() if counts[feed]}
                for by_day in (logged, current)
            )
            check_from = min([required_from, *(day for day, _ in actual)])
            changed_days += [day for day, _ in expected ^ actual if day >= check_from]
        return min(changed_days, default=None)
