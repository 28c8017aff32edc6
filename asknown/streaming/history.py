"""Streaming jobs that write to or read from the version history."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from asknown.functions.identity import identifier_expressions
from asknown.operators.comparison import VERSION_KEY, find_revised_versions
from asknown.operators.facts import EVENT_TIMES, apply_rules, daily_facts
from asknown.operators.gathering import gathered
from asknown.operators.skew import KeySet
from asknown.operators.snapshots import GMV_FIELDS, sortable_version_struct
from asknown.operators.versions import (
    CONTENT_FIELDS,
    find_changes,
    with_audit_timestamps,
)
from asknown.plans.daily_table import DailyGmvTable
from asknown.plans.progress import Progress
from asknown.plans.warehouse import Warehouse
from asknown.rules import Rules
from asknown.session import passing_scratch
from asknown.sources.files import claim_folder
from asknown.sources.keyed_table import KeyedTable
from asknown.sources.layout import SortedBucketedTable
from asknown.sources.schemas import FEED_TABLES, HISTORY, WALL_CLOCK_COLUMNS
from asknown.sources.tables import Feeds, materialize_compact, materialize, union_all
from asknown.streaming.base import StreamJob
from asknown.streaming.journal import Journal

# The version columns from which all others are derived. Hashes are added only when a day partition is written.
_BASE_COLUMNS = (
    *VERSION_KEY,
    "version_number",
    "version_type",
    "change_reason",
    *CONTENT_FIELDS,
    *EVENT_TIMES,
)
_PENDING_SCHEMA = StructType(
    [HISTORY.schema[name] for name in (*_BASE_COLUMNS, *WALL_CLOCK_COLUMNS)]
)


@dataclass
class HistoryLoad(StreamJob):
    """Maintains a version history from the three feeds. It is read like a warehouse, but only the stream writes it.

    Versions are partitioned by ingestion day, not by batch, and an event may arrive for any past day. Each batch
    therefore computes the versions of only the affected purchases, with and without its events, and rewrites the
    partitions that differ. A late duplicate rewrites nothing. Events are journaled last, so a replayed batch finds
    either the same differences or ones that have already been written.
    """

    inputs = tuple(FEED_TABLES.values())
    rules: Rules | None = None

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(
            self.spark, f"{self.folder}/warehouse", self.rules, self.layout
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "history": self.feed_streams()
            .stacked()
            .writeStream.foreachBatch(self._load)
        }

    def result(self) -> DataFrame:
        return self.warehouse.history()

    def keyed_tables(self) -> list[KeyedTable]:
        return self._journal(self.warehouse.rules).tables()

    def _journal(self, rules: Rules) -> Journal:
        return Journal(self.spark, f"{self.folder}/journal", rules, self.layout)

    def _load(self, events: DataFrame, batch_id: int) -> None:
        warehouse = self.warehouse
        claim_folder(self.spark, warehouse.root, "a streamed history")
        progress = warehouse.progress().continued_with(self.rules)
        journal = self._journal(progress.rules)
        with passing_scratch(self.spark):
            events = materialize_compact(events)
            last_day = events.agg(F.max("transaction_date")).first()[0]
            if last_day is None:
                return
            progress, rules = replace(progress, layout=warehouse.layout), progress.rules
            bucket_spec = SortedBucketedTable(
                warehouse.layout.buckets, "purchase_id", "transaction_date"
            )
            with gathered(
                Feeds.unstacked(events), rules, bucket_spec.buckets
            ) as new_events:
                prior_events = journal.bearing_on(new_events)
                before, after = (
                    find_changes(daily_facts(feeds, rules))
                    for feeds in (prior_events, prior_events.union(new_events))
                )
                self._publish(
                    materialize(find_revised_versions(before, after), bucket_spec),
                    warehouse,
                    progress,
                    last_day,
                )
                journal.record(new_events)

    def _publish(
        self,
        revisions: DataFrame,
        warehouse: Warehouse,
        progress: Progress,
        last_day: date,
    ) -> None:
        """Write the revised day partitions. New rows are staged first, as they derive from the data being replaced."""
        loaded_through = max(last_day, progress.published_through or last_day)
        revised_days = _count_versions_by_day(revisions).keys()
        if progress.reopened_through:
            pending = self.computed_last(_PENDING_SCHEMA)
        else:
            pending = with_audit_timestamps(
                revisions.where("version_number IS NOT NULL")
            )
            if closed_days := [day for day in revised_days if progress.is_closed(day)]:
                unchanged = warehouse.files.read_days(closed_days).join(
                    revisions, VERSION_KEY, "left_anti"
                )
                pending = unchanged.select(*_PENDING_SCHEMA.names).unionByName(pending)
                pending = self.computed_once(
                    pending.sortWithinPartitions("transaction_date", "purchase_id")
                )
                progress = progress.reopened_from(min(closed_days)).commit(
                    warehouse.commits
                )
        if revised_days:
            row_counts = _count_versions_by_day(pending)
            warehouse.files.replace_days(
                pending, lambda df: _add_derived_columns(df, progress.rules), row_counts
            )
            warehouse.files.empty_days(revised_days - row_counts.keys())
        replace(progress, loaded_through=loaded_through, reopened_through=None).commit(
            warehouse.commits
        )


def _add_derived_columns(pending: DataFrame, rules: Rules) -> DataFrame:
    return apply_rules(pending, rules).withColumns(
        {name: F.expr(expr) for name, expr in identifier_expressions().items()}
    )


def _count_versions_by_day(versions: DataFrame) -> dict[date, int]:
    return dict(versions.groupBy("transaction_date").count().collect())


class LiveDailyGmv(StreamJob):
    """Maintains daily GMV by subsidiary from a stream of versions, which may arrive out of order.

    A second table stores each purchase's current row, so its contribution can be retracted when a
    higher version arrives. The daily table is committed first. If the job stops between the two commits,
    the replayed batch skips the daily table and still sees the previous rows in the second table.
    """

    inputs = (HISTORY,)
    _CURRENT = StructType(
        [
            HISTORY.schema[name]
            for name in (
                "purchase_id",
                "version_number",
                "transaction_date",
                *GMV_FIELDS,
            )
        ]
    )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "daily": self.stream(HISTORY)
            .select(*self._CURRENT.names)
            .writeStream.foreachBatch(self._refresh)
        }

    def result(self) -> DataFrame:
        return self._tables()[0].read()

    def keyed_tables(self) -> list[KeyedTable]:
        daily_gmv, current_table = self._tables()
        return [daily_gmv.table, current_table]

    def _tables(self) -> tuple[DailyGmvTable, KeyedTable]:
        current_table = KeyedTable(
            self.spark,
            f"{self.folder}/current",
            self._CURRENT,
            ["purchase_id"],
            self.layout,
        )
        return DailyGmvTable(self.spark, f"{self.folder}/daily"), current_table

    def _refresh(self, versions: DataFrame, batch_id: int) -> None:
        daily_gmv, current_table = self._tables()
        version_struct = sortable_version_struct(*GMV_FIELDS)
        existing = current_table.read(
            KeySet.of("purchase_id", versions).select
            if current_table.progress
            else None
        )
        candidates = union_all(
            [existing.selectExpr("*", f"{version_struct} AS held"), versions]
        )
        latest = candidates.groupBy("purchase_id").agg(
            F.expr("max(held) AS before"), F.expr(f"max({version_struct}) AS after")
        )
        changes = self.computed_once(latest.where("NOT before <=> after"))
        if daily_gmv.progress.get("batch") != batch_id:
            daily_gmv.apply(changes, {"batch": batch_id})
        current_table.upsert(
            changes.selectExpr("purchase_id", "after.*"), {"batch": batch_id}
        )
