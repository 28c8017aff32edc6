"""Loading the version history: daily batches, catching up, reruns, replays and retention.

Every load is the same set-based job over a range of ingestion days; a daily batch is a range of one.

    <root>/history/transaction_date=...         the versions
    <root>/feeds/<feed>/transaction_date=...    the warehouse's own copy of the feeds, if it keeps one
    <root>/state/<layer>/                       newest events and latest versions per key, in layers
    <root>/batch_log/<edition>/                 one row per loaded day
    <root>/_commits/<n>.json                    the progress record, written last

Only the progress record makes a load count. Until it is written, readers see the warehouse as it was,
and a restart simply does the same days again. The scheduler has to see to it that one writer runs at a time.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from asknown.days import ONE_DAY
from asknown.operators.comparison import diff_histories
from asknown.operators.facts import daily_facts
from asknown.operators.gathering import gathered, in_buckets
from asknown.operators.snapshots import latest_versions
from asknown.operators.touched import get_affected_events
from asknown.operators.versions import (
    changes_to_versions,
    find_changes,
    with_audit_timestamps,
    with_payload_hash,
)
from asknown.plans.batch_log import (
    LOG_FOLDER,
    BatchLog,
    DailyCounts,
    count_versions,
    count_daily_inputs,
)
from asknown.plans.feed_state import (
    STATE_FOLDER,
    FeedState,
    StateSnapshot,
    new_layer_folder,
    split_layers_at,
)
from asknown.plans.progress import Progress, StateLayer
from asknown.rules import Rules
from asknown.session import passing_scratch, run_concurrently
from asknown.sources.day_table import DayTable
from asknown.sources.encoding import COMPACT_PARQUET_OPTIONS
from asknown.sources.files import CommitRecords, HadoopPath, claim_folder
from asknown.sources.layout import Layout, SortedBucketedTable
from asknown.sources.schemas import FEED_TABLES, HISTORY
from asknown.sources.tables import Feeds, materialize, create_empty_df

logger = logging.getLogger(__name__)


class ClosedDayError(RuntimeError):
    """A load would change a closed day, or build on one that has changed."""


class ReopenedDaysError(RuntimeError):
    """A reader asked for days that are being loaded again."""


@dataclass(frozen=True)
class LoadResult:
    """What a load did. `mode` is INCREMENTAL if it only added days, and REBUILD if it went back over closed ones."""

    mode: str
    days: int
    versions: int
    progress: Progress

    def __str__(self) -> str:
        through = self.progress.loaded_through
        return f"{self.mode}: {self.versions} versions from {self.days} days; loaded through {through}"


def get_history_table(
    spark: SparkSession, root: str, file_format: str = "parquet"
) -> DayTable:
    """The files of the version history under a root folder, whether or not they have been committed."""
    return DayTable(
        spark, f"{root}/history", HISTORY.schema, file_format, COMPACT_PARQUET_OPTIONS
    )


class Warehouse:
    """The version history under a root folder, with the state and bookkeeping needed to extend it.

    The rules and the layout are remembered, so they need only be given for a new warehouse or to change the rules.
    New rules hold for the days to come. Closed days keep theirs, even when they are loaded again.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: Rules | None = None,
        layout: Layout | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.commits = CommitRecords(spark, f"{root}/_commits")
        self._new_rules = rules
        self._new_layout = layout or Layout()
        if layout and self.layout != replace(
            layout, buckets=layout.buckets or self.layout.buckets
        ):
            raise ValueError(
                f"the warehouse is stored with {self.layout}, which can't be changed"
            )
        file_format = self.layout.file_format
        self.files = get_history_table(spark, root, file_format)
        self._feeds = [
            DayTable(
                spark,
                f"{root}/feeds/{name}",
                schema,
                file_format,
                COMPACT_PARQUET_OPTIONS,
            )
            for name, schema in FEED_TABLES.values()
        ]
        self._log = BatchLog(spark, root, file_format)

    def progress(self) -> Progress:
        return Progress.read(self.commits)

    @property
    def rules(self) -> Rules:
        """The rules of all days, past and to come."""
        return self.progress().rules_with(self._new_rules)

    @property
    def layout(self) -> Layout:
        """The recorded layout. Unless a number of buckets is given, the first load chooses one to suit its feeds."""
        return self.progress().layout or self._new_layout.sized_for(self.spark)

    def history(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """The committed versions of a range of ingestion days; by default all. Reopened days can't be read."""
        progress = self.progress()
        if progress.reopened_through and not (
            last_day and progress.is_closed(last_day)
        ):
            first_open_day = progress.first_open_day or "the first"
            raise ReopenedDaysError(
                f"the days from {first_open_day} on are being loaded again; finish that load first"
            )
        return self._history_at(progress, first_day, last_day)

    def staged_history(self, staged: LoadResult) -> DataFrame:
        """The history as it would be after committing a staged load."""
        return self._history_at(staged.progress)

    def state(self) -> Feeds:
        """Each feed's newest event per key, as stored by the committed loads."""
        progress = self.progress().continued_with(self._new_rules)
        return self._state.newest(self._state.read(progress.state_layers).events)

    def batch_log(self) -> DataFrame:
        """One row per loaded day with events: its purchases, its versions, and the rows it took from each feed."""
        return self._log.read(self.progress())

    def first_changed_day(self, feeds: Feeds) -> date | None:
        """The earliest closed day on which a feed has gained or lost rows since it was loaded, if there is one."""
        return self._log.first_changed_day(self.progress(), feeds)

    def receive(self, feeds: Feeds) -> None:
        """Put whole ingestion days into the warehouse's own copy of the feeds, in place of what it has for them."""
        self._claim()
        run_concurrently(
            self.spark,
            *(
                partial(table.copy_days, rows)
                for table, rows in zip(self._feeds, feeds)
            ),
        )

    def feeds(self) -> Feeds:
        """The days of the warehouse's own copy of the feeds that have not expired."""
        first_day = self.progress().replayable_from
        return Feeds(
            *run_concurrently(
                self.spark, *(partial(table.read, first_day) for table in self._feeds)
            )
        )

    def obsolete_folders(self) -> list[str]:
        """Old state layers and log editions, and expired feed days. They may be removed while no job is running."""
        progress = self.progress()
        in_use = {
            progress.batch_log,
            *(layer.folder for layer in progress.state_layers),
        }
        written = {
            f"{parent}/{name}"
            for parent in (STATE_FOLDER, LOG_FOLDER)
            for name in HadoopPath(self.spark, f"{self.root}/{parent}").children()
        }
        kept_from = progress.replayable_from or date.min
        expired = [
            table.folder(day)
            for table in self._feeds
            for day in table.days()
            if day < kept_from
        ]
        return [
            *(f"{self.root}/{folder}" for folder in sorted(written - in_use)),
            *expired,
        ]

    def run_batch(self, feeds: Feeds, day: date) -> LoadResult:
        """Load an ingestion day, together with any skipped days before it. A closed day is run again."""
        progress = self.progress()
        if not progress.is_closed(day):
            return self.catch_up(feeds, day)
        if day == progress.loaded_through:
            return self._reload(feeds, day, day)
        return self._rerun(feeds, day)

    def catch_up(self, feeds: Feeds, last_day: date | None = None) -> LoadResult:
        """Load all days after the last committed one. This is also how an interrupted load is resumed."""
        return self.commit(self.stage(feeds, last_day))

    def replay_from(self, feeds: Feeds, day: date) -> LoadResult:
        """Reprocess a day and all later ones, after events of that day were added, corrected or withdrawn."""
        return (
            self._reload(feeds, day)
            if self.progress().is_closed(day)
            else self.catch_up(feeds)
        )

    def replay_all(self, feeds: Feeds) -> LoadResult:
        """Reset the warehouse and load every day. Only here do newly given rules apply to past days too."""
        progress = self._claim()
        if not progress.published_through:
            return self.catch_up(feeds)
        self._require_unexpired(date.min, progress)
        reset = replace(
            progress.reopened_from(None),
            state_layers=(),
            rules=self._new_rules or progress.rules,
        )
        return self.commit(replace(self._stage(feeds, reset, None), mode="REBUILD"))

    def stage(self, feeds: Feeds, last_day: date | None = None) -> LoadResult:
        """Write the versions, state and log of the open days up to `last_day`, without making them count yet.

        This is refused if a closed day has changed, as when a lagging feed has delivered it since. Any load that was
        staged before and not committed can no longer be, since its days get replaced.
        """
        progress = self._begin()
        if last_day and progress.is_closed(last_day):
            return LoadResult("INCREMENTAL", 0, 0, progress)
        if changed := self._log.first_changed_day(progress, feeds):
            raise ClosedDayError(
                f"the feeds have gained or lost rows of a closed day; replay from {changed}"
            )
        return self._stage(feeds, progress, last_day)

    def commit(self, staged: LoadResult) -> LoadResult:
        """Make the versions, the state and the log of a staged load count, all at once."""
        load = replace(staged, progress=staged.progress.commit(self.commits))
        logger.info("Committed to %s. %s", self.root, load)
        return load

    def expire(self, feeds: Feeds, keep_from: date) -> None:
        """Fold all that was ingested before a day into one state layer, and never read those days again.

        The history stays whole, and replayable from that day. No load ever does this on its own.
        """
        progress = self._begin()
        if keep_from <= (progress.replayable_from or date.min):
            return
        if not progress.is_closed(keep_from - ONE_DAY):
            raise ValueError(
                f"the days before {keep_from} can't expire until they are loaded"
            )
        self._require_state_before(keep_from, feeds, progress)
        layers = self._state.fold(progress.state_layers, feeds, keep_from - ONE_DAY)
        replace(progress, state_layers=layers, replayable_from=keep_from).commit(
            self.commits
        )

    @property
    def _state(self) -> FeedState:
        return FeedState(self.spark, self.root, self.rules, self.layout, self.files)

    def _claim(self) -> Progress:
        claim_folder(self.spark, self.root, "a warehouse")
        return self.progress()

    def _begin(self) -> Progress:
        """The progress from which a write continues, with any new rules for the days to come."""
        return self._claim().continued_with(self._new_rules)

    def _stage(
        self, feeds: Feeds, progress: Progress, last_day: date | None
    ) -> LoadResult:
        """Record the starting point first, so that nobody reads, or builds on, days that are half replaced."""
        layout = progress.layout or self._new_layout.sized_for(
            self.spark, feeds.event_count()
        )
        progress = replace(progress, layout=layout).commit(self.commits)
        first_day = progress.first_open_day
        rules = progress.rules
        fresh = feeds.ingested(first_day, last_day)
        layer = new_layer_folder()

        def write_versions(events: Feeds) -> DailyCounts:
            with passing_scratch(self.spark):
                known = self._state.read(progress.state_layers) if first_day else None
                changes = self._set_down(
                    _compute_changes(known, events, first_day, rules, layout)
                )
                return run_concurrently(
                    self.spark,
                    lambda: self._write_history(changes, rules, first_day, last_day),
                    lambda: self._state.write_versions(
                        layer, changes_to_versions(changes, rules)
                    ),
                )[0]

        with gathered(fresh, rules, layout.buckets) as events:
            touches = events
            if rules.shares_items:
                # The superseded events of a hot item, which gathering drops, may name further purchases.
                touches = events._replace(
                    product_item=in_buckets(
                        fresh.product_item, "purchase_id", layout.buckets
                    )
                )
            counts, intake, _ = run_concurrently(
                self.spark,
                lambda: write_versions(events),
                lambda: count_daily_inputs(fresh, touches),
                lambda: self._state.write_events(layer, events),
            )
        through = last_day or max(intake, default=progress.loaded_through)
        reopened = progress.reopened_through
        staged = replace(
            progress,
            loaded_through=through,
            reopened_through=(
                reopened if reopened and last_day and last_day < reopened else None
            ),
            state_layers=(
                (*progress.state_layers, StateLayer(layer, through))
                if intake
                else progress.state_layers
            ),
            batch_log=self._log.extend(progress, intake, counts),
        )
        return LoadResult(
            "INCREMENTAL", len(intake), _sum_version_counts(counts), staged
        )

    def _reload(
        self, feeds: Feeds, first_day: date, last_day: date | None = None
    ) -> LoadResult:
        progress = self._begin()
        self._require_state_before(first_day, feeds, progress)
        layers = self._state.rewind(progress.state_layers, feeds, first_day - ONE_DAY)
        logger.info("Reopening %s from %s", self.root, first_day)
        rewound = replace(progress.reopened_from(first_day), state_layers=layers)
        return self.commit(
            replace(self._stage(feeds, rewound, last_day), mode="REBUILD")
        )

    def _rerun(self, feeds: Feeds, day: date) -> LoadResult:
        """Write one closed day again. Later versions build on it, so it has to come out as it was."""
        progress = self._begin()
        self._require_state_before(day, feeds, progress)
        known = self._state.as_of(progress.state_layers, feeds, day - ONE_DAY)
        with passing_scratch(self.spark):
            changes = self._set_down(
                _compute_changes(known, feeds.ingested(day, day), day, progress.rules)
            )
            if not diff_histories(
                self.files.read(day, day), changes_to_versions(changes, progress.rules)
            ).isEmpty():
                raise ClosedDayError(
                    f"the feeds no longer give the versions stored for {day}; replay from it"
                )
            return LoadResult(
                "REBUILD",
                1,
                _sum_version_counts(
                    self._write_history(changes, progress.rules, day, day)
                ),
                progress,
            )

    def _require_unexpired(self, day: date, progress: Progress) -> None:
        if day < (progress.replayable_from or date.min):
            raise ClosedDayError(
                f"the days before {progress.replayable_from} have expired"
            )

    def _require_state_before(
        self, day: date, feeds: Feeds, progress: Progress
    ) -> None:
        """The state before a day can be rebuilt only if the feeds still hold the days that no layer covers."""
        self._require_unexpired(day, progress)
        _, first_needed = split_layers_at(progress.state_layers, day - ONE_DAY)
        if lost := self._log.first_changed_day(
            progress.reopened_from(day), feeds, first_needed or date.min
        ):
            raise ClosedDayError(
                f"the feeds no longer hold {lost} as it was loaded; restore it, or replay from {lost}"
            )

    def _set_down(self, changes: DataFrame) -> DataFrame:
        """Store changes so that the state can take them by purchase and the history by day, with no shuffle."""
        return materialize(
            changes,
            SortedBucketedTable(self.layout.buckets, "purchase_id", "transaction_date"),
        )

    def _write_history(
        self,
        changes: DataFrame,
        rules: Rules,
        first_day: date | None,
        last_day: date | None,
    ) -> DailyCounts:
        """Make the changes the only versions of a range of days, and count them."""
        write = self.files.replace_days if first_day else self.files.replace
        counts = count_versions(changes)
        sizes = {day: figures["versions"] for day, figures in counts.items()}
        write(
            changes,
            lambda rows: with_audit_timestamps(changes_to_versions(rows, rules)),
            sizes,
        )
        self.files.empty_days(
            day for day in self.files.days(first_day, last_day) if day not in counts
        )
        return counts

    def _history_at(
        self,
        progress: Progress,
        first_day: date | None = None,
        last_day: date | None = None,
    ) -> DataFrame:
        if progress.loaded_through is None:
            return create_empty_df(self.spark, HISTORY.schema)
        return self.files.read(
            first_day, min(last_day or date.max, progress.loaded_through)
        )


def _compute_changes(
    known: StateSnapshot | None,
    fresh: Feeds,
    first_day: date | None,
    rules: Rules,
    layout: Layout | None = None,
) -> DataFrame:
    """The changes that the events from a day on bring, given what was known before it.

    A `layout` says that both already lie in its buckets.
    """
    buckets = layout and layout.buckets
    if known is None:
        return find_changes(daily_facts(fresh, rules, buckets=buckets))
    purchases, earlier = get_affected_events(
        known.events, known.holders, fresh, rules, layout
    )
    stored = with_payload_hash(latest_versions(purchases.select(known.versions)))
    if purchases.is_aligned:
        # After a merge join, Spark would sort all the fact rows a second time.
        stored = stored.hint("shuffle_hash")
    return find_changes(
        daily_facts(earlier.union(fresh), rules, first_day, buckets), stored
    )


def _sum_version_counts(counts: DailyCounts) -> int:
    return sum(day["versions"] for day in counts.values())
