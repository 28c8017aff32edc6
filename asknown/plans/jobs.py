"""Self-contained load jobs that run against a data folder.

Each job builds its tables in a new scratch folder, runs one operation on them, and returns the
stored result. The jobs therefore serve as dry runs of what `Warehouse` and the table classes would do
to a live warehouse.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from asknown.days import (
    AUGUST_CLOSE,
    BATCH_DAY,
    FIRST_RETAINED_DAY,
    MARCH_CLOSE,
    NOVEMBER_CLOSE,
    ONE_DAY,
    REPLAY_DAY,
    WITHDRAWN_DAY,
)
from asknown.operators.compaction import get_end_of_day_events
from asknown.plans.daily_table import DailyGmvTable
from asknown.plans.ingest import ingest_lines, quarantine_lines
from asknown.plans.repairs import adopt_history, correct_forward, withdraw_day
from asknown.plans.state_table import StateTable
from asknown.plans.warehouse import Warehouse
from asknown.rules import (
    DEFAULT_RULES,
    SHARED_ITEM_RULES,
    WIDER_CANCELLED_STATUSES,
    Rules,
)
from asknown.session import discard_scratch, new_scratch_path
from asknown.sources.day_table import DayTable
from asknown.sources.layout import Layout
from asknown.sources.schemas import (
    EXTRA_INFO,
    FEED_TABLES,
    LANDING_LINES,
    PURCHASES,
    WALL_CLOCK_COLUMNS,
)
from asknown.sources.tables import (
    Feeds,
    ingested,
    read_history,
    read_outlet,
    read_table,
)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landing lines into the three typed feeds, and return the stored events of all three.

    This is the first step from raw text to loadable tables. The feeds are partitioned by
    ingestion day, and invalid lines are quarantined instead of failing the job.
    """
    feeds = ingest_lines(
        read_table(spark, data_dir, LANDING_LINES), new_scratch_path(spark, "feeds")
    )
    time_columns = ("transaction_datetime", "transaction_date")
    return feeds.stacked().selectExpr(
        "feed", f"* EXCEPT (feed, {', '.join(time_columns)})", *time_columns
    )


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid landing lines, and return them with their rejection reasons.

    The reason identifies the first check that a line failed, so the producer knows what to fix.
    """
    return quarantine_lines(
        read_table(spark, data_dir, LANDING_LINES),
        new_scratch_path(spark, "quarantine"),
    )


def history_full_replay(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Replay every ingestion day, and return the stored history.

    This bootstraps a warehouse: the versions, each feed's state, and the progress record that
    daily batches resume from.
    """
    warehouse = _create_scratch_warehouse(spark, rules)
    warehouse.replay_all(Feeds.read(spark, data_dir))
    return _read_stored_versions(warehouse)


def history_full_replay_item_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every ingestion day with items joined on item id, and return the stored history.

    This is for sources whose items don't reference a purchase. An item change then creates a version for every
    purchase that references the item on that day.
    """
    return history_full_replay(spark, data_dir, SHARED_ITEM_RULES)


def daily_batch_load(
    spark: SparkSession, data_dir: str, day: date = BATCH_DAY
) -> DataFrame:
    """Run a daily batch on a warehouse loaded through the previous day, and return the day's versions.

    This is the nightly incremental load. It needs only that day's events and writes only that day's partition.
    """
    return _load_first_batch(
        _create_scratch_warehouse(spark), Feeds.read(spark, data_dir), day
    )


def daily_batch_load_item_key(
    spark: SparkSession, data_dir: str, day: date = BATCH_DAY
) -> DataFrame:
    """Run a daily batch with items joined on item id, and return the day's versions.

    A purchase can get a new version without an event of its own if the item it references has changed.
    """
    return _load_first_batch(
        _create_scratch_warehouse(spark, SHARED_ITEM_RULES),
        Feeds.read(spark, data_dir),
        day,
    )


def daily_batch_load_bucketed(
    spark: SparkSession, data_dir: str, day: date = BATCH_DAY, buckets: int = 16
) -> DataFrame:
    """Run a daily batch on a warehouse with the given bucket count, and return the day's versions.

    The bucket count can't be changed later, so use this to evaluate one before creating a warehouse.
    """
    warehouse = Warehouse(
        spark, new_scratch_path(spark, "warehouse"), layout=Layout(buckets=buckets)
    )
    return _load_first_batch(warehouse, Feeds.read(spark, data_dir), day)


def closed_day_rerun(
    spark: SparkSession, data_dir: str, day: date = REPLAY_DAY
) -> DataFrame:
    """Rerun a past day's batch on a fully loaded warehouse, and return the day's rewritten versions.

    Reruns must be idempotent to support scheduler retries and backfills: the batch sees only the data as of
    that day, and version numbers are preserved.
    """
    feeds = Feeds.read(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    warehouse.replay_all(feeds)
    warehouse.run_batch(feeds, day)
    return _read_stored_versions(warehouse, day, day)


def replay_after_withdrawn_day(
    spark: SparkSession, data_dir: str, day: date = WITHDRAWN_DAY
) -> DataFrame:
    """Back out a faulty day's events from a fully loaded warehouse, and return the history diff.

    The history is replayed from that day. Each returned row is a version that the repair removed, added or
    changed, so consumers of the old figures can assess the impact.
    """
    feeds = Feeds.read(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    warehouse.replay_all(feeds)
    return withdraw_day(warehouse, feeds, day)


def load_resume_after_stop(
    spark: SparkSession, data_dir: str, day: date = BATCH_DAY
) -> DataFrame:
    """Stage a day without committing it, resume from the stored state, and return the batch log.

    This simulates a worst-case crash between write and commit. The resumed load is given no start date, and
    its log matches that of an uninterrupted load.
    """
    feeds = Feeds.read(spark, data_dir)
    interrupted_warehouse = _create_scratch_warehouse(spark)
    interrupted_warehouse.catch_up(feeds, day - ONE_DAY)
    interrupted_warehouse.stage(feeds, day)

    resumed_warehouse = Warehouse(spark, interrupted_warehouse.root)
    resumed_warehouse.catch_up(feeds)
    return resumed_warehouse.batch_log().drop(*FEED_TABLES)


def history_load_after_rule_change(
    spark: SparkSession,
    data_dir: str,
    closed_through: date = MARCH_CLOSE,
    cancelled_statuses: Sequence[str] = WIDER_CANCELLED_STATUSES,
) -> DataFrame:
    """Load the days after `closed_through` with a different list of cancelled statuses, and return the full history.

    Closed days are unchanged. The new rule applies to an existing purchase when its next event arrives.
    """
    feeds = Feeds.read(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    warehouse.catch_up(feeds, closed_through)
    Warehouse(
        spark, warehouse.root, Rules(cancelled_statuses=tuple(cancelled_statuses))
    ).catch_up(feeds)
    return _read_stored_versions(warehouse)


def history_forward_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the outlet's history, reconcile it with the current feeds, and return the appended versions.

    Unlike a replay, which would change reported figures, this leaves closed days untouched and writes
    the corrections to a single new day.
    """
    history, feeds = read_outlet(spark, data_dir)
    folder = new_scratch_path(spark, "outlet")
    adopt_history(history, folder)
    return correct_forward(folder, feeds).drop(*WALL_CLOCK_COLUMNS)


def feed_retention(
    spark: SparkSession, data_dir: str, keep_from: date = FIRST_RETAINED_DAY
) -> DataFrame:
    """Expire a loaded warehouse's feed days before `keep_from`, replay from there, and return the rewritten versions.

    The state retains each purchase's latest expired events, so the replay produces the same versions as before.
    """
    warehouse = _create_scratch_warehouse(spark)
    warehouse.receive(Feeds.read(spark, data_dir))
    feeds = warehouse.feeds()
    warehouse.replay_all(feeds)
    # If the feeds end before the cutoff, the remaining days have no events but must still be closed.
    warehouse.catch_up(feeds, keep_from - ONE_DAY)
    warehouse.expire(feeds, keep_from)
    discard_scratch(spark, warehouse.obsolete_folders())
    warehouse.replay_from(warehouse.feeds(), keep_from)
    return _read_stored_versions(warehouse, keep_from)


def state_incremental_merge(
    spark: SparkSession, data_dir: str, stored_through: date = AUGUST_CLOSE
) -> DataFrame:
    """Merge later extra-info events into the state as of a cutoff, and return it with each row's merge action.

    The merge produces the same state as a full rebuild without rereading the old events.
    """
    events = read_table(spark, data_dir, EXTRA_INFO)
    state_table = StateTable(spark, new_scratch_path(spark, "state"), EXTRA_INFO)
    state_table.merge(ingested(events, last_day=stored_through))
    state_table.merge(ingested(events, first_day=stored_through + ONE_DAY))
    return state_table.read()


def purchase_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the purchase feed to the events that determine an end-of-day state, and return the stored result.

    Duplicates, stale redeliveries and events superseded on the same day are dropped to save space. Every past
    end-of-day state can be rebuilt without them.
    """
    compacted_table = DayTable(
        spark, new_scratch_path(spark, "compacted"), PURCHASES.schema
    )
    compacted_table.replace(
        get_end_of_day_events(read_table(spark, data_dir, PURCHASES))
    )
    return compacted_table.read()


def gmv_daily_incremental_merge(
    spark: SparkSession, data_dir: str, stored_through: date = NOVEMBER_CLOSE
) -> DataFrame:
    """Merge later versions into a daily GMV table built as of a cutoff, and return the change set.

    Only the changed groups are written, and the change set identifies them for downstream replicas.
    """
    history = read_history(spark, data_dir)
    gmv_table = DailyGmvTable(spark, new_scratch_path(spark, "daily-gmv"))
    gmv_table.merge(history, stored_through)
    return gmv_table.merge(history)


def _create_scratch_warehouse(
    spark: SparkSession, rules: Rules = DEFAULT_RULES
) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), rules)


def _load_first_batch(warehouse: Warehouse, feeds: Feeds, day: date) -> DataFrame:
    """Backfill all earlier days in one load, then run `day` as a separate batch and return its versions."""
    warehouse.catch_up(feeds, day - ONE_DAY)
    warehouse.run_batch(feeds, day)
    return _read_stored_versions(warehouse, day, day)


def _read_stored_versions(
    warehouse: Warehouse, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    return warehouse.history(first_day, last_day).drop(*WALL_CLOCK_COLUMNS)
