"""Standalone jobs that run each load step on a data directory, for inspecting what the load will do."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from asknown.days import MARCH_CLOSE
from asknown.operators.compaction import get_latest_events
from asknown.operators.facts import daily_facts
from asknown.operators.touched import (
    event_days,
    touched_purchases,
    touched_purchases_via_items,
)
from asknown.operators.versions import change_verdicts, verdicts_per_day
from asknown.sources.schemas import EXTRA_INFO, ITEMS, PURCHASES
from asknown.sources.tables import Feeds, read_table


def event_day_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion days that a replay has to cover.

    Each day includes its event count per feed and the number of idle days before it, making outages easy to spot.
    """
    return event_days(Feeds.read(spark, data_dir))


def affected_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchases that each daily batch has to process.

    Every event counts, including duplicates, because only the batch itself can detect whether anything changed.
    """
    return touched_purchases(Feeds.read(spark, data_dir))


def affected_purchases_item_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchases that each daily batch has to process when items are shared.

    An item event affects the purchases linked to the item on that day, not those linked only earlier or later.
    """
    return touched_purchases_via_items(Feeds.read(spark, data_dir))


def purchase_state_asof(
    spark: SparkSession, data_dir: str, as_of: date = MARCH_CLOSE
) -> DataFrame:
    """Return each purchase header as of the end of a past ingestion day.

    Events ingested later are ignored, even if their event time is earlier.
    """
    return get_latest_events(read_table(spark, data_dir, PURCHASES), as_of=as_of)


def item_state_asof(
    spark: SparkSession, data_dir: str, as_of: date = MARCH_CLOSE
) -> DataFrame:
    """Return each purchase's item as of the end of a past ingestion day."""
    return get_latest_events(read_table(spark, data_dir, ITEMS), as_of=as_of)


def extra_info_state_asof(
    spark: SparkSession, data_dir: str, as_of: date = MARCH_CLOSE
) -> DataFrame:
    """Return each purchase's subsidiary as of the end of a past ingestion day."""
    return get_latest_events(read_table(spark, data_dir, EXTRA_INFO), as_of=as_of)


def item_state_by_item_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event for each item id, regardless of which purchase it came from."""
    state = get_latest_events(read_table(spark, data_dir, ITEMS), "prod_item_id")
    return state.selectExpr("prod_item_id", "* EXCEPT (prod_item_id)")


def candidate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact row per purchase and ingestion day that affected it.

    These rows show the result of applying the rules to a purchase at the end of each day, before unchanged
    rows are dropped.
    """
    return daily_facts(Feeds.read(spark, data_dir))


def candidate_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each daily fact row as new, changed or unchanged.

    The payload hash next to each `verdict` explains why an event did or did not create a version.
    """
    return change_verdicts(daily_facts(Feeds.read(spark, data_dir)))


def daily_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each day's fact rows create a version and how many are unchanged resends."""
    return verdicts_per_day(daily_facts(Feeds.read(spark, data_dir)))
