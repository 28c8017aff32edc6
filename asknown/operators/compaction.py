"""Compaction of change events into the latest state per key.

Events with the same key are ordered by event time, then ingestion day, then the remaining columns
in schema order (nulls lowest, NaN highest). This is a total order, so the latest event is a plain
`max`. It is partially aggregated before the shuffle, even for heavily repeated keys, and merging
events is order-independent and idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from asknown.functions.scalars import date_literal
from asknown.sources.tables import group_copartitioned, ingested, union_all

_TIME_COLUMNS = ("transaction_datetime", "transaction_date")


def to_sortable_struct(events: DataFrame, key: str) -> str:
    """Return a SQL expression that packs the non-key columns into a struct that sorts from oldest to latest."""
    payload_columns = [
        column for column in events.columns if column not in (key, *_TIME_COLUMNS)
    ]
    return f"struct({', '.join([*_TIME_COLUMNS, *payload_columns])})"


def from_sortable_struct(events: DataFrame, key: str, struct_col: str) -> list[str]:
    """Return expressions that restore the columns of `events` from the key and a `to_sortable_struct` struct."""
    return [
        column if column == key else f"{struct_col}.{column}"
        for column in events.columns
    ]


def ingestion_day_window(*keys: str) -> WindowSpec:
    """Return a per-key window ordered by ingestion day. With one row per key and day, the date range bounds its size."""
    return Window.partitionBy(*keys).orderBy("transaction_date")


def cumulative_day_window(*keys: str) -> WindowSpec:
    return ingestion_day_window(*keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def get_latest_events(
    events: DataFrame, key: str = "purchase_id", as_of: date | None = None
) -> DataFrame:
    """Return the latest event per key ingested by `as_of`. Rows are kept whole, and null keys form their own group."""
    latest = (
        ingested(events, last_day=as_of)
        .groupBy(key)
        .agg(F.expr(f"max({to_sortable_struct(events, key)}) AS newest"))
    )
    return latest.selectExpr(*from_sortable_struct(events, key, "newest"))


def get_end_of_day_events(events: DataFrame, key: str = "purchase_id") -> DataFrame:
    """Return the events that were the latest for their key at the end of their ingestion day.

    These are sufficient to reconstruct every historical end-of-day state.
    """
    daily = get_daily_latest_per_feed({"event": events}, key)
    with_latest_time = daily.withColumn(
        "newest_time",
        F.max("event.transaction_datetime").over(cumulative_day_window(key)),
    )
    return with_latest_time.where(
        "event.transaction_datetime = newest_time"
    ).selectExpr(*from_sortable_struct(events, key, "event"))


def get_latest_per_feed(
    feeds: Mapping[str, DataFrame], key: str = "purchase_id"
) -> DataFrame:
    """Return one row per non-null key, with each feed's latest event as a struct (null if it has none).

    This takes a single shuffle, instead of compacting each feed and outer joining the results.
    """
    return (
        _union_feeds(feeds, key)
        .groupBy(key)
        .agg(*(F.expr(f"max({name}) AS {name}") for name in feeds))
    )


def get_daily_latest_per_feed(
    feeds: Mapping[str, DataFrame], key: str, first_day: date | None = None
) -> DataFrame:
    """Return one row per non-null key and ingestion day, with each feed's latest event that day as a struct, or null.

    Events ingested before `first_day` are compacted into one baseline row per key, dated the previous day.
    """
    events = _union_feeds(feeds, key)
    if first_day:
        baseline_date = date_literal(first_day - timedelta(days=1))
        events = events.withColumn(
            "transaction_date", F.expr(f"greatest(transaction_date, {baseline_date})")
        )
    agg_exprs = [F.expr(f"max({name}) AS {name}") for name in feeds]
    return group_copartitioned(
        events, key, lambda df: df.groupBy(key, "transaction_date").agg(*agg_exprs)
    )


def _union_feeds(feeds: Mapping[str, DataFrame], key: str) -> DataFrame:
    return union_all(
        events.where(f"{key} IS NOT NULL").selectExpr(
            key, "transaction_date", f"{to_sortable_struct(events, key)} AS {name}"
        )
        for name, events in feeds.items()
    )
