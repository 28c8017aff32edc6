"""Identify the ingestion days that have events and the purchases those events affect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asknown.operators.compaction import ingestion_day_window
from asknown.operators.skew import HotKeys, KeySet, salted_join
from asknown.operators.timeline import build_item_link_intervals
from asknown.rules import Rules
from asknown.sources.layout import Layout
from asknown.sources.schemas import FEED_TABLES
from asknown.sources.tables import Feeds, materialize, union_all

_PURCHASE_DAY_KEY = ("transaction_date", "purchase_id")


def count_daily_events(feeds: Feeds) -> DataFrame:
    """Return one row per ingestion day with events, with an event count column for each feed."""
    event_days = feeds.each(lambda events: events.select("transaction_date")).stacked()
    return event_days.groupBy("transaction_date").agg(*_feed_count_columns())


def event_days(feeds: Feeds) -> DataFrame:
    """Return the ingestion days in order, with event counts per feed and the idle days since the previous one."""
    daily_counts = count_daily_events(feeds).withColumn(
        "day_before", F.lag("transaction_date").over(ingestion_day_window())
    )
    return daily_counts.selectExpr(
        "transaction_date",
        "purchase AS purchase_events",
        "product_item AS item_events",
        "purchase_extra_info AS extra_info_events",
        "datediff(transaction_date, day_before) - 1 AS idle_days_before",
    ).orderBy("transaction_date")


def get_first_ingestion_days(feeds: Feeds) -> DataFrame:
    """Return the first ingestion day in each feed and the overall `last_day` per purchase id, including null.

    Supports batch and streaming input.
    """
    purchase_days = feeds.each(
        lambda events: events.select(*_PURCHASE_DAY_KEY)
    ).stacked()
    return purchase_days.groupBy("purchase_id").agg(
        *(
            F.expr(f"min(IF(feed = '{feed}', transaction_date, NULL)) AS {feed}")
            for feed in FEED_TABLES
        ),
        F.expr("max(transaction_date) AS last_day"),
    )


def touched_purchases(feeds: Feeds) -> DataFrame:
    """Return one row per ingestion day and purchase with an event that day, flagging the feeds it appears in."""
    purchase_days = (
        feeds.each(lambda events: events.select(*_PURCHASE_DAY_KEY))
        .stacked()
        .where("purchase_id IS NOT NULL")
    )
    return purchase_days.groupBy(*_PURCHASE_DAY_KEY).agg(
        F.expr("bool_or(feed = 'purchase') AS in_purchase"),
        F.expr("bool_or(feed = 'product_item') AS in_product_item"),
        F.expr("bool_or(feed = 'purchase_extra_info') AS in_extra_info"),
    )


def touched_purchases_via_items(feeds: Feeds) -> DataFrame:
    """Like `touched_purchases`, but an item event affects every purchase linked to its item id on that day."""
    item_days = feeds.product_item.selectExpr(
        "prod_item_id", "transaction_date AS item_day"
    ).distinct()
    affected_via_items = salted_join(
        build_item_link_intervals({"header": feeds.purchase}).drop("header"),
        item_days,
        HotKeys.of(feeds.purchase, "prod_item_id"),
        "inner",
        "transaction_date <= item_day AND item_day < held_until",
    )
    purchase_days = union_all(
        [
            feeds.purchase.selectExpr(*_PURCHASE_DAY_KEY, "true AS directly"),
            feeds.purchase_extra_info.selectExpr(
                *_PURCHASE_DAY_KEY, "true AS directly"
            ),
            affected_via_items.selectExpr(
                "item_day AS transaction_date", "purchase_id", "false AS directly"
            ),
        ]
    )
    return (
        purchase_days.where("purchase_id IS NOT NULL")
        .groupBy(*_PURCHASE_DAY_KEY)
        .agg(
            F.expr("bool_or(directly) AS touched_directly"),
            F.expr("bool_or(NOT directly) AS touched_by_item"),
        )
    )


def count_daily_purchases(feeds: Feeds) -> DataFrame:
    """Count the distinct purchase ids for each ingestion day with events."""
    purchase_days = feeds.each(
        lambda events: events.select(*_PURCHASE_DAY_KEY)
    ).stacked()
    return purchase_days.groupBy("transaction_date").agg(
        F.expr("count(DISTINCT purchase_id) AS touched_purchases")
    )


def item_holders(headers: DataFrame) -> DataFrame:
    """Return the distinct non-null pairs of item id and purchase id in the headers."""
    return headers.select("prod_item_id", "purchase_id").dropna().distinct()


def get_affected_events(
    prior_events: Feeds,
    item_purchase_pairs: DataFrame,
    new_events: Feeds,
    rules: Rules,
    layout: Layout | None = None,
) -> tuple[KeySet, Feeds]:
    """Return the purchases that `new_events` may affect and the prior events relevant to them.

    `item_purchase_pairs` is the `item_holders` result for the prior events, read only if items are shared.
    Passing a `layout` indicates that both the prior and the new events are bucketed according to it.
    """
    if not rules.shares_items:
        event_count = new_events.event_count()
        purchase_keys = KeySet.of(
            "purchase_id",
            *new_events,
            at_most=event_count,
            aligned=bool(layout and layout.has_room_for(event_count)),
        )
        return purchase_keys, prior_events.each(purchase_keys.select)

    affected_via_items = KeySet.of("prod_item_id", new_events.product_item).select(
        item_purchase_pairs
    )
    affected_ids = union_all(
        df.select("purchase_id")
        for df in (
            new_events.purchase,
            new_events.purchase_extra_info,
            affected_via_items,
        )
    )
    purchase_keys = KeySet.of("purchase_id", materialize(affected_ids.distinct()))
    headers = materialize(purchase_keys.select(prior_events.purchase))
    item_keys = KeySet.of("prod_item_id", new_events.purchase, headers)
    return purchase_keys, Feeds(
        headers,
        item_keys.select(prior_events.product_item),
        purchase_keys.select(prior_events.purchase_extra_info),
    )


def _feed_count_columns() -> list[Column]:
    return [F.expr(f"count_if(feed = '{feed}') AS {feed}") for feed in FEED_TABLES]
