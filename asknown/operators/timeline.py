"""The state of each purchase at the end of every ingestion day that affected it.

All days are computed at once. Events are first reduced to one row per key and day, and each
feed's latest event is then forward-filled over those rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asknown.functions.scalars import round_to_cents, date_literal, fields_differ
from asknown.operators.compaction import (
    ingestion_day_window,
    get_daily_latest_per_feed,
    cumulative_day_window,
)
from asknown.operators.skew import HotKeys, salted_join
from asknown.rules import Rules
from asknown.sources.tables import Feeds, ingested

# The fields a fact row needs from each feed, besides the event timestamp and ingestion date.
_PART_PROJECTIONS = {
    "header": "header.buyer_id, header.prod_item_id, header.order_date, header.release_date, "
    "header.producer_id, header.purchase_status",
    "item": f"item.product_id, item.item_quantity, {round_to_cents('item.purchase_value')} AS purchase_gross_value",
    "extra": "extra.subsidiary",
}
_ITEM_CONTENT_FIELDS = ("product_id", "item_quantity", "purchase_gross_value")


def feeds_by_struct_name(feeds: Feeds) -> dict[str, DataFrame]:
    """Return the feeds keyed by the name of the struct column that holds their events."""
    return {
        "header": feeds.purchase,
        "item": feeds.product_item,
        "extra": feeds.purchase_extra_info,
    }


def drop_tiebreaker_fields(component: str) -> Column:
    """Drop the tiebreaker-only fields from a component's event struct. Events of different days still sort by recency."""
    return F.expr(
        f"IF({component} IS NULL, NULL, struct({component}.transaction_datetime, {component}.transaction_date, {_PART_PROJECTIONS[component]}))"
    )


def build_daily_purchase_states(
    feeds: Feeds,
    rules: Rules,
    first_day: date | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Build one row per purchase and day that affected it, excluding days before its first header or `first_day`.

    The structs `header`, `item` and `extra` hold the latest events ingested by the end of that day.
    """
    if rules.shares_items:
        states = _build_states_with_shared_items(feeds, rules, first_day, buckets)
    else:
        states = build_end_of_day_states(
            feeds_by_struct_name(feeds), "purchase_id", first_day
        ).where("header IS NOT NULL")
    return ingested(states, first_day)


def build_end_of_day_states(
    components: Mapping[str, DataFrame], key: str, first_day: date | None = None
) -> DataFrame:
    """Build one row per key and day with events, holding each component's latest event as of that day."""
    cumulative_window = cumulative_day_window(key)
    daily_latest = get_daily_latest_per_feed(components, key, first_day)
    return daily_latest.withColumns(
        {
            name: F.max(drop_tiebreaker_fields(name)).over(cumulative_window)
            for name in components
        }
    )


def build_item_link_intervals(
    components: Mapping[str, DataFrame], first_day: date | None = None
) -> DataFrame:
    """Build purchase states, each linked to a `prod_item_id` over the interval [`transaction_date`, `held_until`)."""
    states = build_end_of_day_states(components, "purchase_id", first_day).where(
        "header IS NOT NULL"
    )
    return states.withColumns(
        {
            "prod_item_id": F.col("header.prod_item_id"),
            "held_until": _next_transaction_date("purchase_id"),
        }
    )


def _next_transaction_date(key: str) -> Column:
    return F.coalesce(
        F.lead("transaction_date").over(ingestion_day_window(key)),
        F.expr(f"{date_literal(date.max)} + 1"),
    )


def _build_states_with_shared_items(
    feeds: Feeds, rules: Rules, first_day: date | None, buckets: int | None
) -> DataFrame:
    """Combine each purchase's own events with its item states. The latest state applies while that item is linked."""
    direct_feeds = {"header": feeds.purchase, "extra": feeds.purchase_extra_info}
    item_intervals = _build_item_state_intervals(feeds.product_item, rules, first_day)
    hot_keys = HotKeys.of(feeds.purchase, "prod_item_id")
    item_updates = _join_item_states_to_purchases(
        build_item_link_intervals(direct_feeds, first_day), item_intervals, hot_keys
    )
    if buckets:
        item_updates = item_updates.repartition(buckets, "purchase_id")
    cumulative_window = cumulative_day_window("purchase_id")
    latest_exprs = {
        **{name: F.max(drop_tiebreaker_fields(name)) for name in direct_feeds},
        "item": F.last("item", ignorenulls=True),
    }
    daily_latest = get_daily_latest_per_feed(
        {**direct_feeds, "item": item_updates}, "purchase_id", first_day
    )
    states = daily_latest.withColumns(
        {name: expr.over(cumulative_window) for name, expr in latest_exprs.items()}
    ).where("header IS NOT NULL")
    return states.withColumn(
        "item", F.expr("IF(item.prod_item_id = header.prod_item_id, item, NULL)")
    )


def _join_item_states_to_purchases(
    link_intervals: DataFrame, item_intervals: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return the item states for each purchase, dated by the day they take effect for it.

    The purchase side is pruned to ids and dates before the join.

    A link interval matches the item state in effect on its first day, unless the purchase already has that state, and
    every item change within the interval. Resends of an unchanged item are not propagated to linked purchases: they
    can't create a version, and for a widely shared item they would fan out to one row per purchase and day.
    """
    day_window = ingestion_day_window("purchase_id")
    is_same_item = F.lag("prod_item_id").over(day_window) == F.col("prod_item_id")
    previous_link_date = F.when(
        is_same_item, F.lag("transaction_date").over(day_window)
    ).alias("held_before")
    applies_to_interval = "item_from < held_until AND item_until > transaction_date AND (item_from <= transaction_date OR is_news)"
    is_new_to_purchase = "held_before IS NULL OR IF(is_news, item_from >= transaction_date, item_from > held_before)"
    links = link_intervals.select(
        "purchase_id",
        "prod_item_id",
        "transaction_date",
        "held_until",
        previous_link_date,
    )
    return salted_join(
        links,
        item_intervals,
        hot_keys,
        "inner",
        f"{applies_to_interval} AND ({is_new_to_purchase})",
    ).selectExpr(
        "purchase_id",
        "prod_item_id",
        *(f"item.{field}" for field in (*_ITEM_CONTENT_FIELDS, "transaction_datetime")),
        "greatest(transaction_date, item_from) AS transaction_date",
    )


def _build_item_state_intervals(
    items: DataFrame, rules: Rules, first_day: date | None
) -> DataFrame:
    """Build item state intervals. `is_news` flags content changes and an item's first day in the range or under a rule.

    Such a first day is flagged even for a resend, because earlier versions of linked purchases may follow older rules.
    """
    day_window = ingestion_day_window("prod_item_id")
    states = build_end_of_day_states(
        {"item": items}, "prod_item_id", first_day
    ).withColumns(
        {
            "item_until": _next_transaction_date("prod_item_id"),
            "item_before": F.lag("item").over(day_window),
            "day_before": F.lag("transaction_date").over(day_window),
        }
    )
    is_first_in_period = (
        f"day_before IS NULL OR day_before < {date_literal(first_day or date.min)}"
    )
    for last_day, _ in rules.former_statuses:
        is_first_in_period += (
            f" OR {date_literal(last_day)} BETWEEN day_before AND transaction_date - 1"
        )
    return states.selectExpr(
        "prod_item_id",
        "transaction_date AS item_from",
        "item_until",
        "item",
        "day_before IS NULL AS is_first",
        f"{is_first_in_period} OR {fields_differ('item', 'item_before', _ITEM_CONTENT_FIELDS)} AS is_news",
    )
