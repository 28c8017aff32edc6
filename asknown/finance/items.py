"""Consistency checks on the purchase item values from which GMV is derived."""

from __future__ import annotations

from pyspark.sql import DataFrame

from asknown.functions.scalars import round_to_cents
from asknown.operators.compaction import get_latest_per_feed
from asknown.operators.skew import HotKeys, salted_join


def header_mismatches(purchase_events: DataFrame, item_events: DataFrame) -> DataFrame:
    """Return purchases with a header total where the item value is missing or differs after rounding to cents."""
    values = get_latest_per_feed(
        {"header": purchase_events, "item": item_events}
    ).selectExpr(
        "purchase_id",
        "header.producer_id",
        f"{round_to_cents('header.purchase_total_value')} AS header_value",
        f"{round_to_cents('item.purchase_value')} AS item_value",
    )
    mismatches = values.where(
        "header_value IS NOT NULL AND NOT header_value <=> item_value"
    )
    return mismatches.selectExpr("*", "header_value - item_value AS difference")


def link_disagreements(purchase_events: DataFrame, item_events: DataFrame) -> DataFrame:
    """Return purchases whose item differs depending on the join key, `purchase_id` or `prod_item_id`."""
    purchases = (
        get_latest_per_feed({"header": purchase_events, "by_purchase": item_events})
        .where("header IS NOT NULL")
        .selectExpr("purchase_id", "header.prod_item_id", "by_purchase")
    )
    items = get_latest_per_feed({"by_item": item_events}, "prod_item_id")
    comparison = salted_join(
        purchases, items, HotKeys.of(purchase_events, "prod_item_id"), "left"
    ).selectExpr(
        "purchase_id",
        "prod_item_id",
        "by_purchase.product_id AS product_by_purchase",
        "by_item.product_id AS product_by_item",
        "by_purchase.item_quantity AS quantity_by_purchase",
        "by_item.item_quantity AS quantity_by_item",
        f"{round_to_cents('by_purchase.purchase_value')} AS value_by_purchase",
        f"{round_to_cents('by_item.purchase_value')} AS value_by_item",
    )
    return comparison.where("""NOT (product_by_purchase <=> product_by_item
                AND quantity_by_purchase <=> quantity_by_item
                AND value_by_purchase <=> value_by_item)""")
