"""Business rules that derive a purchase's fact row from its latest header, item and extra info."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asknown.functions.scalars import (
    date_literal,
    is_one_of,
    labels_where,
    coalesce_zero,
    text_literal,
)
from asknown.operators.compaction import get_latest_per_feed
from asknown.operators.timeline import (
    feeds_by_struct_name,
    build_daily_purchase_states,
    drop_tiebreaker_fields,
)
from asknown.rules import DEFAULT_RULES, UNKNOWN_SUBSIDIARY, Rules
from asknown.sources.tables import Feeds

# Event timestamps of a fact row's header, item and extra info; null if that component has not arrived yet.
EVENT_TIMES = (
    "src_purchase_event_ts",
    "src_product_item_event_ts",
    "src_extra_info_event_ts",
)

FACT_COLUMNS = (
    "order_date",
    "release_date",
    "gmv_date",
    "purchase_status",
    "buyer_id",
    "producer_id",
    "product_id",
    "item_quantity",
    "purchase_gross_value",
    "subsidiary",
    "is_gmv_eligible",
    "gmv_ineligibility_reason",
    "gmv_amount",
    "missing_components",
    "is_complete",
    *EVENT_TIMES,
    "version_valid_from_ts",
)


def daily_facts(
    feeds: Feeds,
    rules: Rules = DEFAULT_RULES,
    first_day: date | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Build the candidate versions: one fact row per purchase and ingestion day that affected it.

    If the feeds are partitioned into `buckets`, shared items are repartitioned to match.
    """
    return _build_fact_rows(
        build_daily_purchase_states(feeds, rules, first_day, buckets),
        rules,
        "transaction_date",
    )


def current_facts(
    feeds: Feeds, rules: Rules = DEFAULT_RULES, **additional_feeds: DataFrame
) -> DataFrame:
    """Build one fact row per purchase from its latest events. Supports batch and streaming input.

    Items are joined by purchase. Each of `additional_feeds` adds a struct column of the same name with the
    purchase's latest event in that feed.
    """
    if rules.shares_items:
        raise ValueError(
            "current facts link items by purchase; for shared items, take the latest daily facts"
        )
    components = feeds_by_struct_name(feeds)
    latest_events = get_latest_per_feed({**components, **additional_feeds}).where(
        "header IS NOT NULL"
    )
    current_rules = replace(rules, former_statuses=())
    return _build_fact_rows(
        latest_events.withColumns(
            {name: drop_tiebreaker_fields(name) for name in components}
        ),
        current_rules,
        *additional_feeds,
    )


def apply_rules(df: DataFrame, rules: Rules) -> DataFrame:
    """Compute the derived fact columns from the source fields and event timestamps.

    A purchase counts toward GMV on its release date if it is released and has a non-null, non-cancelled status.
    Ineligible purchases get an amount of 0, so GMV can be summed without a filter.
    Rules that have changed over time are applied as of the row's `transaction_date`.
    """
    is_cancelled, all_cancelled_statuses = is_one_of(
        "purchase_status", rules.cancelled_statuses
    ), set(rules.cancelled_statuses)
    for last_day, statuses in reversed(rules.former_statuses):
        was_cancelled = is_one_of("purchase_status", statuses)
        is_cancelled = f"IF(transaction_date <= {date_literal(last_day)}, {was_cancelled}, {is_cancelled})"
        all_cancelled_statuses.update(statuses)
    is_eligible = f"release_date IS NOT NULL AND purchase_status IS NOT NULL AND NOT {is_cancelled}"
    # Uppercase the few statuses on the driver: Spark's `upper` takes seconds to initialise on each executor.
    cancellation_reasons = " ".join(
        f"WHEN purchase_status = {text_literal(status)} AND {is_cancelled} THEN {text_literal(status.upper())}"
        for status in sorted(all_cancelled_statuses)
    )
    item_missing = "src_product_item_event_ts IS NULL"
    extra_info_missing = "src_extra_info_event_ts IS NULL"
    derived_columns = {
        "gmv_date": "release_date",
        "is_gmv_eligible": is_eligible,
        "gmv_ineligibility_reason": f"CASE {cancellation_reasons} WHEN release_date IS NULL THEN 'NOT_RELEASED' END",
        "gmv_amount": coalesce_zero(f"IF({is_eligible}, purchase_gross_value, NULL)"),
        "missing_components": labels_where(
            {"product_item": item_missing, "purchase_extra_info": extra_info_missing}
        ),
        "is_complete": f"NOT ({item_missing} OR {extra_info_missing})",
        "version_valid_from_ts": f"greatest({', '.join(EVENT_TIMES)})",
    }
    return df.withColumns(
        {column: F.expr(expr) for column, expr in derived_columns.items()}
    )


def _build_fact_rows(
    states: DataFrame, rules: Rules, *passthrough_columns: str
) -> DataFrame:
    flattened = states.selectExpr(
        "purchase_id",
        *passthrough_columns,
        "header.order_date",
        "header.release_date",
        "header.purchase_status",
        "header.buyer_id",
        "header.producer_id",
        "item.product_id",
        "item.item_quantity",
        "item.purchase_gross_value",
        f"coalesce(extra.subsidiary, '{UNKNOWN_SUBSIDIARY}') AS subsidiary",
        "header.transaction_datetime AS src_purchase_event_ts",
        "item.transaction_datetime AS src_product_item_event_ts",
        "extra.transaction_datetime AS src_extra_info_event_ts",
    )
    return apply_rules(flattened, rules).selectExpr(
        "purchase_id", *passthrough_columns, *FACT_COLUMNS
    )
