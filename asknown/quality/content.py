"""Feed content checks: domain constraints and referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asknown.functions.scalars import is_one_of, labels_where
from asknown.operators.compaction import get_latest_per_feed
from asknown.rules import APPROVED_STATUS, STATUSES, SUBSIDIARIES
from asknown.sources.schemas import COSTS, EXTRA_INFO, ITEMS
from asknown.sources.tables import Feeds, union_all

# Violation conditions by feed and rule name. The upper bound on values is the smallest number that overflows
# a money column. It also catches NaN, which Spark orders above every number.
DOMAIN_RULES = {
    "purchase": {
        "null_key": "purchase_id IS NULL",
        "bad_status": f"NOT {is_one_of('purchase_status', STATUSES)}",
        "release_before_order": "release_date < order_date",
        "approved_unreleased": f"purchase_status = '{APPROVED_STATUS}' AND release_date IS NULL",
        "null_item": "prod_item_id IS NULL",
    },
    "product_item": {
        "null_key": "purchase_id IS NULL",
        "bad_quantity": "item_quantity IS NULL OR item_quantity < 1",
        "bad_value": "purchase_value IS NULL OR purchase_value < 0 OR purchase_value >= 1e16",
    },
    "purchase_extra_info": {
        "null_key": "purchase_id IS NULL",
        "bad_subsidiary": f"NOT {is_one_of('subsidiary', SUBSIDIARIES)}",
    },
}


def violation_counts(feeds: Feeds) -> DataFrame:
    """Return one row per feed and rule, with the violation count and the feed's total row count."""

    def count_feed_violations(feed: str, events: DataFrame) -> DataFrame:
        rules = DOMAIN_RULES[feed]
        counts = events.selectExpr(
            "count(*) AS row_count",
            *(f"count_if({rules[name]}) AS {name}" for name in rules),
        )
        by_rule = counts.unpivot("row_count", list(rules), "rule_name", "violations")
        return by_rule.selectExpr(
            f"'{feed}' AS feed", "rule_name", "violations", "row_count"
        )

    return union_all(
        count_feed_violations(feed, events) for feed, events in feeds.by_name().items()
    )


def find_violating_rows(feeds: Feeds) -> DataFrame:
    """Return the rows from all feeds that violate a rule, with `feed` and `broken_rules` columns added."""

    def select_violations(events: DataFrame, rules: dict[str, str]) -> DataFrame:
        any_violation = " OR ".join(f"({condition})" for condition in rules.values())
        return events.where(any_violation).withColumn(
            "broken_rules", F.expr(labels_where(rules))
        )

    return Feeds(
        **{
            feed: select_violations(events, DOMAIN_RULES[feed])
            for feed, events in feeds.by_name().items()
        }
    ).stacked()


def orphan_keys(feeds: Feeds, costs: DataFrame) -> DataFrame:
    """Return the purchase and item IDs that other feeds reference but that never appear in a purchase header.

    Both sides are reduced to one row per key before the join.
    """

    def find_table_orphans(table: str, df: DataFrame, column: str) -> DataFrame:
        key_stats = df.groupBy(column).agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(transaction_date) AS first_ingested"),
            F.expr("max(transaction_date) AS last_ingested"),
        )
        header_keys = feeds.purchase.select(column).distinct()
        orphan_keys = key_stats.where(f"{column} IS NOT NULL").join(
            header_keys, column, "left_anti"
        )
        return orphan_keys.selectExpr(
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            f"{column} AS key_value",
            f"* EXCEPT ({column})",
        )

    return union_all(
        [
            find_table_orphans(ITEMS.name, feeds.product_item, "purchase_id"),
            find_table_orphans(ITEMS.name, feeds.product_item, "prod_item_id"),
            find_table_orphans(
                EXTRA_INFO.name, feeds.purchase_extra_info, "purchase_id"
            ),
            find_table_orphans(COSTS.name, costs, "purchase_id"),
        ]
    )


def partition_mismatches(feeds: Feeds, costs: DataFrame) -> DataFrame:
    """Count purchases whose item, extra info or costs are not in the source partition that the header references.

    The source declares its partition columns as foreign keys, so it is tempting to use them as join keys for
    partition pruning. Per table and header partition, `mismatched` counts the purchases such a join would drop.
    """
    references = {
        ITEMS.name: (feeds.product_item, "prod_item_partition"),
        EXTRA_INFO.name: (feeds.purchase_extra_info, "purchase_partition"),
        COSTS.name: (costs, "purchase_partition"),
    }
    latest = get_latest_per_feed(
        {
            "header": feeds.purchase,
            **{table: df for table, (df, _) in references.items()},
        }
    )
    stack_args = ", ".join(
        f"'{table}', header.{column}, {table} IS NOT NULL, header.{column} = {table}.{column}"
        for table, (_, column) in references.items()
    )
    return (
        latest.where("header IS NOT NULL")
        .selectExpr(
            f"stack({len(references)}, {stack_args}) AS (table_name, header_partition, is_present, is_matched)"
        )
        .where("is_present")
        .groupBy("table_name", "header_partition")
        .agg(
            F.expr("count(*) AS purchases"),
            F.expr("count_if(is_matched IS NOT TRUE) AS mismatched"),
        )
    )
