"""Connected components of ids linked in the purchase feed, including links from superseded events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from asknown.operators.components import group_by_shared_links


def buyer_clusters(purchase_events: DataFrame) -> DataFrame:
    """Cluster buyer ids linked by a shared purchase, directly or transitively. Each cluster is likely one customer."""
    groups = group_by_shared_links(
        purchase_events, member="buyer_id", link="purchase_id"
    )
    return groups.where("members > 1").selectExpr(
        "buyer_id", "group_id AS cluster_id", "members AS cluster_buyers"
    )


def replay_groups(purchase_events: DataFrame) -> DataFrame:
    """Group purchases by shared items. No item spans two groups, so each group can be replayed independently."""
    groups = group_by_shared_links(
        purchase_events, member="purchase_id", link="prod_item_id"
    )
    return groups.selectExpr(
        "purchase_id", "group_id", "members AS group_purchases", "links AS group_items"
    )
