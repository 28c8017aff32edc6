"""Connected components, for grouping transitively linked ids.

Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
analysis", 2020): every node merges into the neighbour with the lowest hash. Each iteration removes
a constant fraction of the nodes regardless of graph topology, so even a long chain takes only
a logarithmic number of iterations over a shrinking edge set.

The first iteration orders nodes by id instead of by hash. This collapses the star around a widely
shared link in a single step, regardless of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asknown.operators.skew import HotKeys, salted_join
from asknown.sources.tables import materialize, union_all


def group_by_shared_links(df: DataFrame, member: str, link: str) -> DataFrame:
    """Group the non-null ids in the `member` column that are connected by shared values of the `link` column.

    Returns one row per member with `group_id` (the smallest member id in its group) and the group's
    counts of `members` and distinct `links`. Null links don't connect members.
    """
    memberships = df.where(f"{member} IS NOT NULL").selectExpr(
        f"{member} AS node", f"{link} AS link"
    )
    linked = memberships.where("link IS NOT NULL")

    # Connect each link's members to its smallest member (the anchor) instead of generating all pairs.
    anchors = linked.groupBy("link").agg(
        F.expr("min(node) AS anchor"), F.expr("min(node) < max(node) AS is_shared")
    )
    star_edges = salted_join(
        linked, anchors.where("is_shared"), HotKeys.of(linked, "link"), "inner"
    )
    labels = label_connected_components(
        star_edges.where("node <> anchor")
        .selectExpr("anchor AS a", "node AS b")
        .distinct()
    )

    # Count each link once by attributing it to its anchor.
    combined = union_all(
        [
            memberships.selectExpr("node", "0 AS links"),
            anchors.selectExpr("anchor AS node", "1 AS links"),
            labels,
        ]
    )
    members = materialize(
        combined.groupBy("node").agg(
            F.expr("sum(links) AS links"), F.expr("max(label) AS label")
        )
    )
    singletons = members.where("label IS NULL").selectExpr(
        "node", "node AS group_id", "1L AS members", "links"
    )
    connected = members.where("label IS NOT NULL")
    groups = connected.groupBy("label").agg(
        F.expr("min(node) AS group_id"),
        F.expr("count(*) AS members"),
        F.expr("sum(links) AS links"),
    )
    grouped = salted_join(
        connected.drop("links"), groups, HotKeys.of(connected, "label"), "inner"
    ).drop("label")
    return singletons.unionByName(grouped).withColumnRenamed("node", member)


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of the edge list (`a`, `b`) with a `label` that uniquely identifies its component."""
    edges = materialize(edges)
    contractions: list[tuple[DataFrame, HotKeys]] = []
    while edge_count := edges.count():
        hot_keys = HotKeys.of(
            edges.selectExpr("explode(array(a, b)) AS node"), "node", at_most=edge_count
        )
        mapping = materialize(_label_by_min_neighbour(edges, seed=len(contractions)))
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", mapping, hot_keys), "b", mapping, hot_keys
        ).where("a <> b")
        edges = materialize(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
        contractions.append((mapping, hot_keys))

    labels = (
        contractions.pop()[0]
        if contractions
        else edges.selectExpr("a AS node", "b AS label")
    )
    for mapping, hot_keys in reversed(contractions):
        labels = _relabel_nodes(mapping, "label", labels, hot_keys)
    return materialize(labels)


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-hash node among itself and its neighbours. Seed 0 uses the lowest id instead."""

    def sort_key(node_col: str) -> str:
        return f"xxhash64({seed}, {node_col})" if seed else node_col

    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"IF({sort_key('a')} < {sort_key('b')}, a, b) AS offer",
    )
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(offer, {sort_key('offer')}) AS label")
    )


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace the node ids in `column` with their labels, where available. `hot_keys` holds the high-degree nodes."""
    lookup = labels.selectExpr(f"node AS {column}", "label AS new_label")
    joined = salted_join(df, lookup, HotKeys((column,), hot_keys.shares), "left")
    return joined.withColumn(column, F.coalesce("new_label", column)).drop("new_label")
