"""Partition events by key once, so that all keyed steps of a load reuse the same shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asknown.operators.compaction import to_sortable_struct, from_sortable_struct
from asknown.operators.skew import HotKeys
from asknown.rules import Rules
from asknown.session import run_concurrently
from asknown.sources.tables import Feeds


@contextmanager
def gathered(feeds: Feeds, rules: Rules, buckets: int) -> Iterator[Feeds]:
    """Yield the feeds cached and partitioned by key like bucketed tables. Hot keys keep only their latest event per day.

    All jobs in the `with` block share one shuffle per feed. Partitions that don't fit in memory are reread from
    the shuffle files rather than written to disk again, and partitions lost by an executor are recomputed.
    """
    keys = ("purchase_id", rules.item_link, "purchase_id")
    partition_jobs = (
        partial(in_buckets, events, key, buckets) for events, key in zip(feeds, keys)
    )
    partitioned_feeds = Feeds(
        *run_concurrently(feeds.purchase.sparkSession, *partition_jobs)
    )
    try:
        yield partitioned_feeds.each(
            lambda events: events.persist(StorageLevel.MEMORY_ONLY)
        )
    finally:
        for events in partitioned_feeds:
            events.unpersist()


def in_buckets(events: DataFrame, key: str, buckets: int) -> DataFrame:
    """Deduplicate hot keys and repartition one feed as `gathered` does, but uncached, for a single job."""
    if hot_keys := HotKeys.of(events, key):
        daily_groups = events.where(hot_keys.matches()).groupBy(key, "transaction_date")
        daily_latest = daily_groups.agg(
            F.expr(f"max({to_sortable_struct(events, key)}) AS newest")
        ).selectExpr(*from_sortable_struct(events, key, "newest"))
        events = events.where(~hot_keys.matches()).union(daily_latest)
    # Events with the same key are similar, so sorting them together improves shuffle compression.
    return events.sortWithinPartitions(key).repartition(buckets, key)
