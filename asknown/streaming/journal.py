"""A journal of the events that a stream must retain to recompute any purchase's versions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession

from asknown.operators.touched import item_holders, get_affected_events
from asknown.plans.state_table import StateTable
from asknown.rules import Rules
from asknown.session import run_concurrently
from asknown.sources.keyed_table import KeyedTable
from asknown.sources.layout import Layout
from asknown.sources.schemas import FEED_TABLES, ITEM_HOLDERS, ITEMS
from asknown.sources.tables import Feeds


class Journal:
    """Stores the latest event per key and ingestion day and, if items are shared, every item-purchase pair seen.

    The tables are bucketed by the lookup keys that batches use. Recording events is idempotent.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules, layout: Layout | None
    ) -> None:
        self._spark, self._rules = spark, rules
        self._keys = [
            rules.item_link if feed is ITEMS else "purchase_id"
            for feed in FEED_TABLES.values()
        ]
        self._feeds = [
            StateTable(spark, f"{folder}/{feed.name}", feed, key, layout, per_day=True)
            for feed, key in zip(FEED_TABLES.values(), self._keys)
        ]
        name, schema = ITEM_HOLDERS
        self._holders = KeyedTable(
            spark, f"{folder}/{name}", schema, schema.names, layout
        )

    def tables(self) -> list[KeyedTable]:
        return [*(feed.table for feed in self._feeds), self._holders]

    def bearing_on(self, new_events: Feeds) -> Feeds:
        """Return the recorded events for the purchases that `new_events` may affect."""
        recorded_events = Feeds(*(feed.events() for feed in self._feeds))
        return get_affected_events(
            recorded_events, self._holders.read(), new_events, self._rules
        )[1]

    def record(self, new_events: Feeds) -> None:
        keyed_events = (
            events.dropna(subset=key) for events, key in zip(new_events, self._keys)
        )
        merge_tasks = [
            partial(feed.merge, events)
            for feed, events in zip(self._feeds, keyed_events)
        ]
        if self._rules.shares_items:
            merge_tasks.append(
                partial(self._holders.upsert, item_holders(new_events.purchase))
            )
        run_concurrently(self._spark, *merge_tasks)
