"""Streaming jobs that maintain one current row per purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asknown.operators.compaction import to_sortable_struct, from_sortable_struct
from asknown.operators.facts import current_facts
from asknown.sources.schemas import FEED_TABLES, PURCHASES
from asknown.streaming.base import UpsertJob


class PurchaseState(UpsertJob):
    """Maintains the latest header and the event count for each purchase."""

    inputs = (PURCHASES,)
    key = ("purchase_id",)

    def rows(self) -> DataFrame:
        events = self.stream(PURCHASES).where("purchase_id IS NOT NULL")
        states = events.groupBy("purchase_id").agg(
            F.expr(f"max({to_sortable_struct(events, 'purchase_id')}) AS newest"),
            F.expr("count(*) AS events_seen"),
        )
        return states.selectExpr(
            *from_sortable_struct(events, "purchase_id", "newest"), "events_seen"
        )


class CurrentFacts(UpsertJob):
    """Maintains the current fact row for each purchase.

    The three streams are merged with a single aggregation instead of stream-stream joins. The state holds
    only three events per purchase, and a component is retained indefinitely while its header is missing.
    """

    inputs = tuple(FEED_TABLES.values())
    key = ("purchase_id",)

    def rows(self) -> DataFrame:
        return current_facts(self.feed_streams())
