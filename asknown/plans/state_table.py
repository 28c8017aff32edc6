"""A standalone state table for one feed, updated incrementally by merging in new events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from asknown.operators.compaction import to_sortable_struct, from_sortable_struct
from asknown.operators.skew import KeySet
from asknown.sources.keyed_table import KeyedTable
from asknown.sources.layout import Layout
from asknown.sources.schemas import INT, TEXT, Table, schema_of
from asknown.sources.tables import group_copartitioned, union_all


class StateTable:
    """A feed's latest event per key or, with `per_day`, per key and ingestion day. Null is treated as a valid key.

    A merge reads only the stored state and the incoming events, and upserts only the changed rows.
    Merges are atomic and idempotent, and events may be merged in any order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        feed: Table,
        key: str = "purchase_id",
        layout: Layout | None = None,
        per_day: bool = False,
    ) -> None:
        self._key = key
        self._columns = feed.schema.names
        schema = StructType(
            [*feed.schema, *schema_of(merge_number=INT, merge_action=TEXT)]
        )
        self.table = KeyedTable(
            spark, path, schema, [key, "transaction_date"] if per_day else [key], layout
        )

    def read(self) -> DataFrame:
        """Return the state with each row's action in the last merge: INSERTED, UPDATED or KEPT."""
        action_expr = (
            f"IF(merge_number = {self._merges}, merge_action, 'KEPT') AS merge_action"
        )
        return self.table.read().selectExpr(*self._columns, action_expr)

    def events(self) -> DataFrame:
        """Return the state with only the feed's columns."""
        return self.table.read().selectExpr(*self._columns)

    def merge(self, events: DataFrame) -> None:
        key = self._key
        events = events.selectExpr(*self._columns)
        existing_df = self._stored_rivals(events)

        event_struct = to_sortable_struct(events, key)
        keys = self.table.key
        candidates = [
            existing_df.selectExpr(*keys, f"{event_struct} AS held"),
            events.selectExpr(*keys, f"{event_struct} AS offered"),
        ]
        agg_exprs = F.expr("max(held) AS held"), F.expr("max(offered) AS offered")
        latest_df = group_copartitioned(
            union_all(candidates), key, lambda df: df.groupBy(*keys).agg(*agg_exprs)
        )
        upserts = latest_df.where("held IS NULL OR offered > held").selectExpr(
            *from_sortable_struct(events, key, "offered"),
            f"{self._merges + 1} AS merge_number",
            "IF(held IS NULL, 'INSERTED', 'UPDATED') AS merge_action",
        )
        self.table.upsert(upserts, {"merges": self._merges + 1})

    def _stored_rivals(self, events: DataFrame) -> DataFrame:
        """Return the stored rows that the events could replace. Null-key rows are always read, as a join can't match them."""
        if not self._merges:
            return self.table.read()
        incoming_keys = KeySet.of(self._key, events)
        return self.table.read(
            lambda df: incoming_keys.select(df).union(df.where(f"{self._key} IS NULL"))
        )

    @property
    def _merges(self) -> int:
        return self.table.progress.get("merges", 0)
