"""Persisted warehouse state that lets incremental loads avoid scanning historical events and versions."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from asknown.days import ONE_DAY
from asknown.operators.compaction import get_latest_events
from asknown.operators.gathering import in_buckets
from asknown.operators.snapshots import latest_versions
from asknown.operators.touched import item_holders
from asknown.operators.versions import CONTENT_FIELDS
from asknown.plans.progress import StateLayer
from asknown.rules import Rules
from asknown.session import run_concurrently
from asknown.sources.day_table import DayTable
from asknown.sources.layout import Layout
from asknown.sources.schemas import FEED_TABLES, HISTORY, ITEM_HOLDERS, ITEMS, Table
from asknown.sources.tables import Feeds, table_path

STATE_FOLDER = "state"

# The columns of a purchase's latest version that a load needs to build the next one.
# The payload hash is omitted: it is larger than all of them combined and can be derived from the content fields.
_VERSION_STATE_COLUMNS = (
    "purchase_id",
    "version_number",
    "transaction_date",
    "missing_components",
)
_LATEST_VERSIONS = Table(
    "latest_versions",
    StructType(
        [HISTORY.schema[name] for name in _VERSION_STATE_COLUMNS + CONTENT_FIELDS]
    ),
)


@dataclass(frozen=True)
class StateSnapshot:
    """End-of-day state. A key may have superseded rows in addition to its latest event or version."""

    events: Feeds
    holders: DataFrame
    versions: DataFrame


@dataclass(frozen=True)
class FeedState:
    """Reads and writes state layers. The progress record determines which layers are active.

    Each load adds one layer covering only the affected keys: each feed's latest event, each purchase's latest
    version and, if items are shared, the item-to-purchase mapping. Every table is bucketed by its lookup key.
    Each layer is also a checkpoint that a replay can start from.
    """

    spark: SparkSession
    root: str
    rules: Rules
    layout: Layout
    history: DayTable

    def newest(self, events: Feeds) -> Feeds:
        return Feeds(
            *(
                get_latest_events(df, self._key(table))
                for df, table in zip(events, FEED_TABLES.values())
            )
        )

    def read(self, layers: Sequence[StateLayer]) -> StateSnapshot:
        return StateSnapshot(
            Feeds(*(self._read(layers, table) for table in FEED_TABLES.values())),
            self._read(layers if self.rules.shares_items else (), ITEM_HOLDERS),
            self._read(layers, _LATEST_VERSIONS),
        )

    def as_of(
        self, layers: Sequence[StateLayer], feeds: Feeds, day: date
    ) -> StateSnapshot:
        """Return the state as of the end of `day`. Feeds and history are read only for days after the last usable layer."""
        base_layers, first_uncovered_day = split_layers_at(layers, day)
        base_state = self.read(base_layers)
        new_events = feeds.ingested(first_uncovered_day, day)
        new_versions = self.history.read(first_uncovered_day, day).select(
            *_LATEST_VERSIONS.schema.names
        )
        item_purchase_pairs = base_state.holders.union(
            item_holders(new_events.purchase)
        )
        return StateSnapshot(
            base_state.events.union(new_events),
            item_purchase_pairs,
            base_state.versions.union(new_versions),
        )

    def rewind(
        self, layers: Sequence[StateLayer], feeds: Feeds, day: date
    ) -> tuple[StateLayer, ...]:
        """Return layers holding the state as of the end of `day`, writing a new layer for any uncovered days."""
        base_layers, first_uncovered_day = split_layers_at(layers, day)
        if first_uncovered_day and first_uncovered_day > day:
            return base_layers
        events = feeds.ingested(first_uncovered_day, day)
        versions = self.history.read(first_uncovered_day, day)
        return (*base_layers, self._write_layer(events, versions, day))

    def fold(
        self, layers: Sequence[StateLayer], feeds: Feeds, day: date
    ) -> tuple[StateLayer, ...]:
        """Compact the state through the end of `day` into a single layer, and return it with any later layers."""
        snapshot = self.as_of(layers, feeds, day)
        compacted_layer = self._write_layer(snapshot.events, snapshot.versions, day)
        return (compacted_layer, *(layer for layer in layers if layer.through > day))

    def write_events(self, folder: str, events: Feeds) -> None:
        """Write a new layer's latest events and, if items are shared, its item-to-purchase mapping."""
        latest_events = self.newest(events)
        tables = list(zip(FEED_TABLES.values(), latest_events))
        if self.rules.shares_items:
            tables.append((ITEM_HOLDERS, item_holders(latest_events.purchase)))
        run_concurrently(
            self.spark,
            *(partial(self._write, df, folder, table) for table, df in tables),
        )

    def write_versions(self, folder: str, versions: DataFrame) -> None:
        """Write each purchase's latest version to a new layer, given the versions in the layer's date range."""
        self._write(latest_versions(versions), folder, _LATEST_VERSIONS)

    def _write_layer(
        self, events: Feeds, versions: DataFrame, through: date
    ) -> StateLayer:
        """Write a complete layer. Rows are bucketed before deduplication to avoid a second shuffle."""
        folder = new_layer_folder()
        buckets = self.layout.buckets
        keys = map(self._key, FEED_TABLES.values())
        events = Feeds(
            *run_concurrently(
                self.spark,
                *(
                    partial(in_buckets, *df_and_key, buckets)
                    for df_and_key in zip(events, keys)
                ),
            )
        )
        versions = versions.select(*_LATEST_VERSIONS.schema.names)
        versions = versions.sortWithinPartitions("purchase_id").repartition(
            buckets, "purchase_id"
        )
        writes = partial(self.write_events, folder, events), partial(
            self.write_versions, folder, versions
        )
        run_concurrently(self.spark, *writes)
        return StateLayer(folder, through)

    def _write(self, df: DataFrame, folder: str, table: Table) -> None:
        self.layout.write(
            df.selectExpr(*table.schema.names),
            self._path(folder, table),
            self._key(table),
        )

    def _read(self, layers: Sequence[StateLayer], table: Table) -> DataFrame:
        paths = [self._path(layer.folder, table) for layer in layers]
        return self.layout.read(self.spark, paths, table.schema, self._key(table))

    def _key(self, table: Table) -> str:
        return self.rules.item_link if table in (ITEMS, ITEM_HOLDERS) else "purchase_id"

    def _path(self, folder: str, table: Table) -> str:
        return table_path(f"{self.root}/{folder}", table, self.layout.file_format)


def new_layer_folder() -> str:
    return f"{STATE_FOLDER}/{uuid.uuid4().hex}"


def split_layers_at(
    layers: Sequence[StateLayer], day: date
) -> tuple[tuple[StateLayer, ...], date | None]:
    """Return the layers ending on or before `day` and the first day they don't cover (None if no layer qualifies)."""
    base_layers = tuple(layer for layer in layers if layer.through <= day)
    return base_layers, base_layers[-1].through + ONE_DAY if base_layers else None
