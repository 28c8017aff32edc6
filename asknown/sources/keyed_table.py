"""A Parquet table that supports upserts and deletes by key."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from asknown.sources.files import CommitRecords, HadoopPath
from asknown.sources.layout import Layout
from asknown.sources.schemas import BOOLEAN, INT, schema_of
from asknown.sources.tables import group_copartitioned

_LAYER_PREFIX = "layer-"


class KeyedTable:
    """A merge-on-read table stored as layers of changed rows. Reads return the latest row for each key.

    Write cost scales with the size of the change rather than the table, and each write becomes visible
    atomically with its commit record. The record also stores the writer's `progress`, such as
    the last merged day, so that duplicate writes can be detected. Null is a valid key value.

    Layers are bucketed by the first key column, so reads need no shuffle. They accumulate
    until `compact` is called.

    An instance sees a snapshot of the table as of when it was opened, plus its own writes. `layout`
    only applies to new tables; existing tables keep their stored layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        layout: Layout | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self._commits = CommitRecords(spark, f"{path}/_commits")
        self._commit_number, record = self._commits.last()
        self._layout = (
            Layout(**record["layout"])
            if record
            else (layout or Layout()).sized_for(spark)
        )
        self._layers: list[str] = record.get("layers", [])
        self.progress: dict[str, Any] = record.get("progress", {})

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the current rows. The optional `key_filter` selects rows by key before the layers are merged."""
        df = self._read_layers(self._layers)
        return self._resolve(
            key_filter(df) if key_filter else df, is_layered=len(self._layers) > 1
        )

    def obsolete_folders(self) -> list[str]:
        """List unreferenced layer directories. They are safe to delete while no job is using the table."""
        all_layers = [
            name
            for name in HadoopPath(self.spark, self.path).children()
            if name.startswith(_LAYER_PREFIX)
        ]
        return [
            f"{self.path}/{name}"
            for name in sorted(all_layers)
            if name not in self._layers
        ]

    def upsert(
        self,
        changes_df: DataFrame,
        progress: dict[str, Any] | None = None,
        delete_where: str = "false",
    ) -> None:
        """Upsert rows, deleting the keys of those that match `delete_where`. Expects at most one row per key."""
        self._commit(self._as_layer(changes_df, delete_where), self._layers, progress)

    def compact(self) -> None:
        """Merge all layers into one. This rewrites the whole table, so it runs as a separate job."""
        if len(self._layers) > 1:
            self.replace(self.read(), self.progress)

    def replace(self, df: DataFrame, progress: dict[str, Any] | None = None) -> None:
        """Overwrite the entire table with `df`, which may be derived from the table itself."""
        self._commit(self._as_layer(df, "false"), [], progress)

    def _as_layer(self, df: DataFrame, delete_where: str) -> DataFrame:
        return df.selectExpr(
            *self.schema.names,
            f"{self._commit_number + 1} AS _commit",
            f"({delete_where}) IS TRUE AS _deleted",
        )

    def _read_layers(self, layers: list[str]) -> DataFrame:
        layer_schema = StructType(
            [*self.schema, *schema_of(_commit=INT, _deleted=BOOLEAN)]
        )
        return self._layout.read(
            self.spark,
            [f"{self.path}/{layer}" for layer in layers],
            layer_schema,
            self.key[0],
        )

    def _resolve(self, df: DataFrame, is_layered: bool) -> DataFrame:
        if is_layered:
            row_num = F.row_number().over(
                Window.partitionBy(*self.key).orderBy(F.desc("_commit"))
            )
            df = group_copartitioned(
                df,
                self.key[0],
                lambda layers_df: layers_df.withColumn("_age", row_num).where(
                    "_age = 1"
                ),
            )
        return df.where("NOT _deleted").selectExpr(*self.schema.names)

    def _commit(
        self,
        layer_df: DataFrame,
        retained_layers: list[str],
        progress: dict[str, Any] | None,
    ) -> None:
        layer_name = f"{_LAYER_PREFIX}{uuid.uuid4().hex}"
        self._layout.write(layer_df, f"{self.path}/{layer_name}", self.key[0])
        record = {
            "layers": [*retained_layers, layer_name],
            "layout": asdict(self._layout),
            "progress": progress or {},
        }
        self._commits.append(self._commit_number, record)
        self._commit_number += 1
        self._layers, self.progress = record["layers"], record["progress"]
