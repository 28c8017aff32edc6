"""Streaming alerts for missing purchase components."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from asknown.functions.scalars import date_literal, labels_where
from asknown.operators.touched import get_first_ingestion_days
from asknown.rules import COMPONENT_LIMIT_DAYS
from asknown.sources.keyed_table import KeyedTable
from asknown.sources.schemas import (
    BIGINT,
    COMPONENTS,
    DATE,
    FEED_TABLES,
    TEXT,
    schema_of,
)
from asknown.streaming.base import StreamJob, append_batch, read_batches

_ALERT_SCHEMA = schema_of(
    purchase_id=BIGINT, component=TEXT, first_seen=DATE, deadline=DATE
)
_PENDING_PURCHASE_SCHEMA = schema_of(
    purchase_id=BIGINT, **dict.fromkeys(FEED_TABLES, DATE)
)


class MissingComponentAlerts(StreamJob):
    """Emits one alert per purchase and component that misses its deadline, measured from the first header.

    The feeds must advance together, in ingestion order. The clock is the latest ingestion day seen.
    The state store tracks each purchase's first ingestion day per feed. A small table holds incomplete
    purchases whose deadline has not passed, so only those are rechecked when the clock advances.
    """

    inputs = tuple(FEED_TABLES.values())

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "alerts": get_first_ingestion_days(self.feed_streams())
            .writeStream.outputMode("update")
            .foreachBatch(self._tick)
        }

    def result(self) -> DataFrame:
        return read_batches(self.spark, f"{self.folder}/alerts", _ALERT_SCHEMA)

    def _tick(self, updates: DataFrame, batch_id: int) -> None:
        pending_table = KeyedTable(
            self.spark,
            f"{self.folder}/waiting",
            _PENDING_PURCHASE_SCHEMA,
            ["purchase_id"],
        )
        # Even a replayed batch must be fully consumed for Spark to commit its state.
        updates = self.computed_once(updates)
        latest_day = updates.agg(F.max("last_day")).first()[0]
        if latest_day and pending_table.progress.get("batch") != batch_id:
            self._advance(pending_table, updates.drop("last_day"), latest_day, batch_id)

    def _advance(
        self,
        pending_table: KeyedTable,
        updates: DataFrame,
        latest_day: date,
        batch_id: int,
    ) -> None:
        previous_clock = date.fromisoformat(
            pending_table.progress.get("clock", date.min.isoformat())
        )
        clock = max(previous_clock, latest_day)
        missing_expr = labels_where(
            {
                component: f"nvl({component} > deadline, true)"
                for component in COMPONENTS
            }
        )
        # Deadlines that expired before this batch have already been processed.
        incomplete_purchases = (
            pending_table.read()
            .unionByName(updates.where("purchase_id IS NOT NULL"))
            .groupBy("purchase_id")
            .agg(*(F.min(feed).alias(feed) for feed in FEED_TABLES))
            .withColumn("deadline", F.date_add("purchase", COMPONENT_LIMIT_DAYS))
            .withColumn("lacking", F.expr(missing_expr))
            .where(
                f"deadline >= {date_literal(previous_clock)} AND array_size(lacking) > 0"
            )
        )
        is_overdue = f"deadline < {date_literal(clock)}"
        alerts = incomplete_purchases.where(is_overdue).selectExpr(
            "purchase_id",
            "explode(lacking) AS component",
            "purchase AS first_seen",
            "deadline",
        )
        append_batch(alerts, f"{self.folder}/alerts", batch_id)
        pending_table.replace(
            incomplete_purchases.where(f"NOT {is_overdue}"),
            {"batch": batch_id, "clock": clock.isoformat()},
        )
