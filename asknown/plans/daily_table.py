"""An incrementally refreshed aggregate table of daily GMV by subsidiary."""

from __future__ import annotations

from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from asknown.functions.scalars import date_literal, fields_differ, total
from asknown.operators.skew import KeySet
from asknown.operators.snapshots import GMV_FIELDS, get_cutoff_and_current_versions
from asknown.sources.keyed_table import KeyedTable
from asknown.sources.layout import Layout
from asknown.sources.schemas import BIGINT, DATE, TEXT, schema_of
from asknown.sources.tables import ingested, union_all

_GROUP_KEY = ("date", "subsidiary")

# `valued` counts the purchases with a non-null amount. Without it, a group with zero GMV and a group
# with unknown GMV would be indistinguishable after a retraction.
_STORED_SCHEMA = schema_of(
    date=DATE,
    subsidiary=TEXT,
    amount=DecimalType(28, 2),
    valued=BIGINT,
    purchases=BIGINT,
)


class DailyGmvTable:
    """GMV and purchase counts per business day and subsidiary. A refresh upserts only the affected groups."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        # One bucket is enough: the table has a few rows per calendar day, regardless of data volume.
        self.table = KeyedTable(
            spark, path, _STORED_SCHEMA, _GROUP_KEY, Layout(buckets=1)
        )

    @property
    def progress(self) -> dict[str, Any]:
        return self.table.progress

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            *_GROUP_KEY, "IF(valued > 0, amount, NULL) AS gmv", "purchases"
        )

    def merge(self, history: DataFrame, last_day: date | None = None) -> DataFrame:
        """Merge the versions ingested since the last merge, up to `last_day`, and return the change set.

        Merged days are never reprocessed. If any of them is replayed, build a new table.
        """
        before_df = self.read()
        merged_through = date.fromisoformat(
            self.progress.get("merged_through", date.min.isoformat())
        )
        history = ingested(history, last_day=last_day)
        new_versions = history.where(
            f"transaction_date > {date_literal(merged_through)}"
        )
        last_day = last_day or new_versions.agg(F.max("transaction_date")).first()[0]
        if last_day and last_day > merged_through:
            if self.progress:
                history = KeySet.of("purchase_id", new_versions).select(history)
            self.apply(
                get_cutoff_and_current_versions(history, merged_through, *GMV_FIELDS),
                {"merged_through": last_day.isoformat()},
            )
        return _build_change_set(before_df, self.read())

    def apply(self, changes: DataFrame, progress: dict[str, Any]) -> None:
        """Update the aggregates by retracting each purchase's `before` row, if not null, and adding its `after` row."""
        signed_rows = changes.where(
            fields_differ("before", "after", GMV_FIELDS)
        ).selectExpr(
            "inline(array(struct(before AS row, -1 AS sign), struct(after AS row, 1 AS sign)))"
        )
        deltas = signed_rows.where("row.gmv_date IS NOT NULL").selectExpr(
            "row.gmv_date AS date",
            "row.subsidiary",
            "IF(sign > 0, row.gmv_amount, -row.gmv_amount) AS amount",
            "IF(row.gmv_amount IS NULL, 0, sign) AS valued",
            "sign AS purchases",
            "true AS is_posting",
        )
        totals = (
            union_all([self.table.read(), deltas])
            .groupBy(*_GROUP_KEY)
            .agg(
                F.expr(f"{total('amount')} AS amount"),
                F.expr("sum(valued) AS valued"),
                F.expr("sum(purchases) AS purchases"),
                F.expr("bool_or(is_posting) AS is_affected"),
            )
        )
        self.table.upsert(
            totals.where("is_affected"), progress, delete_where="purchases = 0"
        )


def _build_change_set(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Diff two snapshots. Rows are paired by grouping because an equi-join would not match null subsidiaries."""
    combined_df = union_all(
        [
            before_df.selectExpr(*_GROUP_KEY, "struct(gmv, purchases) AS before"),
            after_df.selectExpr(*_GROUP_KEY, "struct(gmv, purchases) AS after"),
        ]
    )
    paired_df = combined_df.groupBy(*_GROUP_KEY).agg(
        F.expr("max(before) AS before"), F.expr("max(after) AS after")
    )
    return paired_df.where("NOT before <=> after").selectExpr(
        *_GROUP_KEY,
        "CASE WHEN before IS NULL THEN 'INSERT' WHEN after IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS merge_action",
        "before.gmv AS gmv_before",
        "after.gmv AS gmv_after",
        "before.purchases AS purchases_before",
        "after.purchases AS purchases_after",
    )
