"""History activity reports: change reasons, the backlog of incomplete purchases, and status transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from asknown.functions.scalars import MONEY_TOTAL, truncate_to_month, total
from asknown.operators.compaction import ingestion_day_window
from asknown.operators.snapshots import build_signed_movements
from asknown.rules import UNKNOWN_SUBSIDIARY
from asknown.sources.tables import union_all


def reason_counts(history: DataFrame) -> DataFrame:
    """Count versions and purchases by ingestion month, version type and change reason (NONE if there is none)."""
    exploded_reasons = history.selectExpr(
        f"{truncate_to_month('transaction_date')} AS ingestion_month",
        "version_type",
        "purchase_id",
        "explode_outer(array_distinct(array_compact(change_reason))) AS label",
    )
    return exploded_reasons.groupBy(
        "ingestion_month", "version_type", F.expr("coalesce(label, 'NONE') AS reason")
    ).agg(
        F.expr("count(*) AS versions"),
        F.expr("count(DISTINCT purchase_id) AS purchases"),
    )


def backlog_by_day(history: DataFrame) -> DataFrame:
    """Compute incomplete purchase counts and GMV with an unknown subsidiary as of each ingestion day."""
    is_unknown = f"subsidiary = '{UNKNOWN_SUBSIDIARY}'"
    count_conditions = {
        "purchases": "true",
        "missing_item": "array_contains(missing_components, 'product_item')",
        "missing_extra_info": "array_contains(missing_components, 'purchase_extra_info')",
        "unknown_purchases": is_unknown,
    }
    # Include every ingestion day, even if none of its rows took effect.
    ingestion_days = history.selectExpr("transaction_date AS moved_on", "0 AS sign")
    daily_deltas = (
        union_all([build_signed_movements(history), ingestion_days])
        .groupBy(F.expr("moved_on AS as_of"))
        .agg(
            *(
                F.expr(f"sum(IF({condition}, sign, 0)) AS {name}")
                for name, condition in count_conditions.items()
            ),
            F.expr(f"{total('moved_gmv', is_unknown)} AS unknown_gmv"),
        )
    )
    # The aggregation leaves one row per ingestion day, so an unpartitioned window is safe.
    cumulative_window = Window.orderBy("as_of")
    return daily_deltas.select(
        "as_of",
        *(F.sum(name).over(cumulative_window).alias(name) for name in count_conditions),
        F.sum("unknown_gmv")
        .over(cumulative_window)
        .cast(MONEY_TOTAL)
        .alias("unknown_gmv"),
    )


def summarize_status_transitions(history: DataFrame) -> DataFrame:
    """Count purchase status transitions, with the mean and maximum days spent in the previous status."""
    previous = F.lag(F.struct("purchase_status", "transaction_date")).over(
        ingestion_day_window("purchase_id")
    )
    status_starts = history.withColumn("previous", previous).where(
        "previous IS NULL OR NOT previous.purchase_status <=> purchase_status"
    )
    transitions = (
        status_starts.withColumn("previous", previous)
        .where("previous IS NOT NULL")
        .selectExpr(
            "purchase_id",
            "previous.purchase_status AS from_status",
            "purchase_status AS to_status",
            "datediff(transaction_date, previous.transaction_date) AS days",
        )
    )
    return transitions.groupBy("from_status", "to_status").agg(
        F.expr("count(*) AS transitions"),
        F.expr("count(DISTINCT purchase_id) AS purchases"),
        F.expr("avg(days) AS mean_days"),
        F.expr("max(days) AS max_days"),
    )
