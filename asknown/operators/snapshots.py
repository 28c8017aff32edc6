"""Point-in-time queries on a version history, by ingestion time.

A purchase's version as of a day is the row with the highest version number among those ingested by then,
with ties broken by the latest ingestion day. Versions are always selected before other filters are
applied, so that a filter cannot expose a superseded version.

A history has at most one row per purchase and day, so every window here is bounded by the number of days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from asknown.functions.scalars import date_literal
from asknown.operators.compaction import ingestion_day_window, cumulative_day_window
from asknown.sources.tables import ingested

# The columns that determine a purchase's GMV amount and the date and subsidiary it is attributed to.
GMV_FIELDS = ("gmv_amount", "gmv_date", "subsidiary")


def version_window() -> WindowSpec:
    """Return a window over each purchase's rows, ordered from its first version to its current one."""
    return Window.partitionBy("purchase_id").orderBy(
        "version_number", "transaction_date"
    )


def sortable_version_struct(*columns: str) -> str:
    """Return a SQL expression that packs `columns` into a struct whose `max` is the purchase's current version."""
    return f"struct(version_number, transaction_date, {', '.join(columns)})"


def latest_versions(history: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return each purchase's latest version, optionally as of a given ingestion day."""
    latest_first = Window.partitionBy("purchase_id").orderBy(
        F.desc("version_number"), F.desc("transaction_date")
    )
    history_as_of = ingested(history, last_day=as_of)
    return (
        history_as_of.withColumn("_age", F.row_number().over(latest_first))
        .where("_age = 1")
        .drop("_age")
    )


def get_cutoff_and_current_versions(
    history: DataFrame, cutoff: date, *columns: str
) -> DataFrame:
    """Return the structs `before` (version as of the cutoff, or null) and `after` (current version) per purchase."""
    version_struct = sortable_version_struct(*columns)
    return history.groupBy("purchase_id").agg(
        F.expr(
            f"max(IF(transaction_date <= {date_literal(cutoff)}, {version_struct}, NULL)) AS before"
        ),
        F.expr(f"max({version_struct}) AS after"),
    )


def validity_intervals(history: DataFrame) -> DataFrame:
    """Return each version that was ever current, with its validity interval [`known_from`, `known_to`).

    `known_to` is null for the current version.
    """
    with_max_version = history.withColumn(
        "_highest", F.max("version_number").over(cumulative_day_window("purchase_id"))
    )
    effective = with_max_version.where("version_number = _highest").drop("_highest")
    return effective.withColumns(
        {
            "known_from": F.col("transaction_date"),
            "known_to": F.lead("transaction_date").over(
                ingestion_day_window("purchase_id")
            ),
        }
    )


def is_valid_on(day: str) -> str:
    """Return a SQL predicate that checks whether a validity interval contains `day`."""
    return f"(known_from <= {day} AND (known_to IS NULL OR {day} < known_to))"


def build_signed_movements(history: DataFrame) -> DataFrame:
    """Emit each version with `sign` 1 on the day (`moved_on`) it became current, and -1 on the day it was superseded.

    The signed sum of a measure up to a day is its total as of that day. Totals for all days thus take one
    pass and a running sum over the aggregates, instead of one snapshot of the history per day.
    `moved_gmv` is the signed GMV amount.
    """
    signed_endpoints = "inline(array(struct(known_from AS moved_on, 1 AS sign), struct(known_to AS moved_on, -1 AS sign)))"
    movements = (
        validity_intervals(history)
        .selectExpr("*", signed_endpoints)
        .where("moved_on IS NOT NULL")
    )
    return movements.withColumn(
        "moved_gmv", F.expr("IF(sign > 0, gmv_amount, -gmv_amount)")
    )
