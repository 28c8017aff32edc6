"""Current and point-in-time GMV totals. Subsidiaries are always grouped by exact string value."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from asknown.functions.scalars import (
    MONEY_TOTAL,
    date_literal,
    truncate_to_month,
    total,
)
from asknown.operators.snapshots import is_valid_on, latest_versions, validity_intervals

# Predicate for the current rows that contribute to GMV.
IS_COUNTED = "is_gmv_eligible AND gmv_date IS NOT NULL"


def compute_month_gmv_at_cutoffs(
    history: DataFrame, month: date, cutoffs: Sequence[date]
) -> DataFrame:
    """Compute a business month's daily GMV by subsidiary as of each cutoff, in one pass over the history."""
    cutoff_literals = ", ".join(date_literal(cutoff) for cutoff in sorted(set(cutoffs)))
    month_versions = validity_intervals(history).where(
        f"{truncate_to_month('gmv_date')} = {date_literal(month.replace(day=1))}"
    )
    return (
        month_versions.withColumn(
            "as_of", F.expr(f"explode(CAST(array({cutoff_literals}) AS array<date>))")
        )
        .where(is_valid_on("as_of"))
        .groupBy("as_of", F.expr("gmv_date AS date"), "subsidiary")
        .agg(F.expr("sum(gmv_amount) AS gmv"), F.expr("count(*) AS purchases"))
    )


def overall_totals(history: DataFrame) -> DataFrame:
    """Sum current GMV over all purchases and over eligible purchases. The totals match in a valid history."""
    return latest_versions(history).selectExpr(
        "count(*) AS purchases",
        f"{total('gmv_amount')} AS gmv",
        f"count_if({IS_COUNTED}) AS eligible_purchases",
        f"{total('gmv_amount', IS_COUNTED)} AS eligible_gmv",
    )


def rolling_totals(history: DataFrame) -> DataFrame:
    """Compute current daily GMV by subsidiary, with rolling 7-day and month-to-date sums and GMV a week earlier."""
    dated_versions = latest_versions(history).where("gmv_date IS NOT NULL")
    daily_gmv = dated_versions.groupBy(F.expr("gmv_date AS date"), "subsidiary").agg(
        F.expr(f"{total('gmv_amount')} AS gmv")
    )

    def sum_over_range(
        start_offset: int, end_offset: int, *partition_cols: Column
    ) -> Column:
        date_window = Window.partitionBy("subsidiary", *partition_cols).orderBy(
            F.unix_date("date")
        )
        return F.coalesce(
            F.sum("gmv").over(date_window.rangeBetween(start_offset, end_offset)),
            F.lit(0),
        ).cast(MONEY_TOTAL)

    return daily_gmv.withColumns(
        {
            "gmv_7d": sum_over_range(-6, 0),
            "gmv_month_to_date": sum_over_range(
                Window.unboundedPreceding, 0, F.expr(truncate_to_month("date"))
            ),
            "gmv_week_before": sum_over_range(-7, -7),
        }
    )


def metric_cube(history: DataFrame) -> DataFrame:
    """Build a cube of current GMV metrics over month, subsidiary and producer.

    `grain` is a bitmask of the rolled-up dimensions (4, 2 and 1), which distinguishes subtotals from stored nulls.
    """
    eligible = (
        latest_versions(history)
        .where(IS_COUNTED)
        .withColumn("gmv_month", F.expr(truncate_to_month("gmv_date")))
    )
    cube = eligible.cube("gmv_month", "subsidiary", "producer_id").agg(
        F.expr("CAST(grouping_id() AS int) AS grain"),
        F.expr(f"{total('gmv_amount')} AS gmv"),
        F.expr("coalesce(sum(item_quantity), 0) AS units"),
        F.expr("count(*) AS purchases"),
        F.expr("count(DISTINCT buyer_id) AS buyers"),
    )
    return cube.selectExpr(
        "grain", "* EXCEPT (grain)", "double(gmv) / purchases AS average_ticket"
    )
