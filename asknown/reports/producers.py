"""Producer reports. Data can be heavily skewed, so these avoid sending all of a producer's rows to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from asknown.functions.scalars import (
    MONEY_TOTAL,
    is_one_of,
    truncate_to_month,
    coalesce_zero,
)
from asknown.operators.compaction import get_latest_events
from asknown.operators.running import OrderedBlocks
from asknown.operators.snapshots import is_valid_on, validity_intervals
from asknown.rules import CANCELLED_STATUSES
from asknown.sources.tables import materialize


def rank_top_producers_by_month(history: DataFrame, top_n: int) -> DataFrame:
    """Return each month's top producers by current GMV, with their GMV and rank as of that month's end.

    Only the top producers are ranked. Each one's month-end rank is one plus the number of
    producers that outranked it, which avoids ranking all producers.
    """
    amount = coalesce_zero("gmv_amount")
    totals = materialize(
        validity_intervals(history)
        .where("producer_id IS NOT NULL AND gmv_date IS NOT NULL")
        .groupBy(F.expr(f"{truncate_to_month('gmv_date')} AS gmv_month"), "producer_id")
        .agg(
            F.expr(f"sum(IF(known_to IS NULL, {amount}, NULL)) AS gmv"),
            F.expr(
                f"sum(IF({is_valid_on('last_day(gmv_date)')}, {amount}, NULL)) AS gmv_at_close"
            ),
        )
    )
    rank_window = Window.partitionBy("gmv_month").orderBy(F.desc("gmv"), "producer_id")
    ranked = totals.where("gmv IS NOT NULL").withColumn(
        "place", F.row_number().over(rank_window)
    )
    # Small enough to broadcast: at most `top_n` rows per calendar month.
    top_producers = F.broadcast(ranked.where(F.col("place") <= top_n))
    totals_at_close = totals.selectExpr(
        "gmv_month", "producer_id AS rival_id", "gmv_at_close AS rival_gmv"
    )
    outranks_at_close = "rival_gmv > gmv_at_close OR (rival_gmv = gmv_at_close AND rival_id < producer_id)"
    return (
        totals_at_close.join(top_producers, "gmv_month")
        .groupBy("gmv_month", "place", "producer_id", "gmv", "gmv_at_close")
        .agg(
            F.expr(
                f"IF(gmv_at_close IS NULL, NULL, CAST(1 + count_if({outranks_at_close}) AS int)) AS place_at_close"
            )
        )
    )


def build_producer_statements(facts: DataFrame) -> DataFrame:
    """List each producer's eligible purchases with line numbers and a running GMV total, in GMV date order."""
    columns = ["purchase_id", "producer_id", "gmv_date", "gmv_amount"]
    eligible = facts.where("is_gmv_eligible AND producer_id IS NOT NULL").select(
        *columns
    )
    ordered_blocks = OrderedBlocks.of_even_size(
        eligible, group=["producer_id"], order=["gmv_date", "purchase_id"]
    )
    statement_lines = ordered_blocks.running_sum(
        {"line_number": "1", "running_gmv": "gmv_amount"}
    )
    return statement_lines.selectExpr(
        *columns, "line_number", f"CAST(running_gmv AS {MONEY_TOTAL}) AS running_gmv"
    )


def order_outcomes(purchase_events: DataFrame) -> DataFrame:
    """Count releases (total and within 7 days), abandonments and reversals per producer and order month."""
    purchases = get_latest_events(purchase_events.where("purchase_id IS NOT NULL"))
    is_cancelled = is_one_of("purchase_status", CANCELLED_STATUSES)
    outcomes = purchases.groupBy(
        "producer_id", F.expr(f"{truncate_to_month('order_date')} AS order_month")
    ).agg(
        F.expr("count(*) AS purchases"),
        F.expr("count(release_date) AS released"),
        F.expr(
            "count_if(datediff(release_date, order_date) BETWEEN 0 AND 7) AS released_in_7d"
        ),
        F.expr(f"count_if({is_cancelled} AND release_date IS NULL) AS abandoned"),
        F.expr(f"count_if({is_cancelled} AND release_date IS NOT NULL) AS reversed"),
    )
    return outcomes.withColumn(
        "reversal_rate", F.expr("try_divide(reversed, released)")
    )
