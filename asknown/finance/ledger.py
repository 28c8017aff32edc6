"""Reconciliation of GMV with the finance ledger. Rows with the same entry id are duplicates and count once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from asknown.functions.scalars import (
    MONEY_TOTAL,
    fields_differ,
    truncate_to_month,
    coalesce_zero,
    total,
)
from asknown.operators.compaction import ingestion_day_window
from asknown.operators.skew import HotKeys, salted_join
from asknown.operators.snapshots import (
    GMV_FIELDS,
    is_valid_on,
    latest_versions,
    build_signed_movements,
    validity_intervals,
)
from asknown.sources.tables import union_all


def find_reconciliation_breaks(history: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return purchases whose current GMV differs from the booked amount. Null purchase ids form one group."""
    current = latest_versions(history).selectExpr(
        "purchase_id", "gmv_amount", "true AS is_stored"
    )
    bookings = (
        _deduplicate_entries(ledger)
        .groupBy("purchase_id")
        .agg(F.expr("sum(amount) AS amount"), F.expr("count(*) AS n"))
    )
    gmv = coalesce_zero("gmv_amount")
    booked = coalesce_zero("amount", MONEY_TOTAL)
    comparison = current.join(bookings, "purchase_id", "full").selectExpr(
        "purchase_id",
        f"{gmv} AS gmv",
        f"{booked} AS booked",
        "nvl(n, 0) AS entries",
        f"CAST({gmv} - {booked} AS {MONEY_TOTAL}) AS difference",
        """CASE WHEN is_stored IS NULL THEN 'NOT_IN_HISTORY'
                WHEN n IS NULL THEN 'NOT_IN_LEDGER'
                ELSE 'AMOUNT_DIFFERS'
           END AS finding""",
    )
    return comparison.where("difference <> 0")


def entries_with_known_versions(history: DataFrame, ledger: DataFrame) -> DataFrame:
    """Join each entry to the version known on its posting date, and flag whether GMV has since been restated."""
    purchase_window = ingestion_day_window("purchase_id").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_restated = fields_differ("known", "current", GMV_FIELDS)
    versions = (
        validity_intervals(history)
        .withColumn("known", F.struct("version_number", *GMV_FIELDS))
        .withColumn("current", F.last("known").over(purchase_window))
        .selectExpr(
            "purchase_id",
            "known_from",
            "known_to",
            "known",
            f"{is_restated} AS restated_since",
        )
    )
    joined = salted_join(
        _deduplicate_entries(ledger),
        versions,
        HotKeys.of(ledger, "purchase_id"),
        "left",
        is_valid_on("posted_on"),
    )
    return joined.selectExpr(
        "entry_id",
        "purchase_id",
        "posted_on",
        "amount",
        "known.version_number AS known_version",
        "known.gmv_amount AS known_gmv",
        "known.subsidiary AS known_subsidiary",
        "restated_since",
    )


def monthly_balance(history: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compare the GMV recognised in each calendar month with the ledger amounts posted in that month.

    Ledger postings lag, so individual months differ. `open_balance` is the cumulative amount not booked
    by month end; a balance that keeps growing suggests missing bookings rather than late ones.
    """
    amounts = union_all(
        [
            build_signed_movements(history).selectExpr("moved_on AS day", "moved_gmv"),
            _deduplicate_entries(ledger).selectExpr("posted_on AS day", "amount"),
        ]
    )
    monthly_totals = amounts.groupBy(
        F.expr(f"{truncate_to_month('day')} AS month")
    ).agg(
        F.expr(f"{total('moved_gmv')} AS recognised"),
        F.expr(f"{total('amount')} AS booked"),
    )
    difference = F.expr("recognised - booked")
    return monthly_totals.withColumns(
        {
            "difference": difference.cast(MONEY_TOTAL),
            "open_balance": F.sum(difference)
            .over(Window.orderBy("month"))
            .cast(MONEY_TOTAL),
        }
    )


def _deduplicate_entries(ledger: DataFrame) -> DataFrame:
    return ledger.select("entry_id", "purchase_id", "posted_on", "amount").distinct()
