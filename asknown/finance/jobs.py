"""Reconciliation jobs that run on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from asknown.finance import costs, items, ledger
from asknown.sources.schemas import COSTS, ITEMS, LEDGER, PURCHASES
from asknown.sources.tables import Feeds, read_history, read_table


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases whose amounts differ between the stored history and the ledger.

    The differences sum to the gap between total GMV and total bookings. Each is classified as missing from
    the history, missing from the ledger, or an amount mismatch.
    """
    return ledger.find_reconciliation_breaks(
        read_history(spark, data_dir), read_table(spark, data_dir, LEDGER)
    )


def ledger_entries_asof_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ledger entry to the stored version of its purchase as of the posting date.

    This distinguishes incorrect bookings from those that were correct when posted but later superseded by a
    restatement.
    """
    return ledger.entries_with_known_versions(
        read_history(spark, data_dir), read_table(spark, data_dir, LEDGER)
    )


def ledger_monthly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-end balance of GMV in the stored history that was not yet booked in the ledger."""
    return ledger.monthly_balance(
        read_history(spark, data_dir), read_table(spark, data_dir, LEDGER)
    )


def net_gmv_after_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly GMV from the feeds, net of tax and instalment fees.

    Also reports the number of purchases whose costs have not arrived yet, since they overstate net GMV.
    """
    return costs.net_gmv(
        Feeds.read(spark, data_dir), read_table(spark, data_dir, COSTS)
    )


def cost_events_asof_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cost event to the state of its purchase as of the event time.

    This reveals costs that were charged before a purchase was paid or after it was cancelled.
    """
    return costs.costs_with_headers(
        read_table(spark, data_dir, COSTS), read_table(spark, data_dir, PURCHASES)
    )


def header_item_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases whose header total and item value differ.

    GMV is derived from the item, so the header total serves as an independent check.
    """
    return items.header_mismatches(
        read_table(spark, data_dir, PURCHASES), read_table(spark, data_dir, ITEMS)
    )


def item_link_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases whose GMV depends on the item join key.

    Review these before changing a warehouse's `item_link` rule.
    """
    return items.link_disagreements(
        read_table(spark, data_dir, PURCHASES), read_table(spark, data_dir, ITEMS)
    )
