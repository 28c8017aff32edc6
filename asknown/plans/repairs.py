"""Repairing a history after the feeds of a closed day turn out to be wrong."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asknown.days import ONE_DAY
from asknown.functions.scalars import date_literal
from asknown.operators.comparison import diff_histories
from asknown.operators.facts import current_facts
from asknown.operators.snapshots import latest_versions
from asknown.operators.versions import (
    changes_to_versions,
    find_corrections,
    with_audit_timestamps,
    version_history,
)
from asknown.plans.warehouse import Warehouse, get_history_table
from asknown.rules import DEFAULT_RULES, Rules
from asknown.session import passing_scratch, run_concurrently
from asknown.sources.files import claim_folder
from asknown.sources.schemas import FEED_TABLES
from asknown.sources.tables import Feeds, materialize_compact, materialize, union_all

_ADOPTED_HISTORY_PURPOSE = "an adopted history"


def detect_drift(warehouse: Warehouse, feeds: Feeds) -> DataFrame:
    """What replaying all loaded days would remove, add or change. Nothing is written.

    Each day is replayed under its own rules, so the result is empty while the feeds are those that the
    warehouse was loaded with. Otherwise its earliest day is the one to replay from.
    """
    loaded = feeds.ingested(last_day=warehouse.progress().loaded_through or date.min)
    return diff_histories(warehouse.history(), version_history(loaded, warehouse.rules))


def repair_from(warehouse: Warehouse, feeds: Feeds, day: date) -> DataFrame:
    """Replay the corrected feeds from a day on, and return the versions that this removed, added or changed.

    The affected partitions are copied first, because the replay overwrites them.
    """
    snapshot = materialize_compact(warehouse.history(first_day=day))
    warehouse.replay_from(feeds, day)
    return diff_histories(snapshot, warehouse.history(first_day=day))


def withdraw_day(warehouse: Warehouse, feeds: Feeds, day: date) -> DataFrame:
    """Repair the history as if nothing had been ingested on a day. The feeds themselves are not changed."""
    return repair_from(
        warehouse,
        feeds.each(lambda rows: rows.where(f"transaction_date <> {date_literal(day)}")),
        day,
    )


def recover(warehouse: Warehouse, feeds: Feeds) -> DataFrame:
    """Replay from the first closed day whose feeds have gained or lost rows, if any, and load the new days.

    Returns a row for each day in the log: whether it was KEPT, REPLAYED or NEW, and its events and versions
    before and after. The versions are counted in the stored history.
    """
    closed_through = warehouse.progress().loaded_through or date.min
    before = materialize(_compute_daily_totals(warehouse, "before", closed_through))
    changed_day = warehouse.first_changed_day(feeds)
    if changed_day:
        warehouse.replay_from(feeds, changed_day)
    else:
        warehouse.catch_up(feeds)
    days = (
        _compute_daily_totals(warehouse, "after")
        .join(before, "batch_date", "left")
        .fillna(0)
    )
    return days.selectExpr(
        "batch_date",
        f"""CASE WHEN batch_date > {date_literal(closed_through)} THEN 'NEW'
                 WHEN batch_date >= {date_literal(changed_day or date.max)} THEN 'REPLAYED'
                 ELSE 'KEPT'
            END AS action""",
        *(
            f"{figure}_{moment}"
            for figure in ("events", "versions")
            for moment in ("before", "after")
        ),
    )


def adopt_history(stored: DataFrame, folder: str) -> None:
    """Take over a history that was loaded elsewhere, unchanged, as the table `history` of a new folder."""
    claim_folder(stored.sparkSession, folder, _ADOPTED_HISTORY_PURPOSE)
    table = get_history_table(stored.sparkSession, folder)
    if table.days():
        raise ValueError(f"{folder} already holds a history")
    table.replace(stored)


def correct_forward(
    folder: str, feeds: Feeds, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Bring an adopted history in line with the feeds by appending versions, and return these as stored.

    They are filed under the day after the last one in the history or the feeds, so no earlier answer changes.
    The current rows of purchases that the feeds no longer know go to the table `for_review`.
    """
    spark = feeds.purchase.sparkSession
    claim_folder(spark, folder, _ADOPTED_HISTORY_PURPOSE)
    table = get_history_table(spark, folder)
    history = table.read()
    days = union_all(rows.select("transaction_date") for rows in (history, *feeds))
    last_day = days.agg(F.max("transaction_date")).first()[0]
    if last_day is None:
        return history
    day = last_day + ONE_DAY
    with passing_scratch(spark):
        current = materialize(latest_versions(history))
        corrections = find_corrections(current_facts(feeds, rules), current, day)
        unsupported = current.join(
            feeds.purchase.select("purchase_id").distinct(), "purchase_id", "left_anti"
        )
        run_concurrently(
            spark,
            lambda: table.replace_days(
                corrections,
                lambda rows: with_audit_timestamps(changes_to_versions(rows, rules)),
            ),
            lambda: unsupported.write.parquet(f"{folder}/for_review", "overwrite"),
        )
    return table.read(day, day)


def _compute_daily_totals(
    warehouse: Warehouse, moment: str, last_day: date | None = None
) -> DataFrame:
    events = warehouse.batch_log().selectExpr(
        "batch_date", f"{' + '.join(FEED_TABLES)} AS events_{moment}"
    )
    days = warehouse.history(last_day=last_day).groupBy(
        F.col("transaction_date").alias("batch_date")
    )
    return events.join(
        days.agg(F.count("*").alias(f"versions_{moment}")), "batch_date", "left"
    )
