"""Edge cases of change detection for versions, tested both within one load and across loads."""

import pytest

from asknown import Feeds, Warehouse
from asknown.operators.versions import version_history
from asknown.sources.schemas import (
    EXTRA_INFO,
    ITEMS,
    PURCHASES,
    WALL_CLOCK_COLUMNS,
    Table,
)
from tests.day_by_day import build_expected_history
from tests.made_up import DAYS, utc_timestamp, make_feeds, make_messy_tables
from tests.support import assert_same_records


def make_event(feed: Table, purchase_id: int, day_index: int, **values) -> dict:
    time_fields = {
        "transaction_datetime": utc_timestamp(DAYS[day_index]),
        "transaction_date": DAYS[day_index],
    }
    return {
        **dict.fromkeys(feed.schema.names),
        "purchase_id": purchase_id,
        **time_fields,
        **values,
    }


# Synthetic strings that mimic the null sentinels and delimiters in the payload hash input.
FIVE_NULLS = "|<null>|<null>|<null>|<null>|<null>|"

TABLES = {
    PURCHASES.name: [
        # Purchase 1: the status changes from null to the null sentinel string, and then the buyer changes.
        make_event(PURCHASES, 1, 0),
        make_event(PURCHASES, 1, 1, purchase_status="<null>"),
        make_event(PURCHASES, 1, 2, purchase_status="<null>", buyer_id=7),
        # Purchase 2: the same status change, which here makes the purchase GMV-eligible.
        make_event(PURCHASES, 2, 0, release_date=DAYS[0]),
        make_event(PURCHASES, 2, 1, release_date=DAYS[0], purchase_status="<null>"),
        # Purchase 3: a substring moves from the subsidiary to the status, leaving the hash input unchanged.
        make_event(PURCHASES, 3, 0, purchase_status="a"),
        make_event(PURCHASES, 3, 1, purchase_status=f"a{FIVE_NULLS}b"),
        # Purchase 4: extra info arrives without a subsidiary, and then the buyer changes.
        make_event(PURCHASES, 4, 0, purchase_status="INICIADA"),
        make_event(PURCHASES, 4, 2, purchase_status="INICIADA", buyer_id=7),
        # Purchase 5: a change that is later reverted.
        make_event(PURCHASES, 5, 0, buyer_id=7),
        make_event(PURCHASES, 5, 1, buyer_id=8),
        make_event(PURCHASES, 5, 2, buyer_id=7),
    ],
    ITEMS.name: [],
    EXTRA_INFO.name: [
        make_event(EXTRA_INFO, 3, 0, subsidiary=f"b{FIVE_NULLS}c"),
        make_event(EXTRA_INFO, 3, 1, subsidiary="c"),
        make_event(EXTRA_INFO, 4, 1),
    ],
}


def test_creates_version_only_when_hash_changes(spark):
    history_df = version_history(make_feeds(spark, TABLES))
    updates_df = history_df.where("version_number > 1").select(
        "purchase_id", "transaction_date", "change_reason"
    )
    assert sorted(updates_df.collect()) == [
        (1, DAYS[2], ["STATUS_CHANGED", "BUYER_CHANGED"]),
        (2, DAYS[1], ["STATUS_CHANGED"]),
        (4, DAYS[2], ["BUYER_CHANGED", "LATE_COMPONENT_ARRIVED"]),
        (5, DAYS[1], ["BUYER_CHANGED"]),
        (5, DAYS[2], ["BUYER_CHANGED"]),
    ]
    assert_same_records(history_df, build_expected_history(TABLES))


def test_feeds_from_frames_break_ties_in_declared_column_order(spark):
    tables = make_messy_tables(seed=9)
    reordered_dfs = (
        df.selectExpr("'x' AS note", *reversed(df.columns))
        for df in make_feeds(spark, tables)
    )
    assert_same_records(
        version_history(Feeds.from_frames(*reordered_dfs)),
        build_expected_history(tables),
    )


@pytest.mark.parametrize("first_load_through", DAYS[:2], ids=str)
def test_change_detection_is_consistent_across_loads(
    spark, tmp_path, first_load_through
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.catch_up(make_feeds(spark, TABLES), first_load_through)
    warehouse.catch_up(make_feeds(spark, TABLES))
    assert_same_records(
        warehouse.history().drop(*WALL_CLOCK_COLUMNS), build_expected_history(TABLES)
    )
