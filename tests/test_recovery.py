"""Tests for late-arriving feeds, failed replays, rule changes, retention and drift on the three-purchase example."""

from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from asknown import Layout, Rules, Warehouse
from asknown.operators.versions import with_audit_timestamps, version_history
from asknown.plans.repairs import adopt_history, correct_forward, detect_drift, recover
from asknown.plans.warehouse import ClosedDayError, get_history_table
from asknown.quality.drift import audit_drift
from asknown.quality.verdict import ChecksFailedError
from asknown.rules import DEFAULT_RULES, SHARED_ITEM_RULES
from asknown.session import discard_scratch, new_scratch_path
from asknown.sources.schemas import ITEMS, PURCHASES
from asknown.sources.tables import ingested
from tests.made_up import make_feeds
from tests.test_three_purchases import TABLES, day
from tests.test_warehouse import assert_expected_history, get_history_file_mtimes

ONE_BUCKET = Layout(buckets=1)


@pytest.fixture(scope="module")
def feeds(spark):
    return make_feeds(spark, TABLES)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path), layout=ONE_BUCKET)


def test_late_arriving_feed_blocks_loads_until_affected_days_are_replayed(
    warehouse, feeds
):
    warehouse.catch_up(
        feeds._replace(
            product_item=ingested(feeds.product_item, last_day=day("07-11"))
        ),
        day("07-15"),
    )
    for load in (
        lambda: warehouse.catch_up(feeds),
        lambda: warehouse.replay_from(feeds, day("07-15")),
    ):
        with pytest.raises(ClosedDayError, match="replay from 2023-07-12"):
            load()

    mtimes_before = get_history_file_mtimes(
        warehouse, lambda load_date: load_date < day("07-12")
    )
    assert sorted(map(tuple, recover(warehouse, feeds).collect()))[-4:] == [
        (day("03-12"), "KEPT", 1, 1, 1, 1),
        (day("07-12"), "REPLAYED", 0, 1, 0, 1),
        (day("07-15"), "REPLAYED", 1, 1, 1, 1),
        (day("08-10"), "NEW", 0, 1, 0, 1),
    ]
    assert (
        get_history_file_mtimes(warehouse, lambda load_date: load_date < day("07-12"))
        == mtimes_before
    )
    assert warehouse.first_changed_day(feeds) is None
    assert_expected_history(warehouse, TABLES)


def test_closed_days_use_original_rules_in_audits_reruns_and_replays(
    spark, warehouse, feeds
):
    warehouse.catch_up(feeds, day("03-31"))
    Warehouse(spark, warehouse.root, Rules(cancelled_statuses=("APROVADA",))).catch_up(
        feeds
    )

    def collect_gmv_amounts() -> list[Decimal]:
        return [
            row.gmv_amount
            for row in sorted(warehouse.history().where("purchase_id = 55").collect())
        ]

    assert (
        collect_gmv_amounts() == [50, 50, 50, 0, 0]
        and detect_drift(warehouse, feeds).isEmpty()
    )
    warehouse.run_batch(feeds, day("02-05"))
    warehouse.replay_from(feeds, day("01-23"))
    assert collect_gmv_amounts() == [50, 50, 50, 0, 0]
    Warehouse(spark, warehouse.root, DEFAULT_RULES).replay_all(feeds)
    assert collect_gmv_amounts() == [50, 50, 50, 55, 55]


def test_replay_after_many_batches_requires_only_replayed_days(spark, warehouse):
    days = [day("01-20") + timedelta(days=offset) for offset in range(40)]
    header = TABLES[PURCHASES.name][0]
    corrections = [
        {**header, "buyer_id": index, "transaction_date": load_date}
        for index, load_date in enumerate(days)
    ]
    for correction in corrections:
        warehouse.catch_up(make_feeds(spark, {PURCHASES.name: [correction]}))
    assert [layer.through for layer in warehouse.progress().state_layers] == days
    assert (
        warehouse.replay_from(
            make_feeds(spark, {PURCHASES.name: corrections[-3:]}), days[-3]
        ).versions
        == 3
    )
    assert_expected_history(
        warehouse, {**dict.fromkeys(TABLES, []), PURCHASES.name: corrections}
    )


@pytest.mark.parametrize(
    "rules", [DEFAULT_RULES, SHARED_ITEM_RULES], ids=lambda rules: rules.item_link
)
def test_expired_days_are_not_required_and_cannot_be_reprocessed(spark, feeds, rules):
    warehouse = Warehouse(
        spark, new_scratch_path(spark, "warehouse"), rules, ONE_BUCKET
    )
    warehouse.receive(feeds)
    warehouse.catch_up(warehouse.feeds(), day("01-31"))
    warehouse.catch_up(warehouse.feeds())
    mtimes_before = get_history_file_mtimes(warehouse, bool)
    for retention_start in ("02-10", "07-01", "07-01", "03-01"):
        warehouse.expire(warehouse.feeds(), day(retention_start))
        assert discard_scratch(spark, warehouse.obsolete_folders()) == []
    assert (
        get_history_file_mtimes(warehouse, bool) == mtimes_before
        and not warehouse.obsolete_folders()
    )
    assert {path.name[-5:] for path in Path(warehouse.root).glob("feeds/*/*=*")} == {
        "07-12",
        "07-15",
        "08-10",
    }

    retained_feeds = warehouse.feeds()
    for reprocess in (
        warehouse.run_batch,
        warehouse.replay_from,
        lambda events, _: warehouse.replay_all(events),
    ):
        with pytest.raises(ClosedDayError, match="before 2023-07-01 have expired"):
            reprocess(retained_feeds, day("06-30"))
    assert warehouse.replay_from(retained_feeds, day("07-01")).versions == 3
    assert_expected_history(warehouse, TABLES)


def test_cleanup_skips_paths_outside_current_run_scratch_dir(spark, tmp_path):
    paths = [
        str(tmp_path),
        f"{new_scratch_path(spark, 'own')}/../..",
        spark.conf.get("spark.checkpoint.dir"),
    ]
    assert discard_scratch(spark, paths) == paths and tmp_path.exists()


def test_drift_is_reported_and_forward_correction_is_idempotent(spark, tmp_path, feeds):
    # Simulate drift: modify a stored amount after hashing, then remove one item correction
    # and all headers of purchase 69 from the feeds after the load.
    tampered_amount = F.expr(
        "IF(purchase_id = 56 AND version_number = 2, NULL, gmv_amount)"
    )
    stored_df = with_audit_timestamps(version_history(feeds)).withColumn(
        "gmv_amount", tampered_amount
    )
    headers = [event for event in TABLES[PURCHASES.name] if event["purchase_id"] != 69]
    current_feeds = make_feeds(
        spark, {**TABLES, PURCHASES.name: headers, ITEMS.name: TABLES[ITEMS.name][:-1]}
    )

    assert audit_drift(with_audit_timestamps(version_history(feeds)), feeds).passed
    audit = audit_drift(stored_df, current_feeds)
    with pytest.raises(ChecksFailedError, match="replay from 2023-02-10"):
        audit.require()
    assert sorted(
        row[:4] for row in audit.report.where("purchase_id < 69").collect()
    ) == [
        (55, day("07-12"), "REMOVED", []),
        (
            55,
            day("07-15"),
            "CHANGED",
            ["version_number", "purchase_gross_value", "gmv_amount", "payload_hash"],
        ),
        (56, day("02-10"), "CHANGED", ["gmv_amount"]),
    ]

    adopt_history(stored_df, str(tmp_path))
    files_before = set(get_history_table(spark, str(tmp_path)).read().inputFiles())
    columns = (
        "purchase_id",
        "version_number",
        "gmv_amount",
        "change_reason",
        "batch_id",
    )
    assert sorted(
        correct_forward(str(tmp_path), current_feeds).select(*columns).collect()
    ) == [
        (55, 6, 50, ["VALUE_CORRECTED"], "gmv_daily__2023-08-11"),
        (56, 3, 2400, [], "gmv_daily__2023-08-11"),
    ]
    assert correct_forward(str(tmp_path), current_feeds).isEmpty()
    assert files_before < set(
        get_history_table(spark, str(tmp_path)).read().inputFiles()
    )
    assert [
        row.purchase_id
        for row in spark.read.parquet(f"{tmp_path}/for_review").collect()
    ] == [69]
    with pytest.raises(ValueError, match="already holds"):
        adopt_history(stored_df, str(tmp_path))
