"""The history matches a day-by-day load regardless of batching, reruns, interruptions or repairs."""

from datetime import date
from pathlib import Path

import pytest

from asknown import Layout, Rules, Warehouse
from asknown.operators.compaction import get_latest_events
from asknown.plans.repairs import detect_drift, repair_from
from asknown.plans.warehouse import ClosedDayError, ReopenedDaysError
from asknown.rules import CANCELLED_STATUSES, DEFAULT_RULES, SHARED_ITEM_RULES
from asknown.sources.files import ConcurrentWriteError, ForeignFolderError
from asknown.sources.schemas import EXTRA_INFO, ITEMS, PURCHASES, WALL_CLOCK_COLUMNS
from tests.day_by_day import build_expected_history
from tests.made_up import DAYS, utc_timestamp, make_feeds, make_messy_tables
from tests.support import assert_same_records, assert_same_table, session_settings

TABLES = make_messy_tables(seed=2)
EARLY, MIDDLE, LATE = DAYS[3], DAYS[9], DAYS[16]

both_item_links = pytest.mark.parametrize(
    "rules", [DEFAULT_RULES, SHARED_ITEM_RULES], ids=lambda r: r.item_link
)


@pytest.fixture(scope="module")
def feeds(spark):
    return make_feeds(spark, TABLES)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def filter_by_ingestion_day(predicate, tables=TABLES) -> dict[str, list[dict]]:
    """Return each feed's rows whose ingestion day satisfies `predicate`."""
    return {
        t.name: [r for r in tables[t.name] if predicate(r["transaction_date"])]
        for t in (PURCHASES, ITEMS, EXTRA_INFO)
    }


def assert_expected_history(warehouse: Warehouse, tables=TABLES) -> None:
    rules = warehouse.rules
    expected = build_expected_history(tables, lambda day: rules)
    assert_same_records(warehouse.history().drop(*WALL_CLOCK_COLUMNS), expected)


def get_history_file_mtimes(warehouse: Warehouse, predicate) -> dict[Path, int]:
    files = Path(warehouse.root).glob("history/transaction_date=*/*.parquet")
    return {
        file: file.stat().st_mtime_ns
        for file in files
        if predicate(date.fromisoformat(file.parent.name[-10:]))
    }


@both_item_links
@pytest.mark.parametrize("seed", [3, 4, 5])
def test_full_replay_matches_day_by_day_load(spark, tmp_path, rules, seed):
    tables = make_messy_tables(seed)
    warehouse = Warehouse(spark, str(tmp_path), rules)
    load = warehouse.replay_all(make_feeds(spark, tables))
    assert_expected_history(warehouse, tables)
    assert (load.days, load.versions) == (len(DAYS), warehouse.history().count())


@both_item_links
def test_incremental_batches_produce_full_history_and_state(
    spark, tmp_path, feeds, rules
):
    warehouse = Warehouse(spark, str(tmp_path), rules)
    loads = [
        warehouse.run_batch(feeds, day)
        for day in (DAYS[2], DAYS[3], DAYS[4], MIDDLE, DAYS[-1])
    ]
    assert {load.mode for load in loads} == {"INCREMENTAL"}
    assert len(warehouse.progress().state_layers) == len(loads)
    assert_expected_history(warehouse)
    for state_df, events_df, key in zip(
        warehouse.state(), feeds, ("purchase_id", rules.item_link, "purchase_id")
    ):
        assert_same_table(
            state_df.toArrow(), get_latest_events(events_df, key).toArrow()
        )


@both_item_links
def test_daily_batch_needs_no_earlier_events_and_preserves_existing_files(
    spark, tmp_path, feeds, rules
):
    warehouse = Warehouse(spark, str(tmp_path), rules)
    warehouse.catch_up(feeds, DAYS[8])
    mtimes_before = get_history_file_mtimes(warehouse, lambda day: True)
    warehouse.run_batch(feeds.ingested(MIDDLE, MIDDLE), MIDDLE)
    assert_expected_history(
        warehouse, filter_by_ingestion_day(lambda day: day <= MIDDLE)
    )
    assert get_history_file_mtimes(warehouse, lambda day: day < MIDDLE) == mtimes_before


def test_rerunning_latest_batch_is_idempotent(warehouse, feeds):
    warehouse.catch_up(feeds, DAYS[8])
    first = warehouse.run_batch(feeds, MIDDLE)
    second = warehouse.run_batch(feeds, MIDDLE)
    assert (first.mode, second.mode, first.versions) == (
        "INCREMENTAL",
        "REBUILD",
        second.versions,
    )
    assert_expected_history(
        warehouse, filter_by_ingestion_day(lambda day: day <= MIDDLE)
    )


def test_latest_day_can_be_rerun_without_earlier_events(warehouse, feeds):
    warehouse.catch_up(feeds, DAYS[8])
    warehouse.run_batch(feeds, DAYS[8])
    for day in (DAYS[8], MIDDLE, MIDDLE):
        warehouse.run_batch(feeds.ingested(day, day), day)
    assert_expected_history(
        warehouse, filter_by_ingestion_day(lambda day: day <= MIDDLE)
    )


def test_replay_is_rejected_when_earlier_events_are_missing(warehouse, feeds):
    warehouse.replay_all(feeds)
    with pytest.raises(ClosedDayError, match=f"no longer hold {DAYS[0]}"):
        warehouse.replay_from(feeds.ingested(first_day=EARLY), MIDDLE)
    assert_expected_history(warehouse)


def test_catch_up_without_new_events_adds_no_state(warehouse, feeds):
    first = warehouse.catch_up(feeds)
    second = warehouse.catch_up(feeds)
    assert (second.versions, second.progress.state_layers) == (
        0,
        first.progress.state_layers,
    )


def test_obsolete_folders_contain_exactly_the_unreferenced_files(warehouse, feeds):
    warehouse.catch_up(feeds, MIDDLE)
    assert not warehouse.obsolete_folders()
    warehouse.replay_from(feeds, EARLY)
    obsolete = tuple(warehouse.obsolete_folders())
    state = warehouse._state.read(warehouse.progress().state_layers)
    tables = (*state.events, state.versions, warehouse.batch_log())
    referenced_files = {
        Path(file).name for table in tables for file in table.inputFiles()
    }
    stored_files = [
        file
        for name in ("state", "batch_log")
        for file in Path(warehouse.root, name).rglob("part-*")
    ]
    assert (
        obsolete
        and {file.name for file in stored_files if not str(file).startswith(obsolete)}
        == referenced_files
    )


def test_non_warehouse_folder_is_not_overwritten(warehouse, feeds, tmp_path):
    unrelated_file = tmp_path / "history" / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("not a warehouse")
    with pytest.raises(ForeignFolderError):
        warehouse.replay_all(feeds)
    assert sorted(tmp_path.rglob("*")) == [unrelated_file.parent, unrelated_file]


def test_detected_drift_matches_repair_changes(spark, warehouse, feeds):
    warehouse.replay_all(
        make_feeds(spark, filter_by_ingestion_day(lambda day: day != MIDDLE))
    )
    drift = detect_drift(warehouse, feeds).toArrow()
    assert min(drift["transaction_date"].to_pylist()) == MIDDLE
    assert_same_table(repair_from(warehouse, feeds, MIDDLE).toArrow(), drift)
    assert detect_drift(warehouse, feeds).isEmpty()


def test_empty_day_writes_no_versions_but_is_marked_loaded(warehouse, feeds):
    empty_day = date(2023, 2, 7)
    warehouse.catch_up(feeds, DAYS[4])
    assert warehouse.run_batch(feeds, empty_day).versions == 0
    assert warehouse.progress().loaded_through == empty_day
    assert not get_history_file_mtimes(warehouse, lambda day: day == empty_day)


@both_item_links
def test_rerun_rebuilds_one_partition_as_of_its_day_and_loading_resumes(
    spark, tmp_path, feeds, rules
):
    warehouse = Warehouse(spark, str(tmp_path), rules)
    warehouse.catch_up(feeds, LATE)
    for closed_day in (DAYS[0], MIDDLE):
        day_mtimes, other_mtimes = (
            get_history_file_mtimes(warehouse, predicate)
            for predicate in (closed_day.__eq__, closed_day.__ne__)
        )
        assert warehouse.run_batch(feeds, closed_day).mode == "REBUILD"
        assert get_history_file_mtimes(warehouse, closed_day.__ne__) == other_mtimes
        assert (
            not get_history_file_mtimes(warehouse, closed_day.__eq__).keys()
            & day_mtimes.keys()
        )
    warehouse.catch_up(feeds)
    assert_expected_history(warehouse)


def test_rerun_conflicting_with_later_days_is_rejected(spark, warehouse, feeds):
    incomplete_tables = filter_by_ingestion_day(lambda day: day != MIDDLE)
    warehouse.replay_all(make_feeds(spark, incomplete_tables))
    with pytest.raises(ClosedDayError):
        warehouse.run_batch(feeds, MIDDLE)
    assert_expected_history(warehouse, incomplete_tables)


@both_item_links
def test_replay_backfills_missing_day(spark, tmp_path, feeds, rules, as_if_huge):
    warehouse = Warehouse(spark, str(tmp_path), rules)
    warehouse.replay_all(
        make_feeds(spark, filter_by_ingestion_day(lambda day: day != MIDDLE))
    )
    earlier_mtimes = get_history_file_mtimes(warehouse, lambda day: day < MIDDLE)
    load = warehouse.replay_from(feeds, MIDDLE)
    assert (load.mode, load.days) == (
        "REBUILD",
        len([day for day in DAYS if day >= MIDDLE]),
    )
    assert (
        get_history_file_mtimes(warehouse, lambda day: day < MIDDLE) == earlier_mtimes
    )
    assert_expected_history(warehouse)


def test_repair_removes_versions_state_and_log_entries_for_deleted_days(
    spark, warehouse, feeds
):
    deleted_days = {MIDDLE, DAYS[-1]}
    remaining_tables = filter_by_ingestion_day(lambda day: day not in deleted_days)
    warehouse.catch_up(feeds, EARLY)
    warehouse.catch_up(feeds)
    changes = repair_from(
        warehouse, make_feeds(spark, remaining_tables), MIDDLE
    ).collect()
    assert {row.outcome for row in changes if row.transaction_date in deleted_days} == {
        "REMOVED"
    }
    assert_expected_history(warehouse, remaining_tables)
    assert {row.batch_date for row in warehouse.batch_log().collect()} == set(
        DAYS
    ) - deleted_days
    assert (
        not {row.transaction_date for row in warehouse.state().stacked().collect()}
        & deleted_days
    )


def test_full_replay_replaces_all_existing_data(spark, warehouse, feeds):
    warehouse.replay_all(feeds)
    new_tables = filter_by_ingestion_day(
        lambda day: EARLY <= day <= LATE, make_messy_tables(seed=6)
    )
    shared_item_warehouse = Warehouse(spark, warehouse.root, SHARED_ITEM_RULES)
    shared_item_warehouse.replay_all(make_feeds(spark, new_tables))
    assert_expected_history(shared_item_warehouse, new_tables)
    assert not get_history_file_mtimes(
        shared_item_warehouse, lambda day: not EARLY <= day <= LATE
    )


def test_staged_load_is_hidden_from_readers_and_rerun_after_restart(
    spark, warehouse, feeds
):
    warehouse.catch_up(feeds, EARLY)
    staged = warehouse.stage(feeds, LATE)
    assert_expected_history(
        warehouse, filter_by_ingestion_day(lambda day: day <= EARLY)
    )
    assert (
        warehouse.staged_history(staged).count()
        == warehouse.history().count() + staged.versions
    )

    restarted = Warehouse(spark, warehouse.root)
    restarted.catch_up(feeds)
    assert_expected_history(restarted)
    assert sorted(row.batch_date for row in restarted.batch_log().collect()) == DAYS


def test_failed_replay_rejects_reads_of_reopened_days_until_reloaded(
    spark, warehouse, feeds, monkeypatch
):
    def fail(*_):
        raise OSError("made-up failure")

    warehouse.replay_all(
        make_feeds(spark, filter_by_ingestion_day(lambda day: day != MIDDLE))
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "commit", fail)
        warehouse.replay_from(feeds, MIDDLE)
    earlier_history = build_expected_history(
        filter_by_ingestion_day(lambda day: day < MIDDLE), lambda day: DEFAULT_RULES
    )
    assert_same_records(
        warehouse.history(last_day=DAYS[8]).drop(*WALL_CLOCK_COLUMNS), earlier_history
    )
    for last_day in (LATE, None):
        with pytest.raises(ReopenedDaysError):
            warehouse.history()
        warehouse.catch_up(feeds, last_day)
    assert_expected_history(warehouse)


def test_commit_fails_after_concurrent_load(warehouse, feeds):
    staged = warehouse.stage(feeds, EARLY)
    warehouse.catch_up(feeds)
    with pytest.raises(ConcurrentWriteError):
        warehouse.commit(staged)
    assert_expected_history(warehouse)


def test_commit_fails_after_days_are_restaged(warehouse, feeds):
    first = warehouse.stage(feeds, LATE)
    second = warehouse.stage(feeds, EARLY)
    with pytest.raises(ConcurrentWriteError):
        warehouse.commit(first)
    warehouse.commit(second)
    assert_expected_history(
        warehouse, filter_by_ingestion_day(lambda day: day <= EARLY)
    )


def test_settings_from_last_load_are_persisted(spark, tmp_path, feeds):
    rules = Rules("prod_item_id", ("INICIADA",))
    Warehouse(spark, str(tmp_path), rules, layout=Layout("orc")).catch_up(feeds, MIDDLE)
    reopened = Warehouse(spark, str(tmp_path))
    assert (reopened.rules, reopened.layout) == (rules, Layout("orc").sized_for(spark))
    reopened.catch_up(feeds)
    assert_expected_history(reopened)
    with pytest.raises(ValueError, match="orc"):
        Warehouse(spark, str(tmp_path), layout=Layout("parquet"))


def test_item_join_key_cannot_change_without_full_replay(spark, warehouse, feeds):
    warehouse.catch_up(feeds, MIDDLE)
    shared_item_warehouse = Warehouse(spark, warehouse.root, SHARED_ITEM_RULES)
    for load_fn in (
        lambda: shared_item_warehouse.catch_up(feeds),
        lambda: shared_item_warehouse.replay_from(feeds, EARLY),
    ):
        with pytest.raises(ValueError, match="links items"):
            load_fn()
    assert warehouse.progress().loaded_through == MIDDLE


@both_item_links
def test_rule_changes_apply_from_next_event_per_purchase(spark, tmp_path, rules):
    # Add a purchase whose only event after the rule change is an unchanged resend of its item.
    purchase = dict.fromkeys([*PURCHASES.schema.names, *ITEMS.schema.names])
    purchase |= {
        "purchase_id": 900,
        "prod_item_id": 901,
        "release_date": EARLY,
        "purchase_status": "cancelada",
    }
    original, resent = (
        {
            **purchase,
            "transaction_datetime": utc_timestamp(day),
            "transaction_date": day,
        }
        for day in (EARLY, LATE)
    )
    extra_rows = {PURCHASES.name: [original], ITEMS.name: [original, resent]}
    tables = {name: rows + extra_rows.get(name, []) for name, rows in TABLES.items()}
    feeds = make_feeds(spark, tables)
    stricter_rules = Rules(
        rules.item_link, (*CANCELLED_STATUSES, "cancelada", "INICIADA")
    )
    warehouse = Warehouse(spark, str(tmp_path), rules)
    warehouse.catch_up(feeds, MIDDLE)
    Warehouse(spark, warehouse.root, stricter_rules).catch_up(feeds)
    expected = build_expected_history(
        tables, lambda day: rules if day <= MIDDLE else stricter_rules
    )
    assert [] in [version["change_reason"] for version in expected]
    assert_same_records(warehouse.history().drop(*WALL_CLOCK_COLUMNS), expected)

    assert detect_drift(warehouse, feeds).isEmpty()
    warehouse.replay_from(feeds, DAYS[5])
    assert_same_records(warehouse.history().drop(*WALL_CLOCK_COLUMNS), expected)


@pytest.mark.parametrize(
    "silent", [PURCHASES, ITEMS, EXTRA_INFO], ids=lambda table: table.name
)
def test_load_handles_empty_feed(spark, warehouse, silent):
    tables = {**TABLES, silent.name: []}
    warehouse.catch_up(make_feeds(spark, tables), MIDDLE)
    warehouse.catch_up(make_feeds(spark, tables))
    assert_expected_history(warehouse, tables)


def test_file_format_is_configurable(spark, tmp_path, feeds):
    warehouse = Warehouse(spark, str(tmp_path), layout=Layout("orc"))
    warehouse.catch_up(feeds, MIDDLE)
    warehouse.catch_up(feeds)
    assert_expected_history(warehouse)
    assert not list(tmp_path.rglob("*.parquet"))


@both_item_links
def test_bucketed_warehouse_produces_same_history(
    spark, tmp_path, feeds, rules, as_if_huge
):
    warehouse = Warehouse(spark, str(tmp_path), rules, layout=Layout(buckets=3))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for day in (MIDDLE, DAYS[12], LATE):
            warehouse.run_batch(feeds, day)
        warehouse.replay_from(feeds, DAYS[15])
    assert_expected_history(warehouse)
    assert_same_table(
        warehouse.state().purchase.toArrow(),
        get_latest_events(feeds.purchase).toArrow(),
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("asknown_")
    ]
