"""Loads shuffle their events only once and avoid storing large derivable data."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from asknown import Feeds, Layout, Warehouse
from asknown.operators.versions import (
    CONTENT_FIELDS,
    version_history,
    with_payload_hash,
)
from asknown.plans.repairs import withdraw_day
from asknown.quality.invariants import validate_histories
from asknown.rules import SHARED_ITEM_RULES, WIDER_CANCELLED_STATUSES, Rules
from asknown.sources import day_table, layout
from asknown.sources.layout import SortedBucketedTable
from asknown.sources.schemas import WALL_CLOCK_COLUMNS
from asknown.sources.tables import materialize
from asknown.streaming.backfill import backfill
from asknown.streaming.history import HistoryLoad
from tests.made_up import DAYS
from tests.support import assert_same_table, session_settings


def shuffles(plan) -> int:
    """Count the shuffles in a physical plan, excluding those inside cached relations."""
    children = [plan.children().apply(index) for index in range(plan.children().size())]
    return (plan.nodeName() == "Exchange") + sum(map(shuffles, children))


def find_plan_nodes(plan, *names: str) -> list:
    """Return the physical plan nodes with any of the given names, excluding those inside cached relations."""
    children = [plan.children().apply(index) for index in range(plan.children().size())]
    return [plan] * (plan.nodeName() in names) + [
        node for child in children for node in find_plan_nodes(child, *names)
    ]


@pytest.fixture
def change_plans(spark, monkeypatch):
    """Capture the physical plans that loads use for change detection."""
    plans = []
    original_store = SortedBucketedTable.store

    def capture_plan_and_store(table, df, path):
        plans.append(df._jdf.queryExecution().executedPlan())
        return original_store(table, df, path)

    monkeypatch.setattr(SortedBucketedTable, "store", capture_plan_and_store)
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield plans


@pytest.fixture
def shuffled_tables(spark, monkeypatch):
    """Record the target table's name once for each shuffle in a write's plan."""
    table_names = []

    def spy_on(write):
        def record_shuffles_and_write(writer, target, *args, **kwargs):
            for _ in range(shuffles(writer._df._jdf.queryExecution().executedPlan())):
                table_names.append(Path(kwargs.get("path", target)).stem)
            return write(writer, target, *args, **kwargs)

        return record_shuffles_and_write

    for method in ("save", "saveAsTable", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, method, spy_on(getattr(DataFrameWriter, method))
        )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield table_names


@pytest.fixture
def feeds(spark, unruly_dir):
    return Feeds.read(spark, unruly_dir)


def assert_same_history(stored_df, expected_df) -> None:
    assert_same_table(
        stored_df.drop(*WALL_CLOCK_COLUMNS).toArrow(), expected_df.toArrow()
    )


def test_incremental_load_shuffles_only_events(spark, tmp_path, feeds, shuffled_tables):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.catch_up(feeds, DAYS[3])
    warehouse.catch_up(feeds)
    assert shuffled_tables == []
    assert_same_history(warehouse.history(), version_history(feeds))


def test_validation_detects_changed_row_when_daily_counts_match(feeds):
    history_df = materialize(version_history(feeds))
    first_row = history_df.first()
    is_first_row = f"purchase_id = {first_row.purchase_id} AND version_number = {first_row.version_number}"
    edited_df = history_df.withColumn(
        "batch_id", F.expr(f"IF({is_first_row}, 'made-up edit', batch_id)")
    )
    report_df = validate_histories(
        history_df, history_df.limit(0), DAYS[-1], edited_df, history_df
    ).report
    violations = {row.check_name: row.violations for row in report_df.collect()}
    assert (violations["reprocess_unchanged"], violations["replay_deterministic"]) == (
        2,
        0,
    )


def test_history_stream_shuffles_only_events(
    spark, tmp_path, unruly_dir, feeds, shuffled_tables
):
    job = HistoryLoad(spark, str(tmp_path / "inbox"), str(tmp_path / "output"))
    backfill(job, unruly_dir)
    assert shuffled_tables == []
    assert_same_history(job.result(), version_history(feeds))


def test_replay_does_not_shuffle_changes_or_versions(
    spark, tmp_path, feeds, shuffled_tables
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replay_all(feeds)
    warehouse.replay_from(feeds, DAYS[3])
    assert not {"intermediate", "history"} & set(shuffled_tables)
    assert_same_history(warehouse.history(), version_history(feeds))


def test_retained_state_omits_payload_hash(spark, tmp_path, feeds):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replay_all(feeds)
    warehouse.expire(feeds, DAYS[3])
    files = list(
        (tmp_path / warehouse.progress().state_layers[0].folder).glob("*/part-*")
    )
    assert files and all(
        ".zstd." in file.name and "payload_hash" not in pq.read_schema(file).names
        for file in files
    )


def test_pre_repair_snapshot_uses_zstd_compression(spark, tmp_path, feeds):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replay_all(feeds)
    snapshot_files = [
        file
        for file in withdraw_day(warehouse, feeds, DAYS[3]).inputFiles()
        if "/intermediate/" in file
    ]
    assert snapshot_files and all(".zstd." in file for file in snapshot_files)


def test_shared_items_are_reshuffled_only_to_join_purchases(
    spark, tmp_path, feeds, shuffled_tables
):
    warehouse = Warehouse(spark, str(tmp_path), SHARED_ITEM_RULES)
    warehouse.replay_all(feeds)
    assert set(shuffled_tables) <= {"intermediate", "item_holders"}
    assert_same_history(warehouse.history(), version_history(feeds, SHARED_ITEM_RULES))


def test_resumed_load_shuffles_only_events(spark, tmp_path, feeds, shuffled_tables):
    interrupted_warehouse = Warehouse(spark, str(tmp_path))
    interrupted_warehouse.catch_up(feeds, DAYS[2])
    interrupted_warehouse.stage(feeds, DAYS[3])
    Warehouse(spark, interrupted_warehouse.root).catch_up(feeds)
    assert shuffled_tables == []
    assert_same_history(interrupted_warehouse.history(), version_history(feeds))


def test_payload_hash_is_derivable_from_content_across_rule_change(feeds):
    history_df = version_history(
        feeds,
        Rules().followed_by(
            Rules(cancelled_statuses=WIDER_CANCELLED_STATUSES), DAYS[3]
        ),
    )
    derived_df = with_payload_hash(history_df.select(*CONTENT_FIELDS))
    assert_same_table(
        derived_df.toArrow(), history_df.select(*derived_df.columns).toArrow()
    )


def test_day_range_partitioning_splits_only_large_days(spark, monkeypatch):
    monkeypatch.setattr(day_table, "ROWS_PER_TASK", 10_000)
    date_expr = (
        "DATE '2023-11-01' + int(IF(id % 2 = 0, 7, id % 29)) AS transaction_date"
    )
    df = spark.range(60_000).selectExpr("id AS purchase_id", date_expr)
    stored_df = materialize(
        df, SortedBucketedTable(4, "purchase_id", "transaction_date")
    )
    partitioned_df = day_table.partition_by_day_ranges(
        stored_df, dict(stored_df.groupBy("transaction_date").count().collect())
    )
    row_counts = (
        partitioned_df.groupBy(F.day("transaction_date"), F.spark_partition_id())
        .count()
        .collect()
    )
    assert sorted(day for day, _, _ in row_counts if day != 8) == [
        day for day in range(1, 30) if day != 8
    ]
    assert len({partition_id for day, partition_id, _ in row_counts if day == 8}) > 1
    assert_same_table(partitioned_df.toArrow(), df.toArrow())


def test_new_warehouse_bucket_count_scales_with_feed_size(
    spark, tmp_path, feeds, monkeypatch, shuffled_tables
):
    monkeypatch.setattr(layout, "ROWS_PER_BUCKET", feeds.event_count() // 5)
    opened_before_load = Warehouse(spark, str(tmp_path))
    Warehouse(spark, str(tmp_path)).catch_up(feeds, DAYS[5])
    assert opened_before_load.layout == Layout(buckets=6)
    opened_before_load.replay_from(feeds, DAYS[3])
    assert sorted(shuffled_tables) == [
        "extra_info_cdc",
        "latest_versions",
        "product_item_cdc",
        "purchase_cdc",
    ]
    assert_same_history(opened_before_load.history(), version_history(feeds))


@pytest.mark.parametrize(
    "filed_by, shuffled", [("transaction_date", 0), ("purchase_id", 3)]
)
def test_received_feeds_are_compressed_and_skip_shuffle_if_clustered_by_day(
    spark, tmp_path, feeds, monkeypatch, filed_by, shuffled
):
    source_feeds = feeds.each(
        lambda df: materialize(df.repartitionByRange(6, filed_by))
    )
    monkeypatch.setattr(
        day_table, "grouped_by_day", shuffle_spy := Mock(wraps=day_table.grouped_by_day)
    )
    warehouse = Warehouse(spark, str(tmp_path))
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "6"}):
        warehouse.receive(source_feeds)
    assert len(shuffle_spy.call_args_list) == shuffled
    for copied_df, source_df in zip(warehouse.feeds(), feeds):
        assert all(".zstd." in file for file in copied_df.inputFiles())
        assert_same_table(copied_df.toArrow(), source_df.toArrow())


def test_shared_item_lookup_does_not_shuffle_headers(
    spark, tmp_path, feeds, change_plans
):
    Warehouse(spark, str(tmp_path), SHARED_ITEM_RULES).replay_all(feeds)
    result_columns, lookup_columns = (
        set(shuffle.schema().fieldNames())
        for shuffle in find_plan_nodes(change_plans[0], "Exchange")
    )
    assert lookup_columns == {
        "purchase_id",
        "prod_item_id",
        "transaction_date",
        "held_until",
        "held_before",
    }
    assert not result_columns & {"header", "extra", "buyer_id", "subsidiary"}


@pytest.mark.parametrize("room, hash_joins", [(1_000_000, 5), (1, 0)])
def test_catch_up_joins_state_without_shuffle_if_it_fits_in_memory(
    spark, tmp_path, feeds, change_plans, monkeypatch, room, hash_joins
):
    monkeypatch.setattr(layout, "ROWS_PER_BUCKET", room)
    warehouse = Warehouse(spark, str(tmp_path), layout=Layout(buckets=3))
    warehouse.catch_up(feeds, DAYS[3])
    warehouse.catch_up(feeds)
    assert len(find_plan_nodes(change_plans[-1], "ShuffledHashJoin")) == hash_joins
    assert bool(
        find_plan_nodes(
            change_plans[-1], "Exchange", "BroadcastExchange", "SortMergeJoin"
        )
    ) == (not hash_joins)
    assert_same_history(warehouse.history(), version_history(feeds))
