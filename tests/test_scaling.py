"""Scalability tests: minimal shuffles, scan pruning, broadcast size limits and data skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from asknown import Feeds, Layout, Warehouse
from asknown.operators import skew
from asknown.operators.running import OrderedBlocks
from asknown.operators.skew import HotKeys, KeySet, salted_join
from asknown.operators.touched import item_holders, get_affected_events
from asknown.operators.versions import version_history
from asknown.reports import jobs as reports
from asknown.reports.views import publish_views, run_saved_report
from asknown.rules import DEFAULT_RULES, ITEM_LINKS, SHARED_ITEM_RULES
from asknown.sources import tables as sources
from asknown.sources.day_table import DayTable
from asknown.sources.keyed_table import KeyedTable
from tests.made_up import DAYS
from tests.support import assert_same_table, session_settings

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def skewed(spark, monkeypatch):
    """Return a skewed DataFrame in which a third of the rows have key 0 and a third have a null key."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 1_000)
    return spark.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )


def get_largest_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def collect_while_losing_shuffles(df) -> list:
    """Collect one partition at a time, periodically dropping all shuffle output to simulate executor loss."""
    spark_env = df.sparkSession._jvm.org.apache.spark.SparkEnv.get()
    rows = []
    for row in df.toLocalIterator():
        rows.append(row)
        if len(rows) % 4_000 == 0:
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    return rows


def test_history_plan_has_two_shuffles_and_no_joins_or_python_udfs(
    spark, unruly_dir, plan_of
):
    plan = plan_of(version_history(Feeds.read(spark, unruly_dir)))
    assert plan.count("Exchange") == 2 and "partial_max" in plan
    assert not re.search("Join|Python", plan)


def test_as_of_report_prunes_partitions_and_columns(
    spark, tmp_path, unruly_dir, plan_of
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replay_all(Feeds.read(spark, unruly_dir))
    publish_views(warehouse.history())
    plan = plan_of(
        run_saved_report(spark, "daily_gmv_as_of", as_of="2023-03-31"), "formatted"
    )
    assert re.search("PartitionFilters: .*<= 2023-03-31", plan)
    assert re.search("ReadSchema: (.*)", plan)[1].count(":") == 5


@pytest.mark.parametrize(
    "job",
    [reports.audit_sample, reports.top_producers_by_month],
    ids=lambda job: job.__name__,
)
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, unruly_dir, plan_of, job
):
    assert re.search("WindowGroupLimit .*Partial", plan_of(job(spark, unruly_dir)))


def test_daily_batch_filters_state_to_affected_purchases(spark, unruly_dir):
    feeds = Feeds.read(spark, unruly_dir)
    prior_feeds = feeds.ingested(last_day=DAYS[-2])
    new_feeds = feeds.ingested(DAYS[-1])
    _, state = get_affected_events(
        prior_feeds, item_holders(prior_feeds.purchase), new_feeds, DEFAULT_RULES
    )
    affected_ids = set(new_feeds.stacked().select("purchase_id").collect())
    for state_df in state:
        assert set() < set(state_df.select("purchase_id").collect()) <= affected_ids


def find_scans_shuffled_before_join(plan, is_shuffled: bool = False) -> list[str]:
    """Return the scans in a physical plan whose output is shuffled before any join."""
    name = plan.nodeName()
    if name.startswith("Scan"):
        return [plan.toString()] if is_shuffled else []
    is_shuffled = name == "Exchange" or (is_shuffled and "Join" not in name)
    children = [plan.children().apply(index) for index in range(plan.children().size())]
    return [
        scan
        for child in children
        for scan in find_scans_shuffled_before_join(child, is_shuffled)
    ]


@pytest.mark.parametrize(
    "rules, tables", [(DEFAULT_RULES, 4), (SHARED_ITEM_RULES, 5)], ids=ITEM_LINKS
)
def test_large_batch_does_not_read_history_or_shuffle_state(
    spark, tmp_path, unruly_dir, monkeypatch, request, rules, tables
):
    plans = []
    input_files = set()
    original_store = sources.store

    def capture_plan_and_store(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan())
        input_files.update(df.inputFiles())
        return original_store(df, *args)

    feeds = Feeds.read(spark, unruly_dir)
    # With fewer buckets than shuffle partitions, Spark may shuffle the bucketed table instead of the lookup keys.
    warehouse = Warehouse(spark, str(tmp_path), rules, Layout(buckets=3))
    for day in DAYS[-3:-1]:
        warehouse.run_batch(feeds, day)
    request.getfixturevalue("as_if_huge")
    monkeypatch.setattr(sources, "store", capture_plan_and_store)
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        warehouse.run_batch(feeds, DAYS[-1])
    assert not [file for file in input_files if "/history/" in file]
    assert (
        len({file.rpartition("/")[0] for file in input_files if "/state/" in file})
        == 2 * tables
    )
    assert not [
        scan
        for plan in plans
        for scan in find_scans_shuffled_before_join(plan)
        if "Bucketed" in scan
    ]


def test_keyed_table_read_does_not_shuffle(spark, tmp_path, plan_of):
    df = spark.range(100)
    table = KeyedTable(spark, str(tmp_path), df.schema, ["id"])
    for _ in range(2):
        table.upsert(df)
    assert "Exchange" not in plan_of(table.read()) and table.read().count() == 100


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(spark, skewed, how):
    lookup_df = spark.range(0, 30_000, 2).selectExpr(
        "id AS key", "explode(array(1, 2)) AS value"
    )
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        plain_df = skewed.join(lookup_df, "key", how)
        salted_df = salted_join(skewed, lookup_df, HotKeys.of(skewed, "key"), how)
        assert_same_table(salted_df.toArrow(), plain_df.toArrow())
        assert (
            get_largest_partition_share(salted_df)
            < 0.3
            < get_largest_partition_share(plain_df)
        )


def test_recomputed_salted_join_does_not_drop_or_duplicate_rows(spark, skewed):
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        joined_df = salted_join(
            skewed, spark.range(5).toDF("key"), HotKeys.of(skewed, "key"), "left"
        )
        assert sorted(
            row.id for row in collect_while_losing_shuffles(joined_df)
        ) == list(range(30_000))


def test_running_sum_over_large_group_is_distributed_and_correct_after_recomputation(
    spark,
):
    df = spark.range(30_000).selectExpr("'all' AS key", "id")
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        sums_df = (
            OrderedBlocks.of_even_size(df, ["key"], ["id"])
            .running_sum({"total": "id"})
            .select("id", "total")
        )
        assert sorted(collect_while_losing_shuffles(sums_df)) == [
            (n, n * (n + 1) // 2) for n in range(30_000)
        ]
        assert get_largest_partition_share(sums_df) < 0.5


def test_key_set_above_size_limit_is_not_broadcast(spark, skewed, monkeypatch, plan_of):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 100)
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        for size, is_broadcast in ((100, True), (101, False)):
            keys = KeySet.of("key", spark.range(size).toDF("key"))
            assert (
                "Broadcast" in plan_of(keys.select(skewed.where("key > 0")))
            ) == is_broadcast
            assert ("SortMergeJoin" in plan_of(keys.select(skewed))) != is_broadcast
            assert get_largest_partition_share(keys.exclude(skewed)) < 0.4
            assert_same_table(
                keys.select(skewed).toArrow(), skewed.where(f"key < {size}").toArrow()
            )
            assert_same_table(
                keys.exclude(skewed).toArrow(),
                skewed.where(f"(key < {size}) IS NOT TRUE").toArrow(),
            )


def test_large_day_partition_is_written_by_multiple_tasks(spark, tmp_path):
    ids_df = spark.range(200_000, numPartitions=8)
    df = ids_df.selectExpr("id AS purchase_id", "DATE '2023-11-24' AS transaction_date")
    table = DayTable(spark, str(tmp_path / "table"), df.schema)
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}
    ):
        table.replace(df)
    assert len(table.read().inputFiles()) > 1 and table.read().count() == 200_000
