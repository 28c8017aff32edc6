"""Tests for tables maintained by merges: keyed upserts, feed state and daily GMV."""

import random

import pytest
from pyspark.errors import PySparkException

from asknown.crosscheck import statement
from asknown.operators.compaction import get_latest_events
from asknown.plans.daily_table import DailyGmvTable
from asknown.plans.state_table import StateTable
from asknown.sources.files import CommitRecords, ConcurrentWriteError
from asknown.sources.keyed_table import KeyedTable
from asknown.sources.layout import Layout
from asknown.sources.schemas import BIGINT, ITEMS, TEXT, schema_of
from asknown.sources.tables import from_records, read_history, read_table
from tests.made_up import DAYS
from tests.support import assert_same_table, run_duckdb_query

KEY_VALUE_SCHEMA = schema_of(name=TEXT, value=BIGINT)


def make_key_value_df(spark, values: dict):
    return from_records(
        spark,
        [{"name": name, "value": value} for name, value in values.items()],
        KEY_VALUE_SCHEMA,
    )


def open_table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["name"])


def test_commit_log_returns_latest_commit_as_log_grows(spark, tmp_path):
    commit_log = CommitRecords(spark, str(tmp_path))
    assert commit_log.last() == (0, {})
    for number in range(1, 20):
        commit_log.append(number - 1, {"note": f"ç{number}"})
        assert commit_log.last() == (number, {"note": f"ç{number}"})


@pytest.mark.parametrize("buckets", [None, 3])
def test_upserts_and_deletes_match_dict_semantics(spark, tmp_path, buckets):
    KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["name"], Layout(buckets=buckets)
    ).replace(make_key_value_df(spark, {}))
    rng, expected = random.Random(0), {}
    for step in range(8):
        changes = {
            name: rng.choice([-1, None, step])
            for name in rng.sample([*"abcde", None], 3)
        }
        open_table(spark, tmp_path).upsert(
            make_key_value_df(spark, changes), {"step": step}, delete_where="value < 0"
        )
        expected = {
            name: value
            for name, value in {**expected, **changes}.items()
            if value != -1
        }
        if step == 4:
            open_table(spark, tmp_path).compact()
        table = open_table(spark, tmp_path)
        assert len(table.obsolete_folders()) == (6 if step >= 4 else 0)
        assert sorted(map(tuple, table.read().collect()), key=repr) == sorted(
            expected.items(), key=repr
        )
        assert table.progress == {"step": step}


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    open_table(spark, tmp_path).upsert(make_key_value_df(spark, {"a": 1}))
    failing_df = spark.range(4).selectExpr(
        "string(id) AS name", "IF(id = 3, raise_error('made up'), id) AS value"
    )
    with pytest.raises(PySparkException):
        open_table(spark, tmp_path).upsert(failing_df)
    assert open_table(spark, tmp_path).read().collect() == [("a", 1)]


def test_stale_writer_raises_concurrent_write_error(spark, tmp_path):
    first_writer = open_table(spark, tmp_path)
    stale_writer = open_table(spark, tmp_path)
    first_writer.upsert(make_key_value_df(spark, {"a": 1}))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.upsert(make_key_value_df(spark, {"a": 2}))
    assert open_table(spark, tmp_path).read().collect() == [("a", 1)]


@pytest.mark.parametrize("key", ["purchase_id", "prod_item_id"])
def test_state_merge_is_order_independent_and_idempotent(
    spark, tmp_path, unruly_dir, key
):
    events_df = read_table(spark, unruly_dir, ITEMS)
    state_table = StateTable(spark, str(tmp_path), ITEMS, key)
    for batch_index in (2, 0, 1, 0):
        state_table.merge(events_df.where(f"pmod(hash(*), 3) = {batch_index}"))
    assert {row.merge_action for row in state_table.read().collect()} == {"KEPT"}
    assert_same_table(
        state_table.read().drop("merge_action").toArrow(),
        get_latest_events(events_df, key).toArrow(),
    )


def test_incrementally_merged_daily_table_matches_report(spark, tmp_path, unruly_dir):
    history_df = read_history(spark, unruly_dir)
    actions = set()
    for last_day in (*DAYS[::5], None):
        actions |= {
            row.merge_action
            for row in DailyGmvTable(spark, str(tmp_path))
            .merge(history_df, last_day)
            .collect()
        }
    assert actions == {"INSERT", "UPDATE", "DELETE"}

    daily_table = DailyGmvTable(spark, str(tmp_path))
    assert (
        daily_table.merge(history_df).isEmpty()
        and daily_table.merge(history_df, DAYS[3]).isEmpty()
    )
    assert_same_table(
        daily_table.read().toArrow(),
        run_duckdb_query(statement("daily_gmv"), unruly_dir),
    )
