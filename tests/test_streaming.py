"""Streaming results are independent of batch boundaries, input order and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from asknown.crosscheck import statement
from asknown.plans.warehouse import ReopenedDaysError
from asknown.rules import DEFAULT_RULES, SHARED_ITEM_RULES
from asknown.sources.day_table import DayTable
from asknown.sources.files import CommitRecords
from asknown.sources.layout import Layout
from asknown.sources.schemas import ITEMS, LANDING_LINES, WALL_CLOCK_COLUMNS
from asknown.streaming import feeds as feed_streams
from asknown.streaming.alerts import MissingComponentAlerts
from asknown.streaming.base import StreamJob
from asknown.streaming.feeds import EventDeduplication, HourlyActivity, LandingIngest
from asknown.streaming.history import HistoryLoad, LiveDailyGmv
from asknown.streaming.purchases import CurrentFacts, PurchaseState
from tests.made_up import utc_timestamp, make_messy_tables, write_data_dir, write_file
from tests.support import assert_same_table, run_duckdb_query
from tests.test_three_purchases import TABLES as EXAMPLE
from tests.test_three_purchases import day
from tests.test_warehouse import assert_expected_history, get_history_file_mtimes

TABLES = make_messy_tables(seed=7)

REFERENCE_QUERIES = {
    EventDeduplication: "distinct_events",
    HourlyActivity: "hourly_activity",
    PurchaseState: "headers_with_event_counts",
    CurrentFacts: "current_facts",
    HistoryLoad: "version_history",
    LiveDailyGmv: "daily_gmv",
    MissingComponentAlerts: "missing_component_alerts",
}


def make_input_batches(
    job_class: type[StreamJob], num_batches: int
) -> list[list[tuple]]:
    """Split the job's input rows into batches in random order. Only the alerts job needs them sorted by day."""
    rows = [(table, row) for table in job_class.inputs for row in TABLES[table.name]]
    random.Random(num_batches).shuffle(rows)
    if job_class is MissingComponentAlerts:
        rows.sort(key=lambda entry: entry[1]["transaction_date"])
    return [
        rows[len(rows) * i // num_batches : len(rows) * (i + 1) // num_batches]
        for i in range(num_batches)
    ]


def write_input_batch(job: StreamJob, batch_id: int, rows: list[tuple]) -> None:
    for table in job.inputs:
        table_rows = [row for source, row in rows if source is table]
        write_file(
            table_rows,
            table,
            Path(job.inbox) / f"{table.name}.parquet" / f"{batch_id}.parquet",
        )


def open_job(job_class: type[StreamJob], spark, tmp_path, **options) -> StreamJob:
    return job_class(
        spark, str(tmp_path / "inbox"), str(tmp_path / "output"), **options
    )


def assert_expected_result(job: StreamJob, tmp_path) -> None:
    expected = run_duckdb_query(
        statement(REFERENCE_QUERIES[type(job)]),
        write_data_dir(TABLES, tmp_path / "all"),
    )
    assert_same_table(job.result().drop(*WALL_CLOCK_COLUMNS).toArrow(), expected)


def fail_after_calls(write_fn, num_calls: int):
    """Wrap `write_fn` to raise OSError right after call number `num_calls` completes."""
    results = []

    def write_then_fail(*args):
        results.append(write_fn(*args))
        if len(results) == num_calls:
            raise OSError("made-up failure")

    return write_then_fail


@pytest.mark.parametrize(
    "kind, writes",
    [
        *((kind, 1) for kind in REFERENCE_QUERIES),
        (HistoryLoad, 2),
        (HistoryLoad, 3),
        (LiveDailyGmv, 2),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_output_is_exactly_once_after_mid_batch_crash(
    spark, tmp_path, monkeypatch, kind, writes
):
    for batch_id, rows in enumerate(make_input_batches(kind, 3)):
        job = open_job(kind, spark, tmp_path)
        write_input_batch(job, batch_id, rows)
        if batch_id == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made-up failure"
            ):
                patch.setattr(
                    CommitRecords,
                    "append",
                    fail_after_calls(CommitRecords.append, writes),
                )
                patch.setattr(
                    feed_streams,
                    "append_batch",
                    fail_after_calls(feed_streams.append_batch, writes),
                )
                job.run_available()
        else:
            job.run_available()
    assert_expected_result(open_job(kind, spark, tmp_path), tmp_path)


@pytest.mark.parametrize(
    "kind", [EventDeduplication, CurrentFacts], ids=lambda kind: kind.__name__
)
def test_single_run_processes_multiple_micro_batches(spark, tmp_path, kind):
    job = open_job(kind, spark, tmp_path, files_per_batch=1)
    for batch_id, rows in enumerate(make_input_batches(kind, 5)):
        write_input_batch(job, batch_id, rows)
    job.run_available()
    assert len(list(tmp_path.glob("output/checkpoints/*/commits/[0-9]"))) == 5
    assert_expected_result(job, tmp_path)


@pytest.mark.parametrize(
    "kind", [PurchaseState, LiveDailyGmv, HistoryLoad], ids=lambda kind: kind.__name__
)
def test_compaction_between_runs_preserves_result(spark, tmp_path, kind):
    job = open_job(kind, spark, tmp_path, layout=Layout(buckets=3))
    for batch_id, rows in enumerate(make_input_batches(kind, 2)):
        write_input_batch(job, batch_id, rows)
        job.run_available()
        assert bool(job.compact()) == (batch_id > 0)
    assert_expected_result(job, tmp_path)


@pytest.mark.parametrize(
    "rules", [DEFAULT_RULES, SHARED_ITEM_RULES], ids=lambda rules: rules.item_link
)
def test_late_event_rewrites_only_affected_partitions(spark, tmp_path, rules):
    job = open_job(HistoryLoad, spark, tmp_path, rules=rules)
    input_rows = [(table, row) for table in job.inputs for row in EXAMPLE[table.name]]
    write_input_batch(job, 0, input_rows)
    job.run_available()

    def ingest_and_get_rewritten_days(table, event) -> list[str]:
        before = get_history_file_mtimes(job.warehouse, bool)
        input_rows.append((table, event))
        write_input_batch(job, len(input_rows), input_rows[-1:])
        job.run_available()
        after = get_history_file_mtimes(job.warehouse, bool)
        return sorted(
            {file.parent.name[-5:] for file, _ in before.items() ^ after.items()}
        )

    assert ingest_and_get_rewritten_days(*input_rows[0]) == []
    # The 07-12 correction is reverted on the same day, so its version is removed and the next one is renumbered.
    retraction = {
        **EXAMPLE[ITEMS.name][-1],
        "purchase_value": 50.0,
        "transaction_datetime": utc_timestamp(day("07-12"), 23),
    }
    assert ingest_and_get_rewritten_days(ITEMS, retraction) == ["07-12", "07-15"]
    assert_expected_history(
        job.warehouse,
        {
            table.name: [row for source, row in input_rows if source is table]
            for table in job.inputs
        },
    )


def test_restart_restores_partially_overwritten_partitions(
    spark, tmp_path, monkeypatch
):
    def truncate_then_fail(table, *_):
        table.empty_days(table.days()[-2:])
        raise OSError("made-up failure")

    job = open_job(HistoryLoad, spark, tmp_path)
    first_batch, second_batch = make_input_batches(HistoryLoad, 2)
    write_input_batch(job, 0, first_batch)
    job.run_available()
    write_input_batch(job, 1, second_batch)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(DayTable, "replace_days", truncate_then_fail)
        job.run_available()
    with pytest.raises(ReopenedDaysError):
        job.result()
    job.run_available()
    assert_expected_result(job, tmp_path)


def test_alerts_are_independent_of_batch_boundaries(spark, tmp_path):
    job = open_job(MissingComponentAlerts, spark, tmp_path)
    for batch_id, rows in enumerate(make_input_batches(MissingComponentAlerts, 9)):
        write_input_batch(job, batch_id, rows)
        job.run_available()
    assert_expected_result(job, tmp_path)


def test_restart_without_new_input_adds_no_rows(spark, tmp_path):
    job = open_job(LandingIngest, spark, tmp_path)
    write_input_batch(job, 0, make_input_batches(LandingIngest, 1)[0])
    job.run_available()
    job.run_available()
    assert sorted(row.line_id for row in job.result().collect()) == list(
        range(len(TABLES[LANDING_LINES.name]))
    )
