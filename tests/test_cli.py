"""End-to-end CLI tests, from landing ingestion to quality gates and reports."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from asknown import catalog
from asknown.cli import main
from asknown.crosscheck import statement
from asknown.sources.schemas import ITEMS
from tests.made_up import write_data_dir
from tests.support import assert_same_table, run_duckdb_query
from tests.test_three_purchases import TABLES


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str) -> tuple[int, str]:
        return main(command.split(), spark), capsys.readouterr().out

    return run_command


def test_load_report_gate_and_verify_commands(run, tmp_path):
    data = write_data_dir(TABLES, tmp_path / "data")
    warehouse = f"--warehouse {tmp_path}/warehouse"
    load = f"load --data {data} {warehouse}"
    assert run(f"{load} --day 2023-02-05") == (
        0,
        "INCREMENTAL: 4 versions from 5 days; loaded through 2023-02-05\n",
    )
    assert run(load) == (
        0,
        "INCREMENTAL: 7 versions from 7 days; loaded through 2023-08-10\n",
    )
    assert run(f"{load} --replay-from 2023-07-01")[1].startswith(
        "REBUILD: 3 versions from 3 days"
    )
    assert run(f"{load} --reset")[1].startswith("REBUILD: 11 versions from 12 days")

    assert (
        "|2023-01-20|nacional  |50.00|1 "
        in run(f"report daily-gmv {warehouse} --as-of 2023-01-31")[1]
    )
    assert "-2000.00" in run(f"report restatements {warehouse} --close 2023-03-31")[1]

    assert run(f"gate {warehouse} --day 2023-08-10")[0] == 0
    exit_code, output = run(f"gate {warehouse} --day 2023-07-15")
    assert exit_code == 1 and output.endswith("failed: no_future\n")
    assert output.startswith(
        "2023-07-15: 1 versions against a daily mean of 1.0; 100% restated\n"
    )
    assert (
        run(
            f"verify --data {data} --snapshot 2023-03-31 --later 2023-12-31 --replay-from 2023-02-05"
        )[0]
        == 0
    )


def test_gated_day_is_published_only_after_passing_checks(run, tmp_path):
    # Inject a fault: give the 2023-07-12 correction a negative value.
    *valid_items, correction = TABLES[ITEMS.name]
    invalid_tables = {
        **TABLES,
        ITEMS.name: [*valid_items, {**correction, "purchase_value": -55.0}],
    }
    valid = write_data_dir(TABLES, tmp_path / "sound")
    invalid = write_data_dir(invalid_tables, tmp_path / "faulty")
    warehouse = f"--warehouse {tmp_path}/warehouse"
    assert run(f"load --data {invalid} {warehouse} --gated-day 2023-07-11")[0] == 0

    exit_code, output = run(f"load --data {invalid} {warehouse} --gated-day 2023-07-12")
    assert exit_code == 1 and output.endswith("failed: valid_amount\n")
    assert run(f"status {warehouse}")[1].startswith("loaded through 2023-07-11\n")
    assert run(f"gate {warehouse}")[0] == 0

    assert run(f"load --data {valid} {warehouse} --gated-day 2023-07-12")[0] == 0
    assert run(f"audit --data {valid} {warehouse}") == (0, "passed\n")
    assert run(f"audit --data {invalid} {warehouse}") == (
        1,
        "1 versions differ; replay from 2023-07-12\n",
    )

    quarantine_args = f"--warehouse {tmp_path}/other --gated-day 2023-08-10 --quarantine {tmp_path}/gated"
    assert run(f"load --data {invalid} {quarantine_args}")[0] == 0
    assert set(
        pq.read_table(tmp_path / "gated" / "published")["purchase_id"].to_pylist()
    ) == {56, 69}


def test_sql_command_binds_parameters(run, tmp_path):
    run(
        f"load --data {write_data_dir(TABLES, tmp_path / 'data')} --warehouse {tmp_path}/warehouse"
    )
    sql_file = tmp_path / "since.sql"
    sql_file.write_text(
        "SELECT sum(gmv_amount) FROM vw_purchase_gmv_current WHERE gmv_date >= :since"
    )
    assert (
        "|55.00 "
        in run(
            f"sql {sql_file} --warehouse {tmp_path}/warehouse --set since=2023-03-01"
        )[1]
    )

    command = f"sql drill_through --warehouse {tmp_path}/warehouse --set month=202301 --set subsidiary=nacional"
    assert (
        "|2023-01-20|55         |nacional  |50.00 "
        in run(f"{command} --set as_of=2023-03-31")[1]
    )
    assert (
        run(command)[0]
        == run(f"{command} --set as_of=20230331")[0]
        == run(f"{command} --set as_of=soon")[0]
        == 2
    )


def test_warehouse_with_retained_feeds_supports_recovery_and_expiry(run, tmp_path):
    incomplete_dir = write_data_dir(
        {**TABLES, ITEMS.name: TABLES[ITEMS.name][:-1]}, tmp_path / "lagging"
    )
    warehouse = f"--warehouse {tmp_path}/warehouse"
    load = f"load --keep-feeds --data {write_data_dir(TABLES, tmp_path / 'data')} {warehouse}"
    assert run(f"load --keep-feeds --data {incomplete_dir} {warehouse}")[0] == 0
    assert run(load)[0] == 2 and "REPLAYED" in run(f"{load} --recover")[1]
    assert (
        "transaction_date=2023-01-20"
        in run(f"expire {warehouse} --keep-from 2023-07-01")[1]
    )
    assert run(f"{load} --replay-from 2023-06-30")[0] == 2
    assert run(f"{load} --replay-from 2023-07-01")[1].startswith("REBUILD: 3 versions")


def test_gate_fails_for_missing_warehouse(spark, capsys, tmp_path):
    assert main(["gate", "--warehouse", f"{tmp_path}/nowhere"], spark) == 2
    assert "nothing has been loaded" in capsys.readouterr().err


def test_run_command_passes_parameters_to_job(run, tmp_path):
    output = run(
        f"run extra_info_state_asof --data {write_data_dir(TABLES, tmp_path)} --set as_of=2023-01-23"
    )[1]
    assert "|nacional" in output and "internacional" not in output


def test_parameter_types_are_inferred_from_defaults():
    job = catalog.JOBS["gmv_month_at_cutoffs"]
    cutoffs = (date(2023, 1, 2), date(2023, 3, 4))
    assert catalog.parse_arguments(job, {"cutoffs": "2023-01-02,2023-03-04"}) == {
        "cutoffs": cutoffs
    }
    assert catalog.parse_arguments(catalog.JOBS["audit_sample"], {"size": "3"}) == {
        "size": 3
    }
    with pytest.raises(ValueError, match="takes month, cutoffs"):
        catalog.parse_arguments(job, {"year": "2023"})


def test_every_job_is_listed_and_documented(run):
    listing = run("jobs")[1]
    docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert not [
        name
        for name in catalog.JOBS
        if f"{name}(" not in listing or f"`{name}`" not in docs
    ]


def test_chained_streams_match_batch_history(spark, run, tmp_path, unruly_dir):
    spark.read.parquet(f"{unruly_dir}/landing_lines.parquet").write.parquet(
        f"{tmp_path}/landed/landing_lines.parquet"
    )
    run(f"stream landing --data {tmp_path}/landed --into {tmp_path}/streamed")
    run(f"stream history --data {tmp_path}/streamed --into {tmp_path}/live")
    run(f"ingest --data {tmp_path}/landed --into {tmp_path}/feeds")
    run(f"load --data {tmp_path}/feeds --warehouse {tmp_path}/batch/warehouse")
    _, stream_report = run(
        f"report versions --rows 999 --warehouse {tmp_path}/live/warehouse"
    )
    _, batch_report = run(
        f"report versions --rows 999 --warehouse {tmp_path}/batch/warehouse"
    )
    assert "RESTATEMENT" in stream_report and stream_report == batch_report


def test_output_option_writes_full_report(spark, run, tmp_path, unruly_dir):
    run(f"load --data {unruly_dir} --warehouse {tmp_path}/warehouse")
    run(f"report lineage --warehouse {tmp_path}/warehouse --output {tmp_path}/lineage")
    actual = spark.read.parquet(f"{tmp_path}/lineage").toArrow()
    assert_same_table(actual, run_duckdb_query(statement("lineage"), unruly_dir))


def test_ingested_feeds_can_be_loaded(run, tmp_path, unruly_dir):
    assert run(f"ingest --data {unruly_dir} --into {tmp_path}/feeds")[0] == 0
    assert run(f"load --data {tmp_path}/feeds --warehouse {tmp_path}/warehouse")[
        1
    ].endswith("through 2023-12-31\n")


def test_rejects_invalid_date_argument(run):
    with pytest.raises(SystemExit):
        run("gate --warehouse anywhere --day tomorrow")
