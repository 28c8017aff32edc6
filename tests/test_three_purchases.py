"""End-to-end example that traces three purchases from their fifteen events through every report."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from asknown import Warehouse
from asknown.quality.gate import run_quality_gate
from asknown.quality.schema_check import check_files, check_schema
from asknown.reports import gmv, listings, revisions
from asknown.reports.views import (
    CURRENT_VIEW,
    history_table_ddl,
    publish_in_catalog,
    publish_views,
    run_saved_report,
    run_sql,
)
from asknown.sources.schemas import EXTRA_INFO, HISTORY, ITEMS, PURCHASES
from tests.made_up import make_feeds
from tests.support import collect_records


def day(month_and_day: str) -> date:
    return date.fromisoformat(f"2023-{month_and_day}")


def events(columns: str, *rows: tuple) -> list[dict]:
    return [
        {
            **dict.fromkeys([*PURCHASES.schema.names, *ITEMS.schema.names]),
            **dict(zip(columns.split(), values)),
            "transaction_datetime": datetime.fromisoformat(f"2023-{event_time}Z"),
            "transaction_date": day(event_time[:5]),
        }
        for event_time, *values in rows
    ]


# Purchase 55 is corrected three times, 56 is paid late, and 69 changes subsidiary and is refunded.
TABLES = {
    PURCHASES.name: events(
        "purchase_id buyer_id prod_item_id order_date release_date producer_id purchase_status",
        ("01-20 22:00", 55, 15947, 5, day("01-20"), day("01-20"), 852852, "APROVADA"),
        ("01-26 00:01", 56, 369798, 746520, day("01-25"), None, 963963, "INICIADA"),
        ("02-05 10:00", 55, 160001, 5, day("01-20"), day("01-20"), 852852, "APROVADA"),
        (
            "02-10 11:00",
            56,
            369798,
            746520,
            day("01-25"),
            day("02-10"),
            963963,
            "APROVADA",
        ),
        ("02-26 03:00", 69, 160001, 18, day("02-26"), day("02-28"), 96967, "APROVADA"),
        ("07-15 09:00", 55, 160001, 5, day("01-20"), day("03-01"), 852852, "APROVADA"),
        (
            "08-10 08:00",
            69,
            160001,
            18,
            day("02-26"),
            day("02-28"),
            96967,
            "REEMBOLSADA",
        ),
    ),
    ITEMS.name: events(
        "purchase_id prod_item_id product_id item_quantity purchase_value",
        ("01-20 22:02", 55, 5, 696969, 10, 50.0),
        ("01-25 23:59:59", 56, 746520, 808080, 120, 2400.0),
        ("02-26 03:00", 69, 18, 373737, 2, 2000.0),
        ("07-12 09:00", 55, 5, 696969, 10, 55.0),
    ),
    EXTRA_INFO.name: events(
        "purchase_id subsidiary",
        ("01-23 00:05", 55, "nacional"),
        ("01-25 23:59:59", 56, "internacional"),
        ("02-28 01:10", 69, "nacional"),
        ("03-12 07:00", 69, "internacional"),
    ),
}

LATE_ARRIVAL_REASONS = ["SUBSIDIARY_ARRIVED_LATE", "LATE_COMPONENT_ARRIVED"]
PAYMENT_REASONS = ["RELEASE_DATE_CHANGED", "STATUS_CHANGED"]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    example_warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("example")))
    example_warehouse.replay_all(make_feeds(spark, TABLES))
    return example_warehouse


@pytest.fixture
def history(warehouse):
    history_df = warehouse.history()
    publish_views(history_df)
    return history_df


def test_events_produce_eleven_versions_with_change_reasons(history):
    assert listings.all_versions(history).drop("status").collect() == [
        (
            55,
            1,
            day("01-20"),
            "INITIAL",
            "UNKNOWN",
            day("01-20"),
            50,
            True,
            False,
            ["NEW"],
        ),
        (
            55,
            2,
            day("01-23"),
            "LATE_ARRIVAL",
            "nacional",
            day("01-20"),
            50,
            True,
            True,
            LATE_ARRIVAL_REASONS,
        ),
        (
            55,
            3,
            day("02-05"),
            "RESTATEMENT",
            "nacional",
            day("01-20"),
            50,
            True,
            True,
            ["BUYER_CHANGED"],
        ),
        (
            55,
            4,
            day("07-12"),
            "RESTATEMENT",
            "nacional",
            day("01-20"),
            55,
            True,
            True,
            ["VALUE_CORRECTED"],
        ),
        (
            55,
            5,
            day("07-15"),
            "RESTATEMENT",
            "nacional",
            day("03-01"),
            55,
            True,
            True,
            ["RELEASE_DATE_CHANGED"],
        ),
        (
            56,
            1,
            day("01-26"),
            "INITIAL",
            "internacional",
            None,
            0,
            False,
            True,
            ["NEW"],
        ),
        (
            56,
            2,
            day("02-10"),
            "RESTATEMENT",
            "internacional",
            day("02-10"),
            2400,
            True,
            True,
            PAYMENT_REASONS,
        ),
        (
            69,
            1,
            day("02-26"),
            "INITIAL",
            "UNKNOWN",
            day("02-28"),
            2000,
            True,
            False,
            ["NEW"],
        ),
        (
            69,
            2,
            day("02-28"),
            "LATE_ARRIVAL",
            "nacional",
            day("02-28"),
            2000,
            True,
            True,
            LATE_ARRIVAL_REASONS,
        ),
        (
            69,
            3,
            day("03-12"),
            "RESTATEMENT",
            "internacional",
            day("02-28"),
            2000,
            True,
            True,
            ["SUBSIDIARY_RESTATED"],
        ),
        (
            69,
            4,
            day("08-10"),
            "RESTATEMENT",
            "internacional",
            day("02-28"),
            0,
            False,
            True,
            ["STATUS_CHANGED"],
        ),
    ]


def test_refunded_purchase_reports_exclusion_reason(history):
    current_df = listings.current_purchases(history).select(
        "purchase_id", "v", "why_not"
    )
    assert current_df.collect() == [
        (55, 5, None),
        (56, 2, None),
        (69, 4, "REEMBOLSADA"),
    ]


def test_daily_gmv_counts_refunded_purchase_with_zero_amount(spark, history):
    assert run_saved_report(spark, "daily_gmv").collect() == [
        (day("02-10"), "internacional", 2400, 1),
        (day("02-28"), "internacional", 0, 1),
        (day("03-01"), "nacional", 55, 1),
    ]


def test_unfiltered_current_view_sums_to_total_gmv(spark, history):
    assert spark.sql(f"SELECT sum(gmv_amount) FROM {CURRENT_VIEW}").first()[0] == 2455
    assert gmv.overall_totals(history).collect() == [(3, 2455, 2, 2455)]


def test_filtered_current_view_excludes_superseded_versions(spark, history):
    assert spark.table(CURRENT_VIEW).where("subsidiary = 'UNKNOWN'").isEmpty()


def test_as_of_report_returns_point_in_time_values(spark, history):
    assert run_saved_report(spark, "daily_gmv_as_of", as_of="2023-02-26").collect() == [
        (day("01-20"), "nacional", 50, 1),
        (day("02-10"), "internacional", 2400, 1),
        (day("02-28"), "UNKNOWN", 2000, 1),
    ]


@pytest.mark.parametrize(
    "value",
    [
        "yesterday",
        "2023-02-30",
        "2023-01-01' OR '1' = '1",
        20230101,
        None,
        datetime.min,
    ],
)
def test_as_of_parameter_rejects_invalid_dates(spark, history, value):
    with pytest.raises(ValueError):
        run_saved_report(spark, "daily_gmv_as_of", as_of=value)


def test_january_gmv_is_empty_after_release_date_moves_to_march(history):
    january_df = gmv.compute_month_gmv_at_cutoffs(
        history, day("01-01"), [day("01-31"), day("03-31"), day("12-31")]
    )
    assert sorted(january_df.collect()) == [
        (day("01-31"), day("01-20"), "nacional", 50, 1),
        (day("03-31"), day("01-20"), "nacional", 50, 1),
    ]


def test_restatements_report_deltas_and_reasons_since_march(history):
    audit_df = revisions.restatements(history, day("03-31")).select(
        "purchase_id", "delta", "latest_reason"
    )
    assert audit_df.collect() == [
        (55, Decimal(5), ["RELEASE_DATE_CHANGED"]),
        (69, Decimal(-2000), ["STATUS_CHANGED"]),
    ]


def test_event_times_are_stored_as_instants(history):
    (first_version,) = collect_records(
        history.where("purchase_id = 56 AND version_number = 1")
    )
    assert first_version["src_product_item_event_ts"] == datetime(
        2023, 1, 25, 23, 59, 59, tzinfo=timezone.utc
    )
    assert first_version["version_valid_from_ts"] == datetime(
        2023, 1, 26, 0, 1, tzinfo=timezone.utc
    )


def test_quality_gate_passes_latest_batch_and_fails_older_batch(history):
    result = run_quality_gate(history, day("08-10"))
    assert len(result.rows) == 12 and all(row.ok for row in result.rows)
    assert run_quality_gate(history, day("07-15")).failures == ["no_future"]


def test_history_files_match_declared_schema(spark, warehouse):
    stored_df = spark.read.parquet(f"{warehouse.root}/history")
    assert stored_df.schema == HISTORY.schema
    assert check_schema(stored_df).passed


def test_history_can_be_registered_in_catalog(spark, warehouse):
    spark.sql(history_table_ddl("example_history", f"{warehouse.root}/history"))
    spark.catalog.recoverPartitions("example_history")
    assert spark.table("example_history").count() == 11


def test_catalog_readers_see_only_committed_days(spark, tmp_path):
    def publish_and_get_total() -> Decimal:
        publish_in_catalog(incremental_warehouse, "default")
        return (
            spark.newSession()
            .sql(f"SELECT sum(gmv_amount) FROM {CURRENT_VIEW}")
            .first()[0]
        )

    incremental_warehouse = Warehouse(spark, str(tmp_path))
    incremental_warehouse.catch_up(make_feeds(spark, TABLES), day("03-31"))
    staged = incremental_warehouse.stage(make_feeds(spark, TABLES))
    assert publish_and_get_total() == 4450
    incremental_warehouse.commit(staged)
    assert publish_and_get_total() == 2455


@pytest.mark.parametrize(
    "text",
    ["nacional' OR '1'='1", "\\' OR true --", ":month", "${spark.app.name}", "a\\nb"],
)
def test_parameter_binding_prevents_sql_injection(spark, history, text):
    assert run_sql(spark, "SELECT :text, :month", text=text, month=1).first() == (
        text,
        1,
    )
    assert run_saved_report(
        spark, "drill_through", as_of="2023-03-31", month=202301, subsidiary=text
    ).isEmpty()


@pytest.mark.parametrize(
    "changed_columns, failures",
    [
        (["*"], {}),
        (["* EXCEPT (buyer_id)", "1 AS note"], {"buyer_id": "bigint", "note": "int"}),
        (
            ["* EXCEPT (gmv_amount)", "double(gmv_amount) AS gmv_amount"],
            {"gmv_amount": "decimal(18,2)|double"},
        ),
    ],
)
def test_schema_check_covers_every_partition(
    spark, history, tmp_path, changed_columns, failures
):
    for partition_date, columns in (
        ("2023-01-20", ["*"]),
        ("2023-01-23", changed_columns),
    ):
        partition_df = history.where(
            f"transaction_date = '{partition_date}'"
        ).selectExpr(*columns)
        partition_df.write.parquet(
            f"{tmp_path}/a table", "append", partitionBy="transaction_date"
        )
    result = check_files(spark, f"{tmp_path}/a table")
    assert {
        row.column_name: row.data_type for row in result.rows if not row.ok
    } == failures
