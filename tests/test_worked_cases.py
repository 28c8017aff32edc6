"""Edge cases for reports and reconciliations, using small synthetic tables and hand-computed results.

Tables are defined as text. Dates and timestamps are in 2023, `-` is null, and omitted columns are also null.
"""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from asknown.finance import jobs as finance
from asknown.quality import jobs as quality
from asknown.reports import jobs as reports
from asknown.sources import schemas
from tests.made_up import ALL_TABLES, utc_timestamp, write_data_dir
from tests.support import collect_records

PARSERS = {
    schemas.BIGINT: int,
    schemas.INT: int,
    schemas.DOUBLE: float,
    schemas.MONEY: Decimal,
    schemas.BOOLEAN: "yes".__eq__,
    schemas.TEXT: str,
    schemas.TEXTS: lambda text: text.split(","),
    schemas.DATE: lambda text: date.fromisoformat(f"2023-{text}"),
    schemas.TIMESTAMP: lambda text: datetime.fromisoformat(f"2023-{text}Z"),
}


def split_cells(text: str) -> list[list[str]]:
    return [line.split() for line in text.strip().splitlines()]


def parse_text_table(text: str, table: schemas.Table) -> list[dict]:
    """Parse a text table into records. The event time defaults to the start of the ingestion day."""
    columns, *lines = split_cells(text)
    parsers = [PARSERS[table.schema[column].dataType] for column in columns]
    rows = [
        {
            c: None if cell == "-" else parse(cell)
            for c, parse, cell in zip(columns, parsers, line)
        }
        for line in lines
    ]
    return [
        {
            "transaction_datetime": utc_timestamp(
                row.get("transaction_date", date.min)
            ),
            **row,
        }
        for row in rows
    ]


def shown(value) -> str:
    match value:
        case None:
            return "-"
        case bool():
            return "yes" if value else "no"
        case datetime():
            return f"{value.astimezone(timezone.utc):%m-%dT%H:%M}"
        case date():
            return f"{value:%m-%d}"
        case float() | Decimal():
            return f"{float(value):g}"
    return str(value)


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that writes input tables and returns a function for asserting a job's output on them."""

    def write_tables(**texts: str):
        data_dir = write_data_dir(
            {
                t.name: parse_text_table(texts[t.name], t)
                for t in ALL_TABLES
                if t.name in texts
            },
            tmp_path,
        )

        def expect(job, expected: str, where: str = "true") -> None:
            rows = [
                list(map(shown, row.values()))
                for row in collect_records(job(spark, data_dir).where(where))
            ]
            assert sorted(rows) == sorted(split_cells(expected))

        return expect

    return write_tables


def test_ledger_reconciliation_flags_one_cent_mismatch_and_ignores_duplicates(given):
    expect = given(
        stored_history="""
            purchase_id version_number transaction_date gmv_amount subsidiary
            1 1 01-01 10.00 a
            2 1 01-01 10.00 a
            2 2 01-05 10.01 a
            3 1 01-01 7.00  a
            4 1 01-03 -     -""",
        finance_ledger="""
            entry_id purchase_id amount posted_on
            1 1 10.00 01-01
            1 1 10.00 01-01
            2 2 10.00 01-04
            3 4 -     01-02
            4 - 1.00  01-01
            5 - 2.00  01-01""",
    )
    expect(
        finance.ledger_reconciliation,
        """2 10.01 10 1 0.01 AMOUNT_DIFFERS
           3 7     0  0 7    NOT_IN_LEDGER
           - 0     3  2 -3   NOT_IN_HISTORY""",
    )
    expect(
        finance.ledger_entries_asof_history,
        """1 1 01-01 10 1 10 a no
           2 2 01-04 10 1 10 a yes
           3 4 01-02 -  - -  - -
           4 - 01-01 1  - -  - -
           5 - 01-01 2  - -  - -""",
    )


def test_items_and_costs_use_latest_event_and_round_to_cents(given):
    expect = given(
        purchase_cdc="""
            purchase_id prod_item_id producer_id purchase_total_value release_date purchase_status transaction_date
            1 10 7 10.004 01-02 APROVADA  01-01
            2 10 7 10.005 01-02 APROVADA  01-01
            3 30 7 5      01-02 APROVADA  01-01
            3 30 7 -      01-02 CANCELADA 01-03
            4 -  - 8      -     INICIADA  01-01""",
        product_item_cdc="""
            purchase_id prod_item_id product_id item_quantity purchase_value transaction_date
            1 10 100 2 10 01-01
            2 10 100 3 10 01-02
            3 30 300 1 6  01-01""",
        order_cost_cdc="""
            purchase_id order_transaction_cost_vat_value order_transaction_cost_installment_value transaction_date
            1 9     9 01-01
            1 0.125 - 01-02
            3 1     1 01-02
            3 1     1 01-03
            9 1     1 01-01""",
    )
    expect(finance.header_item_value_check, "2 7 10.01 10 0.01 \n 4 - 8 - -")
    expect(finance.item_link_disagreements, "1 10 100 100 2 3 10 10")
    expect(finance.net_gmv_after_costs, "01-01 UNKNOWN 2 1 20 0.13 0 19.87")
    expect(reports.producer_running_gmv, "1 7 01-02 10 1 10 \n 2 7 01-02 10 2 20")
    expect(
        finance.cost_events_asof_purchase,
        """3 01-02T00:00 01-02 1 1 01-01T00:00 APROVADA  01-02 7
           3 01-03T00:00 01-03 1 1 01-03T00:00 CANCELADA 01-02 7
           9 01-01T00:00 01-01 1 1 -           -         -     -""",
        where="purchase_id > 1",
    )


def test_revision_reports_reflect_subsidiary_change_refund_and_late_entry(given):
    expect = given(
        stored_history="""
            purchase_id version_number transaction_date gmv_date subsidiary gmv_amount producer_id
            1 1 03-31 03-01 - 10 7
            1 2 04-01 03-01 a 12 7
            2 1 03-05 03-01 a 10 8
            2 2 04-02 03-01 a 0  8
            3 1 03-05 -     a 0  9
            3 2 04-02 03-01 a 10 9
            3 1 04-03 03-01 a 99 9""",
    )
    expect(
        reports.gmv_restatement_bridge,
        "03-01 - 10 0 0 10 0 0 \n 03-01 a 10 10 12 0 -10 22",
    )
    expect(reports.gmv_revision_triangle, "03-31 03-01 20 2 20 \n 04-30 03-01 22 3 2")
    expect(
        reports.gmv_delta_postings,
        """03-05 03-01 a 10  10
           03-31 03-01 - 10  10
           04-01 03-01 - -10 0
           04-01 03-01 a 12  22""",
    )
    expect(
        reports.top_producers_by_month,
        "03-01 1 7 12 10 1 \n 03-01 2 9 10 - - \n 03-01 3 8 0 10 2",
    )


def test_rolling_window_spans_seven_days_and_cube_separates_nulls_from_totals(given):
    expect = given(
        stored_history="""
            purchase_id version_number transaction_date gmv_date gmv_amount is_gmv_eligible buyer_id item_quantity
            1 1 02-09 01-26 1 yes 5 2
            2 1 02-09 02-01 2 yes 5 -
            3 1 02-09 02-02 4 yes - 1
            4 1 02-09 02-02 - no  6 1""",
    )
    expect(
        reports.gmv_rolling_totals,
        "01-26 - 1 1 1 0 \n 02-01 - 2 3 2 0 \n 02-02 - 4 6 6 1",
    )
    expect(
        reports.gmv_metric_cube,
        """0 01-01 - - 1 2 1 1 1
           0 02-01 - - 6 1 2 1 3
           7 -     - - 7 3 3 1 2.33333""",
        where="grain IN (0, 7)",
    )


def test_seven_day_threshold_is_inclusive(given):
    expect = given(
        purchase_cdc="""
            purchase_id order_date release_date purchase_status transaction_date
            1 01-02 01-09 APROVADA    01-02
            2 01-02 01-10 REEMBOLSADA 01-02
            3 01-02 01-01 cancelada   01-02
            4 01-02 -     CANCELADA   01-02""",
        product_item_cdc="""
            purchase_id purchase_value transaction_date
            1 10 01-09
            2 20 01-10
            3 40 01-01""",
    )
    expect(
        quality.component_arrival_lag,
        "01-01 product_item 4 1 1 1 7 8 8 \n 01-01 purchase_extra_info 4 4 0 0 - - -",
    )
    expect(reports.producer_order_outcomes, "- 01-01 4 3 1 1 1 0.333333")
    expect(reports.rule_change_impact, "01-01 UNKNOWN 1 50 10 -40")


def test_computes_status_durations_and_daily_backlog(given):
    expect = given(
        stored_history="""
            purchase_id version_number transaction_date purchase_status missing_components subsidiary gmv_amount
            1 1 01-01 - product_item,purchase_extra_info UNKNOWN -
            1 2 01-03 - purchase_extra_info              UNKNOWN 5
            1 3 01-06 A -                                a       5
            2 1 01-03 - -                                unknown 9
            2 2 01-06 A -                                UNKNOWN 9""",
    )
    expect(reports.status_transitions, "- A 2 2 4 5")
    expect(
        reports.incomplete_backlog_by_day,
        "01-01 1 1 1 1 0 \n 01-03 2 0 1 1 5 \n 01-06 2 0 0 1 9",
    )


def test_feed_checks_report_overlapping_issues_and_empty_days(given):
    expect = given(
        extra_info_cdc="""
            purchase_id transaction_datetime transaction_date
            1 01-01T23:59 01-01
            1 01-01T23:58 01-03
            1 01-01T23:58 01-03
            1 01-01T23:59 01-03
            - 01-04T00:00 01-03""",
    )
    expect(
        quality.feed_delivery_profile,
        "purchase_extra_info 01-01 1 0 0 0 0 0 \n purchase_extra_info 01-03 4 1 1 3 1 2",
    )
    expect(
        quality.feed_volume_anomalies,
        """purchase_extra_info 01-01 1 -   UNJUDGED
           purchase_extra_info 01-02 0 1   SILENT
           purchase_extra_info 01-03 4 0.5 SPIKE""",
        where="feed = 'purchase_extra_info'",
    )


def test_watermark_advances_only_on_success_and_rewinds_on_rerun(given):
    expect = given(
        batch_runs="""
            run_id batch_date outcome
            1 01-03 OK
            2 01-04 FAILED
            3 01-01 OK
            4 01-05 OK""",
        stored_history="""
            purchase_id version_number transaction_date processing_date
            1 1 01-01 01-03
            1 2 01-02 01-02
            1 3 01-03 01-04""",
    )
    expect(
        quality.batch_mode_plan,
        """1 01-03 -     -     INCREMENTAL 0
           2 01-04 01-03 01-03 INCREMENTAL 0
           3 01-01 01-03 01-03 REBUILD     0
           4 01-05 01-01 01-03 INCREMENTAL 3""",
    )
    expect(
        quality.batch_run_reconciliation,
        """01-01 1 1 - 1 1 BACKFILLED
           01-02 1 0 - 0 0 UNLOGGED
           01-03 1 0 - 1 1 REGULAR
           01-04 0 0 - 1 0 NOT_LOADED
           01-05 0 0 - 1 1 EMPTY""",
    )
