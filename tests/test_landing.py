"""Tests that landing lines are parsed with strict types and each is routed to a feed or to quarantine."""

import json
import random
import re
from datetime import date, datetime, timezone

import pyarrow.parquet as pq

from asknown.plans import jobs
from asknown.plans.ingest import ingest_lines
from asknown.sources import schemas
from asknown.sources.landing import parse_lines, get_rejected_lines
from asknown.sources.schemas import FEED_TABLES, LANDING_LINES, QUARANTINED_LINES
from asknown.sources.tables import from_records, read_table
from asknown.streaming.jobs import stream_landing_ingest
from tests.support import assert_same_records, collect_records

TIMESTAMP_FIELD = '"transaction_datetime": "2023-03-31 23:59:59"'
VALID_FIELDS = f'"purchase_id": 1, {TIMESTAMP_FIELD}'

# Synthetic lines, most of them deliberately corrupted, as (feed, body, expected rejection reason).
CASES = [
    ("purchase", f"{{{VALID_FIELDS}}}", None),
    ("purchase", f" \t\n{{ {VALID_FIELDS} }}\r\n", None),
    (
        "purchase",
        f'{{{VALID_FIELDS}, "buyer_id": null, "order_date": "2024-02-29", "purchase_total_value": 7}}',
        None,
    ),
    (
        "purchase",
        f'{{{VALID_FIELDS}, "purchase_total_value": 1e20, "purchase_status": " a\\u00e7\\"\\n"}}',
        None,
    ),
    (
        "purchase",
        f'{{{VALID_FIELDS}, "purchase_total_value": 123456789012345678901234567890123456789012.5}}',
        None,
    ),
    (
        "purchase",
        f'{{{VALID_FIELDS}, "purchase_partition": "x", "transaction_date": 5, "item_quantity": "other feed"}}',
        None,
    ),
    (
        "purchase",
        f'{{{VALID_FIELDS}, "Buyer_Id": "x", "note": {{"a": [1, {{"b": 1, "b": 2}}]}}, "corrupt": 1}}',
        None,
    ),
    (
        "purchase",
        f'{{"purchase_id": "first", {VALID_FIELDS}, "buyer_id": "x", "buyer_id": 2}}',
        None,
    ),
    ("purchase", f'{{{VALID_FIELDS}, "buyer_id": 2, "buyer_id": null}}', None),
    ("purchase", f'{{"purchase_id": -9223372036854775808, {TIMESTAMP_FIELD}}}', None),
    (
        "product_item",
        f'{{{VALID_FIELDS}, "item_quantity": 2147483647, "purchase_value": 0.30000000000000004}}',
        None,
    ),
    (
        "product_item",
        f'{{{VALID_FIELDS}, "purchase_value": -1e999, " product_id": "padded name"}}',
        None,
    ),
    ("purchase_extra_info", f'{{{VALID_FIELDS}, "subsidiary": ""}}', None),
    (
        "purchase_extra_info",
        rf'{{{VALID_FIELDS}, "subsidiary": "\" \u0022 \\\"\\"}}',
        None,
    ),
    (
        "purchase_extra_info",
        f'{{{VALID_FIELDS}, "subsidiary": {json.dumps('a"' * 50_000)}}}',
        None,
    ),
    (
        "purchase",
        '{"purchase_id": -0, "transaction_datetime": "0001-01-01 00:00:00"}',
        None,
    ),
    (
        "purchase",
        '{"purchase_id": 1, "transaction_datetime": "1582-10-10 12:00:00", "order_date": "1582-10-10"}',
        None,
    ),
    (
        "purchase",
        '{"purchase\\u005fid": 1, "transaction_datetime": "9999-12-31 23:59:59"}',
        None,
    ),
    ("Purchase", f"{{{VALID_FIELDS}}}", "UNKNOWN_FEED"),
    (None, None, "UNKNOWN_FEED"),
    *(
        ("purchase", body, "MALFORMED")
        for body in [
            None,
            "",
            " ",
            "null",
            "17",
            '"text"',
            "[]",
            f"[{{{VALID_FIELDS}}}]",
            f"{{{VALID_FIELDS}",
            f"{{{VALID_FIELDS},}}",
            f"{{{VALID_FIELDS}}} x",
            f"{{{VALID_FIELDS}}}}}",
            f"{{{VALID_FIELDS}}}] x",
            f"{{{VALID_FIELDS}}},0] x",
            f'{{{VALID_FIELDS}}},{{"is_end":true}}]}}',
            f'{{{VALID_FIELDS}}}],"objects":[{{{VALID_FIELDS}}}',
            f"{{{VALID_FIELDS}}}{{{VALID_FIELDS}}}",
            f"{{{VALID_FIELDS}}},{{{VALID_FIELDS}}}",
            f"{{{VALID_FIELDS}, 'buyer_id': 1}}",
            f'{{{VALID_FIELDS}, "buyer_id": 01}}',
            f'{{{VALID_FIELDS}, "purchase_total_value": NaN}}',
            f'{{{VALID_FIELDS}, "purchase_status": "a\tb"}}',
            f'{{{VALID_FIELDS}, "note": "\\x"}}',
        ]
    ),
    ("purchase", "{}", "BAD_TIME"),
    *(
        (
            "purchase",
            f'{{"purchase_id": "bad too", "transaction_datetime": {value}}}',
            "BAD_TIME",
        )
        for value in [
            "null",
            "1680307199",
            '"2023-03-31"',
            '"2023-03-31T23:59:59"',
            '"2023-02-29 10:00:00"',
            '"2023-03-31 24:00:00"',
            '"2023-03-31 23:59:60"',
            '"2023-3-31 23:59:59"',
            '"2023-03-31 23:59:59.5"',
            '"2023-03-31 23:59:59\\n"',
        ]
    ),
    ("purchase", f'{{"PURCHASE_ID": 1, {TIMESTAMP_FIELD}}}', "BAD_KEY"),
    *(
        (
            "purchase",
            f'{{"purchase_id": {value}, {TIMESTAMP_FIELD}, "buyer_id": "bad too"}}',
            "BAD_KEY",
        )
        for value in ["null", '"1"', "1.0", "1e2", "true", "[1]", "9223372036854775808"]
    ),
    *(
        (feed, f"{{{VALID_FIELDS}, {field}}}", "BAD_VALUE")
        for feed, field in [
            ("purchase", '"buyer_id": "2"'),
            ("purchase", '"order_date": "2023-02-30"'),
            ("purchase", '"order_date": "2023-02-03 00:00:00"'),
            ("purchase", '"release_date": ""'),
            ("purchase", '"purchase_total_value": "1.5"'),
            ("purchase", '"purchase_total_value": "NaN"'),
            ("product_item", '"item_quantity": 2147483648'),
            ("product_item", '"purchase_value": false'),
            ("purchase_extra_info", '"subsidiary": 2'),
            ("purchase_extra_info", '"subsidiary": {"code": 2}'),
            ("purchase_extra_info", '"subsidiary": {"code": 2, "code": 3}'),
        ]
    ),
]


def cast_json_value(value, data_type):
    """Cast a JSON value to a column type using Python's own parsers. Raise ValueError if it is incompatible."""
    bits = {schemas.BIGINT: 63, schemas.INT: 31}.get(data_type)
    if value is None or (data_type == schemas.TEXT and type(value) is str):
        return value
    if bits and type(value) is int and -(2**bits) <= value < 2**bits:
        return value
    if data_type == schemas.DOUBLE and type(value) in (int, float):
        return float(value)
    digit_pattern = re.sub("[0-9]", "9", value) if type(value) is str else None
    if data_type == schemas.DATE and digit_pattern == "9999-99-99":
        return date.fromisoformat(value)
    if data_type == schemas.TIMESTAMP and digit_pattern == "9999-99-99 99:99:99":
        return datetime.strptime(value, "%Y-%m-%d %H:%M:%S").replace(
            tzinfo=timezone.utc
        )
    raise ValueError(value)


def judged(line: dict) -> dict:
    """Parse a line in pure Python and return it with its rejection `reason` or, if valid, its event fields."""
    base_record = {
        **{name: None for table in FEED_TABLES.values() for name in table.schema.names},
        **line,
    }
    if line["feed"] not in FEED_TABLES:
        return {**base_record, "reason": "UNKNOWN_FEED"}
    try:
        payload = {**json.loads(line["body"], parse_constant=int)}
    except (TypeError, ValueError):
        return {**base_record, "reason": "MALFORMED"}

    schema = FEED_TABLES[line["feed"]].schema
    partition_cols = [name for name in schema.names if name.endswith("_partition")]
    event, has_cast_error = {}, False
    for name in set(schema.names) - {*partition_cols, "transaction_date"}:
        try:
            event[name] = cast_json_value(payload.get(name), schema[name].dataType)
        except ValueError:
            event[name], has_cast_error = None, True
    violations = {
        "BAD_TIME": event["transaction_datetime"] is None,
        "BAD_KEY": event["purchase_id"] is None,
        "BAD_VALUE": has_cast_error,
    }
    if any(violations.values()):
        return {
            **base_record,
            "reason": next(reason for reason in violations if violations[reason]),
        }

    day = event["transaction_datetime"].date()
    partition_date = event.get("order_date", day)
    partitions = dict.fromkeys(
        partition_cols,
        partition_date and partition_date.year * 100 + partition_date.month,
    )
    return {
        **base_record,
        **event,
        **partitions,
        "transaction_date": day,
        "reason": None,
    }


def get_expected_parsed_lines(data_dir: str) -> list[dict]:
    return [
        judged(line)
        for line in pq.read_table(f"{data_dir}/landing_lines.parquet").to_pylist()
    ]


def make_landing_lines(cases) -> list[dict]:
    return [
        {"line_id": n, "feed": feed, "body": body}
        for n, (feed, body, _) in enumerate(cases)
    ]


def test_assigns_first_matching_rejection_reason(spark):
    parsed = collect_records(
        parse_lines(
            from_records(spark, make_landing_lines(CASES), LANDING_LINES.schema)
        )
    )
    assert len(parsed) == len(CASES)
    assert not [
        (*CASES[row["line_id"]], row["reason"])
        for row in parsed
        if row["reason"] != CASES[row["line_id"]][2]
    ]


def test_fuzzed_line_rejections_match_reference_parser(spark):
    # Fuzz valid lines by replacing a few characters with JSON fragments.
    rng = random.Random(0)
    fragments = [*'"\\{}[],: \t\n0-.e', "", "null", '"is_end":true', '"buyer_id":']
    valid_cases = [case for case in CASES if case[2] is None and len(case[1]) < 1_000]
    cases = []
    for feed, body, _ in rng.choices(valid_cases, k=20_000):
        for _ in range(rng.randint(1, 3)):
            start = rng.randint(0, len(body))
            body = (
                body[:start] + rng.choice(fragments) + body[start + rng.randint(0, 2) :]
            )
        cases.append((feed, body, None))
    lines = make_landing_lines(cases)
    parsed = parse_lines(from_records(spark, lines, LANDING_LINES.schema))
    assert_same_records(
        get_rejected_lines(parsed),
        [line for line in map(judged, lines) if line["reason"]],
    )


def test_accepted_values_are_preserved_exactly(spark, tmp_path):
    lines = make_landing_lines(CASES)
    feeds = ingest_lines(
        from_records(spark, lines, LANDING_LINES.schema), str(tmp_path)
    )
    assert_same_records(
        feeds.stacked(), [line for line in map(judged, lines) if not line["reason"]]
    )


def test_reload_overwrites_feed_and_quarantine_tables(spark, tmp_path, unruly_dir):
    ingest_lines(read_table(spark, unruly_dir, LANDING_LINES), str(tmp_path))
    feeds = ingest_lines(
        from_records(
            spark, make_landing_lines([CASES[0], CASES[-2]]), LANDING_LINES.schema
        ),
        str(tmp_path),
    )
    assert [feed.count() for feed in feeds] == [1, 0, 0]
    assert [path.name for path in tmp_path.glob("*/transaction_date=*")] == [
        "transaction_date=2023-03-31"
    ]
    assert read_table(spark, str(tmp_path), QUARANTINED_LINES).count() == 1


def test_ingest_stores_valid_lines(spark, any_data_dir):
    expected = [
        line for line in get_expected_parsed_lines(any_data_dir) if not line["reason"]
    ]
    assert_same_records(jobs.bronze_ingest(spark, any_data_dir), expected)


def test_quarantine_stores_rejected_lines(spark, any_data_dir):
    expected = [
        line for line in get_expected_parsed_lines(any_data_dir) if line["reason"]
    ]
    assert_same_records(jobs.landing_quarantine(spark, any_data_dir), expected)


def test_stream_outputs_each_line_exactly_once(spark, any_data_dir):
    expected = [
        {**line, "outcome": line["reason"] or "ACCEPTED"}
        for line in get_expected_parsed_lines(any_data_dir)
    ]
    assert_same_records(stream_landing_ingest(spark, any_data_dir), expected)


def test_reference_parser_returns_expected_reasons():
    assert [judged(line)["reason"] for line in make_landing_lines(CASES)] == [
        reason for _, _, reason in CASES
    ]
