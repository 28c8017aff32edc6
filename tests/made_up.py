"""Synthetic test tables. Values come from low-cardinality domains to produce many ties, nulls and duplicates."""

import json
import random
from datetime import date, datetime, time, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from asknown.sources import schemas
from asknown.sources.schemas import FEED_TABLES, Table
from asknown.sources.tables import Feeds, from_records

ALL_TABLES = (
    *FEED_TABLES.values(),
    schemas.COSTS,
    schemas.LANDING_LINES,
    schemas.HISTORY,
    schemas.LEDGER,
    schemas.BATCH_RUNS,
    *schemas.OUTLET_FEEDS,
    schemas.OUTLET_HISTORY,
)

# Days on and around the cutoffs that the jobs use by default.
DAYS = [
    date.fromisoformat(f"2023-{day}")
    for day in "01-01 01-31 02-04 02-05 02-06 02-12 03-31 04-01 08-09 08-10 08-11 08-31 09-01 09-17 09-18 09-19 "
    "09-30 10-01 11-30 12-01 12-23 12-24 12-31".split()
]
STATUSES = [
    "APROVADA",
    "APROVADA",
    "INICIADA",
    "CANCELADA",
    "REEMBOLSADA",
    "cancelada",
    " APROVADA",
    "",
    None,
]
SUBSIDIARIES = [
    "nacional",
    "internacional",
    "UNKNOWN",
    "UNKNOWN",
    "a|b",
    "ç",
    "ç",
    "\U0001f30e",
    "",
    None,
]
VALUES = [
    10.0,
    10.004,
    10.005,
    2.675,
    0.0,
    -3.5,
    1e20,
    9e15,
    float("nan"),
    float("inf"),
    None,
]
AMOUNTS = [
    Decimal("10.00"),
    Decimal("10.01"),
    Decimal("0.00"),
    Decimal("-10.00"),
    Decimal("9e15"),
    None,
]


def utc_timestamp(day: date, hour: int = 0, microsecond: int = 0) -> datetime:
    return datetime.combine(day, time(hour, microsecond=microsecond), timezone.utc)


def make_messy_tables(seed: int, num_purchases: int = 40) -> dict[str, list[dict]]:
    """Generate random rows for every table, enforcing only the constraints that the schemas guarantee."""
    rng = random.Random(seed)
    choice = rng.choice
    purchase_ids = [
        *range(1, num_purchases + 1),
        *[1] * (num_purchases // 3),
        None,
        None,
    ]
    item_ids = [
        *range(100, 100 + num_purchases // 2),
        *[100] * (num_purchases // 5),
        None,
        None,
    ]
    nullable_dates = [*DAYS[::3], None]
    domains = {
        "purchase_id": purchase_ids,
        "buyer_id": [*range(500, 500 + 4 * num_purchases), None],
        "prod_item_id": item_ids,
        "order_date": nullable_dates,
        "release_date": nullable_dates + [None],
        "producer_id": [*range(12), None],
        "purchase_partition": [202301, None],
        "prod_item_partition": [202301, 202302, None],
        "purchase_total_value": VALUES,
        "purchase_status": STATUSES,
        "product_id": [7, 7, 8, None],
        "item_quantity": [1, 1, 0, None],
        "purchase_value": VALUES,
        "subsidiary": SUBSIDIARIES,
        "order_transaction_cost_vat_value": VALUES,
        "order_transaction_cost_installment_value": VALUES,
        "order_transaction_cost_date": nullable_dates,
    }

    def make_events(table: Table, count: int) -> list[dict]:
        columns = table.schema.names[:-2]
        rows: list[dict] = []
        for _ in range(count):
            day = choice(DAYS)
            event_time = utc_timestamp(
                choice([day, day, day, choice(DAYS)]), choice([0, 23]), choice([0, 1])
            )
            row = {name: choice(domains[name]) for name in columns}
            if table is not schemas.PURCHASES and rng.random() < 0.05:
                row["purchase_id"] = num_purchases + choice([1, 2])
            rows.append(
                {**row, "transaction_datetime": event_time, "transaction_date": day}
            )
            changed_column = choice(columns[1:])
            later_day = choice([other for other in DAYS if other >= day])
            duplicate_variants = {
                "copy": {},
                "redelivery": {"transaction_date": later_day},
                "resend": {
                    "transaction_datetime": utc_timestamp(later_day, 23),
                    "transaction_date": later_day,
                },
                "twin": {changed_column: choice(domains[changed_column])},
            }
            rows += [
                {**rows[-1], **overrides}
                for overrides in duplicate_variants.values()
                if rng.random() < 0.15
            ]
        rng.shuffle(rows)
        return rows

    events_per_purchase = {
        schemas.PURCHASES: 3,
        schemas.ITEMS: 2,
        schemas.EXTRA_INFO: 2,
        schemas.COSTS: 2,
    }
    feeds = {
        table.name: make_events(table, count * num_purchases)
        for table, count in events_per_purchase.items()
    }
    return {
        **feeds,
        schemas.LANDING_LINES.name: _make_landing_lines(rng, feeds),
        schemas.HISTORY.name: _make_history_rows(rng, domains, num_purchases),
        schemas.LEDGER.name: _make_ledger_rows(rng, [*purchase_ids, num_purchases + 1]),
        schemas.BATCH_RUNS.name: [
            {
                "run_id": 30_000 * n,
                "batch_date": choice(DAYS),
                "started_at": utc_timestamp(DAYS[0]),
                "outcome": outcome,
            }
            for n, outcome in enumerate(
                rng.choices(["OK", "OK", "ok", "FAILED", None], k=30), start=-3
            )
        ],
        **{
            outlet.name: feeds[feed.name]
            for outlet, feed in zip(schemas.OUTLET_FEEDS, FEED_TABLES.values())
        },
        schemas.OUTLET_HISTORY.name: _make_history_rows(
            rng, domains, num_purchases - 5
        ),
    }


def _make_history_rows(
    rng: random.Random, domains: dict[str, list], num_purchases: int
) -> list[dict]:
    change_reasons = [
        None,
        [],
        ["NEW"],
        ["NEW", "NEW"],
        [None],
        ["STATUS_CHANGED", None, "VALUE_CORRECTED"],
    ]
    type_domains = {
        schemas.DATE: [*DAYS[::2], None],
        schemas.MONEY: AMOUNTS,
        schemas.BOOLEAN: [True, True, False, None],
        schemas.TIMESTAMP: [*(utc_timestamp(day, 23) for day in DAYS[:4]), None],
    }
    domains = {
        **domains,
        "version_id": ["a", "b", "c"],
        "version_type": ["INITIAL", "LATE_ARRIVAL", "RESTATEMENT", "RESTATEMENT"],
        "gmv_ineligibility_reason": ["NOT_RELEASED", None],
        "missing_components": [
            None,
            [],
            ["product_item"],
            [None, "purchase_extra_info"],
            list(schemas.COMPONENTS),
        ],
        "batch_id": ["some batch"],
        "processing_date": DAYS,
        "payload_hash": ["x", "y", "z"],
        "change_reason": change_reasons,
        "inserted_at": [utc_timestamp(day) for day in DAYS],
    }
    rows = []
    for purchase_id in range(1, num_purchases + 1):
        days = sorted(rng.sample([*DAYS, date(2024, 1, 3)], rng.randint(1, 9)))
        for version, day in enumerate(days, start=1):
            stored_version = rng.choice([version] * 5 + [1, 3])
            keys = {
                "purchase_id": purchase_id,
                "version_number": stored_version,
                "transaction_date": day,
            }
            rest = [field for field in schemas.HISTORY.schema if field.name not in keys]
            rows.append(
                {
                    **keys,
                    **{
                        f.name: rng.choice(
                            domains.get(f.name) or type_domains[f.dataType]
                        )
                        for f in rest
                    },
                }
            )
    return rows


def _make_ledger_rows(rng: random.Random, ids: list) -> list[dict]:
    choice = rng.choice
    entries = [
        dict(
            entry_id=n,
            purchase_id=choice(ids),
            entry_type="SALE",
            amount=choice(AMOUNTS),
            posted_on=choice(DAYS),
        )
        for n in range(len(ids))
    ]
    return entries + rng.choices(entries, k=10)


def _make_landing_lines(rng: random.Random, feeds: dict[str, list[dict]]) -> list[dict]:
    """Serialize the events as JSON lines. Lines with NaN or a null key can't be loaded."""
    bodies = [
        (
            feed,
            json.dumps(
                {**row, "transaction_datetime": f"{row['transaction_datetime']:%F %T}"},
                default=str,
            ),
        )
        for feed, table in FEED_TABLES.items()
        for row in feeds[table.name]
    ]
    return [
        {
            "line_id": n,
            "received_at": utc_timestamp(rng.choice(DAYS)),
            "feed": feed,
            "body": body,
        }
        for n, (feed, body) in enumerate(bodies)
    ]


def write_file(rows: list[dict], table: Table, path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), path)


def write_data_dir(tables: dict[str, list[dict]], data_dir: Path) -> str:
    """Write one Parquet file per table to a data directory. Omitted tables are written with no rows."""
    for table in ALL_TABLES:
        write_file(
            tables.get(table.name, []), table, data_dir / f"{table.name}.parquet"
        )
    return str(data_dir)


def make_feeds(spark, tables: dict[str, list[dict]]) -> Feeds:
    return Feeds(
        *(
            from_records(spark, tables.get(table.name, []), table.schema)
            for table in FEED_TABLES.values()
        )
    )
