"""Explicit schemas for all tables. Schemas are never inferred from files."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 2)
BOOLEAN = BooleanType()
TEXT = StringType()
TEXTS = ArrayType(TEXT)
DATE = DateType()
TIMESTAMP = TimestampType()


class Table(NamedTuple):
    name: str
    schema: StructType


def schema_of(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _define_cdc_table(name: str, **columns: DataType) -> Table:
    """Define a CDC table of full row images, appending the event time and ingestion day columns."""
    return Table(
        name,
        schema_of(**columns, transaction_datetime=TIMESTAMP, transaction_date=DATE),
    )


PURCHASES = _define_cdc_table(
    "purchase_cdc",
    purchase_id=BIGINT,
    buyer_id=BIGINT,
    prod_item_id=BIGINT,
    order_date=DATE,
    release_date=DATE,
    producer_id=BIGINT,
    purchase_partition=BIGINT,
    prod_item_partition=BIGINT,
    purchase_total_value=DOUBLE,
    purchase_status=TEXT,
)

ITEMS = _define_cdc_table(
    "product_item_cdc",
    purchase_id=BIGINT,
    prod_item_id=BIGINT,
    prod_item_partition=BIGINT,
    product_id=BIGINT,
    item_quantity=INT,
    purchase_value=DOUBLE,
)

EXTRA_INFO = _define_cdc_table(
    "extra_info_cdc", purchase_id=BIGINT, purchase_partition=BIGINT, subsidiary=TEXT
)

COSTS = _define_cdc_table(
    "order_cost_cdc",
    purchase_id=BIGINT,
    purchase_partition=BIGINT,
    order_transaction_cost_vat_value=DOUBLE,
    order_transaction_cost_installment_value=DOUBLE,
    order_transaction_cost_date=DATE,
)

# The three feeds that make up a purchase, keyed by the feed name used in landing lines and reports.
FEED_TABLES = {
    "purchase": PURCHASES,
    "product_item": ITEMS,
    "purchase_extra_info": EXTRA_INFO,
}

# Feeds whose events may arrive later than the purchase header.
COMPONENTS = ("product_item", "purchase_extra_info")

ITEM_HOLDERS = Table("item_holders", schema_of(prod_item_id=BIGINT, purchase_id=BIGINT))

LANDING_LINES = Table(
    "landing_lines",
    schema_of(line_id=BIGINT, received_at=TIMESTAMP, feed=TEXT, body=TEXT),
)

QUARANTINED_LINES = Table(
    "quarantined_lines", schema_of(line_id=BIGINT, feed=TEXT, body=TEXT, reason=TEXT)
)

LEDGER = Table(
    "finance_ledger",
    schema_of(
        entry_id=BIGINT,
        purchase_id=BIGINT,
        entry_type=TEXT,
        amount=MONEY,
        posted_on=DATE,
        memo=TEXT,
    ),
)

BATCH_RUNS = Table(
    "batch_runs",
    schema_of(run_id=BIGINT, batch_date=DATE, started_at=TIMESTAMP, outcome=TEXT),
)

# The version history: at most one row per purchase and ingestion day, partitioned by that day.
HISTORY = Table(
    "stored_history",
    schema_of(
        purchase_id=BIGINT,
        version_number=INT,
        version_id=TEXT,
        version_type=TEXT,
        order_date=DATE,
        release_date=DATE,
        gmv_date=DATE,
        purchase_gross_value=MONEY,
        gmv_amount=MONEY,
        is_gmv_eligible=BOOLEAN,
        gmv_ineligibility_reason=TEXT,
        subsidiary=TEXT,
        purchase_status=TEXT,
        buyer_id=BIGINT,
        producer_id=BIGINT,
        product_id=BIGINT,
        item_quantity=INT,
        is_complete=BOOLEAN,
        missing_components=TEXTS,
        version_valid_from_ts=TIMESTAMP,
        batch_id=TEXT,
        processing_date=DATE,
        payload_hash=TEXT,
        change_reason=TEXTS,
        src_purchase_event_ts=TIMESTAMP,
        src_product_item_event_ts=TIMESTAMP,
        src_extra_info_event_ts=TIMESTAMP,
        inserted_at=TIMESTAMP,
        transaction_date=DATE,
    ),
)

# The outlet is a second shop. Both its feeds and the history previously loaded from them are stored.
OUTLET_FEEDS = (
    Table("outlet_purchase_feed", PURCHASES.schema),
    Table("outlet_item_feed", ITEMS.schema),
    Table("outlet_extra_info_feed", EXTRA_INFO.schema),
)
OUTLET_HISTORY = Table("outlet_history", HISTORY.schema)

# History columns that must never be null. The file formats don't enforce this; the schema check does.
REQUIRED_HISTORY_COLUMNS = (
    "purchase_id",
    "version_number",
    "version_id",
    "version_type",
    "gmv_amount",
    "is_gmv_eligible",
    "subsidiary",
    "is_complete",
    "version_valid_from_ts",
    "batch_id",
    "processing_date",
    "payload_hash",
    "inserted_at",
    "transaction_date",
)

# Audit columns recording when a row was written. All others derive from the feeds and are identical on every replay.
WALL_CLOCK_COLUMNS = ("processing_date", "inserted_at")
VERSION_COLUMNS = tuple(
    name for name in HISTORY.schema.names if name not in WALL_CLOCK_COLUMNS
)
