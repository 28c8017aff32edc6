"""Parse and validate landed JSON lines. Invalid lines get a rejection reason instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from asknown.functions.scalars import is_one_of, utc_date, year_month
from asknown.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    FEED_TABLES,
    INT,
    TEXT,
    TIMESTAMP,
)

# Columns that are always derived, ignoring any value in the payload.
_DERIVED_COLUMNS = ("purchase_partition", "prod_item_partition", "transaction_date")

_JSON_FIELD_TYPES = {
    field.name: field.dataType
    for table in FEED_TABLES.values()
    for field in table.schema
    if field.name not in _DERIVED_COLUMNS
}

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
_DAY_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = _DAY_PATTERN + r" \d\d:\d\d:\d\d"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# True if the body is exactly one JSON object, based on the output of `_parse_body`.
_IS_OBJECT = """nvl(sent.corrupt IS NULL AND array_size(sent.objects) = 2
                    AND line IS NOT NULL AND get(sent.objects, 1).is_end, false)"""


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line of a batch or streaming DataFrame into typed columns.

    Returns `line_id`, `feed` and the columns of all three feeds. Invalid lines also keep
    their raw `body`, with the first failed validation check in `reason`.
    """
    parsed_df = _with_column_evaluated_once(lines_df, "sent", _parse_body()).selectExpr(
        "*", "get(sent.objects, 0) AS line"
    )
    raw_df = parsed_df.selectExpr(
        "line_id",
        "feed",
        "body",
        f"{_IS_OBJECT} AS is_object",
        *(f"line.` {name}` AS sent_{name}" for name in _JSON_FIELD_TYPES),
    )
    cast_exprs = (
        f"{_cast_json_field(f'sent_{name}', data_type)} AS {name}"
        for name, data_type in _JSON_FIELD_TYPES.items()
    )
    validated_df = _with_column_evaluated_once(
        raw_df.selectExpr("*", *cast_exprs), "reason", _rejection_reason_expr()
    )

    ingestion_day = utc_date("transaction_datetime")
    month = year_month(f"IF(feed = 'purchase', order_date, {ingestion_day})")
    return validated_df.selectExpr(
        "line_id",
        "feed",
        "IF(reason IS NULL, NULL, body) AS body",
        "reason",
        *_JSON_FIELD_TYPES,
        f"{month} AS purchase_partition",
        f"{month} AS prod_item_partition",
        f"{ingestion_day} AS transaction_date",
    )


def get_accepted_events(parsed_df: DataFrame, feed: str) -> DataFrame:
    """Return the valid lines of one feed, with `line_id` and the columns of the feed's table."""
    return parsed_df.where(f"feed = '{feed}' AND reason IS NULL").selectExpr(
        "line_id", *FEED_TABLES[feed].schema.names
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw body and rejection reason."""
    return parsed_df.where("reason IS NOT NULL").select(
        "line_id", "feed", "body", "reason"
    )


def _parse_body() -> Column:
    """Parse the body once, reading known fields as strings. Works around two lenient behaviours of Spark's parser.

    When read as strings, the number 1 and the string "1" are indistinguishable. To tell them apart,
    every JSON string, including field names, is first prefixed with a space.

    Spark ignores trailing content after the first value. To detect it, the body is wrapped in an array
    that ends with a sentinel object. A payload can't forge the sentinel, because its key has no leading space.
    """
    prefixed_body = F.regexp_replace("body", _JSON_STRING, '" $1')
    document = F.concat(
        F.lit('{"objects":['), prefixed_body, F.lit(',{"is_end":true}]}')
    )
    fields_ddl = ", ".join(f"` {name}`: string" for name in _JSON_FIELD_TYPES)
    return F.from_json(
        document,
        f"objects array<struct<{fields_ddl}, is_end: boolean>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )


def _rejection_reason_expr() -> Column:
    """Return the rejection reason, or null for a valid line. A non-null field that casts to null is a type mismatch."""
    has_type_mismatch = " OR ".join(
        f"(sent_{name} IS NOT NULL AND {name} IS NULL AND {_feed_has_column(name)})"
        for name in _JSON_FIELD_TYPES
    )
    return F.expr(f"""CASE WHEN NOT {is_one_of("feed", FEED_TABLES)} THEN 'UNKNOWN_FEED'
                 WHEN NOT is_object THEN 'MALFORMED'
                 WHEN transaction_datetime IS NULL THEN 'BAD_TIME'
                 WHEN purchase_id IS NULL THEN 'BAD_KEY'
                 WHEN {has_type_mismatch} THEN 'BAD_VALUE'
            END""")


def _cast_json_field(column: str, data_type: DataType) -> str:
    """Return SQL that casts a raw field to `data_type`, yielding null unless its JSON type and format match."""
    is_string = f"startswith({column}, ' ')"
    return {
        BIGINT: f"IF({is_string}, NULL, try_cast({column} AS bigint))",
        INT: f"IF({is_string}, NULL, try_cast({column} AS int))",
        DOUBLE: f"""IF({is_string}, NULL, try_cast(btrim({column}, '"') AS double))""",
        TEXT: f"IF({is_string}, substr({column}, 2), NULL)",
        DATE: rf"IF({column} RLIKE r'\A {_DAY_PATTERN}\z', try_cast({column} AS date), NULL)",
        TIMESTAMP: rf"IF({column} RLIKE r'\A {_TIME_PATTERN}\z', try_cast({column} || 'Z' AS timestamp), NULL)",
    }[data_type]


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column through a generator, so that Catalyst doesn't inline it into every filter on it."""
    return df.withColumn(name, F.explode(F.array(expr)))


def _feed_has_column(column: str) -> str:
    return is_one_of(
        "feed",
        [feed for feed, table in FEED_TABLES.items() if column in table.schema.names],
    )
