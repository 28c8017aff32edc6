"""Parquet encoding and compression settings for large tables of IDs, timestamps and hashes."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from asknown.session import session_defaults

# Values in these columns rarely repeat, so dictionary encoding would only add overhead.
_HIGH_CARDINALITY_COLUMNS = (
    "purchase_id",
    "prod_item_id",
    "buyer_id",
    "version_id",
    "payload_hash",
    "transaction_datetime",
    "version_valid_from_ts",
    "src_purchase_event_ts",
    "src_product_item_event_ts",
    "src_extra_info_event_ts",
)

# zstd halves the size of hex digests, which Snappy can't compress, and v2 pages delta-encode sorted numbers.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
    **{
        f"parquet.enable.dictionary#{column}": "false"
        for column in _HIGH_CARDINALITY_COLUMNS
    },
}


def compact_timestamps(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily default the session to writing INT64 timestamps. Spark has no writer option for this."""
    return session_defaults(
        spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    )
