"""Row-level history reports for tracing individual purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from asknown.functions.scalars import truncate_to_month
from asknown.operators.snapshots import (
    version_window,
    latest_versions,
    validity_intervals,
)
from asknown.rules import SOURCE_FIELDS


def all_versions(history: DataFrame) -> DataFrame:
    """List all versions, ordered by purchase and version number."""
    return history.selectExpr(
        "purchase_id",
        "version_number AS v",
        "transaction_date AS ingested_on",
        "version_type",
        "subsidiary",
        "gmv_date",
        "gmv_amount",
        "is_gmv_eligible AS eligible",
        "purchase_status AS status",
        "is_complete AS complete",
        "change_reason",
    ).orderBy("purchase_id", "v")


def current_purchases(history: DataFrame) -> DataFrame:
    """List each purchase's current GMV and its ineligibility reason, if any."""
    current = latest_versions(history)
    return current.selectExpr(
        "purchase_id",
        "version_number AS v",
        "subsidiary",
        "gmv_date",
        "gmv_amount",
        "purchase_status AS status",
        "gmv_ineligibility_reason AS why_not",
    ).orderBy("purchase_id")


def lineage(history: DataFrame) -> DataFrame:
    """List all versions by ingestion day, with their batch IDs and change reasons."""
    return history.selectExpr(
        "transaction_date AS ingestion_day",
        "batch_id",
        "purchase_id",
        "version_number AS v",
        "version_type",
        "change_reason",
        "gmv_date",
        "gmv_amount",
        "subsidiary",
    ).orderBy("ingestion_day", "purchase_id")


def compute_validity_intervals(history: DataFrame) -> DataFrame:
    """Return each version with its validity interval, so that as-of queries can use a range filter."""
    return validity_intervals(history).selectExpr(
        "purchase_id",
        "known_from",
        "known_to",
        "known_to IS NULL AS is_current",
        "version_number",
        "gmv_date",
        "subsidiary",
        "purchase_status",
        "gmv_amount",
    )


def field_changes(history: DataFrame) -> DataFrame:
    """List the old and new values, as strings, of each source field that a version changed."""
    stack_args = ", ".join(
        f"'{field}', string(previous.{field}), string({field})"
        for field in SOURCE_FIELDS
    )
    return (
        history.withColumn(
            "previous", F.lag(F.struct(*SOURCE_FIELDS)).over(version_window())
        )
        .where("previous IS NOT NULL")
        .selectExpr(
            "*",
            f"stack({len(SOURCE_FIELDS)}, {stack_args}) AS (field_name, old_value, new_value)",
        )
        .where("NOT old_value <=> new_value")
        .select(
            "purchase_id",
            "transaction_date",
            "field_name",
            "version_number",
            "old_value",
            "new_value",
        )
    )


def stratified_sample(history: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to `sample_size` versions per ingestion month and version type, weighted to represent the stratum.

    The version ID is a hash, so taking the lowest IDs gives an unbiased, reproducible sample.
    """
    stratum_cols = ["ingestion_month", "version_type"]
    versions = history.withColumn(
        "ingestion_month", F.expr(truncate_to_month("transaction_date"))
    )
    # Filtering on row_number lets Spark apply the per-stratum limit before the window shuffle.
    sample_window = Window.partitionBy(*stratum_cols).orderBy(
        "version_id", "purchase_id", "transaction_date"
    )
    sampled = versions.withColumn("lot", F.row_number().over(sample_window)).where(
        F.col("lot") <= sample_size
    )
    return sampled.join(
        versions.groupBy(*stratum_cols).agg(F.expr("count(*) AS stratum_rows")),
        stratum_cols,
    ).selectExpr(
        "purchase_id",
        "transaction_date",
        *stratum_cols,
        "version_number",
        "gmv_amount",
        "stratum_rows",
        f"stratum_rows / least(stratum_rows, {sample_size}) AS weight",
    )
