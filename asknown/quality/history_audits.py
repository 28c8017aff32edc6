"""Audits that detect redundant or inconsistent versions in a stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asknown.functions.identity import payload_hash, version_id
from asknown.functions.scalars import labels_where, coalesce_zero
from asknown.operators.snapshots import version_window


def needless_versions(history: DataFrame) -> DataFrame:
    """Return the versions whose stored payload hash matches that of the previous version."""
    previous = F.lag(
        F.struct("version_number", "transaction_date", "payload_hash")
    ).over(version_window())
    return (
        history.withColumn("previous", previous)
        .where("payload_hash = previous.payload_hash")
        .selectExpr(
            "purchase_id",
            "transaction_date",
            "version_number",
            "previous.version_number AS previous_version",
            "previous.transaction_date AS previous_date",
            "payload_hash",
        )
    )


def tampered_versions(history: DataFrame) -> DataFrame:
    """Return one row per version and derived column whose stored value differs from its recomputed value."""
    missing_count = "nvl(array_size(missing_components), 0)"
    expected_exprs = {
        "version_id": version_id(),
        "payload_hash": payload_hash(),
        "gmv_date": "release_date",
        "gmv_amount": coalesce_zero("IF(is_gmv_eligible, purchase_gross_value, NULL)"),
        "version_type": f"""CASE WHEN missing_before IS NULL THEN 'INITIAL'
                                 WHEN {missing_count} < missing_before THEN 'LATE_ARRIVAL'
                                 ELSE 'RESTATEMENT' END""",
    }
    mismatches = labels_where(
        {
            column.upper(): f"NOT {column} <=> {expr}"
            for column, expr in expected_exprs.items()
        }
    )
    return history.withColumn(
        "missing_before", F.lag(F.expr(missing_count)).over(version_window())
    ).selectExpr(
        "purchase_id",
        "transaction_date",
        f"explode({mismatches}) AS fault",
        "version_number",
    )
