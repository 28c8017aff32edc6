"""Comparison of two histories, row by row or by fingerprint. Wall-clock columns are always ignored."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asknown.functions.scalars import labels_where
from asknown.sources.schemas import HISTORY, TEXTS, VERSION_COLUMNS
from asknown.sources.tables import group_copartitioned, union_all

VERSION_KEY = ["purchase_id", "transaction_date"]

# Columns included in a fingerprint: the version's identifiers and business attributes.
FINGERPRINTED_COLUMNS = (
    "purchase_id",
    "version_number",
    "version_type",
    "transaction_date",
    "order_date",
    "release_date",
    "gmv_date",
    "purchase_gross_value",
    "gmv_amount",
    "is_gmv_eligible",
    "subsidiary",
    "purchase_status",
    "buyer_id",
    "producer_id",
    "product_id",
    "item_quantity",
    "is_complete",
    "payload_hash",
)


def row_digest(columns: Iterable[str]) -> str:
    """Return SQL for a struct of two 64-bit hashes (`a` and `b`) of the given history columns, for comparing rows.

    Null flags and array lengths are hashed too, because Spark's hash skips null values.
    """

    def size_or_null_flag(column: str) -> str:
        return (
            f"nvl(array_size({column}), -1)"
            if HISTORY.schema[column].dataType == TEXTS
            else f"{column} IS NULL"
        )

    hash_inputs = ", ".join(
        f"{size_or_null_flag(column)}, {column}" for column in columns
    )
    return f"struct(xxhash64(1, {hash_inputs}) AS a, xxhash64(2, {hash_inputs}) AS b)"


def diff_histories(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row per purchase and ingestion day whose version was REMOVED, ADDED or CHANGED."""
    version_expr = (
        f"struct(version_number, payload_hash, {row_digest(VERSION_COLUMNS)} AS digest)"
    )
    return _find_differing_pairs(before, after, version_expr).selectExpr(
        *VERSION_KEY,
        "outcome",
        "before.version_number AS version_before",
        "after.version_number AS version_after",
        "before.payload_hash AS hash_before",
        "after.payload_hash AS hash_after",
    )


def drifted_versions(stored: DataFrame, replayed: DataFrame) -> DataFrame:
    """Like `diff_histories`, but compare only the fingerprinted columns and list the ones that differ."""
    changed_columns = labels_where(
        {name: f"NOT before.{name} <=> after.{name}" for name in FINGERPRINTED_COLUMNS}
    )
    return _find_differing_pairs(
        stored, replayed, f"struct({', '.join(FINGERPRINTED_COLUMNS)})"
    ).selectExpr(
        *VERSION_KEY,
        "outcome",
        f"IF(outcome = 'CHANGED', {changed_columns}, array()) AS changed_columns",
        "before.version_number AS stored_version",
        "after.version_number AS replayed_version",
        "before.gmv_amount AS stored_gmv",
        "after.gmv_amount AS replayed_gmv",
    )


def find_revised_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the versions inserted, updated or deleted in `after`. Deleted versions are null in all non-key columns.

    Both inputs must have the same columns and one row per purchase and day. They are unioned and grouped
    instead of joined, which avoids a shuffle if they are co-partitioned by purchase.
    """
    payload_expr = f"struct({', '.join(name for name in after.columns if name not in VERSION_KEY)})"
    sides = {"before": before, "after": after}
    combined = union_all(
        df.selectExpr(*VERSION_KEY, f"{payload_expr} AS {side}")
        for side, df in sides.items()
    )
    agg_exprs = [F.expr(f"max({side}) AS {side}") for side in sides]
    pairs = group_copartitioned(
        combined, "purchase_id", lambda df: df.groupBy(*VERSION_KEY).agg(*agg_exprs)
    )
    return pairs.where("NOT before <=> after").select(*VERSION_KEY, "after.*")


def compute_fingerprints(history: DataFrame) -> DataFrame:
    """Compute a fingerprint for each ingestion day and one for the whole history (scope ALL).

    Row hashes are summed with exact arithmetic. The sum is independent of row order and file layout
    but, unlike XOR, detects duplicate rows.
    """
    hashed = history.selectExpr(
        "transaction_date",
        "purchase_id",
        f"{row_digest(FINGERPRINTED_COLUMNS)} AS digest",
    )
    daily_totals = hashed.groupBy("transaction_date").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT purchase_id) AS purchases"),
        F.expr("sum(CAST(digest.a AS decimal(28,0))) AS hash_a"),
        F.expr("sum(CAST(digest.b AS decimal(28,0))) AS hash_b"),
    )
    # Daily totals roll up into ALL, except the distinct purchase count, which isn't additive and must be recomputed.
    partial_totals = union_all(
        [
            daily_totals.selectExpr(
                "* EXCEPT (purchases)",
                "stack(2, string(transaction_date), purchases, 'ALL', 0L) AS (scope, purchases)",
            ),
            history.selectExpr(
                "'ALL' AS scope",
                "0L AS row_count",
                "count(DISTINCT purchase_id) AS purchases",
            ),
        ]
    )
    return partial_totals.groupBy("scope").agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("sum(purchases) AS purchases"),
        F.expr(
            "sha2(concat_ws(':', sum(row_count), sum(hash_a), sum(hash_b)), 256) AS fingerprint"
        ),
    )


def _find_differing_pairs(
    before: DataFrame, after: DataFrame, compare_expr: str
) -> DataFrame:
    pairs = before.selectExpr(*VERSION_KEY, f"{compare_expr} AS before").join(
        after.selectExpr(*VERSION_KEY, f"{compare_expr} AS after"), VERSION_KEY, "full"
    )
    outcome = "CASE WHEN after IS NULL THEN 'REMOVED' WHEN before IS NULL THEN 'ADDED' ELSE 'CHANGED' END AS outcome"
    return pairs.where("NOT before <=> after").selectExpr("*", outcome)
