"""Change detection that turns daily fact rows into versions with a number, type and change reasons."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asknown.functions.identity import (
    has_ambiguous_payload,
    identifier_expressions,
    payload_hash,
)
from asknown.functions.scalars import date_literal, labels_where, coalesce_zero
from asknown.operators.compaction import ingestion_day_window
from asknown.operators.facts import EVENT_TIMES, apply_rules, daily_facts
from asknown.rules import (
    DEFAULT_RULES,
    FIELD_LABELS,
    HASHED_FIELDS,
    SOURCE_FIELDS,
    UNKNOWN_SUBSIDIARY,
    Rules,
)
from asknown.sources.schemas import VERSION_COLUMNS
from asknown.sources.tables import Feeds

# These fields determine the payload hash, regardless of the rules in effect.
CONTENT_FIELDS = (*SOURCE_FIELDS, "is_gmv_eligible")

_CONTENT_STRUCT = f"struct({', '.join(CONTENT_FIELDS)})"
_LATEST_STORED_COLUMNS = (
    "purchase_id",
    "version_number AS stored_number",
    "payload_hash AS stored_hash",
    f"{_CONTENT_STRUCT} AS stored_content",
    "array_size(missing_components) AS stored_missing",
)


def version_history(feeds: Feeds, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the full version history, equivalent to loading the feeds one ingestion day at a time."""
    return changes_to_versions(find_changes(daily_facts(feeds, rules)), rules)


def change_verdicts(facts: DataFrame) -> DataFrame:
    """Classify each daily fact row as NEW, CHANGED or UNCHANGED relative to the purchase's previous row."""
    hashed = facts.withColumn("payload_hash", F.expr(payload_hash()))
    return hashed.withColumn(
        "hash_before", F.lag("payload_hash").over(ingestion_day_window("purchase_id"))
    ).selectExpr(
        "purchase_id",
        "transaction_date",
        "payload_hash",
        """CASE WHEN hash_before IS NULL THEN 'NEW'
                WHEN hash_before = payload_hash THEN 'UNCHANGED'
                ELSE 'CHANGED'
           END AS verdict""",
    )


def verdicts_per_day(facts: DataFrame) -> DataFrame:
    """Count the new, changed and unchanged fact rows per ingestion day."""
    daily_groups = change_verdicts(facts).groupBy("transaction_date")
    return daily_groups.agg(
        F.expr("count(*) AS candidates"),
        F.expr("count_if(verdict = 'NEW') AS new_purchases"),
        F.expr("count_if(verdict = 'CHANGED') AS changed"),
        F.expr("count_if(verdict = 'UNCHANGED') AS unchanged"),
        F.expr("count_if(verdict = 'UNCHANGED') / count(*) AS unchanged_share"),
    )


def find_changes(facts: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Return the daily fact rows whose payload hash changed, with a version number, type and change reasons.

    `stored` holds each purchase's latest version prior to `facts`. The first fact row is compared with
    that version as stored, not with what the current rules would have produced.

    Changes are detected between fact rows, but change reasons are computed between versions. The two
    differ when a component arrives without changing the content: no version is created, and the next
    version reports the arrival.

    A change row omits derivable columns and is about a quarter of a version's size, so shuffle
    changes rather than versions. `changes_to_versions` adds the remaining columns.
    """
    changes = _drop_consecutive_duplicates(facts)
    day_window = ingestion_day_window("purchase_id")
    window_columns = {
        "version_number": F.row_number().over(day_window),
        "previous": F.lag("content").over(day_window),
        "missed": F.lag("missing").over(day_window),
    }
    if stored is not None:
        latest = stored.selectExpr(*_LATEST_STORED_COLUMNS)
        is_already_stored = (
            f"is_first AND stored_hash IS NOT NULL AND stored_hash = {payload_hash()}"
        )
        changes = changes.join(latest, "purchase_id", "left").where(
            f"NOT ({is_already_stored})"
        )
        window_columns = {
            "version_number": window_columns["version_number"]
            + F.expr("nvl(stored_number, 0)"),
            "previous": F.coalesce(window_columns["previous"], "stored_content"),
            "missed": F.coalesce(window_columns["missed"], "stored_missing"),
        }
    return _annotate_changes(changes.withColumns(window_columns))


def find_corrections(facts: DataFrame, stored: DataFrame, day: date) -> DataFrame:
    """Return changes, dated `day`, that reconcile each purchase's latest stored version with its single fact row.

    A stored row may have been edited after it was hashed, so its values are compared as well as its hash.
    """
    payload_struct = f"struct({', '.join(HASHED_FIELDS)})"
    joined = facts.join(
        stored.selectExpr(
            *_LATEST_STORED_COLUMNS, f"{payload_struct} AS stored_values"
        ),
        "purchase_id",
        "left",
    )
    return _annotate_changes(
        joined.where(
            f"NOT (stored_values <=> {payload_struct} AND stored_hash <=> {payload_hash()})"
        ).selectExpr(
            "*",
            f"{date_literal(day)} AS transaction_date",
            "nvl(stored_number, 0) + 1 AS version_number",
            f"{_CONTENT_STRUCT} AS content",
            "stored_content AS previous",
            "array_size(missing_components) AS missing",
            "stored_missing AS missed",
        )
    )


def changes_to_versions(changes: DataFrame, rules: Rules) -> DataFrame:
    """Expand the output of `find_changes` into full history rows, excluding the audit timestamps."""
    identifiers = identifier_expressions()
    return apply_rules(changes, rules).selectExpr(
        *(
            f"{identifiers[column]} AS {column}" if column in identifiers else column
            for column in VERSION_COLUMNS
        )
    )


def with_payload_hash(df: DataFrame) -> DataFrame:
    """Add the payload hash to rows that have the content fields."""
    amount = coalesce_zero("IF(is_gmv_eligible, purchase_gross_value, NULL)")
    hash_inputs = df.withColumns(
        {"gmv_date": F.col("release_date"), "gmv_amount": F.expr(amount)}
    )
    return hash_inputs.selectExpr(*df.columns, f"{payload_hash()} AS payload_hash")


def with_audit_timestamps(versions: DataFrame) -> DataFrame:
    """Add the processing-time audit columns to versions that are about to be written."""
    now = datetime.now(timezone.utc)
    return versions.selectExpr(
        "*",
        f"{date_literal(now.date())} AS processing_date",
        f"TIMESTAMP '{now.isoformat()}' AS inserted_at",
    )


def _annotate_changes(changes: DataFrame) -> DataFrame:
    """Add the version type and change reasons by comparing `content` and `missing` with `previous` and `missed`."""
    return changes.selectExpr(
        "purchase_id",
        "transaction_date",
        "version_number",
        """CASE WHEN previous IS NULL THEN 'INITIAL'
                WHEN missing < missed THEN 'LATE_ARRIVAL'
                ELSE 'RESTATEMENT'
           END AS version_type""",
        f"IF(previous IS NULL, array('NEW'), {_change_labels()}) AS change_reason",
        "content.*",
        *EVENT_TIMES,
    )


def _drop_consecutive_duplicates(facts: DataFrame) -> DataFrame:
    """Drop fact rows that have the same payload hash as the purchase's previous row.

    The content fields determine the hash, so they are compared directly.
    The hash is computed only for the rare rows where different values could produce the same hash.
    """
    candidates = facts.selectExpr(
        "*",
        f"{_CONTENT_STRUCT} AS content",
        "array_size(missing_components) AS missing",
        f"IF({has_ambiguous_payload()}, {payload_hash()}, NULL) AS ambiguous_hash",
    )
    day_window = ingestion_day_window("purchase_id")
    lag_columns = {
        "content_before": F.lag("content").over(day_window),
        "hash_before": F.lag("ambiguous_hash").over(day_window),
    }
    return (
        candidates.withColumns(lag_columns)
        .where(
            "NOT content <=> content_before AND nvl(ambiguous_hash <> hash_before, true)"
        )
        .selectExpr("*", "content_before IS NULL AS is_first")
    )


def _change_labels() -> str:
    subsidiary_changed = "NOT content.subsidiary <=> previous.subsidiary"
    was_unknown = f"previous.subsidiary <=> '{UNKNOWN_SUBSIDIARY}'"
    return labels_where(
        {
            **{
                label: f"NOT content.{field} <=> previous.{field}"
                for field, label in FIELD_LABELS.items()
            },
            "SUBSIDIARY_ARRIVED_LATE": f"{subsidiary_changed} AND {was_unknown}",
            "SUBSIDIARY_RESTATED": f"{subsidiary_changed} AND NOT {was_unknown}",
            "LATE_COMPONENT_ARRIVED": "missing < missed",
        }
    )
