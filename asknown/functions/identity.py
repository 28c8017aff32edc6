"""Identifiers stored with each version. Formats must stay stable, because they are compared with existing rows."""

from __future__ import annotations

from asknown.rules import HASHED_FIELDS

# Serialisation format for hash inputs, and the prefix for daily batch ids.
SEPARATOR = "|"
NULL_TEXT = "<null>"
BATCH_PREFIX = "gmv_daily__"


def identifier_expressions() -> dict[str, str]:
    """Return the expressions that derive a version's three identifier columns, keyed by column name."""
    return {
        "version_id": version_id(),
        "batch_id": batch_id("transaction_date"),
        "payload_hash": payload_hash(),
    }


def payload_hash() -> str:
    """Hash a row's business columns, excluding event times and completeness."""
    return _digest(*HASHED_FIELDS)


def has_ambiguous_payload() -> str:
    """Check whether a row's payload hash could collide with that of a row with different values.

    Strings are hashed without escaping, so they can be mistaken for the separator or the null sentinel.
    """
    return (
        f"nvl(purchase_status, '{NULL_TEXT}') = '{NULL_TEXT}'"
        f" OR contains(purchase_status, '{SEPARATOR}') OR contains(subsidiary, '{SEPARATOR}')"
    )


def version_id() -> str:
    """Hash a row's purchase id and version number."""
    return _digest("purchase_id", "version_number")


def batch_id(day: str) -> str:
    """Build the daily batch id for an ingestion day."""
    return f"concat('{BATCH_PREFIX}', string({day}))"


def _digest(*columns: str) -> str:
    string_exprs = ", ".join(
        f"nvl(string({column}), '{NULL_TEXT}')" for column in columns
    )
    return f"sha2(concat_ws('{SEPARATOR}', {string_exprs}), 256)"
