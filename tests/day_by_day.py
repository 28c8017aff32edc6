"""Pure-Python reference implementation that builds the history one purchase and one day at a time."""

import hashlib
import math
from collections.abc import Callable
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from asknown.rules import DEFAULT_RULES, FIELD_LABELS, HASHED_FIELDS, Rules
from asknown.sources.schemas import EXTRA_INFO, ITEMS, PURCHASES, Table


def build_expected_history(
    tables: dict[str, list[dict]],
    rules_for_day: Callable[[date], Rules] = lambda day: DEFAULT_RULES,
):
    days = sorted(
        {
            row["transaction_date"]
            for source in (PURCHASES, ITEMS, EXTRA_INFO)
            for row in tables[source.name]
        }
    )
    history = []
    for purchase_id in {row["purchase_id"] for row in tables[PURCHASES.name]} - {None}:
        previous = None
        for day in days:
            fact = _build_fact(tables, purchase_id, day, rules_for_day(day))
            if fact and (
                previous is None or fact["payload_hash"] != previous["payload_hash"]
            ):
                previous = _build_version(fact, previous)
                history.append(previous)
    return history


def _get_latest_event_as_of(
    tables, source: Table, key_column: str, key_value, day: date
) -> tuple[dict, bool]:
    """Return a key's latest event as of the end of `day`, and whether any of its events arrived that day."""
    sort_columns = ["transaction_datetime", "transaction_date", *source.schema.names]

    def sort_key(row):
        return [
            (
                (0,)
                if row[name] is None
                else (2,) if row[name] != row[name] else (1, row[name])
            )
            for name in sort_columns
        ]

    rows = [
        row
        for row in tables[source.name]
        if key_value is not None and row[key_column] == key_value
    ]
    rows = [row for row in rows if row["transaction_date"] <= day]
    return max(rows, key=sort_key, default={}), any(
        row["transaction_date"] == day for row in rows
    )


def _build_fact(tables, purchase_id: int, day: date, rules: Rules) -> dict | None:
    header, header_arrived = _get_latest_event_as_of(
        tables, PURCHASES, "purchase_id", purchase_id, day
    )
    item, item_arrived = _get_latest_event_as_of(
        tables, ITEMS, rules.item_link, header.get(rules.item_link), day
    )
    extra, extra_arrived = _get_latest_event_as_of(
        tables, EXTRA_INFO, "purchase_id", purchase_id, day
    )
    if not header or not (header_arrived or item_arrived or extra_arrived):
        return None

    status = header["purchase_status"]
    gross_value = _round_to_cents(item.get("purchase_value"))
    unreleased_reason = None if header["release_date"] else "NOT_RELEASED"
    ineligibility_reason = (
        status.upper() if status in rules.cancelled_statuses else unreleased_reason
    )
    is_eligible = ineligibility_reason is None and status is not None
    missing_components = [
        name
        for name, event in (("product_item", item), ("purchase_extra_info", extra))
        if not event
    ]
    fact = {
        **header,
        "transaction_date": day,
        "gmv_date": header["release_date"],
        "product_id": item.get("product_id"),
        "item_quantity": item.get("item_quantity"),
        "purchase_gross_value": gross_value,
        "subsidiary": (
            "UNKNOWN" if extra.get("subsidiary") is None else extra["subsidiary"]
        ),
        "is_gmv_eligible": is_eligible,
        "gmv_ineligibility_reason": ineligibility_reason,
        "gmv_amount": (
            gross_value if is_eligible and gross_value is not None else Decimal("0.00")
        ),
        "missing_components": missing_components,
        "is_complete": not missing_components,
        "src_purchase_event_ts": header["transaction_datetime"],
        "src_product_item_event_ts": item.get("transaction_datetime"),
        "src_extra_info_event_ts": extra.get("transaction_datetime"),
        "version_valid_from_ts": max(
            event["transaction_datetime"] for event in (header, item, extra) if event
        ),
    }
    return {**fact, "payload_hash": _digest(fact[name] for name in HASHED_FIELDS)}


def _build_version(fact: dict, previous: dict | None) -> dict:
    if previous is None:
        version_number = 1
        version_type = "INITIAL"
        reasons = ["NEW"]
    else:
        version_number = previous["version_number"] + 1
        version_type = "RESTATEMENT"
        reasons = [
            label
            for name, label in FIELD_LABELS.items()
            if fact[name] != previous[name]
        ]
        if fact["subsidiary"] != previous["subsidiary"]:
            reasons.append(
                "SUBSIDIARY_ARRIVED_LATE"
                if previous["subsidiary"] == "UNKNOWN"
                else "SUBSIDIARY_RESTATED"
            )
        if len(fact["missing_components"]) < len(previous["missing_components"]):
            version_type = "LATE_ARRIVAL"
            reasons.append("LATE_COMPONENT_ARRIVED")
    return {
        **fact,
        "version_number": version_number,
        "version_id": _digest([fact["purchase_id"], version_number]),
        "version_type": version_type,
        "change_reason": reasons,
        "batch_id": f"gmv_daily__{fact['transaction_date']}",
    }


def _round_to_cents(value: float | None) -> Decimal | None:
    if value is None or not math.isfinite(value) or abs(value) >= 1e16:
        return None
    return Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def _digest(values) -> str:
    serialized = [
        "<null>" if v is None else str(v).lower() if isinstance(v, bool) else str(v)
        for v in values
    ]
    return hashlib.sha256("|".join(serialized).encode()).hexdigest()
