"""Business constants and the rules that can be configured per load."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

# Purchase statuses of the source system: started, approved, cancelled, refunded.
STATUSES = ("INICIADA", "APROVADA", "CANCELADA", "REEMBOLSADA")
APPROVED_STATUS = "APROVADA"
CANCELLED_STATUSES = ("CANCELADA", "REEMBOLSADA")

# Subsidiaries that book purchases, and the placeholder used until the subsidiary is known.
SUBSIDIARIES = ("nacional", "internacional")
UNKNOWN_SUBSIDIARY = "UNKNOWN"

# Business columns of a fact row, in the order they are hashed.
HASHED_FIELDS = (
    "order_date",
    "release_date",
    "gmv_date",
    "purchase_status",
    "buyer_id",
    "producer_id",
    "product_id",
    "item_quantity",
    "purchase_gross_value",
    "subsidiary",
    "is_gmv_eligible",
    "gmv_amount",
)

# Change reason label for each source field, in output order.
FIELD_LABELS = {
    "release_date": "RELEASE_DATE_CHANGED",
    "order_date": "ORDER_DATE_CHANGED",
    "purchase_status": "STATUS_CHANGED",
    "purchase_gross_value": "VALUE_CORRECTED",
    "item_quantity": "QUANTITY_CORRECTED",
    "buyer_id": "BUYER_CHANGED",
    "producer_id": "PRODUCER_CHANGED",
    "product_id": "PRODUCT_CHANGED",
}

# Fields that come from the feeds. The rules derive the remaining business columns from them.
SOURCE_FIELDS = (*FIELD_LABELS, "subsidiary")

# Number of days a purchase may be missing its item or subsidiary before it needs investigation.
COMPONENT_LIMIT_DAYS = 7

ITEM_LINKS = ("purchase_id", "prod_item_id")


@dataclass(frozen=True)
class Rules:
    """Business rules for transforming events into fact rows.

    `item_link` is the join key between items and purchases. With `prod_item_id`, many purchases
    can share one item. `cancelled_statuses` are the statuses that void a purchase, matched exactly.
    `former_statuses` holds previous status lists, oldest first, each with the last ingestion day it applies to.
    """

    item_link: str = "purchase_id"
    cancelled_statuses: tuple[str, ...] = CANCELLED_STATUSES
    former_statuses: tuple[tuple[date, tuple[str, ...]], ...] = ()

    def __post_init__(self) -> None:
        if self.item_link not in ITEM_LINKS:
            raise ValueError(
                f"item_link must be one of {ITEM_LINKS}, not {self.item_link!r}"
            )

    @property
    def shares_items(self) -> bool:
        return self.item_link == "prod_item_id"

    def followed_by(self, new_rules: Rules, last_day: date) -> Rules:
        """Return `new_rules`, keeping the current cancellation rules in effect through ingestion day `last_day`."""
        history = self.former_statuses
        if new_rules.cancelled_statuses != self.cancelled_statuses and not (
            history and history[-1][0] >= last_day
        ):
            history = (*history, (last_day, self.cancelled_statuses))
        return replace(new_rules, former_statuses=history)


DEFAULT_RULES = Rules()
SHARED_ITEM_RULES = Rules(item_link="prod_item_id")

# Rule change evaluated by the built-in jobs: the source sometimes sends the cancelled status in lowercase.
WIDER_CANCELLED_STATUSES = (*CANCELLED_STATUSES, "cancelada")
