"""Refund risk and subsidiary predictions for new purchases.

Both models train only on data ingested by the training cutoff, and score each later purchase using
features as of its own decision date. The actual outcome is returned with each score, so that
the model can be evaluated on held-out purchases.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asknown.functions.scalars import date_literal, is_one_of
from asknown.insights.classifier import score_unlabelled
from asknown.operators.compaction import to_sortable_struct
from asknown.rules import CANCELLED_STATUSES, SUBSIDIARIES
from asknown.sources.tables import Feeds, union_all

# Purchase value bucketed on a log2 scale; 0 if no usable value is known.
_VALUE = (
    "nvl(nanvl(item.purchase_value, NULL), nanvl(header.purchase_total_value, NULL))"
)
_SIZE_FEATURES = {
    "size": f"IF({_VALUE} >= 1, least(round(log2({_VALUE})), 16), 0)",
    "size_unknown": f"IF({_VALUE} >= 1, 0, 1)",
}

# Most refunds arrive within roughly this many days of the release.
_REFUND_DAYS = 14


def refund_risks(feeds: Feeds, trained_through: date) -> DataFrame:
    """Predict the refund or cancellation probability of each purchase first seen as released after the cutoff."""
    cutoff = date_literal(trained_through)
    release_events = feeds.purchase.where("release_date IS NOT NULL")
    purchases = _build_point_in_time_rows(
        release_events, feeds.product_item, feeds.purchase, cutoff
    )
    is_training = f"decided_on <= {cutoff}"
    features = {
        **_SIZE_FEATURES,
        "paid_at_once": "IF(header.release_date <= header.order_date, 1, 0)",
        "several_units": "IF(item.item_quantity > 1, 1, 0)",
        "already_reversed": f"int({is_one_of('header.purchase_status', CANCELLED_STATUSES)})",
        # Labels near the cutoff are right-censored, as refunds may still arrive. This feature absorbs that bias.
        "too_young": f"IF({is_training}, round(4 * exp(datediff(decided_on, {cutoff}) / {_REFUND_DAYS})), 0)",
    }
    examples = _build_examples(
        purchases,
        features,
        f"IF({is_training}, int({is_one_of('at_cutoff.purchase_status', CANCELLED_STATUSES)}), NULL) AS label",
        f"{is_one_of('at_last.purchase_status', CANCELLED_STATUSES)} AS reversed",
    )
    scored = score_unlabelled(examples, list(features), "risk")
    return scored.selectExpr(
        "purchase_id", "decided_on AS released_on", "risk", "reversed"
    )


def subsidiary_guesses(feeds: Feeds, trained_through: date) -> DataFrame:
    """Predict the probability that each purchase first seen after the training cutoff is international.

    No feature uses the purchase's own extra info, since the prediction is needed when that is missing.
    """
    cutoff = date_literal(trained_through)
    purchases = _build_point_in_time_rows(
        feeds.purchase, feeds.product_item, feeds.purchase_extra_info, cutoff
    )
    is_labelled = (
        f"decided_on <= {cutoff} AND {is_one_of('at_cutoff.subsidiary', SUBSIDIARIES)}"
    )
    examples = _build_examples(
        purchases,
        _SIZE_FEATURES,
        f"IF({is_labelled}, int(at_cutoff.subsidiary = 'internacional'), NULL) AS label",
        f"IF({is_one_of('at_last.subsidiary', SUBSIDIARIES)}, at_last.subsidiary, NULL) AS actual",
    )
    scored = score_unlabelled(examples, list(_SIZE_FEATURES), "p_internacional").where(
        f"decided_on > {cutoff}"
    )
    return scored.selectExpr(
        "purchase_id", "decided_on AS first_seen", "p_internacional", "actual"
    )


def _build_point_in_time_rows(
    headers: DataFrame, items: DataFrame, outcomes: DataFrame, cutoff: str
) -> DataFrame:
    """Return one row per purchase in `headers`, with the ingestion date of its first event as `decided_on`.

    `header` is the version as of that date. `item` is the version as first delivered, or null if it arrived later.
    `at_cutoff` and `at_last` are the purchase's latest events in `outcomes`, as of the cutoff and overall.
    """
    # max() over these structs selects the latest event of the earliest ingestion date.
    sort_fields = "-unix_date(transaction_date) AS earliness, transaction_datetime, transaction_date"
    header = f"struct({sort_fields}, producer_id, order_date, release_date, purchase_total_value, purchase_status)"
    item = f"struct({sort_fields}, product_id, item_quantity, purchase_value)"
    events = union_all(
        [
            headers.selectExpr("purchase_id", f"{header} AS header"),
            items.selectExpr("purchase_id", f"{item} AS item"),
            outcomes.selectExpr(
                "purchase_id",
                f"{to_sortable_struct(outcomes, 'purchase_id')} AS outcome",
            ),
        ]
    )
    purchases = events.groupBy("purchase_id").agg(
        F.expr("max(header) AS header"),
        F.expr("max(item) AS item"),
        F.expr(
            f"max(IF(outcome.transaction_date <= {cutoff}, outcome, NULL)) AS at_cutoff"
        ),
        F.expr("max(outcome) AS at_last"),
    )
    return purchases.where(
        "purchase_id IS NOT NULL AND header IS NOT NULL"
    ).withColumns(
        {
            "decided_on": F.col("header.transaction_date"),
            "item": F.expr(
                "IF(item.transaction_date <= header.transaction_date, item, NULL)"
            ),
        }
    )


def _build_examples(
    purchases: DataFrame, features: Mapping[str, str], *outcome_exprs: str
) -> DataFrame:
    return purchases.selectExpr(
        "purchase_id",
        "decided_on",
        "header.producer_id",
        "item.product_id",
        *(f"{expr} AS {name}" for name, expr in features.items()),
        *outcome_exprs,
    )
