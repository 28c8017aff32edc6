"""Transaction costs: tax and instalment fees, which arrive in a separate CDC feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asknown.functions.scalars import (
    MONEY_TOTAL,
    round_to_cents,
    truncate_to_month,
    total,
)
from asknown.operators.as_of import as_of_join
from asknown.operators.facts import current_facts
from asknown.sources.tables import Feeds


def net_gmv(feeds: Feeds, costs: DataFrame) -> DataFrame:
    """Compute monthly GMV by subsidiary, net of the latest costs of each GMV-eligible purchase."""
    monthly_totals = (
        current_facts(feeds, cost=costs)
        .where("is_gmv_eligible")
        .groupBy(F.expr(f"{truncate_to_month('gmv_date')} AS gmv_month"), "subsidiary")
        .agg(
            F.expr("count(*) AS purchases"),
            F.expr("count_if(cost IS NULL) AS without_costs"),
            F.expr(f"{total('gmv_amount')} AS gmv"),
            F.expr(
                f"{total(round_to_cents('cost.order_transaction_cost_vat_value'))} AS vat"
            ),
            F.expr(
                f"{total(round_to_cents('cost.order_transaction_cost_installment_value'))} AS installment_fees"
            ),
        )
    )
    return monthly_totals.selectExpr(
        "*", f"CAST(gmv - vat - installment_fees AS {MONEY_TOTAL}) AS net_gmv"
    )


def costs_with_headers(costs: DataFrame, purchase_events: DataFrame) -> DataFrame:
    """As-of join each cost event to its purchase header by event time, regardless of the header's ingestion time."""
    amounts = costs.selectExpr(
        "purchase_id",
        "transaction_datetime",
        "transaction_date",
        "order_transaction_cost_vat_value AS vat_value",
        "order_transaction_cost_installment_value AS installment_value",
    )
    return as_of_join(amounts, purchase_events, "purchase_id", "header").selectExpr(
        *amounts.columns,
        "header.transaction_datetime AS header_event_ts",
        "header.purchase_status",
        "header.release_date",
        "header.producer_id",
    )
