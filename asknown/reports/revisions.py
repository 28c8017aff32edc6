"""Reports on GMV revisions caused by later versions, and on the impact of proposed rule changes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from asknown.functions.scalars import (
    MONEY_TOTAL,
    fields_differ,
    truncate_to_month,
    coalesce_zero,
    total,
)
from asknown.operators.facts import apply_rules
from asknown.operators.snapshots import (
    GMV_FIELDS,
    build_signed_movements,
    get_cutoff_and_current_versions,
)
from asknown.rules import Rules


def restatements(history: DataFrame, close_date: date) -> DataFrame:
    """Return purchases whose amount, GMV date or subsidiary differs from its value as of `close_date`.

    The deltas sum to the change in total GMV since that date.
    """
    changed = get_cutoff_and_current_versions(
        history, close_date, *GMV_FIELDS, "change_reason"
    ).where(fields_differ("before", "after", GMV_FIELDS))
    gmv_before = coalesce_zero("before.gmv_amount")
    gmv_after = coalesce_zero("after.gmv_amount")
    return changed.selectExpr(
        "purchase_id",
        *(
            f"{side}.{field} AS {field}_{side}"
            for field in ("gmv_date", "subsidiary")
            for side in ("before", "after")
        ),
        f"{gmv_before} AS gmv_before",
        f"{gmv_after} AS gmv_after",
        f"{gmv_after} - {gmv_before} AS delta",
        "after.change_reason AS latest_reason",
    ).orderBy("purchase_id")


def build_gmv_bridge(history: DataFrame, close_date: date) -> DataFrame:
    """Reconcile GMV as of `close_date` to current GMV, by business month and subsidiary.

    opening + entered + moved_in - moved_out + revalued = closing
    """

    def build_group_key(side: str) -> str:
        key_expr = f"struct({truncate_to_month(f'{side}.gmv_date')} AS gmv_month, {side}.subsidiary AS subsidiary)"
        return f"IF({side}.gmv_date IS NULL, NULL, {key_expr}) AS cell_{side}"

    purchases = get_cutoff_and_current_versions(
        history, close_date, *GMV_FIELDS
    ).selectExpr(
        build_group_key("before"),
        build_group_key("after"),
        f"{coalesce_zero('before.gmv_amount')} AS was",
        f"{coalesce_zero('after.gmv_amount')} AS now",
    )
    explode_keys_expr = "explode(IF(cell_before <=> cell_after, array(cell_after), array(cell_before, cell_after))) AS cell"
    exploded_purchases = purchases.selectExpr("*", explode_keys_expr).where(
        "cell IS NOT NULL"
    )
    in_group_before = "cell <=> cell_before"
    in_group_after = "cell <=> cell_after"
    bridge_exprs = {
        "opening": total("was", in_group_before),
        "entered": total("now", "cell_before IS NULL"),
        "moved_in": total("now", f"cell_before IS NOT NULL AND NOT {in_group_before}"),
        "moved_out": total("was", f"NOT {in_group_after}"),
        "revalued": total("now - was", f"{in_group_before} AND {in_group_after}"),
        "closing": total("now", in_group_after),
    }
    return exploded_purchases.groupBy("cell.gmv_month", "cell.subsidiary").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in bridge_exprs.items())
    )


def delta_postings(history: DataFrame) -> DataFrame:
    """Compute each ingestion day's GMV delta and the resulting running total, by business day and subsidiary."""
    postings = (
        build_signed_movements(history)
        .where("gmv_date IS NOT NULL")
        .groupBy(F.expr("moved_on AS transaction_date"), "gmv_date", "subsidiary")
        .agg(F.expr(f"{total('moved_gmv')} AS delta"))
        .where("delta <> 0")
    )
    cumulative_window = Window.partitionBy("gmv_date", "subsidiary").orderBy(
        "transaction_date"
    )
    return postings.withColumn(
        "gmv_after", F.sum("delta").over(cumulative_window).cast(MONEY_TOTAL)
    )


def revision_triangle(history: DataFrame) -> DataFrame:
    """Compute each business month's GMV as of every ingestion month end, and its change since the previous one."""
    revisions = (
        build_signed_movements(history)
        .where("gmv_date IS NOT NULL")
        .groupBy(
            F.expr(f"{truncate_to_month('gmv_date')} AS gmv_month"),
            F.expr("last_day(moved_on) AS revised_at"),
        )
        .agg(F.expr(f"{total('moved_gmv')} AS change"), F.expr("sum(sign) AS added"))
    )
    revision_window = Window.partitionBy("gmv_month").orderBy("revised_at")
    month_ends = (
        history.selectExpr("last_day(transaction_date) AS day")
        .distinct()
        .agg(F.collect_list("day"))
    )
    running_totals = revisions.withColumns(
        {
            "gmv": F.sum("change").over(revision_window).cast(MONEY_TOTAL),
            "purchases": F.sum("added").over(revision_window),
            "revised_again_at": F.lead("revised_at").over(revision_window),
        }
    )
    # Forward-fill each month's totals across cutoffs until its next revision.
    return (
        running_totals.where("purchases > 0")
        .withColumn("month_ends", month_ends.scalar())
        .withColumn("as_of", F.explode("month_ends"))
        .where(
            "as_of >= revised_at AND (revised_again_at IS NULL OR as_of < revised_again_at)"
        )
        .selectExpr(
            "as_of",
            "gmv_month",
            "gmv",
            "purchases",
            "IF(as_of = revised_at, change, 0) AS revision",
        )
    )


def rule_impact(facts: DataFrame, proposed_rules: Rules) -> DataFrame:
    """Compare the fact rows' current GMV with their GMV under proposed rules, by business month and subsidiary."""
    baseline = facts.selectExpr(
        "*", "gmv_amount AS amount_now", "is_gmv_eligible AS eligible_now"
    )
    grouped_facts = (
        apply_rules(baseline, proposed_rules)
        .where("gmv_date IS NOT NULL")
        .groupBy(F.expr(f"{truncate_to_month('gmv_date')} AS gmv_month"), "subsidiary")
    )
    return grouped_facts.agg(
        F.expr("count_if(is_gmv_eligible <> eligible_now) AS affected_purchases"),
        F.expr(f"{total('amount_now')} AS gmv"),
        F.expr(f"{total('gmv_amount')} AS proposed_gmv"),
        F.expr(f"{total('gmv_amount - amount_now')} AS impact"),
    )
