"""Reporting jobs for a data directory. Most read the stored history; some read the source feeds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from asknown.days import JANUARY_START, JANUARY_CLOSE, MARCH_CLOSE, YEAR_CLOSE
from asknown.operators.facts import current_facts
from asknown.operators.versions import version_history
from asknown.plans.warehouse import Warehouse
from asknown.reports import activity, gmv, listings, producers, revisions
from asknown.reports.views import CURRENT_VIEW, publish_views, run_saved_report
from asknown.rules import WIDER_CANCELLED_STATUSES, Rules
from asknown.session import new_scratch_path
from asknown.sources.schemas import PURCHASES
from asknown.sources.tables import Feeds, read_history, read_table


def feeds_to_daily_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: load the feeds into a new warehouse, publish its views, and report daily GMV from them."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.replay_all(Feeds.read(spark, data_dir))
    publish_views(warehouse.history())
    return run_saved_report(spark, "daily_gmv")


def current_versions_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish SQL views over the stored history, and return the view of each purchase's current version.

    Analysts can safely aggregate and filter this view: it needs no joins, and no filter can expose a superseded
    version.
    """
    publish_views(read_history(spark, data_dir))
    return spark.table(CURRENT_VIEW)


def gmv_daily_by_subsidiary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report current daily GMV by subsidiary.

    Each purchase counts once, on its latest release date and under its latest subsidiary.
    """
    publish_views(read_history(spark, data_dir))
    return run_saved_report(spark, "daily_gmv")


def gmv_daily_asof(
    spark: SparkSession, data_dir: str, as_of: date | str = MARCH_CLOSE
) -> DataFrame:
    """Report daily GMV by subsidiary as of a past date.

    This reproduces the report issued on that date, regardless of later corrections.
    """
    publish_views(read_history(spark, data_dir))
    return run_saved_report(spark, "daily_gmv_as_of", as_of=as_of)


def gmv_drill_through(
    spark: SparkSession,
    data_dir: str,
    as_of: date = MARCH_CLOSE,
    month: int = 202301,
    subsidiary: str = "nacional",
) -> DataFrame:
    """List the purchase versions that make up one subsidiary's monthly GMV as of a past date.

    This traces a reported total to its underlying rows and the batch that wrote each one.
    """
    publish_views(read_history(spark, data_dir))
    return run_saved_report(
        spark, "drill_through", as_of=as_of, month=month, subsidiary=subsidiary
    )


def gmv_month_at_cutoffs(
    spark: SparkSession,
    data_dir: str,
    month: date = JANUARY_START,
    cutoffs: Sequence[date] = (JANUARY_CLOSE, MARCH_CLOSE, YEAR_CLOSE),
) -> DataFrame:
    """Report one month's daily GMV as of several cutoff dates.

    Comparing the cutoffs shows how the month was restated after its close.
    """
    return gmv.compute_month_gmv_at_cutoffs(
        read_history(spark, data_dir), month, cutoffs
    )


def gmv_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total current GMV over all purchases and over eligible purchases.

    The two totals match in a valid history, which is why reports may sum amounts without a filter.
    """
    return gmv.overall_totals(read_history(spark, data_dir))


def gmv_rolling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily GMV by subsidiary with rolling totals.

    The 7-day sum, month-to-date sum and GMV a week earlier help distinguish trends from weekly
    seasonality.
    """
    return gmv.rolling_totals(read_history(spark, data_dir))


def gmv_metric_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate GMV metrics for every combination of month, subsidiary and producer.

    Dashboards can read any grain directly. Distinct buyer counts cannot be rolled up from a finer grain.
    """
    return gmv.metric_cube(read_history(spark, data_dir))


def restatement_audit(
    spark: SparkSession, data_dir: str, close: date = MARCH_CLOSE
) -> DataFrame:
    """List the purchases that account for the change in GMV since a period close.

    Each row has the before and after values and the latest change reason. The deltas sum to the
    change in total GMV.
    """
    return revisions.restatements(read_history(spark, data_dir), close)


def gmv_restatement_bridge(
    spark: SparkSession, data_dir: str, close: date = MARCH_CLOSE
) -> DataFrame:
    """Break down the change in GMV since a period close by month, subsidiary and change type.

    Finance can reconcile each total at the close to its current value through new, reclassified and
    revalued purchases.
    """
    return revisions.build_gmv_bridge(read_history(spark, data_dir), close)


def gmv_delta_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a journal of GMV deltas by ingestion day and business day.

    An append-only system, such as a general ledger, can stay in sync with the history by posting these deltas.
    """
    return revisions.delta_postings(read_history(spark, data_dir))


def gmv_revision_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each business month's GMV as of each month end.

    This shows how long a month keeps being revised, and so how soon its total becomes reliable.
    """
    return revisions.revision_triangle(read_history(spark, data_dir))


def rule_change_impact(
    spark: SparkSession,
    data_dir: str,
    cancelled_statuses: Sequence[str] = WIDER_CANCELLED_STATUSES,
) -> DataFrame:
    """Preview the impact of a different list of cancelled statuses on monthly GMV before using it in a load."""
    proposed_rules = Rules(cancelled_statuses=tuple(cancelled_statuses))
    return revisions.rule_impact(
        current_facts(Feeds.read(spark, data_dir)), proposed_rules
    )


def history_version_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all versions built from the feeds, ordered by purchase.

    Support can review a purchase's full history in chronological order.
    """
    return listings.all_versions(version_history(Feeds.read(spark, data_dir)))


def current_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current GMV of every purchase in the feeds.

    Ineligible purchases include their ineligibility reason.
    """
    return listings.current_purchases(version_history(Feeds.read(spark, data_dir)))


def daily_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all versions built from the feeds, ordered by ingestion day.

    Each version has its batch ID and change reasons, so a GMV change can be traced to the load that caused it.
    """
    return listings.lineage(version_history(Feeds.read(spark, data_dir)))


def history_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored history as validity intervals.

    Tools that expect a slowly changing dimension (SCD Type 2) can then query any date with a range filter.
    """
    return listings.compute_validity_intervals(read_history(spark, data_dir))


def history_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored history as a field-level change log.

    Auditors get each field's old and new values, derived by comparing rows rather than from the stored change
    reasons.
    """
    return listings.field_changes(read_history(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str, size: int = 25) -> DataFrame:
    """Return a deterministic, weighted stratified sample of versions for auditors.

    Every month and version type is represented, and the weights extrapolate findings to the full history.
    """
    return listings.stratified_sample(read_history(spark, data_dir), size)


def change_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count versions by change reason for each month.

    Many late arrivals indicate slow feeds; many restatements indicate frequent upstream corrections.
    """
    return activity.reason_counts(read_history(spark, data_dir))


def incomplete_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the backlog of incomplete purchases at the end of each ingestion day.

    A growing backlog means that a component feed is lagging and that GMV is accumulating under UNKNOWN.
    """
    return activity.backlog_by_day(read_history(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize purchase status transitions.

    The counts and durations show the typical purchase lifecycle and reveal invalid transitions.
    """
    return activity.summarize_status_transitions(read_history(spark, data_dir))


def top_producers_by_month(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Report each month's top producers with their current and month-end ranks.

    Where the two differ, later corrections have changed a ranking that may already have been announced.
    """
    return producers.rank_top_producers_by_month(read_history(spark, data_dir), places)


def producer_running_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each producer's statement from the feeds.

    A statement lists the producer's eligible purchases by GMV date, with line numbers and a running total.
    """
    return producers.build_producer_statements(
        current_facts(Feeds.read(spark, data_dir))
    )


def producer_order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each producer's order outcomes from the purchase feed.

    Slow releases and frequent reversals identify producers whose GMV is less certain.
    """
    return producers.order_outcomes(read_table(spark, data_dir, PURCHASES))
