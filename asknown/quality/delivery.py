"""Feed delivery checks: duplicates, late arrivals, timestamp ties and volume anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from asknown.functions.scalars import truncate_to_month, utc_date
from asknown.operators.compaction import ingestion_day_window
from asknown.operators.skew import HotKeys, KeySet, salted_join
from asknown.operators.touched import count_daily_events, get_first_ingestion_days
from asknown.quality.gate import BASELINE_DAYS, VOLUME_FACTOR
from asknown.rules import COMPONENT_LIMIT_DAYS
from asknown.sources.schemas import COMPONENTS, FEED_TABLES
from asknown.sources.tables import Feeds, materialize, union_all

_PURCHASE_DAY_KEY = ["feed", "purchase_id", "transaction_date"]


def delivery_profile(feeds: Feeds) -> DataFrame:
    """Count total, duplicate, null-key, late, early and stale rows per feed and ingestion day.

    A row is stale if a newer event for the same purchase was ingested on an earlier day.
    """
    prior_days_window = ingestion_day_window("feed", "purchase_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    time_ranges = _compute_event_time_ranges(feeds).withColumn(
        "newest_known", F.max("newest").over(prior_days_window)
    )
    stale_keys = time_ranges.where("oldest < newest_known").select(
        *_PURCHASE_DAY_KEY, "newest_known"
    )
    event_times = feeds.stacked().select(*_PURCHASE_DAY_KEY, "transaction_datetime")
    hot_keys = HotKeys.of(event_times, *_PURCHASE_DAY_KEY)
    stale_events = salted_join(
        event_times,
        stale_keys,
        hot_keys,
        "left_semi",
        "transaction_datetime < newest_known",
    )

    event_day = utc_date("transaction_datetime")
    count_exprs = {
        "row_count": "deliveries",
        "copies": "deliveries - 1",
        "keyless": "IF(purchase_id IS NULL, deliveries, 0)",
        "late": f"IF(transaction_date > {event_day}, deliveries, 0)",
        "early": f"IF(transaction_date < {event_day}, deliveries, 0)",
        "stale": "stale",
    }
    return (
        union_all(
            [
                _variants(feeds),
                stale_events.selectExpr("feed", "transaction_date", "1 AS stale"),
            ]
        )
        .groupBy("feed", "transaction_date")
        .agg(
            *(
                F.expr(f"nvl(sum({expr}), 0) AS {name}")
                for name, expr in count_exprs.items()
            )
        )
    )


def conflicting_ties(feeds: Feeds) -> DataFrame:
    """Find timestamps at which a purchase has conflicting events with the same ingestion day.

    `decides_state` flags those where the tie-break determines the end-of-day state. Ties are rare, so
    candidate purchases are selected by timestamp alone before full rows are compared.
    """
    timestamp_counts = (
        feeds.stacked().groupBy(*_PURCHASE_DAY_KEY, "transaction_datetime").count()
    )
    tied_purchases = KeySet.of(
        "purchase_id",
        materialize(timestamp_counts.where("count > 1").select("purchase_id")),
    )
    feeds = feeds.each(tied_purchases.select)
    ties = (
        _variants(feeds)
        .groupBy(*_PURCHASE_DAY_KEY, "transaction_datetime")
        .agg(F.expr("count(*) AS variants"), F.expr("sum(deliveries) AS row_count"))
        .where("variants > 1")
    )
    time_ranges = _compute_event_time_ranges(feeds).withColumn(
        "newest_known",
        F.max("newest").over(ingestion_day_window("feed", "purchase_id")),
    )
    return ties.join(time_ranges, _PURCHASE_DAY_KEY).selectExpr(
        "feed",
        "purchase_id",
        "transaction_datetime",
        "transaction_date",
        "variants",
        "row_count",
        "transaction_datetime = newest_known AS decides_state",
    )


def arrival_lags(feeds: Feeds) -> DataFrame:
    """Summarize the lag from a purchase's first header to each component's first arrival, by first-header month.

    Lags are whole days, so exact percentiles are computed from a histogram instead of by sorting purchases.
    """
    lag_exprs = ", ".join(
        f"'{component}', datediff({component}, purchase)" for component in COMPONENTS
    )
    purchases = get_first_ingestion_days(feeds).where(
        "purchase_id IS NOT NULL AND purchase IS NOT NULL"
    )
    cohort_cols = ["cohort_month", "component"]
    histogram = (
        purchases.selectExpr(
            f"{truncate_to_month('purchase')} AS cohort_month",
            f"stack(2, {lag_exprs}) AS (component, days)",
        )
        .groupBy(*cohort_cols, "days")
        .agg(F.expr("count(*) AS n"), F.expr("count(days) AS arrived"))
    )
    cumulative_counts = histogram.withColumns(
        {
            "arrived_by": F.sum("arrived").over(
                Window.partitionBy(*cohort_cols).orderBy("days")
            ),
            "arrived_ever": F.sum("arrived").over(Window.partitionBy(*cohort_cols)),
        }
    )
    return cumulative_counts.groupBy(*cohort_cols).agg(
        F.expr("sum(n) AS purchases"),
        F.expr("sum(n - arrived) AS never_arrived"),
        F.expr("sum(IF(days < 0, n, 0)) AS arrived_early"),
        F.expr(f"sum(IF(days > {COMPONENT_LIMIT_DAYS}, n, 0)) AS over_limit"),
        *(
            F.expr(
                f"min(IF(100 * arrived_by >= {p} * arrived_ever, days, NULL)) AS p{p}_days"
            )
            for p in (50, 95)
        ),
        F.expr("max(days) AS max_days"),
    )


def volume_anomalies(feeds: Feeds) -> DataFrame:
    """Compare each feed's row count on every calendar day with the rolling median of the preceding days."""
    volumes = count_daily_events(feeds).withColumn(
        "next_day", F.lead("transaction_date").over(ingestion_day_window())
    )
    # Fill date gaps by expanding each day with events to cover the empty days that follow it.
    covered_days = "sequence(transaction_date, nvl(next_day - 1, transaction_date))"
    calendar = volumes.selectExpr("*", f"explode({covered_days}) AS day")
    counts = calendar.unpivot(
        ["day", "transaction_date"], list(FEED_TABLES), "feed", "events"
    ).selectExpr(
        "feed",
        "day AS transaction_date",
        "IF(day = transaction_date, events, 0) AS row_count",
    )
    baseline_window = ingestion_day_window("feed").rowsBetween(-BASELINE_DAYS, -1)
    return counts.withColumn(
        "baseline", F.percentile("row_count", 0.5).over(baseline_window)
    ).selectExpr(
        "*",
        f"""CASE WHEN nvl(baseline, 0) = 0 THEN 'UNJUDGED'
                 WHEN row_count = 0 THEN 'SILENT'
                 WHEN row_count > {VOLUME_FACTOR} * baseline THEN 'SPIKE'
                 WHEN {VOLUME_FACTOR} * row_count < baseline THEN 'DROP'
                 ELSE 'NORMAL'
            END AS finding""",
    )


def _variants(feeds: Feeds) -> DataFrame:
    """Return the key and time columns of each distinct row, with its occurrence count as `deliveries`."""

    def count_deliveries(events: DataFrame) -> DataFrame:
        distinct_events = events.groupBy(*events.columns).agg(
            F.expr("count(*) AS deliveries")
        )
        return distinct_events.select(
            "purchase_id", "transaction_datetime", "transaction_date", "deliveries"
        )

    return feeds.each(count_deliveries).stacked()


def _compute_event_time_ranges(feeds: Feeds) -> DataFrame:
    """Return the earliest and latest event time per purchase, feed and ingestion day."""
    keyed_events = feeds.stacked().where("purchase_id IS NOT NULL")
    return keyed_events.groupBy(*_PURCHASE_DAY_KEY).agg(
        F.expr("min(transaction_datetime) AS oldest"),
        F.expr("max(transaction_datetime) AS newest"),
    )
