"""Job entry points. Each backfills a stream from a data directory into a new scratch path and returns its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from asknown.session import new_scratch_path
from asknown.sources.schemas import WALL_CLOCK_COLUMNS
from asknown.streaming.alerts import MissingComponentAlerts
from asknown.streaming.backfill import backfill
from asknown.streaming.base import StreamJob
from asknown.streaming.feeds import EventDeduplication, HourlyActivity, LandingIngest
from asknown.streaming.history import HistoryLoad, LiveDailyGmv
from asknown.streaming.purchases import CurrentFacts, PurchaseState

# Streaming jobs keyed by the CLI name used to start them on live directories.
STREAMS: dict[str, type[StreamJob]] = {
    "landing": LandingIngest,
    "dedup": EventDeduplication,
    "hourly-activity": HourlyActivity,
    "purchase-state": PurchaseState,
    "current-facts": CurrentFacts,
    "history": HistoryLoad,
    "daily-gmv": LiveDailyGmv,
    "alerts": MissingComponentAlerts,
}


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landing lines into the three feeds and the quarantine table, and return each line's outcome.

    Every line is written exactly once, even across restarts.
    """
    return _run_backfill(LandingIngest, spark, data_dir)


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the purchase feed into a deduplicated table and return it.

    Non-idempotent consumers never see a duplicate, even one that arrives months later.
    """
    return _run_backfill(EventDeduplication, spark, data_dir)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return running counts of purchase events by hour and status.

    Late events are counted by event time, so the counts reflect source activity rather than
    arrival time.
    """
    return _run_backfill(HourlyActivity, spark, data_dir)


def stream_purchase_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each purchase's latest header from a stream and return that state.

    The result is independent of event arrival order.
    """
    return _run_backfill(PurchaseState, spark, data_dir)


def stream_current_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one current fact row per purchase from the three streams and return those rows.

    Operational dashboards see the business rules applied immediately, without waiting for the daily batch.
    """
    return _run_backfill(CurrentFacts, spark, data_dir)


def stream_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse from the three streams and return its history.

    The result matches that of daily batch loads, even if one feed lags behind the others.
    """
    return _run_backfill(HistoryLoad, spark, data_dir).drop(*WALL_CLOCK_COLUMNS)


def stream_gmv_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return daily GMV by subsidiary from a stream of versions.

    A new version first retracts the purchase's previous contribution, no matter how old that day is.
    """
    return _run_backfill(LiveDailyGmv, spark, data_dir)


def stream_missing_component_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the three streams for overdue items and extra info, and return the alerts.

    Each alert is emitted once, when the feeds have advanced past its deadline.
    """
    return _run_backfill(MissingComponentAlerts, spark, data_dir)


def _run_backfill(
    kind: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    scratch_dir = new_scratch_path(spark, "stream")
    job = kind(spark, f"{scratch_dir}/inbox", f"{scratch_dir}/output")
    backfill(job, data_dir)
    return job.result()
