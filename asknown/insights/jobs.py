"""Job entry points that run the approximate analytics and models on a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from asknown.days import AUGUST_CLOSE, SEPTEMBER_CLOSE
from asknown.insights import forecasts, groups, scores, sketches
from asknown.session import new_scratch_path
from asknown.sources.schemas import PURCHASES
from asknown.sources.tables import Feeds, read_history, read_table, store


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, sketch_table: str | None = None
) -> DataFrame:
    """Write a buyer sketch per producer and month to a new table, and estimate distinct buyers from it.

    Sketches are mergeable, so any range of months can be estimated without rescanning the events.
    """
    path = sketch_table or new_scratch_path(spark, "buyer-sketches")
    monthly_sketches = sketches.build_buyer_sketches(
        read_table(spark, data_dir, PURCHASES)
    )
    return sketches.estimate_distinct_buyers(store(monthly_sketches, path))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate purchase amount quantiles per month and subsidiary.

    Outliers distort the mean, so this reports the median and upper percentiles, using bounded-size sketches.
    """
    return sketches.estimate_ticket_quantiles(read_history(spark, data_dir))


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.003
) -> DataFrame:
    """Find the most frequent purchase, item, buyer and producer ids in the purchase feed.

    A single scan with bounded memory detects retry loops and keys that would skew a join.
    """
    columns = ["purchase_id", "prod_item_id", "buyer_id", "producer_id"]
    return sketches.find_heavy_hitters(
        read_table(spark, data_dir, PURCHASES), columns, min_share
    )


def buyer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyer ids that probably belong to the same customer.

    A correction that replaces a purchase's buyer links the two ids. Each connected component is a cluster.
    """
    return groups.buyer_clusters(read_table(spark, data_dir, PURCHASES))


def shared_item_replay_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group purchases that must be replayed together because they share items.

    No item spans two groups, so a history with shared items can be validated or repaired one group at a time.
    """
    return groups.replay_groups(read_table(spark, data_dir, PURCHASES))


def refund_risk_model(
    spark: SparkSession, data_dir: str, trained_through: date = AUGUST_CLOSE
) -> DataFrame:
    """Predict the probability that each newly released purchase is refunded or cancelled.

    Weighting by amount gives the expected loss from current GMV. The actual outcome is returned with each
    prediction.
    """
    return scores.refund_risks(Feeds.read(spark, data_dir), trained_through)


def unknown_subsidiary_model(
    spark: SparkSession, data_dir: str, trained_through: date = AUGUST_CLOSE
) -> DataFrame:
    """Predict the subsidiary of each new purchase before its extra info arrives.

    This allows UNKNOWN GMV to be assigned provisionally. The actual outcome is returned with each prediction.
    """
    return scores.subsidiary_guesses(Feeds.read(spark, data_dir), trained_through)


def gmv_daily_forecast(
    spark: SparkSession,
    data_dir: str,
    forecast_day: date = SEPTEMBER_CLOSE,
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast daily GMV over the horizon and return it alongside the actuals.

    Training uses only data known on the forecast day, so a past forecast day gives a backtest without leakage.
    """
    return forecasts.daily_forecast(
        read_history(spark, data_dir), forecast_day, horizon_days
    )


def gmv_maturity_nowcast(
    spark: SparkSession,
    data_dir: str,
    nowcast_day: date = SEPTEMBER_CLOSE,
    recent_days: int = 14,
    settling_days: int = 60,
) -> DataFrame:
    """Estimate the settled GMV of recent order dates and return it alongside the actuals.

    Recent dates are still missing late payments and refunds, which are projected from how older dates matured.
    """
    return forecasts.maturity_nowcast(
        read_history(spark, data_dir), nowcast_day, recent_days, settling_days
    )
