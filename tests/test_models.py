"""The models are accurate on holdout data, deterministic, and free of future data leakage."""

from datetime import date

import pandas as pd
import pytest

from asknown.crosscheck import statement
from asknown.days import AUGUST_CLOSE, SEPTEMBER_CLOSE
from asknown.insights import forecasts, jobs, scores
from asknown.operators.versions import version_history
from asknown.sources.tables import (
    Feeds,
    ingested,
    materialize,
    read_history,
    read_outlet,
    union_all,
)
from tests.support import assert_same_table, run_duckdb_query


def area_under_curve(y_score: pd.Series, y_true: pd.Series) -> float:
    positives = y_true.sum()
    negatives = (~y_true).sum()
    return (y_score.rank()[y_true].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def sum_gmv_by(column: str, as_of: str, data_dir: str) -> dict:
    query = f"""WITH cutoffs AS (SELECT DATE '{as_of}' AS as_of)
               SELECT {column} AS day, coalesce(sum(gmv_amount), 0) AS gmv
               FROM ({statement("rows_at_cutoffs")}) GROUP BY 1"""
    return {
        row["day"]: row["gmv"] for row in run_duckdb_query(query, data_dir).to_pylist()
    }


def test_refund_risk_meets_auc_and_calibration_thresholds_on_holdout(
    spark, large_sample_dir
):
    predictions = jobs.refund_risk_model(spark, large_sample_dir).toArrow().to_pandas()
    assert area_under_curve(predictions["risk"], predictions["reversed"]) >= 0.65
    assert predictions["risk"].mean() == pytest.approx(
        predictions["reversed"].mean(), abs=0.04
    )


def test_subsidiary_model_meets_auc_threshold_on_holdout(spark, large_sample_dir):
    predictions = (
        jobs.unknown_subsidiary_model(spark, large_sample_dir)
        .toArrow()
        .to_pandas()
        .dropna(subset="actual")
    )
    assert (
        area_under_curve(
            predictions["p_internacional"], predictions["actual"] == "internacional"
        )
        >= 0.75
    )


def test_refund_risk_model_scores_every_release_after_cutoff(spark, any_data_dir):
    expected_query = f"""
        SELECT purchase_id, released_on, (purchase_status IN ('CANCELADA', 'REEMBOLSADA')) IS TRUE AS reversed
        FROM ({statement("newest_headers")}) JOIN (
            SELECT purchase_id, min(transaction_date) AS released_on
            FROM purchase_cdc WHERE release_date IS NOT NULL GROUP BY 1
        ) USING (purchase_id)
        WHERE released_on > DATE '2023-08-31'"""
    predictions = jobs.refund_risk_model(spark, any_data_dir).toArrow()
    assert_same_table(
        predictions.drop("risk"), run_duckdb_query(expected_query, any_data_dir)
    )
    assert all(0 <= risk <= 1 for risk in predictions["risk"].to_pylist())


def test_subsidiary_model_scores_every_purchase_after_cutoff(spark, any_data_dir):
    expected_query = f"""
        SELECT purchase_id, first_seen, if(subsidiary IN ('nacional', 'internacional'), subsidiary, NULL) AS actual
        FROM (SELECT DISTINCT purchase_id, first_seen FROM ({statement("first_arrivals")}))
        LEFT JOIN ({statement("merged_extra_info_state")}) USING (purchase_id)
        WHERE first_seen > DATE '2023-08-31'"""
    predictions = jobs.unknown_subsidiary_model(spark, any_data_dir).toArrow()
    assert_same_table(
        predictions.drop("p_internacional"),
        run_duckdb_query(expected_query, any_data_dir),
    )
    assert all(
        0 <= probability <= 1
        for probability in predictions["p_internacional"].to_pylist()
    )


@pytest.mark.parametrize(
    "model",
    [scores.refund_risks, scores.subsidiary_guesses],
    ids=lambda model: model.__name__,
)
def test_scores_are_independent_of_future_events_and_partitioning(
    spark, sample_dir, model
):
    feeds = Feeds.read(spark, sample_dir)
    as_of_feeds = feeds.ingested(last_day=SEPTEMBER_CLOSE).each(
        lambda df: df.repartition(5)
    )
    as_of_scores = {
        row[0]: row[2] for row in model(as_of_feeds, AUGUST_CLOSE).collect()
    }
    current_scores = {
        row[0]: row[2]
        for row in model(feeds, AUGUST_CLOSE).collect()
        if row[1] <= SEPTEMBER_CLOSE
    }
    assert as_of_scores and as_of_scores == current_scores


def test_subsidiary_model_has_no_label_leakage(spark, sample_dir):
    feeds = Feeds.read(spark, sample_dir)
    masked_feeds = feeds._replace(
        purchase_extra_info=ingested(feeds.purchase_extra_info, last_day=AUGUST_CLOSE)
    )
    predictions = [
        sorted(scores.subsidiary_guesses(f, AUGUST_CLOSE).drop("actual").collect())
        for f in (feeds, masked_feeds)
    ]
    assert predictions[0] == predictions[1]


def test_forecast_outperforms_recent_mean_baseline(spark, large_sample_dir):
    known_gmv = sum_gmv_by("gmv_date", "2023-09-30", large_sample_dir)
    recent_mean = (
        float(sum(known_gmv.get(date(2023, 9, day), 0) for day in range(3, 31))) / 28
    )
    rows = jobs.gmv_daily_forecast(spark, large_sample_dir).collect()
    forecast_error = sum(abs(row.forecast - float(row.actual)) for row in rows)
    assert forecast_error < sum(abs(recent_mean - float(row.actual)) for row in rows)


def test_forecast_covers_four_weeks_for_any_dataset(spark, any_data_dir):
    actual_gmv = sum_gmv_by("gmv_date", "9999-12-31", any_data_dir)
    rows = sorted(jobs.gmv_daily_forecast(spark, any_data_dir).collect())
    days = [date(2023, 10, day) for day in range(1, 29)]
    assert [(row.date, row.actual) for row in rows] == [
        (day, actual_gmv.get(day, 0)) for day in days
    ]
    assert all(0 <= row.forecast < float("inf") for row in rows)


def test_nowcast_is_within_tolerance_of_settled_gmv(spark, large_sample_dir):
    nowcast_pdf = (
        jobs.gmv_maturity_nowcast(spark, large_sample_dir).toArrow().to_pandas()
    )
    settled_gmv = nowcast_pdf["settled_gmv"].astype(float)
    assert (
        nowcast_pdf["expected_gmv"] - settled_gmv
    ).abs().median() <= 0.15 * settled_gmv.mean()


def test_nowcast_covers_two_weeks_for_any_dataset(spark, any_data_dir):
    known_gmv, settled_gmv = (
        sum_gmv_by("order_date", as_of, any_data_dir)
        for as_of in ("2023-09-30", "2023-11-29")
    )
    rows = sorted(jobs.gmv_maturity_nowcast(spark, any_data_dir).collect())
    days = [date(2023, 9, day) for day in range(17, 31)]
    expected = [(day, known_gmv.get(day, 0), settled_gmv.get(day, 0)) for day in days]
    assert [
        (row.order_date, row.known_gmv, row.settled_gmv) for row in rows
    ] == expected
    assert all(abs(row.expected_gmv) < float("inf") for row in rows)


def all_sample_shops(spark, data_dir):
    """Union the sample's three separate purchase datasets into one history."""
    replayed_df = version_history(Feeds.read(spark, data_dir))
    return materialize(
        union_all(
            [
                replayed_df,
                read_history(spark, data_dir),
                read_outlet(spark, data_dir)[0],
            ]
        )
    )


def a_million_purchases(spark, data_dir):
    """Generate a synthetic history for a growing shop with heavy-tailed amounts.

    Most orders are paid within days, and 10% are refunded.
    """

    def build_uniform_expr(seed: int) -> str:
        return f"((pmod(xxhash64({seed}, id), 100000) + 0.5D) / 100000)"

    orders_df = spark.range(1_000_000).selectExpr(
        "id AS purchase_id",
        f"DATE '2023-01-01' + int(365 * pow({build_uniform_expr(0)}, 0.8)) AS order_date",
        f"order_date + 1 + int(-2 * ln({build_uniform_expr(1)})) AS paid_on",
        f"paid_on + 1 + int(-20 * ln({build_uniform_expr(2)})) AS refunded_on",
        f"CAST(30 / pow({build_uniform_expr(3)}, 0.55) AS decimal(18,2)) AS price",
        f"1 + int({build_uniform_expr(4)} < 0.85) + int({build_uniform_expr(4)} < 0.1) AS versions",
    )
    return orders_df.selectExpr(
        "*", "explode(sequence(1, versions)) AS version_number"
    ).selectExpr(
        "*",
        "element_at(array(order_date, paid_on, refunded_on), version_number) AS transaction_date",
        "IF(version_number > 1, paid_on, NULL) AS gmv_date",
        "IF(version_number = 2, price, 0) AS gmv_amount",
    )


@pytest.mark.parametrize(
    "shop, purchases", [(all_sample_shops, 100_000), (a_million_purchases, 1_000_000)]
)
def test_forecast_and_nowcast_are_accurate_on_large_datasets(
    spark, large_sample_dir, shop, purchases
):
    history_df = shop(spark, large_sample_dir)
    assert history_df.select("purchase_id").distinct().count() >= purchases

    forecast_pdf = (
        forecasts.daily_forecast(history_df, SEPTEMBER_CLOSE, 28)
        .drop("date")
        .toArrow()
        .to_pandas()
        .astype(float)
    )
    assert (
        forecast_pdf["forecast"] - forecast_pdf["actual"]
    ).abs().sum() <= 0.2 * forecast_pdf["actual"].sum()
    nowcast_df = forecasts.maturity_nowcast(history_df, SEPTEMBER_CLOSE, 14, 60).drop(
        "order_date"
    )
    nowcast_pdf = nowcast_df.toArrow().to_pandas().astype(float)
    median_errors = (
        nowcast_pdf.sub(nowcast_pdf["settled_gmv"], axis="index").abs().median()
    )
    assert median_errors["expected_gmv"] < median_errors["known_gmv"]


def test_forecast_and_nowcast_ignore_versions_after_cutoff(spark, large_sample_dir):
    def collect_estimates(df):
        forecast_df = forecasts.daily_forecast(df, SEPTEMBER_CLOSE, 28).drop("actual")
        nowcast_df = forecasts.maturity_nowcast(df, SEPTEMBER_CLOSE, 14, 60).drop(
            "settled_gmv"
        )
        return sorted(forecast_df.collect()), sorted(nowcast_df.collect())

    history_df = read_history(spark, large_sample_dir)
    assert collect_estimates(history_df) == collect_estimates(
        ingested(history_df, last_day=SEPTEMBER_CLOSE).repartition(5)
    )
