"""GMV forecasts and nowcasts. Each model is fitted only on data ingested by its as-of date.

The history is first aggregated to daily totals, and the models run on those few hundred rows. They
use medians, because outliers such as campaign days and very large purchases would skew a mean.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from asknown.functions.scalars import MONEY_TOTAL, date_literal, coalesce_zero, total
from asknown.operators.snapshots import (
    build_signed_movements,
    get_cutoff_and_current_versions,
)
from asknown.sources.tables import ingested

# Length of the training window in weeks. Its last SETTLING_DAYS days are still subject to refunds.
LEARNING_WEEKS = 26
SETTLING_DAYS = 28


def daily_forecast(
    history: DataFrame, forecast_day: date, horizon_days: int
) -> DataFrame:
    """Forecast daily GMV after `forecast_day`, alongside the `actual` GMV currently in the history.

    The forecast is the trend in released purchases, times a weekday factor, times the settled GMV per purchase.
    """
    as_of = date_literal(forecast_day)
    versions = get_cutoff_and_current_versions(
        history, forecast_day, "gmv_date", "gmv_amount"
    ).selectExpr(
        "inline(array(struct(before AS row, true AS was_known), struct(after AS row, false AS was_known)))"
    )
    daily_totals = versions.groupBy(F.expr("row.gmv_date AS date")).agg(
        F.expr("count_if(was_known) AS released"),
        F.expr(f"double({total('row.gmv_amount', 'was_known')}) AS gmv"),
        F.expr(f"{total('row.gmv_amount', 'NOT was_known')} AS actual"),
    )
    calendar = history.sparkSession.range(
        1 - 7 * LEARNING_WEEKS, horizon_days + 1, numPartitions=1
    ).selectExpr(
        "id AS day",
        f"date_add({as_of}, int(id)) AS date",
        "ceil(id / 7) AS week",
        "pmod(id, 7) AS weekday",
    )

    def window_agg(aggregate: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy("day")
        return F.expr(aggregate).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    gmv_per_purchase = "try_divide(gmv, purchases)"
    fitted = (
        calendar.join(daily_totals, "date", "left")
        .withColumn("opened_on", window_agg("min(IF(released > 0, day, NULL))"))
        .withColumn(
            "purchases",
            F.expr("IF(day BETWEEN opened_on AND 0, nvl(released, 0), NULL)"),
        )
        .withColumn("week_mean", window_agg("avg(purchases)", "week"))
        .withColumn(
            "factor",
            window_agg("percentile(try_divide(purchases, week_mean), 0.5)", "weekday"),
        )
        .withColumn(
            "level",
            window_agg("percentile(try_divide(purchases, factor), 0.5)", "week"),
        )
        .withColumns(
            {
                "trend": window_agg("regr_intercept(level, day)")
                + window_agg("regr_slope(level, day)") * F.col("day"),
                "settled_ticket": window_agg(
                    f"percentile(IF(day <= -{SETTLING_DAYS}, {gmv_per_purchase}, NULL), 0.5)"
                ),
                "any_ticket": window_agg(f"percentile({gmv_per_purchase}, 0.5)"),
            }
        )
    )
    estimate = "greatest(trend, 0) * nvl(factor, 1) * nvl(settled_ticket, any_ticket)"
    return fitted.where("day > 0").selectExpr(
        "date",
        f"round(greatest({estimate}, 0), 2) AS forecast",
        f"{coalesce_zero('actual', MONEY_TOTAL)} AS actual",
    )


def maturity_nowcast(
    history: DataFrame, nowcast_day: date, recent_days: int, settling_days: int
) -> DataFrame:
    """Return the known GMV of each recent order date, with its expected and actual GMV `settling_days` later.

    Averages two estimates, both based on how earlier order dates developed from the same age over the same period.
    The chain-ladder method scales the known GMV by the median development factor, which tracks growth and campaigns.
    The additive method adds the median increase, which is robust to a single very large purchase.
    """
    as_of = date_literal(nowcast_day)
    changes = (
        build_signed_movements(
            ingested(history, last_day=nowcast_day + timedelta(days=settling_days))
        )
        .where(f"order_date <= {as_of}")
        .groupBy("order_date", "moved_on")
        .agg(F.expr("sum(moved_gmv) AS change"))
    )
    gmv_development = (
        changes.withColumn("age", F.expr(f"explode(sequence(0, {recent_days - 1}))"))
        .groupBy("order_date", "age")
        .agg(
            F.expr(f"{total('change', 'moved_on <= order_date + age')} AS early"),
            F.expr(
                f"{total('change', f'moved_on <= order_date + age + {settling_days}')} AS late"
            ),
        )
    )
    is_observed = f"order_date + age + {settling_days} <= {as_of} AND early > 0"
    is_target = f"order_date + age = {as_of}"
    ages = history.sparkSession.range(recent_days, numPartitions=1).selectExpr(
        "int(id) AS age"
    )
    by_age = (
        gmv_development.unionByName(ages, allowMissingColumns=True)
        .groupBy("age")
        .agg(
            F.expr(
                f"percentile(IF({is_observed}, double(late) / double(early), NULL), 0.5) AS factor"
            ),
            F.expr(
                f"percentile(IF({is_observed}, double(late) - double(early), NULL), 0.5) AS increase"
            ),
            F.expr(f"{total('early', is_target)} AS known_gmv"),
            F.expr(f"{total('late', is_target)} AS settled_gmv"),
        )
    )
    return by_age.selectExpr(
        f"{as_of} - age AS order_date",
        "known_gmv",
        "round((double(known_gmv) * (nvl(factor, 1) + 1) + nvl(increase, 0)) / 2, 2) AS expected_gmv",
        "settled_gmv",
    )
