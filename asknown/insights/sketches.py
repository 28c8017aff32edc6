"""Approximate aggregations that merge bounded-size sketches instead of shuffling rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from asknown.functions.scalars import truncate_to_month
from asknown.operators.snapshots import latest_versions
from asknown.reports.gmv import IS_COUNTED

# 2^14 HyperLogLog buckets give a standard error of 0.8% using at most 16 kB.
DISTINCT_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# With this many counters, the error in a frequent key's count is under 0.05% of the row count.
FREQUENT_KEY_COUNTERS = 4_096

# Per-partition sketches are combined into this many intermediate groups before the final merge.
MERGE_GROUPS = 64


def build_buyer_sketches(purchase_events: DataFrame) -> DataFrame:
    """Build an event count and HLL buyer sketch per producer and ingestion month. New months can be appended."""
    return (
        purchase_events.where("producer_id IS NOT NULL AND buyer_id IS NOT NULL")
        .groupBy(
            "producer_id",
            F.expr(f"{truncate_to_month('transaction_date')} AS ingestion_month"),
        )
        .agg(
            F.expr("count(*) AS event_count"),
            F.hll_sketch_agg("buyer_id", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate each producer's monthly and cumulative distinct buyers using only the sketches."""
    cumulative = F.hll_union_agg("sketch").over(
        Window.partitionBy("producer_id").orderBy("ingestion_month")
    )
    estimates = {
        "buyers": F.hll_sketch_estimate("sketch"),
        "buyers_to_date": F.hll_sketch_estimate(cumulative),
    }
    return sketches.withColumns(estimates).drop("sketch")


def estimate_ticket_quantiles(history: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of the purchase amounts counted in GMV, per month and subsidiary."""
    purchases = latest_versions(history).where(
        f"{IS_COUNTED} AND gmv_amount IS NOT NULL"
    )
    monthly_stats = purchases.groupBy(
        F.expr(f"{truncate_to_month('gmv_date')} AS gmv_month"), "subsidiary"
    ).agg(
        F.expr("count(*) AS purchases"),
        F.expr(
            f"percentile_approx(double(gmv_amount), array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS p"
        ),
    )
    return monthly_stats.selectExpr(
        "* EXCEPT (p)", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find the non-null values of each id column with an estimated row share of at least `min_share`, in one scan."""
    partial_sketches = df.groupBy(
        F.expr(f"spark_partition_id() % {MERGE_GROUPS} AS merge_group")
    ).agg(
        F.expr("count(*) AS row_count"),
        *(
            F.expr(
                f"approx_top_k_accumulate({column}, {FREQUENT_KEY_COUNTERS}) AS {column}"
            )
            for column in columns
        ),
    )
    # Spark fails when combining zero sketches. Grouping by a constant makes empty input return no rows instead.
    merged_sketches = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr("sum(row_count) AS row_count"),
        *(
            F.expr(
                f"approx_top_k_combine({column}, {FREQUENT_KEY_COUNTERS}) AS {column}"
            )
            for column in columns
        ),
    )
    # At most 1 / min_share values can reach the threshold. Fetch twice as many to allow for overestimates.
    top_k = min(int(2 / min_share), FREQUENT_KEY_COUNTERS)
    stack_args = ", ".join(
        f"'{column}', approx_top_k_estimate({column}, {top_k})" for column in columns
    )
    return (
        merged_sketches.selectExpr(
            "row_count", f"stack({len(columns)}, {stack_args}) AS (column_name, top)"
        )
        .selectExpr(
            "row_count", "column_name", "inline(top) AS (key_value, estimated_rows)"
        )
        .where(f"key_value IS NOT NULL AND estimated_rows >= {min_share} * row_count")
        .drop("row_count")
    )
