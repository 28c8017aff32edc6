"""Audits of the scheduler's log of daily loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asknown.operators.running import OrderedBlocks


def run_modes(runs: DataFrame) -> DataFrame:
    """Classify each run as incremental or a rebuild, and count the days it skipped.

    `watermark` is the batch date of the previous successful run; `high_water` is the maximum over all prior successes.
    A load that merges only the requested day misses the skipped days; `Warehouse.run_batch` backfills them.
    """
    watermark_exprs = {
        "last_success": "IF(outcome = 'OK', struct(run_id, batch_date), NULL)",
        "high_water": "IF(outcome = 'OK', batch_date, NULL)",
    }
    return (
        OrderedBlocks.of_ids(runs, "run_id")
        .running_max(watermark_exprs, include_own_row=False)
        .selectExpr(
            "run_id",
            "batch_date",
            "last_success.batch_date AS watermark",
            "high_water",
            "IF(batch_date <= last_success.batch_date, 'REBUILD', 'INCREMENTAL') AS run_mode",
            "greatest(datediff(batch_date, last_success.batch_date) - 1, 0) AS skipped_days",
        )
    )


def reconcile_runs(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare each day's stored versions with its logged runs, and assign a reconciliation status."""
    version_stats = history.groupBy(F.expr("transaction_date AS batch_date")).agg(
        F.expr("count(*) AS versions"),
        F.expr(
            "count_if(datediff(processing_date, transaction_date) > 1) AS backfilled_versions"
        ),
        F.expr("max(inserted_at) AS last_written"),
    )
    run_stats = runs.groupBy("batch_date").agg(
        F.expr("count(*) AS runs"), F.expr("count_if(outcome = 'OK') AS ok_runs")
    )
    daily_stats = version_stats.join(run_stats, "batch_date", "full").fillna(
        0, ["versions", "backfilled_versions", "runs", "ok_runs"]
    )
    return daily_stats.selectExpr(
        "*",
        """CASE WHEN ok_runs = 0 THEN IF(versions > 0, 'UNLOGGED', 'NOT_LOADED')
                WHEN versions = 0 THEN 'EMPTY'
                WHEN backfilled_versions > 0 THEN 'BACKFILLED'
                ELSE 'REGULAR'
           END AS finding""",
    )
