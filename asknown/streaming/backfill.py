"""Backfill a streaming job from stored tables before it goes live."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame

from asknown.days import ONE_DAY
from asknown.functions.scalars import date_literal, utc_date
from asknown.session import run_concurrently
from asknown.sources.tables import read_table, table_path, union_all
from asknown.streaming.base import StreamJob


def backfill(job: StreamJob, data_dir: str, num_chunks: int = 3) -> None:
    """Copy all rows of the job's input tables to its inbox, in chunks of consecutive arrival days.

    The job runs and stops after each chunk, then resumes from its checkpoints for the next.
    More chunks give smaller batches. All tables are split on the same date boundaries, so they advance together.
    """
    input_dfs = {table: read_table(job.spark, data_dir, table) for table in job.inputs}
    arrival_days = union_all(
        df.selectExpr(f"{_arrival_day_expr(df)} AS day") for df in input_dfs.values()
    )
    first_day, last_day = arrival_days.selectExpr("min(day)", "max(day)").first()
    if first_day is None:
        day_filters = ["IS NULL"]
    else:
        bounds = sorted(
            {
                first_day + (last_day + ONE_DAY - first_day) * i // num_chunks
                for i in range(num_chunks + 1)
            }
        )
        day_filters = [
            f"BETWEEN {date_literal(start)} AND {date_literal(end - ONE_DAY)}"
            for start, end in pairwise(bounds)
        ]

    for day_filter in day_filters:
        write_tasks = [
            partial(
                df.where(f"{_arrival_day_expr(df)} {day_filter}").write.parquet,
                table_path(job.inbox, table),
                "append",
            )
            for table, df in input_dfs.items()
        ]
        run_concurrently(job.spark, *write_tasks)
        job.run_available()


def _arrival_day_expr(df: DataFrame) -> str:
    return (
        utc_date("received_at") if "received_at" in df.columns else "transaction_date"
    )
