"""Ingest raw landing lines into the three typed feeds and a quarantine table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from asknown.session import run_concurrently
from asknown.sources.day_table import DayTable
from asknown.sources.files import claim_folder
from asknown.sources.landing import get_accepted_events, parse_lines, get_rejected_lines
from asknown.sources.schemas import FEED_TABLES, QUARANTINED_LINES
from asknown.sources.tables import Feeds, materialize, read_table, table_path

_WRITE_PURPOSE = "ingested lines"


def ingest_lines(lines: DataFrame, target_dir: str) -> Feeds:
    """Parse the lines, overwrite the feed and quarantine tables in `target_dir`, and return the stored feeds.

    Each line is parsed once and written to exactly one of the four tables.
    """
    spark = lines.sparkSession
    claim_folder(spark, target_dir, _WRITE_PURPOSE)
    parsed = materialize(_parse_with_full_parallelism(lines))
    writes = [
        partial(
            DayTable(spark, table_path(target_dir, table), table.schema).replace,
            get_accepted_events(parsed, feed),
        )
        for feed, table in FEED_TABLES.items()
    ]
    run_concurrently(spark, *writes, partial(_overwrite_quarantine, parsed, target_dir))
    return Feeds.read(spark, target_dir)


def quarantine_lines(lines: DataFrame, target_dir: str) -> DataFrame:
    """Validate lines without loading them: overwrite only the quarantine table, and return its contents."""
    claim_folder(lines.sparkSession, target_dir, _WRITE_PURPOSE)
    _overwrite_quarantine(_parse_with_full_parallelism(lines), target_dir)
    return read_table(lines.sparkSession, target_dir, QUARANTINED_LINES)


def _parse_with_full_parallelism(lines: DataFrame) -> DataFrame:
    """Parse the lines, repartitioning first if needed to use every core.

    Lines compress well but are slow to parse, so the input files may yield far fewer tasks than there are cores.
    """
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    return parse_lines(
        lines.repartition(parallelism, "line_id")
        if lines.rdd.getNumPartitions() < parallelism
        else lines
    )


def _overwrite_quarantine(parsed: DataFrame, target_dir: str) -> None:
    get_rejected_lines(parsed).write.parquet(
        table_path(target_dir, QUARANTINED_LINES), mode="overwrite"
    )
