"""Data quality and audit jobs for a data directory. Each job returns its report, even if checks fail."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asknown.days import MARCH_CLOSE, REPLAY_DAY, YEAR_CLOSE
from asknown.operators.comparison import compute_fingerprints
from asknown.plans.warehouse import Warehouse
from asknown.quality import content, delivery, gate, history_audits, run_audits
from asknown.quality.drift import audit_drift
from asknown.quality.gated_load import load_if_valid
from asknown.quality.invariants import verify_invariants
from asknown.quality.schema_check import check_files
from asknown.session import new_scratch_path
from asknown.sources.schemas import BATCH_RUNS, COSTS, HISTORY
from asknown.sources.tables import (
    Feeds,
    read_history,
    read_outlet,
    read_table,
    table_path,
)


def quality_gate(
    spark: SparkSession, data_dir: str, batch_day: date = YEAR_CLOSE
) -> DataFrame:
    """Run the twelve quality gate checks on the stored history.

    Eight checks block publication and four only warn. `gate.run_quality_gate` returns the same report with a
    pass/fail result.
    """
    return gate.run_quality_gate(read_history(spark, data_dir), batch_day).report


def gated_batch_load(
    spark: SparkSession, data_dir: str, batch_day: date = YEAR_CLOSE
) -> DataFrame:
    """Load the feeds if the quality gate passes, and return the check results with a `published` flag."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    validation, load_result = load_if_valid(
        warehouse, Feeds.read(spark, data_dir), batch_day
    )
    return validation.report.withColumn("published", F.lit(load_result is not None))


def gate_offenders_quarantine(
    spark: SparkSession, data_dir: str, batch_day: date = YEAR_CLOSE
) -> DataFrame:
    """Publish the stored history without purchases that fail blocking checks, and return their failure reasons.

    This stops a few invalid purchases from blocking all reports. Their rows are quarantined in full.
    """
    return gate.publish_with_quarantine(
        read_history(spark, data_dir), batch_day, new_scratch_path(spark, "gated")
    )


def gate_warnings_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality gate's two batch warnings for every day of the stored history.

    Checking all days finds volume spikes and bulk restatements that were missed at load time.
    """
    return gate.batch_warnings(read_history(spark, data_dir))


def unknown_subsidiary_breaches(
    spark: SparkSession, data_dir: str, batch_day: date = YEAR_CLOSE
) -> DataFrame:
    """Find purchases whose subsidiary has been unknown for longer than allowed.

    These need follow-up: their GMV is unattributed until the extra-info feed provides a subsidiary.
    """
    return gate.unknown_subsidiaries(read_history(spark, data_dir), batch_day)


def invariant_suite(
    spark: SparkSession,
    data_dir: str,
    snapshot_day: date = MARCH_CLOSE,
    later_day: date = YEAR_CLOSE,
    replay_day: date = REPLAY_DAY,
) -> DataFrame:
    """Verify the six load invariants against the feeds.

    Runs actual incremental loads, replays and rebuilds in scratch warehouses to confirm that none of them
    changes the history.
    """
    return verify_invariants(
        Feeds.read(spark, data_dir), snapshot_day, later_day, replay_day
    ).report


def history_schema_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the columns in the stored history's files against the declared schema.

    Parquet enforces neither the declared types nor the required columns, so this check does.
    """
    return check_files(spark, table_path(data_dir, HISTORY)).report


def history_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift between the outlet's stored history and a replay of its feeds, and the day to replay from.

    In-place feed corrections and edits to stored rows leave no audit trail, so only a replay detects them.
    """
    return audit_drift(*read_outlet(spark, data_dir)).report


def history_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fingerprints of the stored history for comparison with another copy.

    If the overall fingerprints differ, the daily fingerprints identify which partitions to inspect.
    """
    return compute_fingerprints(read_history(spark, data_dir))


def unchanged_consecutive_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored versions that are unchanged from the previous version.

    A correct load never writes one, so each indicates a bug in change detection.
    """
    return history_audits.needless_versions(read_history(spark, data_dir))


def history_tamper_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored versions that are internally inconsistent.

    IDs, hashes, GMV dates, amounts and types are recomputed from each row to detect edits made
    after the load.
    """
    return history_audits.tampered_versions(read_history(spark, data_dir))


def batch_mode_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged run as incremental or a rebuild, and count the days it skipped.

    Rerunning a past day requires rebuilding the state as of that day. Skipping days loses events unless the
    load backfills them.
    """
    return run_audits.run_modes(read_table(spark, data_dir, BATCH_RUNS))


def batch_run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored history's partitions with the scheduler's run log.

    Finds days that have versions but no successful run, runs that wrote no rows, and days that were
    backfilled.
    """
    return run_audits.reconcile_runs(
        read_history(spark, data_dir), read_table(spark, data_dir, BATCH_RUNS)
    )


def feed_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data quality of each feed's daily delivery.

    The load tolerates duplicate, null-key, late, early and stale events, but a spike in any of them indicates
    an upstream problem.
    """
    return delivery.delivery_profile(Feeds.read(spark, data_dir))


def feed_conflicting_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events with tied timestamps and conflicting values.

    The load picks one with a deterministic tie-breaker. Only the source can confirm which is correct.
    """
    return delivery.conflicting_ties(Feeds.read(spark, data_dir))


def component_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival lag of items and extra info relative to their purchase headers.

    Use the percentiles to choose how long a purchase may stay incomplete.
    """
    return delivery.arrival_lags(Feeds.read(spark, data_dir))


def feed_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a feed had no events or unusually low or high volume.

    Every calendar day is listed and compared with the feed's median volume over preceding days.
    """
    return delivery.volume_anomalies(Feeds.read(spark, data_dir))


def feed_domain_violations(
    spark: SparkSession, data_dir: str, side_table: str | None = None
) -> DataFrame:
    """Write events with out-of-domain values to a new side table, and return violation counts per rule.

    The load accepts these values without validation, so they are detected here.
    """
    feeds = Feeds.read(spark, data_dir)
    content.find_violating_rows(feeds).write.parquet(
        side_table or new_scratch_path(spark, "violations")
    )
    return content.violation_counts(feeds)


def feed_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys in the item, extra-info and cost feeds that have no matching purchase header.

    Their events never reach the history, so they may indicate missing GMV.
    """
    return content.orphan_keys(
        Feeds.read(spark, data_dir), read_table(spark, data_dir, COSTS)
    )


def feed_partition_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the purchases that a join on the source's partition columns would drop."""
    return content.partition_mismatches(
        Feeds.read(spark, data_dir), read_table(spark, data_dir, COSTS)
    )
