"""Quality gate that validates the history after its latest batch."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from asknown.functions.scalars import date_literal, text_literal, utc_date
from asknown.operators.skew import KeySet
from asknown.operators.snapshots import sortable_version_struct
from asknown.quality.verdict import Verdict, build_check_report
from asknown.rules import COMPONENT_LIMIT_DAYS, UNKNOWN_SUBSIDIARY
from asknown.session import run_concurrently
from asknown.sources.day_table import DayTable
from asknown.sources.files import claim_folder
from asknown.sources.tables import ingested, store

# A batch triggers a warning if its version count exceeds VOLUME_FACTOR times the mean over the trailing
# BASELINE_DAYS, or if it has at least MIN_VERSIONS_FOR_RATE versions and half or more are restatements.
BASELINE_DAYS = 30
VOLUME_FACTOR = 5
MIN_VERSIONS_FOR_RATE = 10

# Aggregate expressions that count version number and date violations per purchase.
# A purchase gains at most one version number per day, so the collect_set result stays small.
STRUCTURAL_VIOLATION_EXPRS = {
    "unique_grain": "count(*) - size(collect_set(version_number))",
    "no_gaps": "IF(max(version_number) <> count(*), 1L, 0L)",
    "not_before_source": f"count_if(transaction_date < {utc_date('version_valid_from_ts')})",
}


def run_quality_gate(history: DataFrame, batch_day: date) -> Verdict:
    """Run eight blocking checks and four warning checks, reporting the observed value for each.

    Ten checks share one aggregation per purchase; the two batch-level checks read only the latest
    partitions. Rows after `batch_day` fail a blocking check, so run the gate on the latest batch.
    """
    return Verdict(
        _run_history_checks(history, batch_day).union(
            _run_batch_checks(history, batch_day)
        )
    )


def batch_warnings(history: DataFrame) -> DataFrame:
    """Compute volume and restatement warnings for every ingestion day, using only data up to that day."""
    daily_counts = history.groupBy(F.expr("transaction_date AS batch_date")).agg(
        F.expr("count(*) AS versions"),
        F.expr("count_if(version_type = 'RESTATEMENT') AS restatements"),
    )
    # An unpartitioned window is safe because there is only one row per ingestion day.
    baseline_window = Window.orderBy(F.unix_date("batch_date")).rangeBetween(
        -BASELINE_DAYS, 0
    )
    return daily_counts.withColumn(
        "baseline", F.avg("versions").over(baseline_window)
    ).selectExpr(
        "*",
        f"versions <= {VOLUME_FACTOR} * baseline AS volume_ok",
        f"versions < {MIN_VERSIONS_FOR_RATE} OR 2 * restatements < versions AS restatement_ok",
    )


def compute_batch_metrics(history: DataFrame, batch_day: date) -> DataFrame:
    """Return the `batch_warnings` row for a day, if it has versions, reading only the required partitions."""
    daily_metrics = batch_warnings(
        ingested(history, batch_day - timedelta(days=BASELINE_DAYS), batch_day)
    )
    return daily_metrics.where(f"batch_date = {date_literal(batch_day)}")


def unknown_subsidiaries(history: DataFrame, batch_day: date) -> DataFrame:
    """Return the purchases that trigger the gate's warning for subsidiaries still unknown past the SLA."""
    version_struct = sortable_version_struct(
        "missing_components", "producer_id", "gmv_amount"
    )
    purchases = history.groupBy("purchase_id").agg(
        F.expr("min(transaction_date) AS first_seen"),
        F.expr(f"max({version_struct}) AS current"),
        F.expr(f"{_subsidiary_overdue_expr(batch_day)} AS is_overdue"),
    )
    return purchases.where("is_overdue").selectExpr(
        "purchase_id",
        "first_seen",
        f"datediff({date_literal(batch_day)}, first_seen) AS days_waiting",
        "nvl(array_contains(current.missing_components, 'purchase_extra_info'), false) AS extra_info_missing",
        "current.producer_id",
        "current.gmv_amount",
    )


def find_failing_purchases(history: DataFrame, batch_day: date) -> DataFrame:
    """Return one row per purchase and failed blocking check."""
    violation_exprs = _blocking_violation_exprs(batch_day)
    failing = count_violations_per_purchase(history, violation_exprs).where(
        f"greatest({', '.join(violation_exprs)}) > 0"
    )
    findings = failing.unpivot(
        ["purchase_id", "stored_rows"], list(violation_exprs), "check_name", "observed"
    )
    return findings.where("observed > 0").select(
        "purchase_id", "check_name", "observed", "stored_rows"
    )


def publish_with_quarantine(
    history: DataFrame, batch_day: date, target_dir: str
) -> DataFrame:
    """Write each purchase's full history to either `published` or `quarantine`, and return the stored `findings`."""
    spark = history.sparkSession
    claim_folder(spark, target_dir, "a gated history")
    findings = store(
        find_failing_purchases(history, batch_day),
        f"{target_dir}/findings",
        "overwrite",
    )

    failing_keys = KeySet.of("purchase_id", findings)
    published_table = DayTable(spark, f"{target_dir}/published", history.schema)
    run_concurrently(
        spark,
        lambda: published_table.replace(failing_keys.exclude(history)),
        lambda: failing_keys.select(history).write.parquet(
            f"{target_dir}/quarantine", mode="overwrite"
        ),
    )
    return findings


def count_violations_per_purchase(
    history: DataFrame, violation_exprs: Mapping[str, str]
) -> DataFrame:
    """Return each purchase's row count and its violation count for each check."""
    counts = (F.expr(f"{expr} AS {name}") for name, expr in violation_exprs.items())
    return history.groupBy("purchase_id").agg(
        F.expr("count(*) AS stored_rows"), *counts
    )


def _run_history_checks(history: DataFrame, batch_day: date) -> DataFrame:
    blocking_exprs = _blocking_violation_exprs(batch_day)
    violation_exprs = {
        **blocking_exprs,
        "complete_valued": "count_if(is_complete AND purchase_gross_value IS NULL)",
        "unknown_sla": f"IF({_subsidiary_overdue_expr(batch_day)}, 1L, 0L)",
    }
    totals = count_violations_per_purchase(history, violation_exprs).selectExpr(
        *(f"nvl(sum({name}), 0) AS {name}" for name in violation_exprs)
    )
    checks = [
        _build_check(
            name,
            "BLOCKING" if name in blocking_exprs else "WARNING",
            name,
            ok=f"{name} = 0",
        )
        for name in violation_exprs
    ]
    return build_check_report(totals, checks)


def _run_batch_checks(history: DataFrame, batch_day: date) -> DataFrame:
    """Run the volume and restatement rate warning checks for `batch_day`. A day without versions passes both."""
    metrics = compute_batch_metrics(history, batch_day).selectExpr(
        "max(struct(*)) AS batch"
    )
    checks = [
        _build_check(
            "batch_volume",
            "WARNING",
            "nvl(batch.versions, 0)",
            ok="nvl(batch.volume_ok, true)",
        ),
        _build_check(
            "restatement_rate",
            "WARNING",
            "nvl(batch.restatements, 0)",
            ok="nvl(batch.restatement_ok, true)",
        ),
    ]
    return build_check_report(metrics, checks)


def _build_check(name: str, severity: str, observed: str, ok: str) -> dict[str, str]:
    return {
        "check_name": text_literal(name),
        "severity": text_literal(severity),
        "observed": observed,
        "ok": ok,
    }


def _blocking_violation_exprs(batch_day: date) -> dict[str, str]:
    return {
        **STRUCTURAL_VIOLATION_EXPRS,
        "valid_amount": "count_if(gmv_amount IS NULL OR gmv_amount < 0)",
        "ineligible_zero": "count_if(NOT is_gmv_eligible AND gmv_amount <> 0)",
        "eligible_released": "count_if(is_gmv_eligible AND release_date IS NULL)",
        "subsidiary_present": "count_if(subsidiary IS NULL)",
        "no_future": f"count_if(transaction_date > {date_literal(batch_day)})",
    }


def _subsidiary_overdue_expr(batch_day: date) -> str:
    """Build an aggregate expression that tests whether a purchase's subsidiary is still unknown past the SLA."""
    is_unknown = f"max({sortable_version_struct('subsidiary')}).subsidiary = '{UNKNOWN_SUBSIDIARY}'"
    return f"{is_unknown} AND datediff({date_literal(batch_day)}, min(transaction_date)) > {COMPONENT_LIMIT_DAYS}"
