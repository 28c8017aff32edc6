"""Tests that every job expressible in SQL returns the same result as its reference query."""

import pytest

from asknown.crosscheck import statement
from asknown.finance import jobs as finance
from asknown.operators import jobs as operators
from asknown.plans import jobs as plans
from asknown.quality import jobs as quality
from asknown.reports import jobs as reports
from asknown.streaming import jobs as streaming
from tests.support import assert_same_table, run_duckdb_query

REFERENCE_QUERIES = {
    plans.history_full_replay: "version_history",
    plans.history_full_replay_item_key: "version_history_with_shared_items",
    plans.daily_batch_load: "versions_of_batch_day",
    plans.daily_batch_load_item_key: "versions_of_batch_day_with_shared_items",
    plans.daily_batch_load_bucketed: "versions_of_batch_day",
    plans.closed_day_rerun: "versions_of_closed_day",
    plans.replay_after_withdrawn_day: "versions_changed_by_withdrawal",
    plans.load_resume_after_stop: "batch_log",
    plans.history_load_after_rule_change: "version_history_after_rule_change",
    plans.history_forward_correction: "correcting_versions",
    plans.feed_retention: "versions_of_retained_days",
    plans.state_incremental_merge: "merged_extra_info_state",
    plans.purchase_log_compaction: "deciding_headers",
    plans.gmv_daily_incremental_merge: "daily_gmv_change_set",
    operators.candidate_rows: "daily_facts",
    operators.candidate_change_detection: "change_verdicts",
    operators.daily_change_summary: "verdicts_per_day",
    operators.purchase_state_asof: "headers_at_march_close",
    operators.item_state_asof: "items_at_march_close",
    operators.extra_info_state_asof: "extra_info_at_march_close",
    operators.item_state_by_item_key: "newest_items_by_item_id",
    operators.affected_purchases: "touched_purchases",
    operators.affected_purchases_item_key: "touched_purchases_via_items",
    operators.event_day_calendar: "event_days",
    reports.feeds_to_daily_gmv: "daily_gmv_from_feeds",
    reports.current_versions_view: "current_rows",
    reports.gmv_daily_by_subsidiary: "daily_gmv",
    reports.gmv_daily_asof: "daily_gmv_at_march_close",
    reports.gmv_drill_through: "rows_behind_january",
    reports.gmv_month_at_cutoffs: "january_at_cutoffs",
    reports.restatement_audit: "restatements",
    reports.history_version_listing: "version_listing",
    reports.current_listing: "current_purchases",
    reports.daily_lineage: "lineage",
    reports.gmv_total: "overall_totals",
    reports.history_validity_intervals: "validity_intervals",
    reports.history_field_changes: "field_changes",
    reports.change_reason_counts: "reason_counts",
    reports.gmv_delta_postings: "delta_postings",
    reports.gmv_revision_triangle: "revision_triangle",
    reports.gmv_restatement_bridge: "bridge",
    reports.rule_change_impact: "rule_impact",
    reports.incomplete_backlog_by_day: "backlog_by_day",
    reports.status_transitions: "status_transitions",
    reports.audit_sample: "stratified_sample",
    reports.gmv_metric_cube: "metric_cube",
    reports.gmv_rolling_totals: "rolling_totals",
    reports.top_producers_by_month: "leading_producers",
    reports.producer_running_gmv: "producer_statements",
    reports.producer_order_outcomes: "order_outcomes",
    quality.quality_gate: "gate_report",
    quality.gated_batch_load: "gate_report_of_a_load",
    quality.invariant_suite: "invariants_of_a_correct_load",
    quality.history_schema_contract: "column_report",
    quality.history_drift_audit: "drifted_versions",
    quality.gate_offenders_quarantine: "gate_offenders",
    quality.gate_warnings_by_day: "batch_warnings",
    quality.unknown_subsidiary_breaches: "unknown_subsidiaries",
    quality.unchanged_consecutive_versions: "needless_versions",
    quality.history_tamper_audit: "tampered_versions",
    quality.batch_run_reconciliation: "reconciled_runs",
    quality.batch_mode_plan: "run_modes",
    quality.feed_delivery_profile: "delivery_profile",
    quality.feed_domain_violations: "violation_counts",
    quality.feed_conflicting_ties: "conflicting_ties",
    quality.feed_orphan_keys: "orphan_keys",
    quality.feed_partition_mismatches: "partition_mismatches",
    quality.component_arrival_lag: "arrival_lags",
    quality.feed_volume_anomalies: "volume_anomalies",
    finance.header_item_value_check: "header_mismatches",
    finance.item_link_disagreements: "link_disagreements",
    finance.cost_events_asof_purchase: "costs_with_headers",
    finance.ledger_reconciliation: "ledger_breaks",
    finance.ledger_entries_asof_history: "entries_with_known_versions",
    finance.ledger_monthly_balance: "monthly_balance",
    finance.net_gmv_after_costs: "net_gmv",
    streaming.stream_history_load: "version_history",
    streaming.stream_purchase_state: "headers_with_event_counts",
    streaming.stream_current_facts: "current_facts",
    streaming.stream_gmv_daily: "daily_gmv",
    streaming.stream_event_dedup: "distinct_events",
    streaming.stream_hourly_activity: "hourly_activity",
    streaming.stream_missing_component_alerts: "missing_component_alerts",
}

ORDERED_JOBS = {
    operators.event_day_calendar,
    reports.feeds_to_daily_gmv,
    reports.gmv_daily_by_subsidiary,
    reports.gmv_daily_asof,
    reports.gmv_drill_through,
    reports.restatement_audit,
    reports.history_version_listing,
    reports.current_listing,
    reports.daily_lineage,
}


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, any_data_dir, job):
    expected = run_duckdb_query(statement(REFERENCE_QUERIES[job]), any_data_dir)
    assert_same_table(
        job(spark, any_data_dir).toArrow(), expected, ordered=job in ORDERED_JOBS
    )
