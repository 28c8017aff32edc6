"""Data quality checks detect the intended violations and produce correct results and side tables."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from asknown.days import YEAR_CLOSE
from asknown.operators.comparison import FINGERPRINTED_COLUMNS, compute_fingerprints
from asknown.quality import jobs
from asknown.quality.gate import publish_with_quarantine, run_quality_gate
from asknown.quality.history_audits import needless_versions, tampered_versions
from asknown.quality.invariants import validate_histories
from asknown.quality.schema_check import check_schema
from asknown.quality.verdict import ChecksFailedError
from asknown.sources.schemas import HISTORY
from asknown.sources.tables import from_records, read_history
from tests.day_by_day import build_expected_history
from tests.made_up import DAYS, make_messy_tables
from tests.support import assert_same_table, run_duckdb_query

VERSIONS = build_expected_history(make_messy_tables(seed=8))


def make_history(spark, versions):
    return from_records(spark, versions, HISTORY.schema)


def collect_fingerprints(spark, versions) -> dict[str, str]:
    return {
        row.scope: row.fingerprint
        for row in compute_fingerprints(make_history(spark, versions)).collect()
    }


def test_audits_pass_on_valid_history(spark):
    history_df = make_history(spark, VERSIONS)
    assert (
        tampered_versions(history_df).isEmpty()
        and needless_versions(history_df).isEmpty()
    )


def test_quarantine_splits_history_and_published_rows_pass_quality_gate(
    spark, tmp_path, sample_dir
):
    history_df = read_history(spark, sample_dir)
    with pytest.raises(ChecksFailedError, match="no_gaps"):
        run_quality_gate(history_df, YEAR_CLOSE).require()

    for _ in range(2):
        findings_df = publish_with_quarantine(history_df, YEAR_CLOSE, str(tmp_path))
    published_df, quarantined_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("published", "quarantine")
    )
    assert_same_table(
        published_df.unionByName(quarantined_df).toArrow(), history_df.toArrow()
    )
    assert set(quarantined_df.select("purchase_id").collect()) == set(
        findings_df.select("purchase_id").collect()
    )

    result = run_quality_gate(published_df, YEAR_CLOSE)
    assert result.passed and not all(row.ok for row in result.rows)


@pytest.mark.parametrize(
    "versions, restatements, volume_ok, rate_ok",
    [(9, 9, True, True), (10, 4, False, True), (10, 5, False, False)],
)
def test_batch_warnings_trigger_just_above_thresholds(
    spark, versions, restatements, volume_ok, rate_ok
):
    baseline = [
        {"transaction_date": date(2023, 12, day), "version_type": "INITIAL"}
        for day in range(1, 10)
    ]
    version_types = ["RESTATEMENT"] * restatements + ["INITIAL"] * (
        versions - restatements
    )
    batch = [
        {"transaction_date": YEAR_CLOSE, "version_type": version_type}
        for version_type in version_types
    ]
    results = {
        row.check_name: row.ok
        for row in run_quality_gate(
            make_history(spark, baseline + batch), YEAR_CLOSE
        ).rows
    }
    assert (results["batch_volume"], results["restatement_rate"]) == (
        volume_ok,
        rate_ok,
    )


def test_invariants_count_missing_modified_and_duplicate_rows(spark):
    early_versions = [
        version for version in VERSIONS if version["transaction_date"] <= DAYS[6]
    ]
    modified_version = {**VERSIONS[0], "change_reason": []}
    result = validate_histories(
        make_history(spark, VERSIONS),
        snapshot=make_history(spark, [*early_versions, modified_version]),
        later_day=YEAR_CLOSE,
        reprocessed=make_history(spark, [modified_version, *VERSIONS[1:]]),
        rebuilt=make_history(spark, [*VERSIONS, VERSIONS[5]]),
    )
    violations = {
        row.check_name: row.violations
        for row in result.rows
        if row.check_name != "not_before_source"
    }
    assert violations == {
        "unique_grain": 0,
        "no_gaps": 0,
        "snapshot_prefix": 1,
        "reprocess_unchanged": 2,
        "replay_deterministic": 1,
    }


def test_snapshot_must_be_strict_prefix_of_history(spark):
    history_df = make_history(spark, VERSIONS)
    assert (
        "snapshot_prefix"
        in validate_histories(
            history_df, history_df, YEAR_CLOSE, history_df, history_df
        ).failures
    )


def test_schema_check_fails_on_mistyped_missing_and_extra_columns(spark):
    invalid_df = (
        make_history(spark, [])
        .withColumns({"gmv_amount": F.lit(1.0), "odd.name": F.lit(1)})
        .drop("buyer_id")
    )
    assert check_schema(invalid_df).failures == ["gmv_amount", "buyer_id", "odd.name"]


def test_fingerprint_ignores_row_order_partitioning_and_excluded_columns(spark):
    rewritten_df = make_history(
        spark, [{**version, "batch_id": "other"} for version in reversed(VERSIONS)]
    ).repartition(5)
    assert {
        row.scope: row.fingerprint
        for row in compute_fingerprints(rewritten_df).collect()
    } == collect_fingerprints(spark, VERSIONS)


def test_fingerprint_changes_only_in_affected_scopes(spark):
    first = VERSIONS[0]
    before = collect_fingerprints(spark, VERSIONS)
    for versions in (
        VERSIONS[1:],
        [*VERSIONS, first, first],
        [{**first, "subsidiary": "elsewhere"}, *VERSIONS[1:]],
    ):
        after = collect_fingerprints(spark, versions)
        changed_scopes = {
            scope for scope in before if before[scope] != after.get(scope)
        }
        assert changed_scopes == {"ALL", str(first["transaction_date"])}


def test_fingerprint_detects_value_swapped_with_null_column(spark):
    null_record = dict.fromkeys(FINGERPRINTED_COLUMNS) | {
        "transaction_date": YEAR_CLOSE
    }
    assert collect_fingerprints(
        spark, [{**null_record, "buyer_id": 7}]
    ) != collect_fingerprints(spark, [{**null_record, "producer_id": 7}])


def test_fingerprints_cover_each_day_and_full_history(spark, any_data_dir):
    report = jobs.history_fingerprint(spark, any_data_dir).toArrow()
    query = """SELECT coalesce(transaction_date::VARCHAR, 'ALL') AS scope, count(*) AS row_count,
                       count(DISTINCT purchase_id) AS purchases
                FROM stored_history GROUP BY ROLLUP (transaction_date)"""
    assert_same_table(report.drop("fingerprint"), run_duckdb_query(query, any_data_dir))
    assert len(set(report["fingerprint"].to_pylist()) - {None}) == len(report)


def test_side_table_matches_violation_counts(spark, tmp_path, unruly_dir):
    side_table_path = str(tmp_path / "violations")
    counts_df = jobs.feed_domain_violations(spark, unruly_dir, side_table_path)
    violations_df = spark.read.parquet(side_table_path).selectExpr(
        "feed", "explode(broken_rules) AS rule"
    )
    assert sorted(violations_df.groupBy("feed", "rule").count().collect()) == sorted(
        counts_df.drop("row_count").collect()
    )
