"""Verify load invariants against real feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asknown.functions.scalars import date_literal, text_literal
from asknown.operators.comparison import row_digest
from asknown.plans.warehouse import Warehouse
from asknown.quality.gate import (
    STRUCTURAL_VIOLATION_EXPRS,
    count_violations_per_purchase,
)
from asknown.quality.verdict import Verdict, build_check_report
from asknown.rules import DEFAULT_RULES, Rules
from asknown.session import run_concurrently, new_scratch_path
from asknown.sources.schemas import VERSION_COLUMNS
from asknown.sources.tables import Feeds, materialize_compact, union_all

# Version columns that the checks need in addition to the full-row digest.
_CHECKED_COLUMNS = (
    "purchase_id",
    "version_number",
    "transaction_date",
    "version_valid_from_ts",
)


def verify_invariants(
    feeds: Feeds,
    snapshot_day: date,
    later_day: date,
    replay_day: date,
    rules: Rules = DEFAULT_RULES,
) -> Verdict:
    """Verify that incremental loads, replays and full rebuilds produce the same history.

    One temporary warehouse is loaded through `snapshot_day`, then to the end, then replayed from `replay_day`.
    A snapshot is saved before the second step and the version digests before the third. A second temporary
    warehouse is built in a single full load. No live warehouse is modified.
    """
    spark = feeds.purchase.sparkSession
    incremental = Warehouse(spark, new_scratch_path(spark, "stepwise"), rules)
    full_rebuild = Warehouse(spark, new_scratch_path(spark, "direct"), rules)

    def load_incrementally_and_replay() -> tuple[DataFrame, DataFrame]:
        incremental.catch_up(feeds, snapshot_day)
        initial_snapshot = materialize_compact(incremental.history())
        incremental.catch_up(feeds)
        pre_replay_digests = materialize_compact(
            _to_version_digests(incremental.history())
        )
        incremental.replay_from(feeds, replay_day)
        return initial_snapshot, pre_replay_digests

    (snapshot, history_digests), _ = run_concurrently(
        spark, load_incrementally_and_replay, lambda: full_rebuild.replay_all(feeds)
    )
    return validate_histories(
        history_digests,
        snapshot,
        later_day,
        incremental.history(),
        full_rebuild.history(),
    )


def validate_histories(
    history: DataFrame,
    snapshot: DataFrame,
    later_day: date,
    reprocessed: DataFrame,
    rebuilt: DataFrame,
) -> Verdict:
    """Check that `history` is well formed, strictly extends `snapshot` as of `later_day`, and equals the other two."""
    tables = {
        "history": history,
        "snapshot": snapshot,
        "reprocessed": reprocessed,
        "rebuilt": rebuilt,
    }
    return Verdict(
        _run_structural_checks(history).union(
            _run_stability_checks(_count_version_occurrences(tables), later_day)
        )
    )


def _run_structural_checks(history: DataFrame) -> DataFrame:
    sum_exprs = (
        f"nvl(sum({name}), 0) AS {name}"
        for name in ("stored_rows", *STRUCTURAL_VIOLATION_EXPRS)
    )
    metrics = count_violations_per_purchase(
        history, STRUCTURAL_VIOLATION_EXPRS
    ).selectExpr("count(*) AS purchases", *sum_exprs)
    checks = [
        _build_check("unique_grain", examined="stored_rows", violations="unique_grain"),
        _build_check("no_gaps", examined="purchases", violations="no_gaps"),
        _build_check(
            "not_before_source", examined="stored_rows", violations="not_before_source"
        ),
    ]
    return build_check_report(metrics, checks)


def _to_version_digests(history: DataFrame) -> DataFrame:
    """Project a history to the checked columns and a row digest, unless it already has a digest."""
    if "digest" in history.columns:
        return history
    return history.selectExpr(
        *_CHECKED_COLUMNS, f"{row_digest(VERSION_COLUMNS)} AS digest"
    )


def _count_version_occurrences(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one row per distinct version, with an occurrence count column for each table.

    A day that matches across all tables containing it is collapsed into a single row. Days are compared by row
    count and exact digest sums, so only the versions of mismatched days are shuffled.
    """
    digests = union_all(
        _to_version_digests(table).selectExpr(
            "transaction_date", "digest", f"'{name}' AS origin"
        )
        for name, table in tables.items()
    )
    checksums = (
        F.expr(f"sum(CAST(digest.{field} AS decimal(28,0))) AS {field}")
        for field in "ab"
    )
    daily_checksums = materialize_compact(
        digests.groupBy("transaction_date", "origin").agg(
            F.expr("count(*) AS versions"), *checksums
        )
    )
    variant_counts = daily_checksums.groupBy("transaction_date").agg(
        F.expr("count(DISTINCT versions, a, b) AS variants")
    )
    matching_days = [
        day for day, count in variant_counts.collect() if day and count == 1
    ]
    is_matching_day = f"(transaction_date IN ({', '.join(map(date_literal, matching_days)) or 'NULL'})) IS TRUE"

    def count_per_table(df: DataFrame, weight: str, *key_cols: str) -> DataFrame:
        counts = (
            F.expr(f"sum(IF(origin = '{name}', {weight}, 0)) AS {name}")
            for name in tables
        )
        return (
            df.groupBy("transaction_date", *key_cols)
            .agg(*counts)
            .select("transaction_date", *tables)
        )

    mismatched_counts = count_per_table(
        digests.where(f"NOT ({is_matching_day})"), "1", "digest.a", "digest.b"
    )
    return count_per_table(daily_checksums.where(is_matching_day), "versions").union(
        mismatched_counts
    )


def _run_stability_checks(occurrences: DataFrame, later_day: date) -> DataFrame:
    later_count_expr = f"IF(transaction_date <= {date_literal(later_day)}, history, 0)"
    metrics = occurrences.selectExpr(
        "sum(history) AS stored_rows",
        "sum(snapshot) AS snapshot_rows",
        f"sum({later_count_expr}) AS later_rows",
        f"sum(IF({later_count_expr} = 0, snapshot, 0)) AS lost",
        "sum(abs(history - reprocessed)) AS altered",
        "sum(abs(history - rebuilt)) AS unrepeated",
    ).fillna(0)
    checks = [
        _build_check(
            "snapshot_prefix",
            examined="snapshot_rows",
            violations="lost",
            also="later_rows > snapshot_rows",
        ),
        _build_check(
            "reprocess_unchanged", examined="stored_rows", violations="altered"
        ),
        _build_check(
            "replay_deterministic", examined="stored_rows", violations="unrepeated"
        ),
    ]
    return build_check_report(metrics, checks)


def _build_check(
    name: str, examined: str, violations: str, also: str = "true"
) -> dict[str, str]:
    """Build a check that passes if there are no violations and the additional condition `also` holds."""
    ok = f"{violations} = 0 AND {also}"
    return {
        "check_name": text_literal(name),
        "examined": examined,
        "violations": violations,
        "ok": ok,
    }
