"""Validation results for a set of data quality checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row


class ChecksFailedError(RuntimeError):
    """Raised when a required validation fails."""


def build_check_report(
    metrics: DataFrame, checks: Sequence[Mapping[str, str]]
) -> DataFrame:
    """Expand a single row of metrics into one row per check. Each check maps report columns to SQL expressions."""
    row_exprs = (
        ", ".join(f"{expr} AS {column}" for column, expr in check.items())
        for check in checks
    )
    return metrics.selectExpr(
        f"inline(array({', '.join(f'struct({row_expr})' for row_expr in row_exprs)}))"
    )


@dataclass(frozen=True)
class Verdict:
    """A report and its overall pass/fail status. Each row is one check, named by the first column.

    A check passes if its `ok` is true. Checks whose `severity` is WARNING never fail validation.
    """

    report: DataFrame

    @cached_property
    def rows(self) -> list[Row]:
        return self.report.collect()

    @property
    def failures(self) -> list[str]:
        return [
            row[0]
            for row in self.rows
            if not row["ok"] and row.asDict().get("severity") != "WARNING"
        ]

    @property
    def passed(self) -> bool:
        return not self.failures

    def require(self) -> None:
        if not self.passed:
            raise ChecksFailedError(f"failed checks: {', '.join(self.failures)}")
