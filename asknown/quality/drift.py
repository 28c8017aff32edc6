"""Detect drift between the current feeds and a stored history, regardless of where it was loaded."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asknown.operators.comparison import drifted_versions
from asknown.operators.versions import version_history
from asknown.quality.verdict import ChecksFailedError
from asknown.rules import DEFAULT_RULES, Rules
from asknown.sources.tables import Feeds, materialize


@dataclass(frozen=True)
class DriftAudit:
    """The drifted versions and the earliest affected day, which is None if there is no drift."""

    report: DataFrame
    replay_from: date | None

    @property
    def passed(self) -> bool:
        return self.replay_from is None

    def require(self) -> None:
        if not self.passed:
            raise ChecksFailedError(
                f"the history differs from its feeds; replay from {self.replay_from}"
            )


def audit_drift(
    history: DataFrame, feeds: Feeds, rules: Rules = DEFAULT_RULES
) -> DriftAudit:
    """Compare a stored history with an independent full replay of the feeds. Neither input is modified."""
    differences = materialize(drifted_versions(history, version_history(feeds, rules)))
    first_day = differences.agg(F.min("transaction_date")).first()[0]
    return DriftAudit(
        differences.withColumn("replay_from", F.lit(first_day).cast("date")), first_day
    )
