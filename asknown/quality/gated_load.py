"""Write-audit-publish: a load becomes visible to readers only if it passes the quality gate."""

from __future__ import annotations

from datetime import date

from asknown.operators.skew import KeySet
from asknown.plans.warehouse import LoadResult, Warehouse
from asknown.quality.gate import publish_with_quarantine, run_quality_gate
from asknown.quality.verdict import Verdict
from asknown.sources.tables import Feeds, materialize


def load_if_valid(
    warehouse: Warehouse, feeds: Feeds, day: date, quarantine_dir: str | None = None
) -> tuple[Verdict, LoadResult | None]:
    """Stage the open days up to `day`, validate the staged history, and commit unless a blocking check fails.

    Returns the validation result and, if committed, the load result. Blocked days stay open for the next attempt,
    so one bad event blocks all later days. To avoid this, set `quarantine_dir`: the history is published there
    without the failing purchases, that filtered history is validated, and the warehouse itself commits all rows.
    """
    if warehouse.progress().is_closed(day):
        raise ValueError(f"{day} has been published already")
    staged_load = warehouse.stage(feeds, day)
    history = warehouse.staged_history(staged_load)
    if quarantine_dir:
        history = KeySet.of(
            "purchase_id", publish_with_quarantine(history, day, quarantine_dir)
        ).exclude(history)
    # Materialize the report, because the next attempt overwrites its source files.
    validation = Verdict(materialize(run_quality_gate(history, day).report))
    return validation, warehouse.commit(staged_load) if validation.passed else None
