"""Registry of built-in jobs, keyed by name. Each job is a public function in a package's `jobs` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from asknown.days import as_day
from asknown.finance import jobs as finance
from asknown.insights import jobs as insights
from asknown.operators import jobs as operators
from asknown.plans import jobs as plans
from asknown.quality import jobs as quality
from asknown.reports import jobs as reports
from asknown.streaming import jobs as streaming

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: job
    for module in (plans, operators, reports, quality, finance, streaming, insights)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def parameters(job: Job) -> dict[str, Any]:
    """Return the job parameters that can be parsed from strings, mapped to their defaults."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }
    supported_types = date | int | float | str | tuple | None
    return {
        name: value
        for name, value in defaults.items()
        if isinstance(value, supported_types)
    }


def parse_arguments(job: Job, raw_args: Mapping[str, str]) -> dict[str, Any]:
    """Parse string arguments into the types of the job's defaults. Tuple values are comma-separated."""
    defaults = parameters(job)
    unknown = raw_args.keys() - defaults.keys()
    if unknown:
        raise ValueError(
            f"{job.__name__} takes {', '.join(defaults) or 'no parameters'}, not {', '.join(unknown)}"
        )
    return {name: _parse(text, defaults[name]) for name, text in raw_args.items()}


def _parse(text: str, default: Any) -> Any:
    if isinstance(default, tuple):
        return tuple(_parse(part, default[0]) for part in text.split(","))
    if isinstance(default, date):
        return as_day(text)
    return text if default is None else type(default)(text)
