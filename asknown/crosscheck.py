"""Reference implementations of the jobs in plain DuckDB SQL, used to cross-check their results.

The statements live in each package's `sql` directory and read the input tables by name. They follow
the definitions literally, are not optimised, and share no code with the jobs they check.

`${name}` inlines another statement as a subquery. `${name part=other}` does the same, but replaces
that statement's references to `part` with `other`.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


def statement(name: str, **overrides: str) -> str:
    """Return the named SQL statement with all references expanded recursively."""

    def expand_reference(match: re.Match) -> str:
        ref_name, *assignments = match[1].split()
        return f"(\n{statement(ref_name, **overrides, **dict(pair.split('=') for pair in assignments))})"

    return re.sub(
        r"\$\{(.+?)\}", expand_reference, _load_sql_sources()[overrides.get(name, name)]
    )


@cache
def _load_sql_sources() -> dict[str, str]:
    sql_dirs = [
        package / "sql"
        for package in files(__package__).iterdir()
        if (package / "sql").is_dir()
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text()
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }
