"""Helpers for setting up runs and comparing their results."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    """Override the shared Spark session's configuration and restore it on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        return connection.sql(sql).to_arrow_table()


def normalize_value(value):
    """Return a hashable value for comparison, with NaNs equal and doubles rounded to 12 significant digits."""
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    return value


def to_normalized_rows(table: pa.Table) -> list[tuple]:
    return list(
        zip(
            *(
                [normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def collect_records(df) -> list[dict]:
    """Collect a DataFrame as dicts, with timestamps independent of the local time zone."""
    return df.toArrow().to_pylist()


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    unexpected = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    assert not unexpected and not missing, (
        f"{unexpected.total()} unexpected rows, such as {sorted(unexpected, key=repr)[:2]}; "
        f"{missing.total()} missing rows, such as {sorted(missing, key=repr)[:2]}"
    )


def assert_same_records(df, expected: list[dict]) -> None:
    """Assert that a DataFrame matches the expected records, ignoring row order and extra record fields."""
    expected_rows = [
        tuple(normalize_value(record[name]) for name in df.columns)
        for record in expected
    ]
    assert_same_rows(to_normalized_rows(df.toArrow()), expected_rows)


def assert_same_table(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} instead of {_columns(expected)}"
    assert_same_rows(to_normalized_rows(actual), to_normalized_rows(expected))
    assert not ordered or to_normalized_rows(actual) == to_normalized_rows(
        expected
    ), "the rows are in the wrong order"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types, omitting type parameters that may differ between Spark and DuckDB."""
    return [
        (field.name, str(field.type).split("[")[0].split("<")[0])
        for field in table.schema
    ]
