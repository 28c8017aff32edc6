"""SQL access to the history table: two named views (temporary or in a catalog) and saved reports that query them."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from importlib.resources import files

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from asknown.days import as_day
from asknown.functions.scalars import date_literal, text_literal
from asknown.operators.snapshots import latest_versions
from asknown.plans.warehouse import ReopenedDaysError, Warehouse
from asknown.sources.files import HadoopPath
from asknown.sources.schemas import HISTORY, REQUIRED_HISTORY_COLUMNS

# View names for the full version history and for the latest version of each purchase.
HISTORY_VIEW = "fct_purchase_gmv_history"
CURRENT_VIEW = "vw_purchase_gmv_current"

# External table backing the catalog views. It includes staged partitions and should not be queried directly.
_FILES_TABLE = "purchase_gmv_history_files"

_SAVED_REPORTS_DIR = files(__package__) / "saved"

SqlParameter = date | int | float | Decimal | str


def publish_views(history_df: DataFrame) -> None:
    """Register temporary views for the full history and the latest version of each purchase."""
    history_df.createOrReplaceTempView(HISTORY_VIEW)
    latest_versions(history_df).createOrReplaceTempView(CURRENT_VIEW)


def publish_in_catalog(warehouse: Warehouse, database: str) -> None:
    """Create both views as permanent views in a catalog database for external tools. Rerun after every load.

    The views stop at the last committed day, so readers never see partially loaded new partitions.
    They are not isolated from partitions that a replay is rewriting.
    """
    if warehouse.progress().reopened_through:
        raise ReopenedDaysError(
            "closed days are being loaded again; finish that load first"
        )
    spark = warehouse.spark
    table, history_view, current_view = (
        f"{database}.{name}" for name in (_FILES_TABLE, HISTORY_VIEW, CURRENT_VIEW)
    )
    committed_filter = f"transaction_date <= {date_literal(warehouse.progress().loaded_through or date.min)}"
    location = HadoopPath(spark, warehouse.files.path).absolute()
    spark.sql(history_table_ddl(table, location, warehouse.layout.file_format))
    spark.catalog.recoverPartitions(table)
    spark.sql(
        f"CREATE OR REPLACE VIEW {history_view} AS SELECT * FROM {table} WHERE {committed_filter}"
    )
    spark.sql(f"""CREATE OR REPLACE VIEW {current_view} AS
            WITH aged AS (
                SELECT *, row_number() OVER latest_first AS age FROM {history_view}
                WINDOW latest_first AS (PARTITION BY purchase_id ORDER BY version_number DESC, transaction_date DESC)
            )
            SELECT * EXCEPT (age) FROM aged WHERE age = 1""")


def list_saved_reports() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SAVED_REPORTS_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def run_saved_report(
    spark: SparkSession, name: str, /, **params: SqlParameter
) -> DataFrame:
    """Run a bundled SQL report against the published views."""
    if name not in list_saved_reports():
        raise ValueError(
            f"no saved report {name!r}; there are {', '.join(list_saved_reports())}"
        )
    return run_sql(spark, (_SAVED_REPORTS_DIR / f"{name}.sql").read_text(), **params)


def run_sql(spark: SparkSession, text: str, /, **params: SqlParameter) -> DataFrame:
    """Run a parameterized SQL statement, binding dates, numbers and strings to its named parameters.

    `as_of` must be a date or an ISO date string. Raises ValueError for an invalid `as_of`, an unsupported
    parameter type or an unbound parameter.
    """
    for name, value in params.items():
        if not isinstance(value, SqlParameter):
            raise ValueError(
                f"{name} must be a date, a number or a text, not {value!r}"
            )
    if "as_of" in params:
        params["as_of"] = as_day(params["as_of"])
    try:
        return spark.sql(text, args=params)
    except AnalysisException as error:
        if error.getCondition() != "UNBOUND_SQL_PARAMETER":
            raise
        raise ValueError(
            f"the parameter {error.getMessageParameters()['name']} needs a value"
        ) from error


def history_table_ddl(name: str, location: str, file_format: str = "parquet") -> str:
    """Return the DDL that registers a history directory as an external table."""
    column_defs = ",\n".join(
        f"    {field.name} {field.dataType.simpleString()}{' NOT NULL' * (field.name in REQUIRED_HISTORY_COLUMNS)}"
        for field in HISTORY.schema
    )
    return (
        f"CREATE TABLE IF NOT EXISTS {name} (\n{column_defs}\n)\n"
        f"USING {file_format}\nPARTITIONED BY (transaction_date)\nLOCATION {text_literal(location)}"
    )
