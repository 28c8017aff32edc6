"""Validation of a stored history against its declared schema."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asknown.functions.scalars import text_literal
from asknown.quality.verdict import Verdict, build_check_report
from asknown.sources.files import HadoopPath
from asknown.sources.schemas import HISTORY, REQUIRED_HISTORY_COLUMNS
from asknown.sources.tables import union_all

# A Parquet file ends with its footer, the footer's size as four little-endian bytes, and a four-byte magic number.
_FOOTER_SIZE_EXPR = f"int(conv(hex(concat({', '.join(f'substr(content, {offset}, 1)' for offset in (-5, -6, -7, -8))})), 16, 10))"


def check_files(spark: SparkSession, path: str) -> Verdict:
    """Validate a Parquet table whose files may have different schemas, checking each distinct schema."""
    options = {"basePath": path} if HadoopPath(spark, path).is_folder() else {}
    return check_schema(
        *(
            spark.read.options(**options).parquet(*files)
            for files in _group_files_by_schema(spark, path)
        )
    )


def check_schema(*dfs: DataFrame) -> Verdict:
    """Validate a table given as one or more DataFrames, reporting each column's actual types and null count.

    Read the inputs without an explicit schema. A column fails if it is undeclared, or if it is missing or has
    the wrong type in any input. Multiple types are separated by `|`.
    """
    expected_types = {
        field.name: field.dataType.simpleString() for field in HISTORY.schema
    }
    actual_schemas = [dict(df.dtypes) for df in dfs]
    # Undeclared columns may have arbitrary names, so use positional aliases for the null counts.
    column_names = dict.fromkeys(name for schema in actual_schemas for name in schema)
    alias_by_column = {
        name: f"column_{position}" for position, name in enumerate(column_names)
    }

    def count_nulls(df: DataFrame) -> DataFrame:
        aliases = [alias_by_column[name] for name in df.columns]
        return df.toDF(*aliases).selectExpr(
            *(f"count_if({c} IS NULL) AS {c}" for c in aliases)
        )

    def build_column_check(name: str) -> dict[str, str]:
        is_required = name in REQUIRED_HISTORY_COLUMNS
        actual_types = {schema.get(name) for schema in actual_schemas}
        null_count_expr = alias_by_column.get(name, "bigint(NULL)")
        return {
            "column_name": text_literal(name),
            "data_type": (
                text_literal("|".join(sorted(actual_types - {None})))
                if name in column_names
                else "string(NULL)"
            ),
            "required": str(is_required),
            "null_rows": null_count_expr,
            "ok": f"{actual_types == {expected_types.get(name)}} AND ({null_count_expr} = 0 OR NOT {is_required})",
        }

    null_counts = union_all(map(count_nulls, dfs)).selectExpr(
        *(f"sum({c}) AS {c}" for c in alias_by_column.values())
    )
    return Verdict(
        build_check_report(
            null_counts,
            [build_column_check(name) for name in expected_types | column_names],
        )
    )


def _group_files_by_schema(spark: SparkSession, path: str) -> list[list[str]]:
    """Group file paths by schema. Executors read the footers; only paths and schema hashes reach the driver."""

    @F.arrow_udf("string")
    def parse_footer_schemas(footers: pa.Array) -> pa.Array:
        schemas = (
            pq.read_metadata(pa.BufferReader(footer.as_py())).schema
            for footer in footers
        )
        return pa.array(
            repr([(c.path, c.physical_type, str(c.logical_type)) for c in schema])
            for schema in schemas
        )

    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    file_schemas = files.select(
        "path",
        parse_footer_schemas(
            F.expr(f"substr(content, -8 - {_FOOTER_SIZE_EXPR})")
        ).alias("columns"),
    )
    files_by_schema: dict[int, list[str]] = {}
    for file_path, schema_hash in file_schemas.select(
        "path", F.xxhash64("columns")
    ).collect():
        files_by_schema.setdefault(schema_hash, []).append(file_path)
    return list(files_by_schema.values()) if len(files_by_schema) > 1 else [[path]]
