"""Helpers for running the operators' NumPy code in the executors' Python workers."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from asknown.session import ship_library

# Keep Arrow batches small: a UDF can use up to 30 times its batch size in working memory.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the workers and cap the Arrow batch size, unless the session already sets a limit.

    The setting is not restored afterwards, because Spark only reads it at execution time.
    """
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def apply_arrow_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
) -> Column:
    """Apply `func` to a column as an Arrow UDF, evaluated once no matter how often its result is referenced."""
    prepare_workers(spark)

    def apply(values: pa.Array) -> pa.Array:
        return func(values)

    # Mark the UDF as nondeterministic so the optimizer doesn't inline it into every expression that references it.
    return F.arrow_udf(apply, return_type).asNondeterministic()(column)
