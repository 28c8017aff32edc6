"""As-of join: match each row to the event in effect at the row's timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from asknown.operators.compaction import to_sortable_struct
from asknown.operators.running import OrderedBlocks
from asknown.operators.skew import HotKeys, salted_join
from asknown.sources.tables import union_all

_EVENT_TIME_COLUMN = "transaction_datetime"


def as_of_join(
    df: DataFrame, events: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add the struct column `output_col` with the latest event for each row's key at or before the row's event time.

    All rows are kept. The struct is null if no event matches, and null keys never match. Instead of joining
    rows to events pairwise, both are unioned and sorted by time, and the latest event is forward-filled.
    """
    states = events.where(f"{key} IS NOT NULL").selectExpr(
        key, _EVENT_TIME_COLUMN, f"{to_sortable_struct(events, key)} AS {output_col}"
    )
    hot_keys = HotKeys.of(df.select(key).union(states.select(key)), key)
    if not hot_keys:
        return _as_of_join_by_key(df, states, key, output_col)
    is_hot = hot_keys.matches()
    return _as_of_join_by_key(
        df.where(~is_hot), states.where(~is_hot), key, output_col
    ).unionByName(
        _as_of_join_hot_keys(df.where(is_hot), states.where(is_hot), key, output_col)
    )


def _as_of_join_by_key(
    df: DataFrame, states: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Run the as-of join with one shuffle and one window, for keys whose rows fit in a single task."""
    combined = union_all(
        [df.selectExpr("*", "true AS _asks"), states.selectExpr("*", "false AS _asks")]
    )
    window = (
        Window.partitionBy(key)
        .orderBy(_EVENT_TIME_COLUMN, "_asks")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        combined.withColumn(output_col, F.max(output_col).over(window))
        .where("_asks")
        .drop("_asks")
    )


def _as_of_join_hot_keys(
    df: DataFrame, states: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Resolve each hot key's distinct timestamps once, partitioned by time range, and join the results back."""
    timestamps = (
        union_all([df.select(key, _EVENT_TIME_COLUMN), states])
        .groupBy(key, _EVENT_TIME_COLUMN)
        .agg(F.max(output_col).alias("_newest"))
    )
    lookup = (
        OrderedBlocks.of_even_size(timestamps, [key], [_EVENT_TIME_COLUMN])
        .running_max({output_col: "_newest"})
        .drop("_newest")
    )
    return salted_join(df, lookup, HotKeys.of(df, key, _EVENT_TIME_COLUMN), "left")
