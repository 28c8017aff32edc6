"""Running aggregates over groups that may be too large for one task.

Each group is split into ordered blocks. A window aggregate is computed within each block and combined
with the aggregate of the preceding blocks. The group-wide sort covers only one summary row per block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from asknown.sources.tables import materialize


@dataclass(frozen=True)
class OrderedBlocks:
    """Rows with a `_block` column that is non-decreasing when sorted by `order` within each non-null `group`."""

    rows: DataFrame
    group: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of_even_size(
        cls, df: DataFrame, group: Sequence[str], order: Sequence[str]
    ) -> OrderedBlocks:
        """Use Spark's range partitions as blocks, which are balanced regardless of the data distribution.

        The input is materialized first, because sampling the range boundaries requires an extra scan. The
        boundaries are nondeterministic, so the block assignment is materialized too.
        """
        range_partitioned = (
            materialize(df)
            .repartitionByRange(*group, *order)
            .withColumn("_block", F.spark_partition_id())
        )
        return cls(materialize(range_partitioned), group, order)

    @classmethod
    def of_ids(cls, df: DataFrame, id_column: str) -> OrderedBlocks:
        """Treat all rows as one group, ordered by a sequential id and split into blocks of 65,536 ids."""
        return cls(
            df.withColumn("_block", F.shiftright(id_column, 16)), [], [id_column]
        )

    def running_sum(self, expressions: Mapping[str, str]) -> DataFrame:
        """Add a column per named non-null expression with its running sum in the group, including the current row."""
        running_window = self._within_block(last_row=0)
        sums = {
            name: F.sum(F.expr(expr)).over(running_window)
            + F.expr(f"coalesce(_earlier.{name}, 0)")
            for name, expr in expressions.items()
        }
        return (
            self._with_earlier_blocks("sum", expressions)
            .withColumns(sums)
            .drop("_block", "_earlier")
        )

    def running_max(
        self, expressions: Mapping[str, str], include_own_row: bool = True
    ) -> DataFrame:
        """Add a column per named expression with its running maximum in the group."""
        running_window = self._within_block(last_row=0 if include_own_row else -1)
        maxima = {
            name: F.greatest(
                F.max(F.expr(expr)).over(running_window), f"_earlier.{name}"
            )
            for name, expr in expressions.items()
        }
        return (
            self._with_earlier_blocks("max", expressions)
            .withColumns(maxima)
            .drop("_block", "_earlier")
        )

    def _within_block(self, last_row: int) -> WindowSpec:
        block_window = Window.partitionBy(*self.group, "_block").orderBy(*self.order)
        return block_window.rowsBetween(Window.unboundedPreceding, last_row)

    def _with_earlier_blocks(
        self, aggregate: str, expressions: Mapping[str, str]
    ) -> DataFrame:
        """Add an `_earlier` struct with each expression aggregated over the group's preceding blocks."""
        block_keys = [*self.group, "_block"]
        summaries = self.rows.groupBy(*block_keys).agg(
            *(
                F.expr(f"{aggregate}({expr}) AS {name}")
                for name, expr in expressions.items()
            )
        )
        preceding_window = (
            Window.partitionBy(*self.group)
            .orderBy("_block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        preceding_aggregates = F.struct(
            *(
                F.expr(f"{aggregate}({name})").over(preceding_window).alias(name)
                for name in expressions
            )
        )
        return self.rows.join(
            summaries.select(*block_keys, preceding_aggregates.alias("_earlier")),
            block_keys,
            "left",
        )
