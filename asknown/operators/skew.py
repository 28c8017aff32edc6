"""Skew-aware joins that salt hot keys or broadcast the smaller side."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asknown.sources.tables import group_copartitioned, materialize, union_all

# A key with more rows than this is hot and is spread over several tasks.
HOT_KEY_ROWS = 20_000

# Hot keys are detected from a sample, sized to contain about this many rows of a key at the threshold.
SAMPLED_ROWS_PER_HOT_KEY = 100

# Salt buckets are assigned to tasks by hash. Several small buckets per task balance better than one large one.
SALT_BUCKETS_PER_TASK = 4

# Only this many of the most frequent keys are salted. Every other key then holds less than a
# thousandth of the rows and is joined without salting, so the limit does not affect results.
MAX_HOT_KEYS = 1_000

# At most this many 64-bit keys are broadcast, which is under 300 MB as a hash table.
MAX_BROADCAST_KEYS = 4_000_000


@dataclass(frozen=True)
class HotKeys:
    """The keys that are too frequent for one task. Falsy if there are none.

    `shares` maps each key's hash to its number of salt buckets, most frequent key first.
    """

    columns: tuple[str, ...]
    shares: Mapping[int, int]

    @classmethod
    def of(cls, rows: DataFrame, *columns: str, at_most: int | None = None) -> HotKeys:
        """Detect hot keys, including null, from a sample of the key columns.

        The sample affects only how work is distributed, never the results. Sampling is skipped if `at_most`,
        a known upper bound on the rows per key, rules out hot keys.
        """
        if at_most is not None and at_most <= HOT_KEY_ROWS:
            return cls(columns, {})
        fraction = min(SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS, 1.0)
        counts = (
            rows.select(*columns).sample(fraction, seed=0).groupBy(*columns).count()
        )
        return cls.of_counts(counts, F.col("count") / fraction, *columns)

    @classmethod
    def of_counts(
        cls, key_counts: DataFrame, row_count: Column, *columns: str
    ) -> HotKeys:
        """Detect hot keys from a DataFrame of row counts with one row per key."""
        counts = key_counts.select(F.xxhash64(*columns), row_count.alias("rows"))
        top_keys = (
            counts.where(F.col("rows") > HOT_KEY_ROWS)
            .orderBy(F.desc("rows"))
            .limit(MAX_HOT_KEYS)
        )
        num_partitions = int(
            key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        tasks_per_key = {
            key_hash: min(math.ceil(rows / HOT_KEY_ROWS), num_partitions)
            for key_hash, rows in top_keys.collect()
        }
        return cls(
            columns,
            {
                key_hash: SALT_BUCKETS_PER_TASK * count
                for key_hash, count in tasks_per_key.items()
            },
        )

    def __bool__(self) -> bool:
        return bool(self.shares)

    def matches(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return F.xxhash64(*self.columns).isin(list(self.shares))

    def share_count(self) -> Column:
        """Return the number of salt buckets for a row's key, or 1 if the key is not hot."""
        entries = ", ".join(
            f"{key_hash}L, {num_buckets}"
            for key_hash, num_buckets in self.shares.items()
        )
        return F.when(
            self.matches(), F.expr(f"map({entries})")[F.xxhash64(*self.columns)]
        ).otherwise(1)


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    hot_keys: HotKeys,
    how: str,
    condition: str = "true",
) -> DataFrame:
    """Perform a salted inner, left, semi or anti join on the columns of `hot_keys`.

    Hot-key rows in `skewed_df` are split into salt buckets, with more buckets for more frequent keys. The
    matching rows in `lookup_df` are replicated to each bucket, so it must have a bounded number of rows per key.
    `condition` is an additional join predicate.
    """
    join_keys = list(hot_keys.columns)
    if hot_keys:
        # Salt by row content and input partition rather than randomly, so that task retries assign the same salt.
        skewed_df = skewed_df.withColumn(
            "_share",
            F.pmod(
                F.hash(*skewed_df.columns, F.spark_partition_id()),
                hot_keys.share_count(),
            ),
        )
        lookup_df = lookup_df.withColumn(
            "_share", F.explode(F.sequence(F.lit(0), hot_keys.share_count() - 1))
        )
        join_keys.append("_share")
    key_aliases = {key: f"_matched_{key}" for key in join_keys}
    join_condition = " AND ".join(
        [*(f"{key} = {alias}" for key, alias in key_aliases.items()), f"({condition})"]
    )
    return skewed_df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    ).drop("_share", *key_aliases.values())


@dataclass(frozen=True)
class KeySet:
    """The values of a key column, used to filter other tables with semi and anti joins.

    A small set is broadcast, so the table is filtered without a shuffle. Otherwise only the table's hot keys
    are broadcast, and its remaining rows use a shuffle join, or a bucketed join if the table is bucketed.
    Keys co-partitioned with the table's buckets are not shuffled: each task builds a hash table for its bucket.
    """

    keys: DataFrame
    is_small: bool
    is_aligned: bool = False

    @classmethod
    def of(
        cls,
        key: str,
        *dfs: DataFrame,
        at_most: int | None = None,
        aligned: bool = False,
    ) -> KeySet:
        """Build a key set from `dfs`. Their rows are counted to bound its size, unless `at_most` is given.

        Set `aligned` if they are co-partitioned with the tables to be filtered and each partition fits in memory.
        Aligned keys may contain duplicates, since hashing them is cheaper than deduplicating them first.
        """
        all_keys = union_all(df.select(key) for df in dfs)
        if aligned:
            return cls(all_keys, is_small=False, is_aligned=True)
        distinct_keys = group_copartitioned(all_keys, key, lambda rows: rows.distinct())
        if (all_keys.count() if at_most is None else at_most) <= MAX_BROADCAST_KEYS:
            return cls(distinct_keys, is_small=True)
        # Materializing discards the keys' partitioning, which Spark might otherwise prefer to a table's bucketing.
        return cls(materialize(distinct_keys), is_small=False)

    def select(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set. Null keys never match."""
        return self._join(rows, "left_semi")

    def exclude(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is null or not in the set."""
        return self._join(rows, "left_anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
            return df.join(keys, keys.columns, how).selectExpr(*rows.columns)

        if self.is_aligned:
            return group_copartitioned(
                self.keys,
                *self.keys.columns,
                lambda keys: filter_by_keys(rows, keys.hint("shuffle_hash")),
            )
        if self.is_small:
            return filter_by_keys(rows, F.broadcast(self.keys))
        if not (hot_keys := HotKeys.of(rows, *self.keys.columns)):
            return filter_by_keys(rows, self.keys)
        hot_rows = filter_by_keys(
            rows.where(hot_keys.matches()),
            F.broadcast(self.keys.where(hot_keys.matches())),
        )
        return hot_rows.union(
            filter_by_keys(rows.where(~hot_keys.matches()), self.keys)
        )
