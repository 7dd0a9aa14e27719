"""Join a large table to several large lookup tables while shuffling its rows only once.

A chain of plain joins shuffles every row once per lookup, including all previously joined columns.
Here the rows are split into partitions of bounded size, one per task, and each partition receives a
single copy of the lookup rows that it references.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.joins import keys_match

PARTITION_COLUMN = "_piece"
# Spark sizes tasks by compressed bytes, which is a poor estimate of the memory that their rows need.
ROWS_PER_PIECE = 1_000_000

# Keys are counted by hash bucket. With many buckets per partition, few of them span two partitions.
_BUCKETS_PER_PARTITION = 16
# A hot key's rows are divided into more splits than partitions, so that hashing spreads them evenly.
_SPLITS_PER_PARTITION = 4
_OTHER_PARTITION_COLUMN = "_other_piece"


@dataclass(frozen=True)
class Partitioner:
    """Assigns rows to `count` partitions. Each row's partition ID is stored in `PARTITION_COLUMN`."""

    count: int

    @classmethod
    def of(cls, *tables: DataFrame) -> Partitioner | None:
        """Return a partitioner sized for the largest table, or None if it fits in one partition."""
        row_count = max(rows.count() for rows in tables)
        return (
            cls.holding(tables[0].sparkSession, row_count)
            if row_count > ROWS_PER_PIECE
            else None
        )

    @classmethod
    def holding(cls, spark: SparkSession, row_count: int) -> Partitioner:
        """Return a partitioner sized for `row_count` rows, rounded up to a multiple of the core count."""
        cores = spark.sparkContext.defaultParallelism
        return cls(max(math.ceil(row_count / (ROWS_PER_PIECE * cores)), 1) * cores)

    def by_hash(self, keys: Sequence[str | Column]) -> Column:
        """Return a hash partition ID. Equal keys of the same type get the same ID in any table."""
        return F.pmod(F.xxhash64(*keys), F.lit(self.count)).cast("int")

    def evenly(
        self,
        rows: DataFrame,
        keys: Sequence[str | Column],
        split_by: Sequence[str | Column] = (),
    ) -> Column:
        """Return a partition ID that balances partition sizes and co-locates equal keys where possible.

        Hash buckets are assigned to equal-sized ranges by cumulative row count. A bucket that crosses a boundary,
        as a hot one always does, is split by a hash of `split_by` or the whole row, so task retries are deterministic.
        """
        buckets = range(self.count * _BUCKETS_PER_PARTITION)
        bucket = Partitioner(len(buckets)).by_hash(keys)
        counts = dict(rows.groupBy(bucket).count().collect())
        *offsets, total = accumulate(
            (counts.get(bucket_id, 0) for bucket_id in buckets), initial=0
        )
        sizes = _array_literal(counts.get(bucket_id, 1) for bucket_id in buckets)
        position = _array_literal(offsets)[bucket] + F.pmod(
            F.xxhash64(*(split_by or rows.columns)), sizes[bucket]
        )
        return F.floor(position * self.count / max(total, 1)).cast("int")

    def nested(
        self, rows: DataFrame, group_keys: Sequence[str | Column], keys: Sequence[str]
    ) -> Column:
        """Return a balanced partition ID that clusters rows by `group_keys`, then by `keys` within a group."""
        if not group_keys:
            return self.evenly(rows, keys)
        split_id = Partitioner(self.count * _SPLITS_PER_PARTITION).evenly(rows, keys)
        return self.evenly(rows, group_keys, split_by=[*keys, split_id])

    def are_bounded(self, rows: DataFrame, partition_id: Column) -> bool:
        """Return whether every partition would stay within twice the target row count."""
        return (
            rows.groupBy(partition_id)
            .count()
            .filter(F.col("count") > 2 * ROWS_PER_PIECE)
            .isEmpty()
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by `PARTITION_COLUMN`, with one task per partition ID."""
        return rows.repartitionById(self.count, F.col(PARTITION_COLUMN))

    def gather_by(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Assign partition IDs by hashing `keys`, then repartition with `gather`."""
        return self.gather(rows.withColumn(PARTITION_COLUMN, self.by_hash(keys)))

    def gather_once(self, rows: DataFrame) -> DataFrame:
        """Like `gather`, for rows that one query reads several times, such as for their keys and then in full.

        All reads reuse the same shuffle, and each partition computes the keys that it needs within its own task.
        """
        return with_optimizer_barrier(self.gather(rows))

    def share(
        self,
        lookup: DataFrame,
        users: DataFrame,
        on: Sequence[str],
        right_on: Sequence[str],
        null_safe: bool = False,
    ) -> DataFrame:
        """Replicate each row of `lookup` to the partitions of `users` that reference it.

        A partition has no more keys than rows, so its lookup rows fit in a hash table and the join needs no sort.
        """
        keys = [f"_used_key_{position}" for position in range(len(on))]
        referenced_keys = (
            users.select(PARTITION_COLUMN, *on).toDF(PARTITION_COLUMN, *keys).distinct()
        )
        # Keys compress so well that Spark would otherwise sort many partitions' keys in a single task.
        referenced_keys = referenced_keys.repartition(self.count, *keys)
        matched = referenced_keys.join(
            lookup, keys_match(keys, right_on, null_safe)
        ).drop(*keys)
        return self.gather(matched).hint("shuffle_hash")


def join_copartitioned(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    right_on: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Left join co-partitioned tables without another shuffle. Only `PARTITION_COLUMN` may appear in both."""
    condition = (
        F.col(PARTITION_COLUMN) == F.col(_OTHER_PARTITION_COLUMN)
    ) & keys_match(on, right_on, null_safe)
    return left.join(
        right.withColumnRenamed(PARTITION_COLUMN, _OTHER_PARTITION_COLUMN),
        condition,
        "left",
    ).drop(_OTHER_PARTITION_COLUMN)


def join_lookups_partitioned(
    rows: DataFrame,
    partitioner: Partitioner,
    partition_id: Column,
    lookups: Iterable[tuple[DataFrame, Sequence[str], Sequence[str]]],
    null_safe: bool = False,
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Left join `lookups`, each a (table, left keys, right keys) tuple, and drop the right keys.

    Each partition is sorted by `sort_by` while its rows are still narrow, and the joins preserve that order.
    """
    partitioned = partitioner.gather_once(
        rows.withColumn(PARTITION_COLUMN, partition_id)
    )
    joined = (
        with_optimizer_barrier(partitioned.sortWithinPartitions(*sort_by))
        if sort_by
        else partitioned
    )
    for lookup, on, right_on in lookups:
        key_aliases = [f"_right_key_{position}" for position in range(len(on))]
        renamed = lookup.withColumnsRenamed(
            dict(zip(right_on, key_aliases, strict=True))
        )
        partitioned_lookup = partitioner.share(
            renamed, partitioned, on, key_aliases, null_safe
        )
        joined = join_copartitioned(
            joined, partitioned_lookup, on, key_aliases, null_safe
        ).drop(*key_aliases)
    return joined.drop(PARTITION_COLUMN)


def with_optimizer_barrier(rows: DataFrame) -> DataFrame:
    """Add a no-op filter that keeps the upstream plan independent of downstream operations.

    Spark would otherwise prune the plan for each consumer and recompute it for each. It cannot optimize across a
    filter that may depend on every column and on row order. The first operand is always true, so it short-circuits.
    """
    return rows.filter(
        (F.monotonically_increasing_id() >= 0) | (F.struct("*").cast("string") == "")
    )


def _array_literal(numbers: Iterable[int]) -> Column:
    """Build a bigint array as one SQL expression, so that thousands of elements need only one call into Spark."""
    return F.expr(f"array({', '.join(f'{number}L' for number in numbers)})")
