"""Compute global row numbers and running sums without a single-partition sort.

Rows are range-partitioned by the sort order and each partition is processed by its own task. Only one
total per partition is collected to the driver to compute the partition offsets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from numbers import Number

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.numbers import total
from starforge.runtime import checkpoint

# Up to this many rows, sorting in one task is faster than sampling range bounds.
SINGLE_PARTITION_MAX_ROWS = 100_000

_RANGE_COLUMN = "_range"
# `monotonically_increasing_id` stores the row's position within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def assign_sequential_keys(
    df: DataFrame,
    order_by: Sequence[str],
    key_col: str,
    after: int = 0,
    row_count: int | None = None,
) -> DataFrame:
    """Add consecutive keys `after + 1, after + 2, ...` in ascending order of `order_by`, nulls last.

    If `order_by` uniquely identifies a row, the keys are independent of input order and partitioning.
    Passing the `row_count` underlying `df` lets small inputs skip the shuffle and the checkpoint.
    """
    order = [F.asc_nulls_last(column) for column in order_by]
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK) + (after + 1)
    if row_count is not None and row_count <= SINGLE_PARTITION_MAX_ROWS:
        return df.coalesce(1).sortWithinPartitions(*order).withColumn(key_col, position)
    partitioned = _partition_by_range(df, order).sortWithinPartitions(*order)
    partitioned = checkpoint(partitioned.withColumn(key_col, position))
    sizes = dict(partitioned.groupBy(_RANGE_COLUMN).count().collect())
    return partitioned.withColumn(
        key_col, F.col(key_col) + _sum_preceding_ranges(sizes, "bigint")
    ).drop(_RANGE_COLUMN)


def compute_running_sums(
    df: DataFrame, order: Sequence[Column], values: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, Number]]:
    """Add an inclusive running sum for each of `values`. Return the DataFrame and the grand totals."""
    partitioned = checkpoint(_partition_by_range(df.withColumns(dict(values)), order))
    range_sums_df = partitioned.groupBy(_RANGE_COLUMN).agg(
        *(total(name).alias(name) for name in values)
    )
    dtypes = dict(range_sums_df.dtypes)
    range_sums = range_sums_df.collect()
    window = (
        Window.partitionBy(_RANGE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums, totals = {}, {}
    for name in values:
        sums = {row[_RANGE_COLUMN]: row[name] for row in range_sums}
        running_sums[name] = _sum_preceding_ranges(sums, dtypes[name]) + F.sum(
            name
        ).over(window)
        totals[name] = sum(sums.values())
    return partitioned.withColumns(running_sums).drop(_RANGE_COLUMN), totals


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], num_quantiles: int
) -> DataFrame:
    """Score each row from 1 to `num_quantiles` per measure, by the fraction of rows with a smaller value.

    Tied rows share a score. Only distinct values are ranked, and only the minimum value for each score
    is collected, so `df` is scanned twice but never sorted or joined.
    """
    values = df.select(
        F.posexplode(F.array(*measures.values())).alias("measure", "value")
    )
    value_counts = values.groupBy("measure", "value").count()
    ranked, totals = compute_running_sums(
        value_counts, [F.asc("measure"), F.asc("value")], {"upto": F.col("count")}
    )

    # The running sum spans all measures in sequence, and each measure counts every row once.
    row_count = totals["upto"] // len(measures) or 1
    smaller_count = (
        F.col("upto") - F.col("count") - F.col("measure").cast("bigint") * row_count
    )
    quantile = (
        F.call_function("div", smaller_count * num_quantiles, F.lit(row_count)) + 1
    )
    thresholds = (
        ranked.groupBy("measure", quantile.alias("level"))
        .agg(F.min("value").alias("least"))
        .collect()
    )

    scores = {}
    for position, (name, value) in enumerate(measures.items()):
        candidate_scores = [
            F.when(value >= row.least, row.level)
            for row in thresholds
            if row.measure == position
        ]
        scores[name] = F.array_max(F.array(F.lit(1), *candidate_scores))
    return df.withColumns(scores)


def _partition_by_range(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Range-partition rows and add the partition ID. Bounds are sampled, so checkpoint before reusing the result."""
    return df.repartitionByRange(*order).withColumn(
        _RANGE_COLUMN, F.spark_partition_id()
    )


def _sum_preceding_ranges(sums: Mapping[int, Number], dtype: str) -> Column:
    """Return each row's offset: the sum over all preceding range partitions."""
    preceding_sums = (
        sums.get(partition_id, 0) for partition_id in range(max(sums, default=0))
    )
    offsets = ",".join(map(str, accumulate(preceding_sums, initial=0)))
    # Use one string literal, which Spark constant-folds to an array, instead of an expression per partition.
    return F.split(F.lit(offsets), ",").cast(f"array<{dtype}>")[F.col(_RANGE_COLUMN)]
