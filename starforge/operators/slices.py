"""Operations on slices: all rows with the same value in a column, usually a date. Nulls form their own slice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import null_safe_join
from starforge.runtime import broadcast_if_small


def get_distinct_slices(df: DataFrame, slice_column: str) -> DataFrame:
    return df.select(slice_column).distinct()


def filter_to_batch_slices(
    df: DataFrame, batch: DataFrame, slice_column: str
) -> DataFrame:
    """Return the rows whose slice occurs in `batch`."""
    batch_slices = broadcast_if_small(get_distinct_slices(batch, slice_column))
    return null_safe_join(df, batch_slices, [slice_column], "left_semi")


def delete_slices(df: DataFrame, batch: DataFrame, slice_column: str) -> DataFrame:
    """Drop the rows whose slice occurs in `batch`. Slices are matched by value, not by range."""
    batch_slices = broadcast_if_small(get_distinct_slices(batch, slice_column))
    return null_safe_join(df, batch_slices, [slice_column], "left_anti")


def get_latest_slices(
    df: DataFrame, slice_column: str, version_column: str
) -> DataFrame:
    """Return the rows of each slice's latest version."""
    latest_versions = df.groupBy(slice_column).agg(
        F.max(version_column).alias(version_column)
    )
    return null_safe_join(
        df,
        broadcast_if_small(latest_versions),
        [slice_column, version_column],
        "left_semi",
    )


def compute_slice_fingerprints(df: DataFrame, slice_column: str) -> DataFrame:
    """Compute a `row_count` and an order-independent `digest` for each slice."""
    # The hash skips nulls, so without the null flags, swapping a value with a null could go undetected.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    digest = F.sum(row_hash.cast("decimal(38,0)"))
    return df.groupBy(slice_column).agg(
        F.count("*").alias("row_count"), digest.alias("digest")
    )
