"""Denormalize a star schema into one table for tools that cannot join, and summarize the result."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.model import Fact
from starforge.operators.ordering import assign_sequential_keys
from starforge.operators.pieces import Partitioner, join_lookups_partitioned

PREVIEW_ROWS = 5


def join_dimensions(
    df: DataFrame, fact: Fact, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Left join the given dimensions to fact rows, using the flat table's column names."""
    for key, dim_df in _dimensions_by_surrogate_key(fact, dimensions).items():
        df = df.join(dim_df, key, "left")
    return df


def join_dimensions_partitioned(
    df: DataFrame,
    fact: Fact,
    dimensions: Mapping[str, DataFrame],
    partitioner: Partitioner,
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Like `join_dimensions`, for large dimensions given largest first. Rows are not shuffled once widened.

    Each partition holds a few `cluster_by` values and, within those, all rows for a member of the first dimension.
    It is sorted in that order, so the writer need not sort wide rows and a member's values compress as one run.
    """
    dims_by_key = _dimensions_by_surrogate_key(fact, dimensions)
    largest_key = next(iter(dims_by_key))
    partition_id = (
        partitioner.evenly(df, cluster_by)
        if largest_key in cluster_by
        else partitioner.nested(df, cluster_by, [largest_key])
    )
    lookups = [(dim_df, [key], [key]) for key, dim_df in dims_by_key.items()]
    return join_lookups_partitioned(
        df, partitioner, partition_id, lookups, sort_by=[*cluster_by, largest_key]
    )


def _dimensions_by_surrogate_key(
    fact: Fact, dimensions: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Map each surrogate key name to its dimension, with columns renamed for the flat table."""
    dims_by_name = {dimension.name: dimension for dimension in fact.dimensions}
    dims_by_key = {}
    for name, dim_df in dimensions.items():
        renames = {
            old: new
            for old, new in fact.flat_names(dims_by_name[name]).items()
            if old != new
        }
        dims_by_key[dims_by_name[name].surrogate_key] = dim_df.withColumnsRenamed(
            renames
        )
    return dims_by_key


def flatten(
    df: DataFrame, fact: Fact, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Add each dimension's natural keys and attributes to the fact rows, preserving the row count."""
    linked_dims = {
        dimension.name: dimensions[dimension.name] for dimension in fact.dimensions
    }
    return join_dimensions(df, fact, linked_dims).select(fact.flat_columns)


def preview(
    df: DataFrame, order_by: Sequence[str] = (), limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `limit` rows by `order_by`, nulls last, numbered from 1 in `preview_no`.

    The remaining columns break ties, so the preview is deterministic. No global sort
    is needed: each task keeps only its own top rows.
    """
    sort_cols = list(dict.fromkeys([*order_by, *df.columns]))
    top_df = df.orderBy(*map(F.asc_nulls_last, sort_cols)).limit(limit)
    numbered = assign_sequential_keys(top_df, sort_cols, "preview_no", row_count=limit)
    return numbered.select(F.col("preview_no").cast("int"), *df.columns)


@dataclass(frozen=True)
class TableSummary:
    """A table's row count and preview for load reports, each computed lazily."""

    table: DataFrame
    order_by: Sequence[str] = ()
    known_count: int | None = None

    @cached_property
    def row_count(self) -> int:
        return self.table.count() if self.known_count is None else self.known_count

    @cached_property
    def preview(self) -> DataFrame:
        return preview(self._near_the_top(), self.order_by)

    def report(self) -> DataFrame:
        """Return the preview with the table's row count in a `total_rows` column."""
        return self.preview.withColumn(
            "total_rows", F.lit(self.row_count).cast("bigint")
        )

    def _near_the_top(self) -> DataFrame:
        """Pre-filter on the leading sort column to avoid reading the other columns for most rows."""
        if not self.order_by:
            return self.table
        leading_col = F.col(self.order_by[0])
        top_rows = (
            self.table.select(leading_col)
            .orderBy(leading_col.asc_nulls_last())
            .take(PREVIEW_ROWS)
        )
        upper_bound = top_rows[-1][0] if top_rows else None
        return (
            self.table
            if upper_bound is None
            else self.table.filter(leading_col <= upper_bound)
        )


def summarize(
    df: DataFrame, order_by: Sequence[str] = (), row_count: int | None = None
) -> TableSummary:
    """Summarize a table, reusing `row_count` if given. An empty table has a count of 0 and an empty preview."""
    return TableSummary(df, order_by, row_count)
