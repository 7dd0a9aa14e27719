"""Skew-tolerant joins that follow warehouse conventions for column naming and null handling.

Nothing here forces a broadcast. Spark broadcasts a side that it measures as small, and otherwise
shuffles both sides and splits oversized partitions (adaptive skew join).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.conditions import all_of
from starforge.model.names import JOIN_SUFFIXES, resolve_join_column_names
from starforge.runtime import broadcast_limit, estimate_size_bytes


def keys_match(
    left_keys: Sequence[str], right_keys: Sequence[str], null_safe: bool = False
) -> Column:
    pairs = zip(left_keys, right_keys, strict=True)
    return all_of(
        F.equal_null(a, b) if null_safe else F.col(a) == F.col(b) for a, b in pairs
    )


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    right_on: Sequence[str] | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe equality, keeping the left join keys.

    Also use this to join against an aggregate on a skewed key. A plain join would reuse the
    aggregate's partitioning, and Spark splits skewed partitions only when it shuffles both sides.
    """
    temp_keys = [f"_right_key_{position}" for position in range(len(on))]
    right = right.withColumnsRenamed(dict(zip(right_on or on, temp_keys, strict=True)))
    return left.join(right, keys_match(on, temp_keys, null_safe=True), how).drop(
        *temp_keys
    )


def left_join_skewed(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    right_on: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Perform a left join that tolerates arbitrary key skew on the right side.

    Spark cannot split the right side of a left join, so all rows for a hot key would go to one task.
    An inner join can be split on both sides; the unmatched left rows are unioned in separately.
    The two sides must not share a column name.
    """
    condition = keys_match(on, right_on, null_safe)
    unmatched = left.join(right.select(*right_on).distinct(), condition, "left_anti")
    return left.join(right, condition).unionByName(unmatched, allowMissingColumns=True)


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    suffixes: tuple[str, str] = JOIN_SUFFIXES,
) -> DataFrame:
    """Join on identically named keys, adding suffixes to overlapping non-key columns."""
    left_names, right_names = resolve_join_column_names(
        left.columns, right.columns, on, suffixes
    )
    left = left.toDF(*left_names.values())
    right = right.toDF(*(right_names.get(name, name) for name in right.columns))
    return left.join(right, list(on), how).select(
        *left_names.values(), *right_names.values()
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a table fits the session's broadcast limit. Values are sized as strings to cover nested types."""
    positional_df = table.toDF(
        *(f"_{position}" for position in range(len(table.columns)))
    )
    string_df = positional_df.selectExpr(
        *(f"CAST({name} AS string) AS {name}" for name in positional_df.columns)
    )
    limit = broadcast_limit(table.sparkSession)
    return limit >= 0 and estimate_size_bytes(string_df) <= limit


def with_hash_join_hint(table: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a table with unique keys if it is too large to broadcast.

    A sort-merge join would buffer all rows for a hot key in one task, whereas a hash join streams them.
    """
    return (
        table
        if estimate_size_bytes(table) <= broadcast_limit(table.sparkSession)
        else table.hint("shuffle_hash")
    )


def drop_columns_matching(df: DataFrame, pattern: str) -> DataFrame:
    """Drop the columns whose name contains a match for the regular expression."""
    return df.drop(*(name for name in df.columns if re.search(pattern, name)))


def find_duplicate_keys(
    lookup_df: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return the duplicate keys that would fan out a join to `lookup_df`, with their counts in `copies`."""
    matchable = (
        lookup_df
        if null_safe
        else lookup_df.filter(all_of(F.isnotnull(key) for key in keys))
    )
    return (
        matchable.groupBy(*keys).agg(F.count("*").alias("copies")).filter("copies > 1")
    )
