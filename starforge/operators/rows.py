"""Union tables and deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null and keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    order_by: Sequence[str | Column],
    *aggregates: Column,
) -> DataFrame:
    """Return the `value_columns` of each key's latest row by `order_by`, plus any `aggregates`.

    This uses an aggregation instead of a window, so each task reduces its rows for a hot key to one
    before the shuffle.
    """
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_latest")
    grouped = df.groupBy(*keys).agg(latest, *aggregates)
    return grouped.select(*keys, "_latest.*", *grouped.columns[len(keys) + 1 :])


def key_to_string(keys: Sequence[str]) -> Column:
    """Format a key as a string, so that one report can cover several tables. Composite keys become JSON."""
    if len(keys) == 1:
        return F.col(keys[0]).cast("string")
    return F.to_json(F.struct(*keys), {"ignoreNullFields": "false"})
