"""Load a fact table: look up surrogate keys, add the load timestamp and overwrite date slices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.conditions import concat_matching_labels, all_of
from starforge.functions.dates import timestamp_ntz_literal
from starforge.model import Fact
from starforge.operators.joins import null_safe_join
from starforge.operators.pieces import Partitioner, join_lookups_partitioned
from starforge.operators.slices import delete_slices


def lookup_surrogate_keys(
    batch: DataFrame,
    fact: Fact,
    dimensions: Mapping[str, DataFrame],
    large_dims: Sequence[str] = (),
    cluster_by: Sequence[str | Column] = (),
) -> DataFrame:
    """Select the fact's columns from `batch` and add its surrogate keys, null where unmatched.

    Only each dimension's natural and surrogate keys are read. A null key matches the null-key member.

    For a materialized batch, list the large dimensions in `large_dims`, largest first. Their joins then share
    a single shuffle of the batch, which also co-locates rows with equal `cluster_by` values.
    """
    df, lookups = batch.select(fact.batch_columns), {}
    for link in fact.links:
        natural_key = link.dimension.natural_key
        lookup_df = dimensions[link.dimension.name].select(
            *natural_key, link.dimension.surrogate_key
        )
        lookups[link.dimension.name] = lookup_df, link.columns, natural_key
    if large_dims and (partitioner := Partitioner.of(df)):
        partition_id = partitioner.nested(df, cluster_by, lookups[large_dims[0]][1])
        df = join_lookups_partitioned(
            df,
            partitioner,
            partition_id,
            [lookups.pop(name) for name in large_dims],
            null_safe=True,
        )
    for lookup_df, join_keys, natural_key in lookups.values():
        df = null_safe_join(df, lookup_df, join_keys, "left", right_on=natural_key)
    return df.select(*fact.batch_columns, *fact.surrogate_keys)


def is_accepted(fact: Fact) -> Column:
    """Return a condition that is true when all of a row's surrogate keys were resolved."""
    return all_of(F.isnotnull(key) for key in fact.surrogate_keys)


def with_load_time(df: DataFrame, fact: Fact, loaded_at: datetime) -> DataFrame:
    """Add the same load timestamp to every row of a batch."""
    return df.withColumn(fact.load_time_column, timestamp_ntz_literal(loaded_at))


def get_accepted_rows(
    keyed_df: DataFrame, fact: Fact, loaded_at: datetime
) -> DataFrame:
    """Return the rows that matched every dimension, with natural keys dropped and the load time added."""
    return with_load_time(keyed_df.filter(is_accepted(fact)), fact, loaded_at).select(
        fact.columns
    )


def get_rejected_rows(
    keyed_df: DataFrame, fact: Fact, loaded_at: datetime
) -> DataFrame:
    """Return the rows that failed a lookup, with their batch columns, load time and `missing_dimensions`."""
    sorted_dims = sorted(fact.dimensions, key=lambda dimension: dimension.name)
    missing = concat_matching_labels(
        {dim.name: F.isnull(dim.surrogate_key) for dim in sorted_dims}
    )
    rejected = with_load_time(keyed_df.filter(~is_accepted(fact)), fact, loaded_at)
    return rejected.select(
        *fact.batch_columns, fact.load_time_column, missing.alias("missing_dimensions")
    )


def load_fact(
    stored: DataFrame | None,
    batch: DataFrame,
    fact: Fact,
    dimensions: Mapping[str, DataFrame],
    loaded_at: datetime,
) -> DataFrame:
    """Return the fact table after loading a batch, which must contain all rows for each of its dates.

    Only dates with accepted rows are overwritten, so a fully rejected date keeps its stored rows.
    """
    accepted = get_accepted_rows(
        lookup_surrogate_keys(batch, fact, dimensions), fact, loaded_at
    )
    if stored is None:
        return accepted
    return delete_slices(stored, accepted, fact.slice_column).unionByName(accepted)
