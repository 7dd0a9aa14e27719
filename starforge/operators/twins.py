"""Deduplicate dimension members that share a natural key, and the fact rows that they fanned out."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.model import Dimension, Fact
from starforge.operators.joins import null_safe_join

# Rows are replicated in batches of this size to avoid building one huge array per row.
_COPY_BATCH_SIZE = 10_000


def find_duplicate_members(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each `deleted` surrogate key to its `survivor`, the smallest with the same natural key (null-safe)."""
    keys = dimension.natural_key
    surrogate_key = dimension.surrogate_key
    grouped = members.groupBy(*keys).agg(
        F.min(surrogate_key).alias("survivor"), F.count("*").alias("twins")
    )
    duplicates = null_safe_join(
        members.select(*keys, surrogate_key), grouped.filter("twins > 1"), keys
    )
    return duplicates.select(F.col(surrogate_key).alias("deleted"), "survivor").filter(
        "deleted <> survivor"
    )


def merge_duplicate_fact_rows(
    df: DataFrame, fact: Fact, key_mappings: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Remap fact rows to the surviving keys in `key_mappings`, and drop duplicates caused by join fan-out.

    Rows that become identical keep the row count of their most frequent original surrogate key combination.
    This preserves legitimate duplicates that existed before the fan-out.
    """
    row_counts = df.groupBy(*fact.columns).agg(F.count("*").alias("_copies"))
    for dimension, mapping in key_mappings.items():
        surrogate_key = dimension.surrogate_key
        renamed = mapping.select(
            F.col("deleted").alias(surrogate_key), F.col("survivor").alias("_survivor")
        )
        row_counts = row_counts.join(renamed, surrogate_key, "left")
        row_counts = row_counts.withColumn(
            surrogate_key, F.coalesce("_survivor", surrogate_key)
        ).drop("_survivor")
    deduplicated = row_counts.groupBy(*fact.columns).agg(
        F.max("_copies").alias("_copies")
    )
    batches = deduplicated.withColumn(
        "_left", F.explode(F.sequence("_copies", F.lit(1), F.lit(-_COPY_BATCH_SIZE)))
    )
    copy_index = F.explode(
        F.sequence(F.lit(1), F.least("_left", F.lit(_COPY_BATCH_SIZE)))
    )
    return batches.withColumn("_copy", copy_index).select(fact.columns)
