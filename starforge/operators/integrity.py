"""Check key uniqueness and referential integrity in a stored star schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.conditions import all_of
from starforge.functions.numbers import null_to_zero, total
from starforge.model import Dimension, Fact
from starforge.operators.joins import find_duplicate_keys
from starforge.operators.rows import union_all

VIOLATION_COLUMNS = ("repeated_natural_keys", "repeated_surrogates", "orphan_rows")


def audit_star(
    fact_df: DataFrame, fact: Fact, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one audit row per dimension of the fact, marked `sound` if all `VIOLATION_COLUMNS` are zero.

    Duplicate keys multiply fact rows in lookups and reports. `orphan_rows` counts fact rows whose surrogate
    key is not in the dimension. `unused_members` is not a violation, since members are never deleted.
    """
    return union_all(
        _audit_dimension(fact_df, dim, dimensions[dim.name]) for dim in fact.dimensions
    )


def _audit_dimension(
    fact_df: DataFrame, dimension: Dimension, dim_df: DataFrame
) -> DataFrame:
    key = dimension.surrogate_key
    fact_count = F.col("uses")
    member_count = F.col("holders")
    # Unlike a join, a union and count pre-aggregates a hot key's fact rows before the shuffle.
    unioned = union_all(
        [
            fact_df.select(key, F.lit(1).alias("use")),
            dim_df.select(key, F.lit(1).alias("holder")),
        ]
    )
    key_counts = unioned.groupBy(key).agg(
        F.count("use").alias("uses"), F.count("holder").alias("holders")
    )
    duplicates = find_duplicate_keys(
        dim_df, dimension.natural_key, null_safe=True
    ).select("copies")
    metrics = union_all([key_counts, duplicates]).agg(
        F.lit(dimension.name).alias("dim_name"),
        total(member_count).alias("members"),
        null_to_zero(F.max(F.when(member_count > 0, F.col(key)))).alias("highest_key"),
        total(F.when(fact_count == 0, member_count)).alias("unused_members"),
        F.count("copies").alias("repeated_natural_keys"),
        F.count_if(member_count > 1).alias("repeated_surrogates"),
        total(F.when(member_count == 0, fact_count)).alias("orphan_rows"),
    )
    return metrics.withColumn(
        "sound", all_of(F.col(violation) == 0 for violation in VIOLATION_COLUMNS)
    )
