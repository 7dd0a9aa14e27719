"""Placeholders for late-arriving dimension members, so that their fact rows need not be rejected."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import timestamp_ntz_literal
from starforge.model import Dimension, Link
from starforge.operators.dimensions import (
    UpdateRule,
    find_new_members,
    build_overwrite_rule,
    stored_value,
)

INFERRED_AT = "inferred_at"
RESOLVED_AT = "resolved_at"


def add_placeholder_attributes(dimension: Dimension) -> Dimension:
    """Return the dimension with columns that record when a member was inferred and when it was resolved."""
    return replace(
        dimension, attributes=(*dimension.attributes, INFERRED_AT, RESOLVED_AT)
    )


def with_placeholders(
    members: DataFrame, fact_df: DataFrame, link: Link, inferred_at: datetime
) -> DataFrame:
    """Return `members` plus a placeholder with null attributes for each unmatched key in `fact_df`."""
    dimension = link.dimension
    referenced_keys = (
        fact_df.select(*link.columns).toDF(*dimension.natural_key).distinct()
    )
    inferred = find_new_members(referenced_keys, members, dimension).withColumn(
        INFERRED_AT, timestamp_ntz_literal(inferred_at)
    )
    combined = members.unionByName(inferred, allowMissingColumns=True)
    return combined.withColumn(RESOLVED_AT, F.lit(None).cast("timestamp_ntz"))


def build_placeholder_update_rule(
    dimension: Dimension, resolved_at: datetime
) -> UpdateRule:
    """Build a rule that fills all attributes of an unresolved placeholder and updates other members as usual.

    An incoming placeholder never overwrites a stored member.
    """
    overwrite_rule = build_overwrite_rule(dimension)
    is_unresolved = (
        stored_value(INFERRED_AT).isNotNull() & stored_value(RESOLVED_AT).isNull()
    )
    resolved_values = {name: F.col(name) for name in dimension.attributes} | {
        RESOLVED_AT: timestamp_ntz_literal(resolved_at)
    }
    values = {
        name: F.when(is_unresolved, value).otherwise(stored_value(name))
        for name, value in resolved_values.items()
    }
    return UpdateRule(
        F.isnull(INFERRED_AT) & (is_unresolved | overwrite_rule.applies),
        {**values, **overwrite_rule.values},
    )
