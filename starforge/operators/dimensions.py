"""Upsert a dimension (SCD Type 1): insert new members and overwrite tracked attributes.

Members are never deleted and surrogate keys never change. A null natural key is treated as a single
member, so that fact rows with a null key still resolve to a surrogate key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.errors import KeyConflictError
from starforge.functions.conditions import all_of, changed
from starforge.model import Dimension
from starforge.operators.joins import null_safe_join, find_duplicate_keys
from starforge.operators.ordering import assign_sequential_keys
from starforge.operators.rows import get_latest_per_key, union_all
from starforge.runtime import (
    broadcast_if_within_limit,
    checkpoint_with_metrics,
    measure,
)
from starforge.schemas import empty_frame, schema_of

_STORED_PREFIX = "_stored_"
_KEY_BYTES = 8


@dataclass(frozen=True)
class UpdateRule:
    """The condition under which an incoming row updates a stored member, and the values to set.

    In both, a plain column refers to the incoming value and `stored_value` to the stored one.
    """

    applies: Column
    values: Mapping[str, Column]


def stored_value(attribute: str) -> Column:
    """Reference the stored value of an attribute in an `UpdateRule`."""
    return F.col(_STORED_PREFIX + attribute)


def build_overwrite_rule(dimension: Dimension) -> UpdateRule:
    """Build a rule that overwrites all tracked attributes, even with nulls, if any of them changed."""
    incoming = {name: F.col(name) for name in dimension.tracked}
    condition = changed(
        ((stored_value(name), new) for name, new in incoming.items()),
        dimension.null_safe,
    )
    if not dimension.null_safe:
        # As in a SQL MERGE on `=`, the null-key member is never updated.
        condition &= all_of(F.isnotnull(key) for key in dimension.natural_key)
    return UpdateRule(condition, incoming)


def with_derived_attributes(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Compute the dimension's derived attributes."""
    return df.withColumns(
        {name: F.expr(sql) for name, sql in dimension.derived.items()}
    )


def find_key_conflicts(
    batch: DataFrame,
    dimension: Dimension,
    group_by: Sequence[str] = (),
    row_id_col: str | None = None,
) -> DataFrame:
    """Return the keys that have conflicting attribute values, with `row_count` and `versions`.

    Keys are compared within each `group_by` group, such as a run. If `row_id_col` is given, its maximum is added.
    """
    keys = [*group_by, *dimension.natural_key]
    row_id_aggs = [F.max(row_id_col).alias(row_id_col)] if row_id_col else []
    versions = batch.groupBy(*keys, *dimension.delivered_attributes).agg(
        F.count("*").alias("row_count"), *row_id_aggs
    )
    count_aggs = [F.sum("row_count").alias("row_count"), F.count("*").alias("versions")]
    return versions.groupBy(*keys).agg(*count_aggs, *row_id_aggs).filter("versions > 1")


def deduplicate_members(
    batch: DataFrame, dimension: Dimension, order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate a batch by natural key, keeping the row with the highest `order_by` values.

    Without `order_by`, conflicting rows for a key raise `KeyConflictError`, as they would get separate surrogate
    keys and duplicate every fact row that uses the key. Derived attributes already in the batch are not recomputed.
    """
    to_derive = {
        name: sql
        for name, sql in dimension.derived.items()
        if name not in batch.columns
    }
    dimension = replace(dimension, derived=to_derive)
    keys = dimension.natural_key
    attributes = dimension.delivered_attributes
    if order_by and attributes:
        members = get_latest_per_key(batch, keys, attributes, order_by)
    else:
        conflict = (
            attributes and find_key_conflicts(batch, dimension).select(*keys).first()
        )
        if conflict:
            raise KeyConflictError(
                f"{dimension.name} got differing rows for {conflict.asDict()}"
            )
        members = batch.select(*keys, *attributes).distinct()
    return with_derived_attributes(members, dimension).select(dimension.member_columns)


def require_unique_keys(
    members: DataFrame, dimension: Dimension, allow_duplicate_natural_keys: bool = False
) -> None:
    """Validate that surrogate keys are non-null and unique and, by default, that natural keys are unique."""
    if not members.filter(F.isnull(dimension.surrogate_key)).isEmpty():
        raise KeyConflictError(
            f"{dimension.name} has a member without {dimension.surrogate_key}"
        )
    for keys in [[dimension.surrogate_key]] + (
        [] if allow_duplicate_natural_keys else [dimension.natural_key]
    ):
        duplicate = (
            find_duplicate_keys(members, keys, null_safe=True).select(*keys).first()
        )
        if duplicate:
            raise KeyConflictError(
                f"{dimension.name} has several members with {duplicate.asDict()}"
            )


def get_max_surrogate_key(stored: DataFrame, dimension: Dimension) -> int:
    """Return the maximum surrogate key, or 0 for an empty dimension."""
    return measure(stored, highest=F.max(dimension.surrogate_key))["highest"] or 0


def find_new_members(
    members: DataFrame, stored: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the members whose natural key is not in the stored dimension."""
    keys = dimension.natural_key
    return null_safe_join(members, stored.select(*keys), keys, "left_anti")


def find_matched_members(
    members: DataFrame, stored: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the members whose natural key is in the stored dimension. Null keys never match."""
    return members.join(stored, list(dimension.natural_key), "left_semi")


def diff_tracked_attributes(
    members: DataFrame, stored: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return one row per matched member and changed tracked column, with old and new values as strings.

    `applied` indicates whether an update would write the member's new values.
    """
    joined = members.join(
        _prefix_stored_columns(stored, dimension), list(dimension.natural_key)
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            stored_value(name).cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in dimension.tracked
    ]
    applied = build_overwrite_rule(dimension).applies.alias("applied")
    unpivoted = joined.select(
        *dimension.natural_key, F.inline(F.array(*comparisons)), applied
    )
    return unpivoted.filter(~F.equal_null("old_value", "new_value"))


@dataclass(frozen=True)
class DimensionChanges:
    """The inserts and updates a batch makes to a dimension. All three DataFrames have the dimension's columns."""

    dimension: Dimension
    before: DataFrame
    inserted: DataFrame
    updated: DataFrame
    insert_count: int
    update_count: int

    @property
    def unchanged(self) -> DataFrame:
        key = self.dimension.surrogate_key
        updated_keys = broadcast_if_within_limit(
            self.updated.select(key), _KEY_BYTES * self.update_count
        )
        return self.before.join(updated_keys, key, "left_anti").select(
            self.dimension.columns
        )

    def after(self) -> DataFrame:
        existing_dfs = (
            [self.unchanged, self.updated] if self.update_count else [self.before]
        )
        return union_all([self.inserted, *existing_dfs])

    def actions(self) -> DataFrame:
        """Return the surrogate key and `action` of each inserted or updated member."""
        dfs_by_action = {"inserted": self.inserted, "updated": self.updated}
        return union_all(
            df.select(self.dimension.surrogate_key, F.lit(action).alias("action"))
            for action, df in dfs_by_action.items()
        )


def find_changes(
    stored: DataFrame | None,
    members: DataFrame,
    dimension: Dimension,
    rule: UpdateRule | None = None,
    insert: bool = True,
    max_key: int | None = None,
) -> DimensionChanges:
    """Compare `members`, one row per key, with the stored dimension, which may not exist yet.

    Existing members are updated by `rule`, which defaults to `build_overwrite_rule`. New members get consecutive
    surrogate keys after the current maximum, in natural key order with nulls last. Passing that maximum as
    `max_key` saves a scan and lets the caller pre-filter `stored` to the members that can match.
    """
    surrogate_key, rule = dimension.surrogate_key, rule or build_overwrite_rule(
        dimension
    )
    schema = schema_of(members) | {surrogate_key: "bigint"}
    before = empty_frame(members.sparkSession, schema) if stored is None else stored

    is_new = F.isnull(surrogate_key)
    joined = null_safe_join(
        members,
        _prefix_stored_columns(before, dimension),
        dimension.natural_key,
        "left",
    )
    values = {
        name: F.when(is_new, F.col(name)).otherwise(
            rule.values.get(name, stored_value(name))
        )
        for name in dimension.attributes
    }
    upserts = joined.filter(F.when(is_new, insert).otherwise(rule.applies))
    upserts = upserts.withColumns(values).select(dimension.columns)
    upserts, metrics = checkpoint_with_metrics(
        upserts, inserts=F.count_if(is_new), updates=F.count(surrogate_key)
    )
    inserts = metrics["inserts"]
    updates = metrics["updates"]

    inserted = upserts.limit(0)
    if inserts:
        offset = (
            get_max_surrogate_key(before, dimension) if max_key is None else max_key
        )
        inserted = assign_sequential_keys(
            upserts.filter(is_new),
            dimension.natural_key,
            surrogate_key,
            offset,
            inserts + updates,
        )
    return DimensionChanges(
        dimension, before, inserted, upserts.filter(~is_new), inserts, updates
    )


def upsert_dimension(
    stored: DataFrame | None,
    batch: DataFrame,
    dimension: Dimension,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return the dimension after inserting the batch's new members and updating existing ones."""
    return find_changes(
        stored, deduplicate_members(batch, dimension, order_by), dimension
    ).after()


def update_tracked(
    stored: DataFrame,
    batch: DataFrame,
    dimension: Dimension,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return the dimension after updating existing members. Unmatched keys are ignored."""
    members = deduplicate_members(batch, dimension, order_by)
    return find_changes(stored, members, dimension, insert=False).after()


def _prefix_stored_columns(stored: DataFrame, dimension: Dimension) -> DataFrame:
    return stored.withColumnsRenamed(
        {name: _STORED_PREFIX + name for name in dimension.attributes}
    )
