"""A stored dimension table, range-partitioned by surrogate key."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.model import Dimension
from starforge.operators.dimensions import (
    DimensionChanges,
    UpdateRule,
    deduplicate_members,
    find_changes,
    require_unique_keys,
    with_derived_attributes,
)
from starforge.operators.joins import null_safe_join
from starforge.runtime import broadcast_limit, checkpoint_with_size, measure
from starforge.schemas import Schema, empty_frame, schema_of
from starforge.storage.table import PARTITION_COLUMN, StoredTable

# Target number of members per partition. Existing tables keep the layout they were created with.
MEMBERS_PER_RANGE = 2_000_000


class DimensionTable:
    """A dimension table that minimizes writes per load. A failed load leaves the previous version readable.

    `schema` describes incoming batches and supplies the column types while the table has no members.
    """

    def __init__(
        self, spark: SparkSession, path: str, dimension: Dimension, schema: Schema
    ) -> None:
        self.table = StoredTable(spark, path)
        self.dimension = dimension
        self._batch_schema = schema

    @cached_property
    def schema(self) -> dict[str, str]:
        empty_df = empty_frame(
            self.table.spark,
            {**self._batch_schema, self.dimension.surrogate_key: "bigint"},
        )
        return schema_of(
            with_derived_attributes(empty_df, self.dimension).select(
                self.dimension.columns
            )
        )

    def read(self) -> DataFrame:
        return (
            self.table.read()
            if self.table.exists()
            else empty_frame(self.table.spark, self.schema)
        )

    def is_small(self) -> bool:
        """Return whether the table's size on disk is within Spark's broadcast threshold."""
        return not self.table.exists() or self.table.size_bytes() <= broadcast_limit(
            self.table.spark
        )

    def read_for(self, batch: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Read the members needed for a join with `batch`. The result may include other members.

        If the table is large and the batch has few keys, a broadcast semi join filters it during the scan.
        Otherwise every small load would shuffle the whole table.
        """
        if self.is_small():
            return self.read()
        batch_keys, size_bytes = checkpoint_with_size(
            batch.select(*key_columns).distinct()
        )
        if size_bytes > broadcast_limit(self.table.spark):
            return self.read()
        natural_key = self.dimension.natural_key
        return null_safe_join(
            self.read(), F.broadcast(batch_keys), natural_key, "left_semi", key_columns
        )

    def keys_for(self, batch: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Return the surrogate key lookup for a batch.

        Duplicate natural keys resolve to the smallest surrogate key to avoid join fan-out.
        """
        members = self.read_for(batch, key_columns)
        surrogate_key = self.dimension.surrogate_key
        if not self.table.notes().get("may_have_twins"):
            return members
        return members.groupBy(*self.dimension.natural_key).agg(
            F.min(surrogate_key).alias(surrogate_key)
        )

    def adopt(self, members: DataFrame, allow_twins: bool = False) -> None:
        """Create the table from another warehouse's members, preserving their surrogate keys.

        With `allow_twins`, members with duplicate natural keys are all kept, and updates apply to all of them.
        """
        if self.table.exists():
            raise FileExistsError(f"{self.dimension.name} has members already")
        members = members.select(self.dimension.columns).to(self.read().schema)
        require_unique_keys(members, self.dimension, allow_twins)
        surrogate_key = self.dimension.surrogate_key
        count, min_key, max_key = members.agg(
            F.count("*"), F.min(surrogate_key), F.max(surrogate_key)
        ).first()
        # Widen the ranges for sparse surrogate keys so the partition count scales with the member count.
        key_spacing = math.ceil((max_key - min_key + 1) / count) if count else 1
        width = min(MEMBERS_PER_RANGE * key_spacing, 2**62)
        metadata = {
            "width": width,
            "highest": max_key or 0,
            "may_have_twins": allow_twins,
        }
        self.table.overwrite(self._gathered(members, width), **metadata)

    def rewrite(self, members: DataFrame, **metadata: bool) -> None:
        """Overwrite all members. Surrogate keys of removed members are never reused."""
        self.table.overwrite(self._gathered(members, self._width()), **metadata)

    def upsert(
        self, batch: DataFrame, order_by: Sequence[str] = (), insert: bool = True
    ) -> DimensionChanges:
        """Deduplicate a batch, keeping the last row per key by `order_by`, and merge it into the table."""
        return self.merge(
            deduplicate_members(batch, self.dimension, order_by), insert=insert
        )

    def merge(
        self, members: DataFrame, rule: UpdateRule | None = None, insert: bool = True
    ) -> DimensionChanges:
        """Merge `members` (one row per key) into the table, creating it if it doesn't exist.

        New members are appended, and only partitions that contain an updated member are rewritten.
        Nothing is written if the input is empty or has no changes.
        """
        metadata = self.table.notes()
        width = self._width()
        existing_members = (
            self.read_for(members, self.dimension.natural_key) if metadata else None
        )
        max_key = metadata.get("highest", 0)
        changes = find_changes(
            existing_members, members, self.dimension, rule, insert, max_key
        )
        if changes.insert_count or changes.update_count:
            updated_partitions = self._updated_ranges(changes, width)
            before = self.table.read_or_empty(
                schema_of(changes.before), updated_partitions
            )
            after = (
                replace(changes, before=before)
                .after()
                .withColumn(PARTITION_COLUMN, self._range(width))
            )
            # New members are already sorted and existing ones grouped by range, so only rebalance multi-partition updates.
            after = (
                after.hint("rebalance", PARTITION_COLUMN)
                if len(updated_partitions) > 1
                else after
            )
            self.table.replace(
                after,
                updated_partitions,
                width=width,
                highest=max_key + changes.insert_count,
            )
        return changes

    def _updated_ranges(self, changes: DimensionChanges, width: int) -> list[str]:
        partitions = self.table.partitions() if changes.update_count else []
        if len(partitions) <= 1:
            return partitions
        return measure(changes.updated, ranges=F.collect_set(self._range(width)))[
            "ranges"
        ]

    def _gathered(self, members: DataFrame, width: int) -> DataFrame:
        return members.withColumn(PARTITION_COLUMN, self._range(width)).hint(
            "rebalance", PARTITION_COLUMN
        )

    def _width(self) -> int:
        return self.table.notes().get("width", MEMBERS_PER_RANGE)

    def _range(self, width: int) -> Column:
        return F.floor(F.col(self.dimension.surrogate_key) / width).cast("string")
