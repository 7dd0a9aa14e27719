"""Upsert rows by key into a stored table, rewriting only the affected buckets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import null_safe_join
from starforge.runtime import checkpoint, measure
from starforge.schemas import schema_of
from starforge.storage.table import PARTITION_COLUMN, StoredTable


@dataclass(frozen=True)
class BucketSpec:
    """Assigns rows to `count` buckets by `key`. The spec must not change once data has been written.

    If `width` is set, each range of `width` consecutive integer keys shares a bucket. When keys increase over
    time, a batch of recent keys then affects only a few buckets, regardless of how much history is stored.
    """

    key: str
    count: int = 16
    width: int | None = None

    @property
    def of_row(self) -> Column:
        bucketing_value = (
            F.floor(F.col(self.key) / self.width)
            if self.width
            else F.xxhash64(self.key)
        )
        return F.coalesce(F.pmod(bucketing_value, self.count), F.lit(0)).cast("string")

    def named_by(self, df: DataFrame) -> list[str]:
        return measure(df, buckets=F.collect_set(self.of_row))["buckets"]

    def arrange(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PARTITION_COLUMN, self.of_row).hint(
            "rebalance", PARTITION_COLUMN
        )


def upsert(table: StoredTable, updates_df: DataFrame, buckets: BucketSpec) -> None:
    """Idempotently upsert `updates_df`, which must contain one row per key."""
    affected_buckets = buckets.named_by(updates_df)
    if affected_buckets or not table.exists():
        existing_df = table.read_or_empty(schema_of(updates_df), affected_buckets)
        retained_df = null_safe_join(
            existing_df, updates_df.select(buckets.key), [buckets.key], "left_anti"
        )
        table.replace(
            buckets.arrange(updates_df.unionByName(retained_df)), affected_buckets
        )


def upsert_changed(
    table: StoredTable, updates_df: DataFrame, buckets: BucketSpec
) -> None:
    """Upsert only new or changed rows, skipping the write if there are none. Suits mostly unchanged input."""
    upsert(
        table,
        checkpoint(updates_df.subtract(table.read()) if table.exists() else updates_df),
        buckets,
    )
