"""Fact table storage, including the audit tables maintained by its loads."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.model import Fact
from starforge.operators.calendar import calendar
from starforge.operators.facts import (
    get_accepted_rows,
    is_accepted,
    lookup_surrogate_keys,
    get_rejected_rows,
)
from starforge.operators.pieces import Partitioner
from starforge.operators.slices import (
    delete_slices,
    filter_to_batch_slices,
    compute_slice_fingerprints,
)
from starforge.runtime import (
    checkpoint,
    checkpoint_with_metrics,
    run_concurrently,
    run_steps_concurrently,
)
from starforge.schemas import Schema
from starforge.storage.dimension_table import DimensionTable
from starforge.storage.paths import Folder
from starforge.storage.scratch import ScratchFolder
from starforge.storage.sliced import SlicedTable
from starforge.storage.table import PARTITION_COLUMN, StoredTable


class FactTable(SlicedTable):
    """A fact table in the `warehouse` folder, loaded from batches with the given `schema`.

    Rows that fail a dimension lookup go to `rejects`, partitioned by batch name, so reloading a
    batch is idempotent for both tables.
    """

    def __init__(
        self,
        warehouse: Folder,
        fact: Fact,
        schema: Schema,
        dimensions: Mapping[str, DimensionTable],
    ) -> None:
        super().__init__(
            warehouse.spark, warehouse / fact.name, fact.slice_column, fact.period
        )
        self.fact = fact
        self.dimensions = {dim.name: dimensions[dim.name] for dim in fact.dimensions}
        self.rejects = StoredTable(
            warehouse.spark, warehouse / f"audit/rejects/{fact.name}"
        )
        self.fingerprints = StoredTable(
            warehouse.spark, warehouse / f"audit/fingerprints/{fact.name}"
        )
        generated_types = dict.fromkeys(fact.surrogate_keys, "bigint") | {
            fact.load_time_column: "timestamp_ntz"
        }
        self.schema = {
            name: generated_types.get(name) or schema[name] for name in fact.columns
        }

    def read(self) -> DataFrame:
        return self.table.read_or_empty(self.schema)

    def read_calendar(self) -> DataFrame:
        """Return one row per day from the earliest stored date to the latest."""
        return calendar(
            self.read_ends() if self.table.exists() else self.read(), self.column
        )

    def large_dimensions(self) -> list[str]:
        """Return the names of dimensions too large to broadcast, largest first."""
        sizes = {
            name: dim.table.size_bytes()
            for name, dim in self.dimensions.items()
            if not dim.is_small()
        }
        return sorted(sizes, key=sizes.get, reverse=True)

    def adopt(self, df: DataFrame) -> None:
        """Import rows from another warehouse, preserving their surrogate keys and load timestamps."""
        self.replace(df.select(self.fact.columns).to(self.read().schema))

    def load(
        self,
        batch: DataFrame,
        loaded_at: datetime,
        batch_name: str,
        from_storage: bool = False,
    ) -> None:
        """Overwrite the dates covered by the batch's accepted rows and write rejected rows to `rejects`.

        Surrogate keys are looked up once, and the batch's dates are collected in the same pass. Each large
        dimension needs the batch's keys first, so the batch is materialized to avoid rerunning upstream joins.
        Set `from_storage` to skip that copy when the batch is read directly from storage.

        A large batch is shuffled only once, because its join partitions align with the table's periods.
        """
        fact = self.fact
        accepted = is_accepted(self.fact)
        large_dims = self.large_dimensions()
        metric_exprs = {
            "slices": self.slices(among=accepted),
            "rejects": F.count_if(~accepted),
        }
        with ScratchFolder(self.table.spark) as scratch:
            batch = (
                scratch.keep(batch.select(fact.batch_columns))
                if large_dims and not from_storage
                else batch
            )
            is_partitioned = bool(large_dims and Partitioner.of(batch))
            keyed_df = lookup_surrogate_keys(
                batch,
                fact,
                self._keys_for(batch),
                large_dims if is_partitioned else (),
                [self._partition()],
            )
            resolved_df, metrics = checkpoint_with_metrics(keyed_df, **metric_exprs)

        def write_accepted() -> None:
            self.replace_slices(
                get_accepted_rows(resolved_df, fact, loaded_at),
                metrics["slices"],
                gathered=is_partitioned,
            )

        def write_rejected() -> None:
            rejected_df = get_rejected_rows(
                resolved_df if metrics["rejects"] else resolved_df.limit(0),
                fact,
                loaded_at,
            )
            self.rejects.replace(
                rejected_df.withColumn(PARTITION_COLUMN, F.lit(batch_name)),
                [batch_name],
            )

        run_steps_concurrently(self.table.spark, write_accepted, write_rejected)

    def load_changed_dates(
        self,
        batch: DataFrame,
        loaded_at: datetime,
        batch_name: str,
        from_storage: bool = False,
    ) -> None:
        """Load only the changed dates of a full snapshot. Other dates keep their rows and load timestamps.

        A single scan fingerprints every date, and only the changed ones are looked up, shuffled and written.
        Dates with rejected rows are always reloaded, to pick up late-arriving dimension members.
        """
        date_column = self.column
        metadata = self.fingerprints.notes()
        incoming_df = checkpoint(
            compute_slice_fingerprints(
                batch.select(self.fact.batch_columns), date_column
            )
        )
        # Any write to the fact table that bypassed the fingerprints invalidates them.
        fingerprints_valid = (
            bool(metadata) and metadata["fact_write"] == self.table.last_write()
        )
        existing_df = (
            self.fingerprints.read() if fingerprints_valid else incoming_df.limit(0)
        )
        changed_df = incoming_df.subtract(existing_df)
        if metadata and changed_df.isEmpty():
            return
        self.load(
            filter_to_batch_slices(batch, changed_df, date_column),
            loaded_at,
            batch_name,
            from_storage,
        )
        fully_loaded_df = delete_slices(
            incoming_df, self.rejects.read([batch_name]), date_column
        )
        updated_df = (
            delete_slices(existing_df, incoming_df, date_column)
            .unionByName(fully_loaded_df)
            .hint("rebalance")
        )
        self.fingerprints.overwrite(updated_df, fact_write=self.table.last_write())

    def _keys_for(self, batch: DataFrame) -> dict[str, DataFrame]:
        join_keys = {link.dimension.name: link.columns for link in self.fact.links}

        def read_keys(name: str) -> DataFrame:
            return self.dimensions[name].keys_for(batch, join_keys[name])

        return run_concurrently(self.table.spark, read_keys, join_keys)
