"""The gold layer of one model: dimensions, facts, calendar views, exports and ledger."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.model import Fact, StarModel
from starforge.operators.dimensions import DimensionChanges
from starforge.operators.flatten import (
    TableSummary,
    flatten,
    summarize,
    join_dimensions,
    join_dimensions_partitioned,
)
from starforge.operators.pieces import Partitioner
from starforge.operators.rows import union_all
from starforge.runtime import run_concurrently
from starforge.schemas import schema_of
from starforge.storage.dimension_table import DimensionTable
from starforge.storage.export import Export, rows_to_export
from starforge.storage.fact_table import FactTable
from starforge.storage.ledger import Ledger
from starforge.storage.metastore import create_views
from starforge.storage.paths import Folder
from starforge.storage.table import PARTITION_COLUMN, StoredTable

# Holds a file for each catalog namespace in which the warehouse is published.
_NAMESPACES = "audit/namespaces"


class Warehouse:
    """A star schema warehouse. All state is stored under `path`, so a new instance can resume from it.

    Tables that have never been loaded read as empty.
    """

    def __init__(self, spark: SparkSession, model: StarModel, path: str) -> None:
        self.spark = spark
        self.model = model
        self.folder = Folder(spark, path)
        self.ledger = Ledger(spark, self.folder / "audit/ledger")
        self.bad_records = StoredTable(spark, self.folder / "audit/bad_records")
        self.dimensions = {
            dim.name: DimensionTable(
                spark, self.folder / dim.name, dim, model.silver_schema(dim.name)
            )
            for dim in model.dimensions
        }
        self.facts = {
            fact.name: FactTable(
                self.folder, fact, model.silver_schema(fact.name), self.dimensions
            )
            for fact in model.facts
        }

    def star_tables(self) -> dict[str, StoredTable]:
        """Return the stored table of every dimension and fact, keyed by name."""
        return {
            name: star_table.table
            for name, star_table in (self.dimensions | self.facts).items()
        }

    def unused_folders(self) -> list[str]:
        """List folders of replaced files and failed writes across all star schema and auxiliary tables."""
        tables = [
            *self.star_tables().values(),
            *self._calendar_tables().values(),
            self.ledger.table,
            self.bad_records,
        ]
        tables += [
            table
            for fact_table in self.facts.values()
            for table in (fact_table.rejects, fact_table.fingerprints)
        ]
        return [folder for table in tables for folder in table.unused_folders()]

    def rejects(self, fact: Fact) -> StoredTable:
        """Return the audit table of fact rows that failed a dimension lookup."""
        return self.facts[fact.name].rejects

    def export(self, fact: Fact) -> Export:
        return Export(
            Folder(self.spark, self.folder / "export"), fact.name, fact.export_by
        )

    def read_dimensions(self, fact: Fact) -> dict[str, DataFrame]:
        return {dim.name: self.dimensions[dim.name].read() for dim in fact.dimensions}

    def read_fact(self, fact: Fact) -> DataFrame:
        return self.facts[fact.name].read()

    def read_flat(self, fact: Fact) -> DataFrame:
        """Join the fact table to its current dimensions. A large fact table is shuffled once for all joins."""
        df = self.read_fact(fact)
        dimensions = self.read_dimensions(fact)
        large_dims = self.facts[fact.name].large_dimensions()
        if not large_dims or not (partitioner := Partitioner.of(df)):
            return flatten(df, fact, dimensions)
        df = join_dimensions_partitioned(
            df, fact, {name: dimensions.pop(name) for name in large_dims}, partitioner
        )
        return join_dimensions(df, fact, dimensions).select(fact.flat_columns)

    def read_export(self, fact: Fact) -> DataFrame:
        """Read the export. Return no rows if none was ever started, and raise if the last write is incomplete."""
        export = self.export(fact)
        return export.read() if export.was_begun() else self._no_flat_rows(fact)

    def adopt(self, tables: Mapping[str, DataFrame], allow_twins: bool = False) -> None:
        """Import dimensions and facts from another warehouse, preserving their surrogate keys.

        Existing tables are skipped, so an interrupted import can be retried.
        """
        missing_tables = {
            name for name, table in self.star_tables().items() if not table.exists()
        }

        def import_dimension(name: str) -> None:
            self.dimensions[name].adopt(tables[name], allow_twins)

        run_concurrently(
            self.spark, import_dimension, missing_tables.intersection(self.dimensions)
        )
        for name in missing_tables.intersection(self.facts):
            self.facts[name].adopt(tables[name])

    def set_aside(self, bad_records: Mapping[str, DataFrame]) -> None:
        """Quarantine malformed silver records, partitioned by the given names so that reruns add no duplicates."""
        if bad_records:
            quarantine_df = union_all(
                df.withColumn(PARTITION_COLUMN, F.lit(name))
                for name, df in bad_records.items()
            )
            self.bad_records.replace(quarantine_df, bad_records)

    def load_dimensions(
        self, batches: Mapping[str, DataFrame], order_by: Sequence[str] = ()
    ) -> dict[str, DimensionChanges]:
        """Concurrently upsert each dimension that has an entry in `batches`."""

        def upsert_dimension(name: str) -> DimensionChanges:
            return self.dimensions[name].upsert(batches[name], order_by)

        return run_concurrently(
            self.spark,
            upsert_dimension,
            [name for name in self.dimensions if name in batches],
        )

    def load_fact(
        self,
        fact: Fact,
        batch: DataFrame,
        loaded_at: datetime,
        batch_name: str,
        skip_unchanged: bool = False,
        from_storage: bool = False,
    ) -> DataFrame:
        """Overwrite the batch's dates, or only the changed ones, and return its rejected rows.

        If `from_storage` is set, the batch is re-read as needed instead of being materialized first.
        """
        fact_table = self.facts[fact.name]
        load = fact_table.load_changed_dates if skip_unchanged else fact_table.load
        load(batch, loaded_at, batch_name, from_storage)
        return fact_table.rejects.read([batch_name])

    def publish_calendar(self, fact: Fact) -> None:
        """Create or replace a temp view for the fact's calendar, if the model defines one."""
        if fact.calendar:
            self.facts[fact.name].read_calendar().createOrReplaceTempView(fact.calendar)

    def publish_views(self) -> None:
        """Register the current state of every dimension, fact and calendar as a temp view."""
        for name, star_table in (self.dimensions | self.facts).items():
            star_table.read().createOrReplaceTempView(name)
        for fact in self.model.facts:
            self.publish_calendar(fact)

    def publish_in_catalog(self, namespace: str | None = None) -> None:
        """Refresh the persistent views of the star schema and its calendars, optionally adding a `namespace`.

        Registered namespaces are stored with the warehouse, and every load ends with this call.
        """
        if namespace and not self.folder.exists(f"{_NAMESPACES}/{namespace}.txt"):
            self.folder.write_line(f"{_NAMESPACES}/{namespace}.txt", namespace)
        namespaces = list(
            map(self.folder.read_line, self.folder.glob(f"{_NAMESPACES}/*.txt"))
        )
        if not namespaces:
            return
        views = {
            name: star_table.table.as_sql(star_table.schema)
            for name, star_table in (self.dimensions | self.facts).items()
        }
        for fact, table in self._calendar_tables().items():
            fact_table = self.facts[fact.name]
            calendar_df = fact_table.read_calendar()
            fact_write_id = fact_table.table.last_write()
            if table.notes().get("fact_write") != fact_write_id:
                table.overwrite(calendar_df, fact_write=fact_write_id)
            views[fact.calendar] = table.as_sql(schema_of(calendar_df))
        for target_namespace in namespaces:
            create_views(self.spark, target_namespace, views)

    def refresh_export(self, fact: Fact) -> TableSummary:
        """Rewrite the denormalized export if the fact or a dimension changed since the last completed export.

        Returns a summary of the rows written by this call, which is empty if the export was up to date.
        """
        tables = self.star_tables()
        export = self.export(fact)
        versions = {
            source.name: tables[source.name].last_write()
            for source in (fact, *fact.dimensions)
        }
        if not versions[fact.name] or export.made_from() == versions:
            return summarize(self._no_flat_rows(fact))
        row_count = export.write(rows_to_export(self.facts[fact.name]), versions)
        return summarize(export.read(), fact.carried, row_count)

    def _no_flat_rows(self, fact: Fact) -> DataFrame:
        return flatten(self.read_fact(fact), fact, self.read_dimensions(fact)).limit(0)

    def _calendar_tables(self) -> dict[Fact, StoredTable]:
        facts_with_calendar = (fact for fact in self.model.facts if fact.calendar)
        return {
            fact: StoredTable(self.spark, self.folder / fact.calendar)
            for fact in facts_with_calendar
        }
