"""Incremental input for the gold stage: rows from unprocessed silver file versions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.model import StarModel
from starforge.operators.dimensions import with_derived_attributes
from starforge.operators.file_versions import with_seen_flag
from starforge.operators.rows import union_all
from starforge.runtime import broadcast_if_small, checkpoint, run_concurrently
from starforge.schemas import Schema, empty_frame, schema_of
from starforge.sources.layers import FROM_FILE, POSITION, Layer, TableReadResult
from starforge.storage.ledger import GOLD_STAGE, Ledger

FILE_VERSION_KEY = ["file_path", "modified_at"]
_MODIFIED_AT = "_file_modified_at"


@dataclass(frozen=True)
class Delivery:
    """The batch of silver rows for a single load.

    Attributes:
        tables: A DataFrame for each table that has unprocessed files.
        files: The unprocessed file versions, with an `is_fact` flag.
        name: Batch identifier. Stable for the same set of fact files, so reruns can be detected.
        row_order: Optional ordering columns used to keep the latest row per dimension key.
        bad_records: Skipped malformed records, keyed by an identifier for each table's set of files.
        is_run: Whether `name` identifies a run whose completion the ledger must record separately from its files.
        from_storage: Whether `tables` are plain file scans, which are cheaper to reread than to materialize.
    """

    tables: Mapping[str, DataFrame]
    files: DataFrame
    dimension_files: int
    fact_files: int
    name: str
    row_order: tuple[str, ...] = ()
    bad_records: Mapping[str, DataFrame] = field(default_factory=dict)
    is_run: bool = False
    from_storage: bool = False


class SilverSource(Protocol):
    """An input source for the gold stage."""

    def deliver(self, model: StarModel, ledger: Ledger) -> Delivery:
        """Return all data not yet recorded in the ledger."""


@dataclass(frozen=True)
class SilverFolder:
    """Silver tables stored in a layer, one folder per table.

    Attributes:
        newest_wins: Resolve dimension key conflicts by keeping the last row of the newest file instead of failing.
        skip_bad_records: Skip malformed records instead of failing. The affected dates are then
            overwritten with incomplete data.
        named_like_table: Ignore files whose name doesn't start with the table name, such as backups.
    """

    layer: Layer
    newest_wins: bool = False
    skip_bad_records: bool = False
    named_like_table: bool = False

    def deliver(self, model: StarModel, ledger: Ledger) -> Delivery:
        fact_names = [fact.name for fact in model.facts]
        listing = union_all(
            self._listing(name, name in fact_names) for name in model.targets
        )
        listing = checkpoint(with_seen_flag(listing, ledger.entries(GOLD_STAGE)))
        is_new = ~F.col("seen")
        table_stats = listing.groupBy("table_name").agg(
            F.count_if(is_new).alias("new_files"),
            F.bool_and(is_new).alias("all_new"),
            F.hex(F.bit_xor(F.when(is_new, F.xxhash64(*FILE_VERSION_KEY)))).alias(
                "digest"
            ),
        )
        pending = {
            row.table_name: row for row in table_stats.filter("new_files > 0").collect()
        }
        new_files = listing.filter(is_new)

        def get_input_paths(table: str) -> list[str]:
            if pending[table].all_new and not self.named_like_table:
                return [self.layer.path_of(table)]
            # Only a subset of the folder is needed. Spark builds a path list like this to plan any scan anyway.
            return [
                row.uri
                for row in new_files.filter(F.col("table_name") == table)
                .select("uri")
                .collect()
            ]

        def read_table(table: str) -> TableReadResult:
            return self._read(
                paths[table],
                self._schema_of(table, model),
                scanned_records,
                modified_times,
            )

        paths = run_concurrently(self.layer.spark, get_input_paths, pending)
        scanned_records = self.layer.foreign_records(
            [path for table_paths in paths.values() for path in table_paths], checkpoint
        )
        modified_times = (
            broadcast_if_small(
                new_files.select(FILE_VERSION_KEY).toDF(FROM_FILE, _MODIFIED_AT)
            )
            if self.newest_wins
            else None
        )
        results = run_concurrently(self.layer.spark, read_table, pending)
        return Delivery(
            tables={table: result.rows for table, result in results.items()},
            files=new_files,
            dimension_files=sum(
                row.new_files
                for table, row in pending.items()
                if table not in fact_names
            ),
            fact_files=sum(
                row.new_files for table, row in pending.items() if table in fact_names
            ),
            name="-".join(
                pending[table].digest for table in fact_names if table in pending
            ),
            row_order=(_MODIFIED_AT, FROM_FILE, POSITION) if self.newest_wins else (),
            bad_records={
                pending[table].digest: result.quarantined
                for table, result in results.items()
                if result.quarantined
            },
            from_storage=True,
        )

    def _listing(self, table: str, is_fact: bool) -> DataFrame:
        paths = [self.layer.path_of(table)] if self.layer.has(table) else []
        self.layer.require_finished(paths)
        files = self.layer.files_at(paths)
        if self.named_like_table:
            files = files.filter(
                F.col("uri").startswith(f"{self.layer.path_of(table)}/{table}")
            )
        return files.select(
            *FILE_VERSION_KEY,
            "uri",
            F.lit(table).alias("table_name"),
            F.lit(is_fact).alias("is_fact"),
        )

    def _schema_of(self, table: str, model: StarModel) -> Schema:
        """Return a silver table's schema, including columns derived by the silver stage."""
        schema = model.silver_schema(table)
        for dimension in model.dimensions:
            if dimension.name == table and dimension.derived:
                return schema_of(
                    with_derived_attributes(
                        empty_frame(self.layer.spark, schema), dimension
                    )
                )
        return schema

    def _read(
        self,
        paths: list[str],
        schema: Schema,
        scanned_records: DataFrame | None,
        modified_times: DataFrame | None,
    ) -> TableReadResult:
        # A load reuses these rows, so checkpoint text input to parse it only once. Parquet is not checkpointed.
        result = self.layer.read_paths(
            paths, schema, self.newest_wins, checkpoint, scanned_records
        )
        if (
            result.quarantined
            and not self.skip_bad_records
            and (bad_record := result.quarantined.first())
        ):
            raise ValueError(
                f"{bad_record.file_path} has an unreadable record ({bad_record.reason})"
            )
        df = (
            result.rows.join(modified_times, FROM_FILE)
            if self.newest_wins
            else result.rows
        )
        return TableReadResult(
            df, result.quarantined if self.skip_bad_records else None
        )


def batch_name(loaded_at: datetime) -> str:
    """Format a load timestamp as a batch name."""
    return f"{loaded_at:%Y%m%d%H%M%S%f}"
