"""A raw layer whose tables are unioned with files from an inventory."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starforge.operators.rows import union_all
from starforge.schemas import Schema
from starforge.sources.delimited import LATIN1, Dialect, read_records
from starforge.sources.files import filter_by_prefix
from starforge.sources.layers import Layer, TableReadResult
from starforge.storage.scratch import Materializer, recompute


@dataclass(frozen=True)
class StackedLayer:
    """Unions each table in `base` with the `inventory` files whose path starts with `prefix` plus the table name.

    Rows are not deduplicated: a key present in both sources is read twice.
    """

    base: Layer
    inventory: DataFrame
    prefix: str = ""
    dialect: Dialect = LATIN1

    def files(self, tables: Collection[str]) -> DataFrame:
        listings = [
            self.base.files(tables),
            *(self._files_of(name, tables) for name in tables),
        ]
        return union_all(files.select("file_path", "modified_at") for files in listings)

    def read_stacked(
        self,
        table: str,
        schema: Schema,
        others: Collection[str] = (),
        keep: Materializer = recompute,
    ) -> TableReadResult:
        base_result = self.base.read_stacked(table, schema, others, keep)
        inventory_files = self._files_of(table, others)
        if inventory_files.isEmpty():
            return base_result
        records = read_records(inventory_files, schema, self.dialect).kept(keep)
        valid_records = base_result.rows.unionByName(records.good.select(*schema))
        quarantined_dfs = [
            df
            for df in (base_result.quarantined, records.quarantined)
            if df is not None
        ]
        return TableReadResult(valid_records, union_all(quarantined_dfs))

    def _files_of(self, table: str, others: Collection[str]) -> DataFrame:
        files = filter_by_prefix(self.inventory, self.prefix + table)
        for name in others:
            if name != table and name.startswith(table):
                files = files.filter(~files.file_path.startswith(self.prefix + name))
        return files
