"""Data layers: folders of Parquet or delimited tables that serve as input to a stage."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.errors import IncompleteTableError
from starforge.operators.rows import union_all
from starforge.schemas import Schema, to_ddl, empty_frame
from starforge.sources.delimited import Dialect, apply_schema
from starforge.sources.delimited_scan import scan_records
from starforge.sources.files import files_at, relative_file_path, filter_by_prefix
from starforge.sources.snapshots import (
    HEADER_FILE,
    scan_snapshot,
    unencodable,
    write_snapshot,
)
from starforge.storage.paths import Folder, literal_glob
from starforge.storage.scratch import Materializer, recompute
from starforge.storage.table import StoredTable

# Row lineage columns: the source file and a monotonically increasing position within it.
FROM_FILE = "_from_file"
POSITION = "_position"


@dataclass(frozen=True)
class TableReadResult:
    """A table's valid rows, plus its quarantined records if the file format can produce any."""

    rows: DataFrame
    quarantined: DataFrame | None = None


class Layer:
    """Tables under `path`, each named `name_prefix` plus the table's name.

    Tables are Parquet unless a `dialect` is given. File paths start at the layer's folder name, as in
    `raw/orders/part-0.csv`, so a ledger stays valid when the storage is mounted elsewhere.

    A table folder written by an external system is never overwritten. With `take_over` it is moved to
    `_replaced`; otherwise writing that table raises an error.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dialect: Dialect | None = None,
        name_prefix: str = "",
        take_over: bool = False,
    ) -> None:
        self.spark = spark
        self.dialect = dialect
        self.folder = Folder(spark, path)
        self._name_prefix = name_prefix
        self._take_over = take_over
        self._base = self.folder.path.rpartition("/")[0]

    @property
    def is_latin1(self) -> bool:
        return self.dialect is not None and self.dialect.is_latin1

    def path_of(self, table: str) -> str:
        return self.folder / f"{self._name_prefix}{table}"

    def has(self, table: str) -> bool:
        return self.folder.exists(f"{self._name_prefix}{table}")

    def stacked_paths(self, table: str, others: Collection[str] = ()) -> list[str]:
        """Return all paths prefixed with the table name, so `products` also includes `products_x`.

        Paths that match a longer table name in `others` are excluded, so `part` does not pick
        up `partsupp`.
        """
        excluded_prefixes = tuple(
            self._name_prefix + name for name in others if len(name) > len(table)
        )
        names = self.folder.glob(f"{literal_glob(self._name_prefix + table)}*")
        return [
            self.folder / name
            for name in names
            if not name.startswith(excluded_prefixes)
        ]

    def files(self, tables: Collection[str]) -> DataFrame:
        """List the files under every path prefixed with one of the table names."""
        return self.files_at(
            [path for name in tables for path in self.stacked_paths(name, tables)]
        )

    def files_at(self, paths: Sequence[str]) -> DataFrame:
        files = files_at(self.spark, paths, self._base)
        return filter_by_prefix(files, "") if self.dialect else files

    def read(self, table: str, schema: Schema) -> DataFrame:
        """Read a table written by this library, or return an empty DataFrame if it doesn't exist."""
        if not self.has(table):
            return empty_frame(self.spark, schema)
        return self.read_paths([self.path_of(table)], schema).rows

    def read_stacked(
        self,
        table: str,
        schema: Schema,
        others: Collection[str] = (),
        keep: Materializer = recompute,
    ) -> TableReadResult:
        """Read and union all paths prefixed with the table name, materializing parsed text with `keep`.

        Raises if no path matches, which usually means the layer's path is wrong.
        """
        paths = self.stacked_paths(table, others)
        if not paths:
            raise FileNotFoundError(f"there is no table at {self.path_of(table)}")
        self.require_finished(paths)
        return self.read_paths(paths, schema, keep=keep)

    def require_finished(self, paths: Sequence[str]) -> None:
        """Raise if any path holds the partial output of a failed or in-progress write.

        Loading it as a complete table would overwrite dates in the warehouse with incomplete data.
        """
        for name in map(self._relative, paths):
            is_truncated = self.folder.is_claimed(name) and not self.folder.last(
                f"{literal_glob(name)}/[!_.]*"
            )
            if is_truncated or self.folder.exists(f"{name}/_temporary"):
                raise IncompleteTableError(
                    f"there is no complete table at {self.folder / name}"
                )

    def read_paths(
        self,
        paths: Sequence[str],
        schema: Schema,
        with_lineage: bool = False,
        keep: Materializer = recompute,
        scanned_records: DataFrame | None = None,
    ) -> TableReadResult:
        """Read files or folders in this layer by column name, optionally adding row lineage columns.

        Pass `scanned_records` to reuse a `foreign_records` result for these paths. It may also cover other tables.
        """

        def select_columns(df: DataFrame) -> DataFrame:
            return df.select(*schema, *(self._place_in_scan() if with_lineage else ()))

        dfs, external_folders = [], []
        for name, folder_paths in self._by_folder(paths).items():
            if self.dialect is None:
                dfs.append(
                    select_columns(self._scan_parquet(name, folder_paths, schema))
                )
            elif self._is_foreign(name):
                external_folders.append(name)
            else:
                dfs.append(
                    keep(
                        select_columns(
                            scan_snapshot(
                                self.spark,
                                self.folder / name,
                                schema,
                                self.dialect,
                                folder_paths,
                            )
                        )
                    )
                )
        if not external_folders:
            return TableReadResult(union_all(dfs))
        in_requested_folders = F.split_part("file_path", F.lit("/"), F.lit(2)).isin(
            external_folders
        )
        raw_records = (
            self.foreign_records(paths)
            if scanned_records is None
            else scanned_records.filter(in_requested_folders)
        )
        records = apply_schema(raw_records, schema).kept(keep)
        valid_records = records.good.withColumnsRenamed(
            {"file_path": FROM_FILE, "record_no": POSITION}
        )
        dfs.append(
            valid_records.select(
                *schema, *((FROM_FILE, POSITION) if with_lineage else ())
            )
        )
        return TableReadResult(union_all(dfs), records.quarantined)

    def foreign_records(
        self, paths: Sequence[str], keep: Materializer = recompute
    ) -> DataFrame | None:
        """Scan externally written delimited files in `paths` into split records, or return None if there are none."""
        external_paths = [
            path
            for name, folder_paths in self._by_folder(paths).items()
            if self._is_foreign(name)
            for path in folder_paths
        ]
        return (
            keep(scan_records(self.spark, external_paths, self.dialect, self._base))
            if external_paths
            else None
        )

    def cannot_hold(self, rows: DataFrame) -> Column:
        """Flag rows containing text that this layer's encoding cannot represent."""
        return unencodable(rows, self.dialect) if self.dialect else F.lit(False)

    def write(self, table: str, rows: DataFrame, checked: bool = False) -> None:
        """Overwrite a table. Set `checked` if the rows were already validated with `cannot_hold`."""
        path = self.folder.claim(self._name_prefix + table, self._take_over)
        if self.dialect is None:
            rows.write.mode("overwrite").parquet(path)
        else:
            write_snapshot(rows, path, self.dialect, checked)

    def audit_path(self, name: str) -> str:
        return self.folder / f"_audit/{name}"

    def write_audit(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite an audit table, such as a quarantine, at a path that no table prefix matches."""
        table = StoredTable(self.spark, self.audit_path(name))
        table.overwrite(rows.hint("rebalance"))
        return table.read()

    def _is_foreign(self, name: str) -> bool:
        return self.dialect is not None and not self.folder.exists(
            f"{name}/{HEADER_FILE}"
        )

    def _by_folder(self, paths: Sequence[str]) -> dict[str, list[str]]:
        """Group paths by their top-level table folder."""
        groups = defaultdict(list)
        for path in paths:
            groups[self._relative(path).partition("/")[0]].append(path)
        return groups

    def _scan_parquet(
        self, name: str, paths: Sequence[str], schema: Schema
    ) -> DataFrame:
        """Scan all listed files, using partition discovery for `column=value` folders and recursive lookup otherwise."""
        is_partitioned = self.folder.last(f"{literal_glob(name)}/*=*") is not None
        read_options = (
            {"basePath": self.folder / name}
            if is_partitioned
            else {"recursiveFileLookup": True}
        )
        return (
            self.spark.read.schema(to_ddl(schema))
            .options(**read_options)
            .parquet(*map(literal_glob, paths))
        )

    def _place_in_scan(self) -> tuple[Column, Column]:
        # A single task reads each delimited file sequentially, so generated IDs increase within the file.
        position = (
            F.monotonically_increasing_id()
            if self.dialect
            else F.col("_metadata.row_index")
        )
        return relative_file_path(self._base).alias(FROM_FILE), position.alias(POSITION)

    def _relative(self, path: str) -> str:
        return path.removeprefix(f"{self.folder.path}/")
