"""A plain partitioned Parquet table with crash-safe partition overwrites.

Spark's overwrite mode deletes before it writes, so a failed merge would lose the target table.
Instead, writes go to a hidden staging folder, and completed partitions are then renamed into place.
Any Parquet reader sees only the live data, since readers skip names that start with an underscore.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starforge.schemas import (
    Schema,
    to_ddl,
    empty_frame,
    quoted,
    schema_of,
    typed_nulls,
)
from starforge.storage.paths import REPLACED_DIR, Folder, literal_glob

# Writes are partitioned by this string column when it is present.
PARTITION_COLUMN = "storage_partition"

_STAGING_DIR = "_staging"
# Commit journal. Exists while staged files are being renamed into place and lists the paths they replace.
_SWAP_FILE = "_swap.json"
# Stores the schema, so that even an empty table has one, and the properties set by writers.
_METADATA_FILE = "_table.json"


class StoredTable:
    """A single-writer table at `path`. Re-read it after each write."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def notes(self) -> dict[str, Any]:
        """Return the metadata (`schema`, `last_write` ID and custom properties), or {} if the table is missing."""
        self._finish_swap()
        return (
            json.loads(self.folder.read_line(_METADATA_FILE))
            if self.folder.exists(_METADATA_FILE)
            else {}
        )

    def exists(self) -> bool:
        return bool(self.notes())

    def last_write(self) -> str | None:
        return self.notes().get("last_write")

    def partitions(self, prefixes: Collection[str] = ("",)) -> list[str]:
        """List partition names, optionally only those that start with one of `prefixes`."""
        self._finish_swap()
        pattern = f"{PARTITION_COLUMN}={{{','.join(map(literal_glob, prefixes))}}}*"
        return (
            [name.partition("=")[2] for name in self.folder.glob(pattern)]
            if prefixes
            else []
        )

    def size_bytes(self, partitions: Collection[str] | None = None) -> int:
        return sum(
            map(
                self.folder.size_of,
                (
                    self._contents()
                    if partitions is None
                    else self._folders_of(partitions)
                ),
            )
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the entire table, or only the given partitions."""
        schema = self.notes().get("schema")
        if schema is None:
            raise FileNotFoundError(f"there is no table at {self.folder.path}")
        folder_names = [""] if partitions is None else self._folders_of(partitions)
        if not folder_names:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(to_ddl(schema)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(
            *(literal_glob(self.folder / name) for name in folder_names)
        )

    def read_or_empty(
        self, schema: Schema, partitions: Collection[str] | None = None
    ) -> DataFrame:
        return (
            self.read(partitions) if self.exists() else empty_frame(self.spark, schema)
        )

    def as_sql(self, schema: Schema) -> str:
        """Return a SQL query that reads the `schema` columns from the folder without needing this library."""
        if not self._contents():
            return f"SELECT {', '.join(typed_nulls(schema))} LIMIT 0"
        return f"SELECT {', '.join(map(quoted, schema))} FROM parquet.{quoted(literal_glob(self.folder.path))}"

    def append(self, rows: DataFrame) -> None:
        self.replace(rows, ())

    def overwrite(self, rows: DataFrame, **properties: Any) -> None:
        """Overwrite the table with `rows`, which may be read from this table and may have a different schema."""
        self._swap_in(rows, self._contents(), properties)

    def replace(
        self, rows: DataFrame, partitions: Collection[str], **properties: Any
    ) -> None:
        """Drop `partitions` and append `rows` in one all-or-nothing commit, creating the table if needed."""
        existing_schema = self.notes().get("schema")
        incoming_schema = schema_of(rows.drop(PARTITION_COLUMN))
        if existing_schema not in (None, incoming_schema):
            raise ValueError(
                f"{self.folder.path} holds {to_ddl(existing_schema)}, not {to_ddl(incoming_schema)}"
            )
        self._swap_in(rows, self._folders_of(partitions), properties)

    def unused_folders(self) -> list[str]:
        """List folders of replaced files and failed writes. The caller may delete them while no write is running."""
        self._finish_swap()
        return [
            self.folder / name
            for name in self.folder.glob(f"{{{REPLACED_DIR},{_STAGING_DIR}}}/*")
        ]

    def _contents(self) -> list[str]:
        self._finish_swap()
        return self.folder.glob("[!_.]*")

    def _folders_of(self, partitions: Collection[str]) -> list[str]:
        return list(
            filter(
                self.folder.exists,
                (f"{PARTITION_COLUMN}={name}" for name in sorted(set(partitions))),
            )
        )

    def _swap_in(
        self,
        rows: DataFrame,
        replaced_paths: Collection[str],
        properties: Mapping[str, Any],
    ) -> None:
        write_id = f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        old_metadata = self.notes()
        staging_dir = f"{_STAGING_DIR}/{write_id}"
        rows.write.parquet(
            self.folder / staging_dir,
            partitionBy=PARTITION_COLUMN if PARTITION_COLUMN in rows.columns else None,
        )
        if self.notes() != old_metadata:
            raise RuntimeError(
                f"another job wrote to {self.folder.path} in the meantime"
            )
        new_metadata = {
            **old_metadata,
            **properties,
            "schema": schema_of(rows.drop(PARTITION_COLUMN)),
            "last_write": write_id,
        }
        self.folder.write_line(
            f"{staging_dir}/{_METADATA_FILE}", json.dumps(new_metadata)
        )
        replaced_paths = (
            [*replaced_paths, _METADATA_FILE] if old_metadata else list(replaced_paths)
        )
        self.folder.write_line(
            _SWAP_FILE, json.dumps({"write": write_id, "outgoing": replaced_paths})
        )
        self._finish_swap()

    def _finish_swap(self) -> None:
        """Complete any pending swap. This lets the next reader recover from a crash between renames."""
        if not self.folder.exists(_SWAP_FILE):
            return
        folder = self.folder
        journal = json.loads(self.folder.read_line(_SWAP_FILE))
        staging_dir = f"{_STAGING_DIR}/{journal['write']}"
        archive_dir = f"{REPLACED_DIR}/{journal['write']}"
        for name in journal["outgoing"]:
            if not folder.exists(f"{archive_dir}/{name}"):
                folder.publish(name, f"{archive_dir}/{name}")
        for entry in folder.glob(f"{staging_dir}/{{[!_.]*,{_METADATA_FILE}}}"):
            partition_exists = folder.exists(entry.removeprefix(f"{staging_dir}/"))
            for name in (
                folder.glob(f"{literal_glob(entry)}/[!_.]*")
                if partition_exists
                else [entry]
            ):
                folder.publish(name, name.removeprefix(f"{staging_dir}/"))
        if folder.exists(staging_dir):
            folder.publish(staging_dir, f"{archive_dir}/{_STAGING_DIR}")
        folder.publish(_SWAP_FILE, f"{archive_dir}/{_SWAP_FILE}")


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as Parquet to a new folder, and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_glob(path))
