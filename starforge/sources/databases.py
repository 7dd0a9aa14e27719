"""Source databases: table discovery and full-table extraction over parallel connections."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.parsing import INTEGER_TYPES
from starforge.runtime import checkpoint
from starforge.sources.key_ranges import KeyRange, balanced_ranges, ranges_between
from starforge.storage.paths import Folder, literal_glob
from starforge.storage.scratch import Materializer

# Catalog queries return each relation's schema, name, kind and owner, in that order.
POSTGRESQL_CATALOG = """
    SELECT CAST(space.nspname AS text) AS table_schema,
           CAST(relation.relname AS text) AS table_name,
           CASE relation.relkind WHEN 'r' THEN 'table' WHEN 'p' THEN 'partitioned table' END AS kind,
           CAST(pg_get_userbyid(relation.relowner) AS text) AS owner
    FROM pg_catalog.pg_class relation
    JOIN pg_catalog.pg_namespace space ON space.oid = relation.relnamespace
"""
DERBY_CATALOG = """
    SELECT s.schemaname AS table_schema,
           t.tablename AS table_name,
           CASE WHEN t.tabletype = 'T' THEN CAST('table' AS VARCHAR(20)) END AS kind,
           s.authorizationid AS owner
    FROM sys.systables t
    JOIN sys.sysschemas s ON s.schemaid = t.schemaid
"""

FETCH_SIZE = 10_000
BUCKETS_PER_CONNECTION = 32


class Database(Protocol):
    """Source database interface required by the ingest stage."""

    spark: SparkSession

    def table_names(self) -> Collection[str]: ...

    def read(self, table: str, *, keep: Materializer = checkpoint) -> DataFrame:
        """Read a full table with the same rows on every action. Mutable sources are materialized with `keep`."""


@dataclass(frozen=True)
class ParquetDatabase:
    """A database dump with one `<prefix><table>.parquet` file or folder per table."""

    spark: SparkSession
    path: str
    prefix: str = ""

    def table_names(self) -> list[str]:
        names = Folder(self.spark, self.path).glob(
            f"{literal_glob(self.prefix)}*.parquet"
        )
        return [
            name.removeprefix(self.prefix).removesuffix(".parquet") for name in names
        ]

    def read(self, table: str, *, keep: Materializer = checkpoint) -> DataFrame:
        """Read a table without materializing it, since the dump is immutable."""
        return self.spark.read.parquet(
            literal_glob(f"{self.path}/{self.prefix}{table}.parquet")
        )


@dataclass(frozen=True)
class JdbcDatabase:
    """Reads the tables that belong to `owner` in a JDBC database.

    The URL and `properties` may contain credentials, so both are excluded from `repr`. Connections do
    not share a transaction; for a consistent snapshot, read from a replica or while the source is idle.
    """

    spark: SparkSession
    url: str = field(repr=False)
    owner: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    catalog_query: str = field(default=POSTGRESQL_CATALOG, repr=False)
    connections: int = 8

    def catalog(self) -> DataFrame:
        """List the owner's regular and partitioned tables. The filter is pushed down to the database."""
        relations = self._query(self.catalog_query).toDF(
            "table_schema", "table_name", "kind", "owner"
        )
        return relations.filter(F.isnotnull("kind") & (F.col("owner") == self.owner))

    def table_names(self) -> list[str]:
        return [row.table_name for row in self.catalog().collect()]

    def row_count(self, table: str) -> int:
        return self._query(
            f"SELECT COUNT(*) AS n FROM {self._qualified(table)}"
        ).first()[0]

    def read(
        self,
        table: str,
        split_by: str | None = None,
        *,
        keep: Materializer = checkpoint,
    ) -> DataFrame:
        """Materialize a table in shared storage so that later steps do not query the database again.

        The read is partitioned on `split_by`, which should be indexed. It defaults to the first integer
        column, then the first string column. A table with neither is read over a single connection.
        """
        return keep(self.scan(table, split_by))

    def scan(self, table: str, split_by: str | None = None) -> DataFrame:
        """Like `read`, but every action on the result queries the database."""
        qualified_name = self._qualified(table)
        unpartitioned_df = self.spark.read.jdbc(
            self.url, qualified_name, properties=self._options()
        )
        integer_columns = [
            column
            for column, dtype in unpartitioned_df.dtypes
            if dtype in INTEGER_TYPES
        ]
        candidates = integer_columns + [
            column for column, dtype in unpartitioned_df.dtypes if dtype == "string"
        ]
        if split_by is not None and split_by not in candidates:
            raise ValueError(f"{table} has no integer or text column {split_by}")
        if not candidates or self.connections == 1:
            return unpartitioned_df
        split_column = split_by or candidates[0]
        if split_column in integer_columns:
            key = _quote_identifier(split_column)
            ranges = self._integer_ranges(qualified_name, key)
        else:
            key = self._comparable(_quote_identifier(split_column))
            ranges = self._text_ranges(qualified_name, key)
        subkeys = [
            _quote_identifier(name) for name in integer_columns if name != split_column
        ]
        subkeys += [
            f"LENGTH({_quote_identifier(name)})"
            for name in candidates
            if name != split_column and not subkeys
        ]
        predicates = [
            predicate
            for key_range in ranges
            for predicate in key_range.predicates(key, subkeys)
        ]
        return self.spark.read.jdbc(
            self.url, qualified_name, predicates=predicates, properties=self._options()
        ).coalesce(self.connections)

    def _integer_ranges(self, table: str, key: str) -> list[KeyRange]:
        """Query a coarse histogram of the key and split it into balanced ranges."""
        min_key, max_key = self._query(
            f"SELECT MIN({key}) AS a, MAX({key}) AS b FROM {table}"
        ).first()
        bucket_width = ((max_key or 0) - (min_key or 0)) // (
            self.connections * BUCKETS_PER_CONNECTION
        ) + 1
        buckets_sql = (
            f"SELECT {key} AS k, {key} / {bucket_width} AS bucket FROM {table}"
        )
        histogram = self._query(
            f"SELECT MIN(k) AS k, COUNT(*) AS n FROM ({buckets_sql}) b GROUP BY bucket"
        )
        return balanced_ranges(dict(histogram.collect()), self.connections)

    def _text_ranges(self, table: str, key: str) -> list[KeyRange]:
        """Use every n-th key as a range boundary, sorting in the database to respect its collation."""
        (count,) = self._query(f"SELECT COUNT({key}) AS n FROM {table}").first()
        ordered_sql = (
            f"SELECT {key} AS k FROM {table} WHERE {key} IS NOT NULL ORDER BY k"
        )
        numbered_sql = f"SELECT k, ROW_NUMBER() OVER () AS n FROM ({ordered_sql}) o"
        bounds = self._query(
            f"SELECT n, k FROM ({numbered_sql}) r WHERE MOD(n, {count // self.connections + 1}) = 0"
        )
        return ranges_between([bound for _, bound in sorted(bounds.collect())])

    def _comparable(self, expr: str) -> str:
        """Cast to VARCHAR so Derby can compare long text. On other databases the cast would prevent index use."""
        return (
            f"CAST({expr} AS VARCHAR(200))"
            if self.url.startswith("jdbc:derby:")
            else expr
        )

    def _qualified(self, table: str) -> str:
        matches = self.catalog().filter(F.col("table_name") == table).collect()
        if len(matches) != 1:
            raise LookupError(
                f"{self.owner} owns {len(matches)} tables named {table}, not one"
            )
        return (
            f"{_quote_identifier(matches[0].table_schema)}.{_quote_identifier(table)}"
        )

    def _query(self, sql: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, f"({sql}) q", properties=self._options())

    def _options(self) -> dict[str, str]:
        return {"fetchsize": str(FETCH_SIZE), **self.properties}


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
