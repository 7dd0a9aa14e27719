"""Denormalized export as plain partitioned Parquet that any tool can read."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starforge.errors import IncompleteTableError
from starforge.operators.flatten import join_dimensions, join_dimensions_partitioned
from starforge.operators.pieces import Partitioner
from starforge.operators.skew import SALT_COLUMN, with_salt
from starforge.schemas import to_ddl, schema_of
from starforge.storage.fact_table import FactTable
from starforge.storage.paths import Folder, literal_glob

# Success marker, written last. Records the export's schema and source table versions.
STAMP_FILE = "_export.json"

# Up to this size, export time is dominated by opening files, which a rebalance would leave to a single task.
SMALL_FACT_BYTES = 4 * 1024 * 1024
# Larger fact tables use more salt buckets than cores so that hash partitioning distributes them evenly.
PIECES_PER_CORE = 4


class Export:
    """A gzip-compressed Parquet export at `parent / name`, partitioned by `partition_by`."""

    def __init__(
        self, parent: Folder, name: str, partition_by: Sequence[str] = ()
    ) -> None:
        self._parent = parent
        self._name = name
        self._partition_by = list(partition_by)
        self.folder = Folder(parent.spark, parent / name)

    def was_begun(self) -> bool:
        return self._parent.is_claimed(self._name)

    def made_from(self) -> dict[str, str | None] | None:
        """Return the source `versions` of the last write, or None if no write has completed."""
        return self._stamp()["versions"] if self.folder.exists(STAMP_FILE) else None

    def write(self, rows: DataFrame, versions: Mapping[str, str | None]) -> int:
        """Overwrite the entire export and return the number of rows written.

        Uses static partition overwrite regardless of the session config, so no stale partitions remain.
        """
        path = self._parent.claim(self._name)
        observation = Observation()
        observed_df = rows.observe(observation, F.count("*").alias("rows"))
        writer = observed_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(path, partitionBy=self._partition_by or None, compression="gzip")
        self.folder.write_line(
            STAMP_FILE, json.dumps({"schema": schema_of(rows), "versions": versions})
        )
        return observation.get["rows"]

    def read(self) -> DataFrame:
        """Read the export, restoring the original position and type of its partition columns."""
        if not self.folder.exists(STAMP_FILE):
            raise IncompleteTableError(
                f"there is no complete export at {self.folder.path}"
            )
        schema = self._stamp()["schema"]
        reader = self.folder.spark.read.schema(to_ddl(schema))
        return reader.parquet(literal_glob(self.folder.path)).select(*schema)

    def _stamp(self) -> dict:
        return json.loads(self.folder.read_line(STAMP_FILE))


def rows_to_export(fact_table: FactTable) -> DataFrame:
    """Denormalize the fact table and cluster it by export partition to avoid writing many small files.

    Small dimensions are broadcast and joined after the last shuffle, so their attributes are not
    sent over the network with every fact row. If the fact table needs a partitioned join, the large
    dimensions are joined after that shuffle too.
    """
    fact = fact_table.fact
    num_cores = fact_table.table.spark.sparkContext.defaultParallelism
    large_dims = {
        name: fact_table.dimensions[name].read()
        for name in fact_table.large_dimensions()
    }
    small_dims = {
        name: dim.read()
        for name, dim in fact_table.dimensions.items()
        if name not in large_dims
    }

    if large_dims and (partitioner := Partitioner.of(fact_table.read())):
        df = join_dimensions_partitioned(
            fact_table.read(), fact, large_dims, partitioner, fact.export_by
        )
    elif not fact.export_by:
        df = join_dimensions(fact_table.read(), fact, large_dims)
    elif fact_table.table.size_bytes() <= SMALL_FACT_BYTES:
        df = join_dimensions(fact_table.read(), fact, large_dims).repartition(
            num_cores, *fact.export_by
        )
    else:
        salted_df = with_salt(
            fact_table.read(), fact.export_by, num_cores * PIECES_PER_CORE
        )
        df = join_dimensions(salted_df, fact, large_dims).hint(
            "rebalance", *fact.export_by, SALT_COLUMN
        )
    return join_dimensions(df, fact, small_dims).select(fact.flat_columns)
