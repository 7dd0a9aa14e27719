"""Input tables for the sales jobs, each stored as `<name>.parquet` in a single folder."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.model import Dimension, JoinTree
from starforge.operators.rows import key_to_string, union_all
from starforge.operators.wide import denormalize, split_star
from starforge.sales.model import (
    DIMENSIONS,
    ORDER_LINES_JOIN,
    ORDER_LINES,
    SALES,
    SILVER_FACT_SCHEMA,
    SOURCES,
)
from starforge.schemas import Schema, to_ddl
from starforge.sources.databases import ParquetDatabase
from starforge.sources.layers import Layer
from starforge.sources.pages import RESPONSE_SCHEMA
from starforge.sources.recorded_runs import (
    RUN_ORDER,
    RecordedRun,
    split_runs,
    stack_runs,
)
from starforge.sources.stacked import StackedLayer
from starforge.storage.paths import literal_glob

DATABASE_PREFIX = "oltp_"
# Load time assigned to the database dump. It precedes all recorded runs.
SNAPSHOT_TIME = datetime(2025, 1, 1)

_RUN_COLUMNS = {
    "run_at": "timestamp_ntz",
    "file_path": "string",
    "modified_at": "timestamp_ntz",
}

# Attributes of all dimensions, in the column order used by member listings.
LISTED_ATTRIBUTES = (
    "company_name",
    "contact_name",
    "contact_title",
    "address",
    "phone",
    "fax",
    "city",
    "region",
    "postal_code",
    "country",
    "product_name",
    "discontinued",
    "category_name",
    "company_name_shipper",
    "phone_shipper",
    "first_name",
    "last_name",
    "full_name",
)


@dataclass(frozen=True)
class SalesTables:
    """Reads each input table with its declared schema."""

    spark: SparkSession
    folder: str

    def source(self, name: str) -> DataFrame:
        """Read a table from the database dump. The first column is the primary key, except in `order_details`."""
        return self._read(DATABASE_PREFIX + name, SOURCES[name])

    def sources(self) -> dict[str, DataFrame]:
        return {name: self.source(name) for name in SOURCES}

    def database(self) -> ParquetDatabase:
        return ParquetDatabase(self.spark, self.folder, DATABASE_PREFIX)

    def raw_layer(self) -> Layer:
        """Expose the unmodified database dump as a raw layer."""
        return Layer(self.spark, self.folder, name_prefix=DATABASE_PREFIX)

    def stacked_layer(self) -> StackedLayer:
        """Return a layer that unions the raw tables with the object store's `raw/` files."""
        return StackedLayer(self.raw_layer(), self.files(), "raw/")

    def silver_tables(self, *table_names: str) -> dict[str, DataFrame]:
        """Build the named silver tables (all by default) from the dump without writing them."""
        return split_star(self.sources(), SALES, SALES.joins.lookup_tables, table_names)

    def orders_with_lines(self) -> DataFrame:
        """Left join orders to their lines, keeping orders without lines and dropping orphan lines."""
        tree = JoinTree("orders", (ORDER_LINES_JOIN,))
        return denormalize({name: self.source(name) for name in tree.tables}, tree)

    def fact_rows(self) -> DataFrame:
        """Read the silver fact rows from the recorded runs."""
        return self._read("silver_fact_rows", SILVER_FACT_SCHEMA | _RUN_COLUMNS)

    def dimension_rows(self) -> DataFrame:
        """Read the silver rows of all dimensions from the recorded runs, tagged with `dim_name`."""
        schema = {"row_id": "bigint", "dim_name": "string"}
        for dimension in DIMENSIONS:
            schema |= SALES.silver_schema(dimension.name)
        return self._read("silver_dim_rows", schema | _RUN_COLUMNS)

    def deliveries(self, dimension: Dimension) -> DataFrame:
        """Read the recorded rows for one dimension."""
        members = self.dimension_rows().filter(F.col("dim_name") == dimension.name)
        return members.select(*SALES.silver_schema(dimension.name), *RUN_ORDER)

    def recorded_rows(self) -> DataFrame:
        """Union the fact and dimension rows, tagged with `table_name`."""
        return stack_runs(self.dimension_rows(), {ORDER_LINES.name: self.fact_rows()})

    def runs(self) -> list[RecordedRun]:
        return split_runs(self.recorded_rows())

    def existing_star(self) -> dict[str, DataFrame]:
        """Read the legacy warehouse's dimension and fact tables with their original surrogate keys."""
        dimension_rows, fact_rows = (
            self.spark.read.parquet(
                literal_glob(f"{self.folder}/gold_{kind}_rows.parquet")
            )
            for kind in ("dim", "fact")
        )
        tables = {ORDER_LINES.name: fact_rows}
        for dimension in DIMENSIONS:
            members = dimension_rows.filter(F.col("dim_name") == dimension.name)
            tables[dimension.name] = members.withColumnRenamed(
                "surrogate_key", dimension.surrogate_key
            )
        return tables

    def responses(self) -> DataFrame:
        """Read the recorded responses from the paginated customer API."""
        return self._read("api_pages", RESPONSE_SCHEMA)

    def files(self) -> DataFrame:
        """Read the object store inventory, including file contents."""
        schema = {
            "file_path": "string",
            "modified_at": "timestamp_ntz",
            "content": "binary",
        }
        return self._read("bucket_files", schema)

    def _read(self, name: str, schema: Schema) -> DataFrame:
        path = literal_glob(f"{self.folder}/{name}.parquet")
        return self.spark.read.schema(to_ddl(schema)).parquet(path)


def list_members(
    dimensions: Mapping[str, DataFrame], with_surrogates: bool = False
) -> DataFrame:
    """Union the six dimensions into one DataFrame keyed by `dim_name` and a string `natural_key`."""
    all_members = union_all(
        dimensions[dimension.name]
        .withColumnRenamed(dimension.surrogate_key, "surrogate_key")
        .withColumns(
            {
                "dim_name": F.lit(dimension.name),
                "natural_key": key_to_string(dimension.natural_key),
            }
        )
        for dimension in DIMENSIONS
    )
    surrogate_columns = ["surrogate_key"] if with_surrogates else []
    return all_members.select(
        "dim_name", *surrogate_columns, "natural_key", *LISTED_ATTRIBUTES
    )
