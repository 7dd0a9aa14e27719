"""Snapshots of the sales database."""

from pyspark.sql import DataFrame, SparkSession

from starforge.plans.ingest import land_rows, snapshot_database
from starforge.runtime import new_work_dir_path
from starforge.sales.model import ALLOWED_TABLES
from starforge.sales.tables import SalesTables
from starforge.sources.delimited import LATIN1
from starforge.sources.layers import Layer


def ingest_database_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each allowed table as a Latin-1 snapshot and return the status per table.

    A table that is missing, empty or not encodable as Latin-1 keeps its previous snapshot and doesn't
    block the others.
    """
    raw_layer = Layer(spark, new_work_dir_path(spark, "raw"), LATIN1)
    return snapshot_database(
        SalesTables(spark, folder).database(), ALLOWED_TABLES, raw_layer
    )


def csv_latin1_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the orders as a Latin-1 snapshot and read them back as the next stage would.

    Values round-trip unchanged, except that empty strings become null. Orders with text that cannot
    be encoded as Latin-1 are quarantined.
    """
    raw_layer = Layer(spark, new_work_dir_path(spark, "raw"), LATIN1)
    return land_rows(
        SalesTables(spark, folder).source("orders"), "orders", raw_layer
    ).landed
