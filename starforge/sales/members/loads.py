"""The steps of a dimension load, each as a standalone job.

The dimension table is seeded from the database dump. Incoming members come from the recorded runs,
read as one batch and deduplicated to the latest row per natural key.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.model import Dimension
from starforge.operators.dimensions import (
    deduplicate_members,
    find_matched_members,
    get_max_surrogate_key,
    find_new_members,
    diff_tracked_attributes,
)
from starforge.operators.joins import null_safe_join
from starforge.runtime import new_work_dir_path
from starforge.sales.model import CUSTOMERS, PRODUCTS, SUPPLIERS
from starforge.sales.tables import SalesTables
from starforge.schemas import schema_of
from starforge.sources.recorded_runs import RUN_ORDER
from starforge.storage.dimension_table import DimensionTable

CUSTOMER_STAGING_VIEW = "stg_clientes"

DESTINATIONS = Dimension(
    "dim_destinations",
    natural_key=("ship_country", "ship_city", "ship_postal_code"),
    surrogate_key="destination_key",
)


def dimension_first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Create the customer dimension, with surrogate keys 1 to n ordered by customer ID.

    Key assignment is deterministic, regardless of how the input files are ordered or partitioned.
    """
    return _create_dimension_table(
        CUSTOMERS, SalesTables(spark, folder).source("customers")
    ).read()


def dimension_new_members(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the products missing from the dimension and return them with their surrogate keys.

    New keys start after the current maximum, so foreign keys in existing fact rows remain valid.
    """
    tables = SalesTables(spark, folder)
    dim_table = _create_dimension_table(PRODUCTS, tables.source("products"))
    max_key = get_max_surrogate_key(dim_table.read(), PRODUCTS)
    incoming = deduplicate_members(tables.deliveries(PRODUCTS), PRODUCTS, RUN_ORDER)
    dim_table.merge(find_new_members(incoming, dim_table.read(), PRODUCTS))
    inserted = dim_table.read().filter(F.col(PRODUCTS.surrogate_key) > max_key)
    return inserted.select(PRODUCTS.surrogate_key, *PRODUCTS.member_columns)


def dimension_changed_members(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the incoming customers that already exist, and list each change to a tracked attribute.

    Changes that aren't `applied` are only those to or from null, which the default update misses.
    """
    tables = SalesTables(spark, folder)
    existing = tables.source("customers")
    incoming = deduplicate_members(tables.deliveries(CUSTOMERS), CUSTOMERS, RUN_ORDER)
    find_matched_members(incoming, existing, CUSTOMERS).createOrReplaceTempView(
        CUSTOMER_STAGING_VIEW
    )
    return diff_tracked_attributes(
        spark.table(CUSTOMER_STAGING_VIEW), existing, CUSTOMERS
    )


def dimension_update_tracked(spark: SparkSession, folder: str) -> DataFrame:
    """Update changed suppliers (SCD Type 1) without inserting new ones, and return the full dimension.

    If any attribute changes from one non-null value to another, all attributes are overwritten. A
    change to or from null does not trigger an update on its own.
    """
    tables = SalesTables(spark, folder)
    dim_table = _create_dimension_table(SUPPLIERS, tables.source("suppliers"))
    dim_table.upsert(tables.deliveries(SUPPLIERS), RUN_ORDER, insert=False)
    return dim_table.read()


def dimension_upsert_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert customers with null-safe change detection, and return each member with its `action`.

    This applies changes the default update would miss, such as an added or removed fax number. The
    address isn't tracked, so it stays unchanged for existing customers.
    """
    tables = SalesTables(spark, folder)
    surrogate_key = CUSTOMERS.surrogate_key
    dim_table = _create_dimension_table(
        replace(CUSTOMERS, null_safe=True), tables.source("customers")
    )
    changes = dim_table.upsert(tables.deliveries(CUSTOMERS), RUN_ORDER)
    return (
        dim_table.read()
        .join(changes.actions(), surrogate_key, "left")
        .fillna({"action": "unchanged"})
    )


def dimension_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Build a destination dimension from the orders and look up each order's destination key.

    The composite natural key has three nullable columns, so the join is null-safe.
    """
    natural_key = DESTINATIONS.natural_key
    orders = (
        SalesTables(spark, folder).source("orders").select("order_id", *natural_key)
    )
    dim_table = _create_dimension_table(
        DESTINATIONS, deduplicate_members(orders, DESTINATIONS)
    )
    return null_safe_join(orders, dim_table.read(), natural_key, "left")


def _create_dimension_table(dimension: Dimension, members: DataFrame) -> DimensionTable:
    """Create a dimension table from `members`, which must be unique by natural key."""
    spark = members.sparkSession
    dim_table = DimensionTable(
        spark, new_work_dir_path(spark, dimension.name), dimension, schema_of(members)
    )
    dim_table.merge(members.select(dimension.member_columns))
    return dim_table
