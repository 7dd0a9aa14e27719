"""Migration and maintenance jobs for the legacy sales warehouse built by another system."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starforge.model import ColumnMatrix, Link, StarModel
from starforge.plans.gold import load_runs
from starforge.plans.maintenance import backfill_model, merge_twins, take_over_warehouse
from starforge.plans.progress import LOG
from starforge.sales.model import (
    DIMENSIONS,
    COLUMN_MATRIX,
    ORDER_LINES,
    PRODUCTS,
    SALES,
)
from starforge.sales.tables import SalesTables
from starforge.sales.warehouse.loads import new_warehouse
from starforge.storage.warehouse import Warehouse


def warehouse_takeover(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the existing warehouse, load the recorded runs and return the flat export.

    Existing surrogate keys and gaps are preserved, so reports that reference the keys stay valid.
    New members get keys above the current maximum.
    """
    tables = SalesTables(spark, folder)
    warehouse = new_warehouse(spark)
    take_over_warehouse(tables.existing_star(), warehouse)
    load_runs(tables.runs(), warehouse, export=False)
    warehouse.publish_calendar(ORDER_LINES)
    warehouse.refresh_export(ORDER_LINES)
    return warehouse.read_export(ORDER_LINES)


def warehouse_duplicate_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate dimension members by natural key and return the fact table with fan-out rows removed.

    Lookups against duplicate members stored each order line once per match, which inflated totals.
    """
    warehouse = _import_existing_warehouse(SalesTables(spark, folder))
    result = merge_twins(warehouse)
    LOG.info(
        "merged members: %s; removed rows: %s",
        result.merged_members,
        result.removed_rows,
    )
    return warehouse.read_fact(ORDER_LINES)


def warehouse_model_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill required date, destination country and pack size for all history, and return the flat export.

    A full reload would also add them, but would overwrite load times and any later corrections.
    """
    tables = SalesTables(spark, folder)
    model = _model_with_delivery_details()
    warehouse, added = backfill_model(
        model, _import_existing_warehouse(tables), tables.sources()
    )
    (fact,) = model.facts
    return warehouse.read_export(fact).select(
        *ORDER_LINES.flat_columns, *added[fact.name], *added[PRODUCTS.name]
    )


def _import_existing_warehouse(tables: SalesTables) -> Warehouse:
    warehouse = new_warehouse(tables.spark)
    warehouse.adopt(tables.existing_star(), allow_twins=True)
    return warehouse


def _model_with_delivery_details() -> StarModel:
    order_columns = ("required_date", "ship_country")
    pack_size = "quantity_per_unit"
    products = replace(PRODUCTS, attributes=(*PRODUCTS.attributes, pack_size))
    dimensions = tuple(
        products if dimension is PRODUCTS else dimension for dimension in DIMENSIONS
    )
    fact = replace(
        ORDER_LINES,
        links=tuple(map(Link, dimensions)),
        carried=(*ORDER_LINES.carried, *order_columns),
    )
    added = ColumnMatrix.of(
        *((name, None, fact.name) for name in order_columns),
        (pack_size, None, products.name)
    )
    return replace(
        SALES,
        matrix=ColumnMatrix(COLUMN_MATRIX.rows + added.rows),
        dimensions=dimensions,
        facts=(fact,),
    )
