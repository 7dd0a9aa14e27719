"""Audit how the recorded runs affect the order fact table."""

from pyspark.sql import DataFrame, SparkSession

from starforge.operators.history import lookup_as_of
from starforge.operators.load_audit import (
    reconcile_slice_counts,
    build_slice_change_feed,
    find_slices_to_reload,
    with_missing_dimensions,
)
from starforge.runtime import new_work_dir_path
from starforge.sales.model import DIMENSIONS, ORDER_LINES, PRODUCTS, SILVER_FACT_SCHEMA
from starforge.sales.tables import SalesTables
from starforge.sources.recorded_runs import RUN_ORDER
from starforge.storage.table import save_table

# Columns that identify an order line across runs. Stock is excluded because it changes with every run.
LINE_KEY_COLUMNS = (
    "order_id",
    "product_id",
    "shipped_date",
    "unit_price",
    "quantity",
    "discount",
)


def fact_lookup_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the fact rows that fail a dimension lookup, listing the dimensions with no match.

    These rows would otherwise be silently missing from reports. A row is still rejected if its
    dimension member arrives in a later run.
    """
    rejects = _rows_with_missing_dimensions(SalesTables(spark, folder)).filter(
        "missing_dimensions <> ''"
    )
    return save_table(
        rejects.drop("members_known_now"), new_work_dir_path(spark, "rejects")
    )


def fact_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the received, rejected, deleted, inserted and remaining rows per run and order date.

    The counts reconcile every change in a date's row count. If all of a run's rows for a date are
    rejected, the existing rows for that date are not deleted.
    """
    return reconcile_slice_counts(
        _rows_with_missing_dimensions(SalesTables(spark, folder)),
        "order_date",
        "run_at",
    )


def fact_dates_to_resend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order dates that would gain rows on reload because late-arriving members now exist.

    Rejected rows aren't retried, so they are missing from the fact table until their whole date is resent.
    """
    return find_slices_to_reload(
        _rows_with_missing_dimensions(SalesTables(spark, folder)),
        "order_date",
        "run_at",
    )


def fact_run_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order lines that each run added to or removed from a previously delivered date.

    Each date arrives as a full snapshot; this derives a change feed for incremental consumers. A
    corrected line appears as one removal and one addition.
    """
    return build_slice_change_feed(
        SalesTables(spark, folder).fact_rows(), "order_date", "run_at", LINE_KEY_COLUMNS
    )


def fact_as_of_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivered fact row with its product's name and status, both as of load time and now.

    The dimension keeps only the latest values, so this point-in-time lookup shows how a report looked
    before a product was renamed or discontinued. Both are null for rows without a product.
    """
    tables = SalesTables(spark, folder)
    fact_rows = tables.fact_rows().select(
        "run_at", "order_id", "order_date", "product_id", "quantity"
    )
    enriched = lookup_as_of(
        fact_rows, tables.deliveries(PRODUCTS), PRODUCTS, *RUN_ORDER
    )
    return enriched.withColumnsRenamed(
        {"product_name_then": "name_then", "product_name_now": "name_now"}
    )


def _rows_with_missing_dimensions(tables: SalesTables) -> DataFrame:
    fact_rows = tables.fact_rows().select("run_at", *SILVER_FACT_SCHEMA)
    deliveries = {
        dimension.name: tables.deliveries(dimension) for dimension in DIMENSIONS
    }
    return with_missing_dimensions(fact_rows, ORDER_LINES, deliveries, "run_at")
