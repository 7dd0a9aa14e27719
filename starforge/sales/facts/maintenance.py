"""Delete and replace date slices of the order fact table, which is seeded from the database dump."""

from pyspark.sql import DataFrame, SparkSession

from starforge.functions.dates import timestamp_ntz_literal
from starforge.operators.calendar import calendar
from starforge.operators.slices import get_latest_slices
from starforge.runtime import new_work_dir_path
from starforge.sales.model import ORDER_LINES
from starforge.sales.tables import SNAPSHOT_TIME, SalesTables
from starforge.storage.sliced import SlicedTable

DATE = ORDER_LINES.slice_column
LOAD_TIME = ORDER_LINES.load_time_column


def fact_delete_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Delete only the dates that appear in the recorded runs, and return the remaining rows.

    Use this to remove dates that were loaded in error. Dates in between are unaffected, and a null
    date deletes the rows whose date is null.
    """
    tables = SalesTables(spark, folder)
    fact_table = _new_fact_table(spark)
    line_columns = ["product_id", "unit_price", "quantity", "discount"]
    fact_table.replace(
        tables.orders_with_lines().select(
            "order_id", DATE, "customer_id", *line_columns
        )
    )
    fact_table.delete(tables.fact_rows())
    return fact_table.read()


def fact_replace_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all recorded runs in one load, overwriting each delivered date from its latest run.

    Only the monthly partitions containing those dates are rewritten.
    """
    tables = SalesTables(spark, folder)
    fact_table = _new_fact_table(spark)
    snapshot = tables.silver_tables(ORDER_LINES.name)[ORDER_LINES.name]
    fact_table.replace(
        snapshot.withColumn(LOAD_TIME, timestamp_ntz_literal(SNAPSHOT_TIME))
    )
    backlog = tables.fact_rows().withColumnRenamed("run_at", LOAD_TIME)
    fact_table.replace(
        get_latest_slices(backlog.select(*snapshot.columns, LOAD_TIME), DATE, LOAD_TIME)
    )
    return fact_table.read()


def calendar_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Register the calendar view, with one row per day from the first order date to the last.

    Days without orders are included, so that reports can show them.
    """
    days = calendar(SalesTables(spark, folder).source("orders"), DATE)
    days.createOrReplaceTempView(ORDER_LINES.calendar)
    return spark.table(ORDER_LINES.calendar)


def _new_fact_table(spark: SparkSession) -> SlicedTable:
    return SlicedTable(
        spark, new_work_dir_path(spark, ORDER_LINES.name), DATE, ORDER_LINES.period
    )
