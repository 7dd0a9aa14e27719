"""Streaming jobs for the gold layer."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.numbers import total
from starforge.operators.rows import union_all
from starforge.runtime import new_work_dir_path
from starforge.sales.amounts import revenue
from starforge.sales.model import CUSTOMERS, ORDER_LINES, SALES, SILVER_FACT_SCHEMA
from starforge.sales.tables import SalesTables
from starforge.schemas import schema_of
from starforge.sources.recorded_runs import RUN_ORDER
from starforge.storage.sliced import SlicedTable
from starforge.storage.warehouse import Warehouse
from starforge.streaming.dimensions import UnorderedDimension
from starforge.streaming.replay import replay
from starforge.streaming.runner import StreamRun
from starforge.streaming.slices import (
    LatestSliceTable,
    maintain_slices,
    maintain_totals,
)
from starforge.streaming.star import refresh_star, publish_runs

DATE = ORDER_LINES.slice_column
LOAD_TIME = ORDER_LINES.load_time_column
SALES_GRAIN = (DATE, "category_id", "run_at")


def stream_star_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the recorded runs into a new warehouse and return its flattened fact table.

    The stream stops after the first half of the runs and resumes from its checkpoint. The resulting
    star schema matches the gold stage's output, including surrogate keys.
    """
    work_dir = new_work_dir_path(spark, "star")
    warehouse = Warehouse(spark, SALES, f"{work_dir}/gold")
    input_dir = f"{work_dir}/inbox"
    runs = SalesTables(spark, folder).runs()
    midpoint = len(runs) // 2
    for run_batch in filter(None, [runs[:midpoint], runs[midpoint:]]):
        publish_runs(union_all(run.rows for run in run_batch), input_dir)
        refresh_star(
            input_dir, warehouse, StreamRun(f"{work_dir}/checkpoint")
        ).awaitTermination()
    return warehouse.read_flat(ORDER_LINES)


def stream_fact_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the latest run per date in the fact table, regardless of batching or arrival order.

    Unlike a batch load, this does not need all of a date's rows at once. Further rows from the same
    run are appended, and rows from older runs are ignored.
    """
    work_dir = new_work_dir_path(spark, "fact-slices")
    rows = SalesTables(spark, folder).fact_rows().withColumnRenamed("run_at", LOAD_TIME)
    fact = LatestSliceTable(spark, f"{work_dir}/fact", DATE, LOAD_TIME)
    replay(
        [rows.select(*SILVER_FACT_SCHEMA, LOAD_TIME)],
        partial(maintain_slices, slices=fact),
        work_dir,
    )
    return fact.table.read()


def stream_dimension_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert out-of-order rows into the customer dimension, keeping surrogate keys stable.

    Tracked attributes come from a customer's latest row and the address from the earliest run,
    regardless of arrival order.
    """
    work_dir = new_work_dir_path(spark, "customers")
    rows = SalesTables(spark, folder).deliveries(CUSTOMERS)
    path = f"{work_dir}/{CUSTOMERS.name}"
    customers = UnorderedDimension(spark, path, CUSTOMERS, schema_of(rows), *RUN_ORDER)
    replay([rows], customers.maintain, work_dir)
    return customers.read()


def stream_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain sales totals by date and category, replacing a date's totals when it is redelivered.

    This lets dashboards update without waiting for a batch load. An order whose lines span several
    micro-batches is counted once.
    """
    work_dir = new_work_dir_path(spark, "daily-sales")
    line_columns = ["order_id", "unit_price", "quantity", "discount"]
    rows = SalesTables(spark, folder).fact_rows().select(*SALES_GRAIN, *line_columns)
    totals = SlicedTable(spark, f"{work_dir}/totals", DATE, period="year")
    job = partial(
        maintain_totals,
        partials=LatestSliceTable(spark, f"{work_dir}/per-order", DATE, "run_at"),
        totals=totals,
        condense=_aggregate_order_sales,
        finish=_aggregate_daily_sales,
    )
    replay([rows], job, work_dir)
    return totals.read()


def _aggregate_order_sales(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*SALES_GRAIN, "order_id").agg(
        F.count("*").alias("row_count"),
        F.sum("quantity").alias("quantity"),
        F.sum(revenue()).alias("revenue"),
    )


def _aggregate_daily_sales(per_order: DataFrame) -> DataFrame:
    return per_order.groupBy(*SALES_GRAIN).agg(
        F.sum("row_count").alias("row_count"),
        F.count_distinct("order_id").alias("order_count"),
        total("quantity").alias("quantity"),
        total("revenue").alias("revenue"),
    )
