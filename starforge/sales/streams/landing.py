"""Streaming jobs for the raw and silver layers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.runtime import new_work_dir_path
from starforge.sales.model import SILVER_FACT_SCHEMA, SOURCES
from starforge.sales.tables import SalesTables
from starforge.schemas import to_ddl
from starforge.sources.delimited import LATIN1
from starforge.sources.files import filter_by_prefix
from starforge.storage.table import StoredTable
from starforge.storage.upsert import BucketSpec
from starforge.streaming.ingest import append_files, keep_latest_records
from starforge.streaming.parent_child import ParentChildJoin
from starforge.streaming.replay import replay

# Order IDs increase over time, so each micro-batch touches only a few buckets.
ORDER_BUCKETS = BucketSpec("order_id", count=65_536, width=1_000_000)


def stream_raw_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Append external order-line files to a typed table as they arrive, exactly once per file.

    Invalid records are quarantined instead of failing the stream.
    """
    work_dir = new_work_dir_path(spark, "line-files")
    schema = SOURCES["order_details"]
    lines_path = f"{work_dir}/lines"
    quarantine_path = f"{work_dir}/quarantine"
    job = partial(
        append_files,
        schema=schema,
        dialect=LATIN1,
        table=lines_path,
        quarantine=quarantine_path,
    )
    replay(
        [filter_by_prefix(SalesTables(spark, folder).files(), "raw/order_details")],
        job,
        work_dir,
    )
    return spark.read.schema(to_ddl({"file_path": "string", **schema})).parquet(
        lines_path
    )


def stream_api_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each customer's latest record and occurrence count from API responses.

    Responses may arrive out of order. A late record is counted but does not overwrite a newer one.
    """
    work_dir = new_work_dir_path(spark, "service-customers")
    customers = StoredTable(spark, f"{work_dir}/customers")
    buckets = BucketSpec("customer_id")
    job = partial(
        keep_latest_records,
        schema=SOURCES["customers"],
        table=customers,
        buckets=buckets,
    )
    replay([SalesTables(spark, folder).responses()], job, work_dir)
    return customers.read()


def stream_order_line_join(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver fact table by joining the order and order-line streams, in any arrival order.

    Lines are buffered with no timeout until their order arrives. An order appears without line
    details until its first line arrives.
    """
    tables = SalesTables(spark, folder)
    work_dir = new_work_dir_path(spark, "order-lines")
    products = tables.source("products").drop("unit_price")
    shippers = tables.source("shippers").select("shipper_id")

    def build_fact_rows(df: DataFrame) -> DataFrame:
        with_shippers = df.join(
            shippers, F.col("ship_via") == F.col("shipper_id"), "left"
        )
        return with_shippers.join(products, "product_id", "left").select(
            *SILVER_FACT_SCHEMA
        )

    order_columns = [name for name in SOURCES["orders"] if name in SILVER_FACT_SCHEMA]
    orders = tables.source("orders").select(*order_columns, "ship_via")
    fact = ParentChildJoin(spark, f"{work_dir}/fact", ORDER_BUCKETS, build_fact_rows)
    replay([orders, tables.source("order_details")], fact.maintain, work_dir)
    return fact.read()
