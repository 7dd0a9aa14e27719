"""Reconcile the database dump with data from other feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.numbers import total
from starforge.operators.profiling import compare_tables
from starforge.operators.rows import union_all
from starforge.operators.slices import filter_to_batch_slices, get_latest_slices
from starforge.sales.model import CUSTOMERS, SOURCES
from starforge.sales.tables import SalesTables
from starforge.sources.pages import get_latest_records

RECONCILED_CONDITION = """
    added_orders = 0 AND removed_orders = 0
    AND source_rows = delivered_rows AND source_quantity = delivered_quantity
"""


def fact_source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each delivered date's latest run with the database on row count, quantity and orders.

    A date that isn't `balanced` either changed after the dump or lost rows in transit.
    """
    tables = SalesTables(spark, folder)
    sides = {
        "source": filter_to_batch_slices(
            tables.orders_with_lines(), tables.fact_rows(), "order_date"
        ),
        "delivered": get_latest_slices(tables.fact_rows(), "order_date", "run_at"),
    }
    combined = union_all(
        df.selectExpr(
            "order_date",
            "order_id",
            f"1 AS {side}_rows",
            f"quantity AS {side}_quantity",
        )
        for side, df in sides.items()
    )
    measures = [
        f"{side}_{measure}" for measure in ("rows", "quantity") for side in sides
    ]
    sum_exprs = [total(measure).alias(measure) for measure in measures]
    per_order = combined.groupBy("order_date", "order_id").agg(*sum_exprs)
    per_date = per_order.groupBy("order_date").agg(
        *sum_exprs,
        F.count_if(F.col("source_rows") == 0).alias("added_orders"),
        F.count_if(F.col("delivered_rows") == 0).alias("removed_orders"),
    )
    return per_date.withColumn("balanced", F.expr(RECONCILED_CONDITION))


def customer_source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each customer's latest service record with the database and report any mismatches.

    Both sources feed the same dimension, so mismatches become conflicting versions of a member. Values
    are compared exactly.
    """
    tables = SalesTables(spark, folder)
    sides = {
        "database": tables.source("customers"),
        "service": get_latest_records(
            tables.responses(), SOURCES["customers"], "customer_id"
        ),
    }
    return compare_tables(sides, CUSTOMERS.natural_key, sorted(CUSTOMERS.attributes))
