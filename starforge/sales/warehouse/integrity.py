"""Integrity checks for a loaded sales warehouse."""

from pyspark.sql import DataFrame, SparkSession

from starforge.operators.integrity import audit_star
from starforge.plans.gold import load_runs
from starforge.sales.model import ORDER_LINES
from starforge.sales.tables import SalesTables
from starforge.sales.warehouse.loads import new_warehouse


def star_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Load the recorded runs, then check key uniqueness and referential integrity.

    These checks are needed because Parquet does not enforce constraints.
    """
    warehouse = new_warehouse(spark)
    load_runs(SalesTables(spark, folder).runs(), warehouse, export=False)
    return audit_star(
        warehouse.read_fact(ORDER_LINES),
        ORDER_LINES,
        warehouse.read_dimensions(ORDER_LINES),
    )
