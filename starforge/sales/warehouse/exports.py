"""Reports on the denormalized export table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.numbers import total
from starforge.operators.flatten import summarize
from starforge.runtime import checkpoint
from starforge.sales.model import EMPLOYEES
from starforge.sales.tables import SalesTables


def export_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the flat table's first five rows, sorted by order and line, each with the table's `total_rows`.

    The preview is deterministic and serves as a quick sanity check on a load.
    """
    tables = SalesTables(spark, folder)
    line_columns = ["unit_price", "quantity", "discount"]
    order_by = ["order_id", "product_id", *line_columns]
    summary = summarize(
        tables.orders_with_lines().select(*order_by, "order_date", "customer_id")
    )
    # Name lookups preserve the row count, so only the preview rows need to be joined.
    enriched = preview = checkpoint(summary.report())
    for table, join_key, name_column in [
        ("customers", "customer_id", "company_name"),
        ("products", "product_id", "product_name"),
    ]:
        # Safe to broadcast: the preview has five rows, and each key maps to one name.
        lookup = (
            tables.source(table)
            .select(join_key, name_column)
            .join(F.broadcast(preview), join_key, "left_semi")
        )
        enriched = enriched.join(F.broadcast(lookup), join_key, "left")
    order_columns = ["order_id", "order_date", "company_name"]
    return enriched.select(
        "preview_no",
        "total_rows",
        *order_columns,
        "product_id",
        "product_name",
        *line_columns
    )


def report_partitions(export: DataFrame) -> DataFrame:
    """Return the row count, order count, total quantity and date range per employee partition."""
    return export.groupBy(EMPLOYEES.surrogate_key, "employee_id", "full_name").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("order_id").alias("order_count"),
        total("quantity").alias("quantity"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
