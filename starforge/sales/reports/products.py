"""Product and inventory reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.conditions import first_matching_label
from starforge.functions.numbers import null_to_zero, total
from starforge.operators.ordering import compute_running_sums
from starforge.sales.amounts import decimal_revenue, last_order_date, sold_lines
from starforge.sales.tables import SalesTables

TOP_N = 5
# A product gets the first class whose threshold exceeds the revenue share (%) of all higher-ranked products.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95, "C": 100}
RECENT_DAYS = 90


def top_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five products by revenue for each category and year.

    Spark applies the limit in each task before the shuffle, so no single task ranks all of a large category.
    """
    tables = SalesTables(spark, folder)
    sales = (
        sold_lines(tables)
        .filter("order_date IS NOT NULL")
        .groupBy(F.year("order_date").alias("year"), "product_id")
        .agg(
            total("quantity").alias("quantity"),
            F.sum(decimal_revenue()).alias("revenue"),
        )
        .join(tables.source("products"), "product_id")
    )
    rank_window = Window.partitionBy("year", "category_id").orderBy(
        F.desc("revenue"), "product_id"
    )
    top_products = sales.withColumn("place", F.row_number().over(rank_window)).filter(
        f"place <= {TOP_N}"
    )
    product_cols = [
        "product_id",
        "product_name",
        "quantity",
        F.col("revenue").cast("double"),
    ]
    return top_products.select("year", "category_id", "place", *product_cols)


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products by revenue and classify them as A, B or C by cumulative revenue share.

    Class A covers the first 80% of revenue and needs the tightest inventory control; B covers the next 15%.
    """
    lines = sold_lines(SalesTables(spark, folder)).filter("product_id IS NOT NULL")
    product_revenue = lines.groupBy("product_id").agg(
        F.sum(decimal_revenue()).alias("revenue")
    )
    ranked, totals = compute_running_sums(
        product_revenue.filter("revenue > 0"),
        order=[F.desc("revenue"), F.asc("product_id")],
        values={"place": F.lit(1), "upto": F.col("revenue")},
    )
    preceding_revenue = F.col("upto") - F.col("revenue")
    class_conditions = {
        name: preceding_revenue * 100 < totals["upto"] * threshold
        for name, threshold in ABC_CLASS_THRESHOLDS.items()
    }
    return ranked.select(
        "product_id",
        F.col("revenue").cast("double"),
        "place",
        (F.col("upto").cast("double") / float(totals["upto"])).alias("running_share"),
        first_matching_label(class_conditions).alias("abc_class"),
    )


def product_stock_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's days of cover from the last 90 days of sales, with a reorder flag.

    Units on order count as available. Discontinued products are never flagged for reorder.
    """
    tables = SalesTables(spark, folder)
    recent_lines = sold_lines(tables).filter(
        F.col("order_date") > last_order_date(tables) - RECENT_DAYS
    )
    sales = recent_lines.groupBy("product_id").agg(F.sum("quantity").alias("sold"))
    units_sold = null_to_zero("sold")
    units_available = null_to_zero("units_in_stock") + null_to_zero("units_on_order")
    needs_reorder = (F.col("discontinued") == 0) & (
        units_available <= F.col("reorder_level")
    )
    return (
        tables.source("products")
        .join(sales, "product_id", "left")
        .select(
            "product_id",
            "supplier_id",
            units_sold.alias("sold_90_days"),
            units_available.alias("available"),
            F.when(
                units_sold > 0, units_available * float(RECENT_DAYS) / units_sold
            ).alias("days_of_cover"),
            F.coalesce(needs_reorder, F.lit(False)).alias("needs_reorder"),
        )
    )


def supplier_stock_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return stock per supplier and run, with the change since the supplier's previous run.

    Stock repeats on every order line of a product, so it is deduplicated per product before summing.
    """
    stock_cols = ["units_in_stock", "units_on_order"]
    supplier_stock = (
        SalesTables(spark, folder)
        .fact_rows()
        .filter("product_id IS NOT NULL")
        .groupBy("run_at", "supplier_id", "product_id")
        .agg(*(F.max(name).alias(name) for name in stock_cols))
        .groupBy("run_at", "supplier_id")
        .agg(
            F.count("*").alias("product_count"),
            *(total(name).alias(name) for name in stock_cols),
        )
    )
    previous_stock = F.lag("units_in_stock").over(
        Window.partitionBy("supplier_id").orderBy("run_at")
    )
    return supplier_stock.withColumn(
        "stock_change", F.col("units_in_stock") - previous_stock
    )
