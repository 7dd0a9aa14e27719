"""Sales time series and subtotals. Windows run over daily or weekly aggregates, never order lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.numbers import null_to_zero, total
from starforge.operators.calendar import (
    DATE_COLUMN,
    calendar,
    date_range_subquery,
    expand_by_date,
)
from starforge.operators.joins import null_safe_join
from starforge.runtime import checkpoint, new_work_dir_path
from starforge.sales.amounts import (
    orders_with_totals,
    revenue,
    sold_lines,
    with_category,
)
from starforge.sales.tables import SalesTables
from starforge.storage.table import save_table


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Write a sales cube by year, category and destination country, with all subtotals.

    `rolled_up` is a grouping bitmask (year = 4, category = 2, country = 1) that distinguishes subtotals
    from nulls in the data. An order has one year and country, so pre-aggregating it to one row per
    category plus one for all categories avoids a distinct count of orders at every level.
    """
    tables = SalesTables(spark, folder)
    lines = with_category(tables.source("order_details"), tables)
    per_order = (
        lines.join(tables.source("categories"), "category_id", "left")
        .groupingSets(
            [["order_id", "category_name"], ["order_id"]], "order_id", "category_name"
        )
        .agg(
            F.grouping("category_name").alias("all_categories"),
            F.count("*").alias("line_count"),
            F.lit(1).alias("order_count"),
            F.sum("quantity").alias("quantity"),
            F.sum(revenue()).alias("revenue"),
        )
    )
    measures = ["line_count", "order_count", "quantity", "revenue"]
    sum_exprs = [total(name).alias(name) for name in measures]
    category_cols = ["all_categories", "category_name"]
    order_cols = ["year", "ship_country"]
    orders = tables.source("orders").withColumn("year", F.year("order_date"))
    base_totals = (
        per_order.join(orders, "order_id")
        .groupBy(*category_cols, *order_cols)
        .agg(*sum_exprs)
    )

    grouping_sets = [
        [*category_cols, *cols] for cols in (order_cols, ["year"], ["ship_country"], [])
    ]
    grouping_id = (
        F.grouping("year") * 4
        + F.col("all_categories") * 2
        + F.grouping("ship_country")
    )
    cube = base_totals.groupingSets(grouping_sets, *category_cols, *order_cols).agg(
        grouping_id.alias("rolled_up"), *sum_exprs
    )
    cube = cube.select("rolled_up", "year", "category_name", "ship_country", *measures)
    return save_table(cube, new_work_dir_path(spark, "sales-cube"))


def daily_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily revenue per category, with a 7-day moving average and a year-to-date total.

    Days without sales are filled with 0 so that gaps don't inflate the average. Unknown products are
    grouped into one category.
    """
    tables = SalesTables(spark, folder)
    key_cols = ["category_id", DATE_COLUMN]
    lines = with_category(sold_lines(tables), tables).withColumnRenamed(
        "order_date", DATE_COLUMN
    )
    sales = checkpoint(
        lines.dropna(subset=DATE_COLUMN)
        .groupBy(key_cols)
        .agg(F.sum(revenue()).alias("revenue"))
    )
    date_range = date_range_subquery(tables.source("orders"), "order_date")
    daily_sales = null_safe_join(
        expand_by_date(sales.select("category_id").distinct(), date_range),
        sales,
        key_cols,
        "left",
    )
    rolling_window = (
        Window.partitionBy("category_id").orderBy(DATE_COLUMN).rowsBetween(-6, 0)
    )
    ytd_window = Window.partitionBy("category_id", F.year(DATE_COLUMN)).orderBy(
        DATE_COLUMN
    )
    return daily_sales.withColumn("revenue", null_to_zero("revenue")).withColumns(
        {
            "average_7_days": F.avg("revenue").over(rolling_window),
            "year_to_date": F.sum("revenue").over(ytd_window),
        }
    )


def weekly_sales_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly orders and revenue, comparing revenue with the same week of the previous year.

    This controls for seasonality. Weeks start on Sunday and are split at year boundaries, so `days`
    identifies partial weeks.
    """
    orders = orders_with_totals(SalesTables(spark, folder), revenue=F.sum(revenue()))
    daily_sales = checkpoint(
        orders.groupBy(F.col("order_date").alias(DATE_COLUMN)).agg(
            F.count("*").alias("order_count"), F.sum("revenue").alias("revenue")
        )
    )
    weekly_sales = (
        calendar(daily_sales, DATE_COLUMN)
        .join(daily_sales, DATE_COLUMN, "left")
        .groupBy(*(F.col(name).cast("int").alias(name) for name in ("year", "week")))
        .agg(
            F.count("*").cast("int").alias("days"),
            total("order_count").alias("order_count"),
            total("revenue").alias("revenue"),
        )
    )
    # Use a range frame instead of lag: weeks 0 and 53 don't exist in every year.
    previous_year_window = (
        Window.partitionBy("week").orderBy("year").rangeBetween(-1, -1)
    )
    yoy_sales = weekly_sales.withColumn(
        "previous_revenue", F.max("revenue").over(previous_year_window)
    )
    return yoy_sales.withColumn("ratio", F.try_divide("revenue", "previous_revenue"))
