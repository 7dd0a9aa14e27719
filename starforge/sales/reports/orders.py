"""Reports at order grain, where freight and late shipments are counted once per order."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.numbers import null_to_zero, total
from starforge.operators.calendar import (
    DATE_COLUMN,
    date_range_subquery,
    expand_by_date,
)
from starforge.operators.joins import null_safe_join
from starforge.runtime import new_work_dir_path
from starforge.sales.amounts import orders_with_totals, revenue
from starforge.sales.tables import SalesTables
from starforge.storage.table import save_table

VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def order_header_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write one row per order with its line totals, so that freight is additive.

    The order line fact repeats freight on every line, so summing it there overcounts.
    """
    totals = {
        "line_count": F.count("*"),
        "product_count": F.count_distinct("product_id"),
        "quantity": F.sum("quantity"),
        "revenue": F.sum(revenue()),
    }
    headers = orders_with_totals(SalesTables(spark, folder), **totals).select(
        "order_id",
        "customer_id",
        "employee_id",
        "order_date",
        "freight",
        *totals,
        (F.col("revenue") + null_to_zero("freight")).alias("order_total"),
        F.datediff("shipped_date", "order_date").alias("days_to_ship"),
    )
    return save_table(headers, new_work_dir_path(spark, "order-headers"))


def shipper_service_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Compute freight, late orders, and the exact median and p90 days to ship per shipper and month.

    Orders are pre-aggregated by days to ship, so the percentiles come from a small histogram
    regardless of a shipper's order volume.
    """
    tables = SalesTables(spark, folder)
    group_cols = ["shipper_id", "month_start", "company_name_shipper"]
    shippers = tables.source("shippers").withColumnRenamed(
        "company_name", "company_name_shipper"
    )
    histogram = (
        tables.source("orders")
        .join(shippers, F.col("ship_via") == F.col("shipper_id"), "left")
        .withColumn("month_start", F.trunc("order_date", "month"))
        .groupBy(*group_cols, F.datediff("shipped_date", "order_date").alias("days"))
        .agg(
            F.count("*").alias("order_count"),
            F.sum("freight").alias("freight"),
            F.count("shipped_date").alias("shipped_orders"),
            F.count_if(F.col("shipped_date") > F.col("required_date")).alias(
                "late_orders"
            ),
        )
    )
    sample_count = F.sum(F.when(F.isnotnull("days"), F.col("order_count")))
    window = Window.partitionBy(group_cols)
    cumulative_counts = histogram.withColumns(
        {
            "as_fast": sample_count.over(window.orderBy("days")),
            "timed": sample_count.over(window),
        }
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("as_fast") * 100 >= F.col("timed") * percent, F.col("days"))
        )

    measures = ["order_count", "freight", "shipped_orders", "late_orders"]
    return cumulative_counts.groupBy(group_cols).agg(
        *(total(name).alias(name) for name in measures),
        compute_percentile(50).alias("median_days"),
        compute_percentile(90).alias("p90_days"),
    )


def open_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Write a daily snapshot of open (placed but not shipped) and overdue orders per shipper.

    Each order emits deltas as it enters and leaves the backlog. Running sums over those deltas
    give the daily balance without exploding an order into one row per open day.
    """
    tables = SalesTables(spark, folder)
    orders = tables.source("orders")
    measures = ["open_orders", "open_quantity", "overdue_orders"]
    deltas = _backlog_changes(orders_with_totals(tables, quantity=F.sum("quantity")))
    daily_deltas = deltas.groupBy("ship_via", DATE_COLUMN).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    date_spine = expand_by_date(
        orders.select("ship_via").distinct(), date_range_subquery(orders, "order_date")
    )
    running_window = Window.partitionBy("ship_via").orderBy(DATE_COLUMN)
    backlog = null_safe_join(
        date_spine, daily_deltas, ["ship_via", DATE_COLUMN], "left"
    ).withColumns(
        {name: null_to_zero(F.sum(name).over(running_window)) for name in measures}
    )
    return save_table(backlog, new_work_dir_path(spark, "backlog"))


def _backlog_changes(orders: DataFrame) -> DataFrame:
    """Return opened, overdue and shipped deltas per order that enters the backlog. Dates may be null."""

    def keep_if_before_shipment(event_date: Column) -> Column:
        return F.when(
            F.isnull("shipped_date") | (event_date < F.col("shipped_date")), event_date
        )

    def build_delta(
        event_date: Column, open_delta: int, overdue_delta: Column
    ) -> Column:
        return F.struct(
            event_date.alias(DATE_COLUMN),
            F.lit(open_delta).alias("open_orders"),
            (F.col("quantity") * open_delta).alias("open_quantity"),
            overdue_delta.alias("overdue_orders"),
        )

    open_date = keep_if_before_shipment(F.col("order_date"))
    first_late_date = F.greatest("order_date", F.date_add("required_date", 1))
    overdue_date = keep_if_before_shipment(
        F.when(F.isnotnull("required_date"), first_late_date)
    )
    deltas = F.array(
        build_delta(open_date, 1, F.lit(0)),
        build_delta(overdue_date, 0, F.lit(1)),
        build_delta(F.col("shipped_date"), -1, -overdue_date.isNotNull().cast("int")),
    )
    return orders.filter(open_date.isNotNull()).select("ship_via", F.inline(deltas))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate order value quantiles per destination country and year using compact sketches.

    Quantiles describe a market better than the mean, which is sensitive to outliers. An order without
    lines has a value of 0.
    """
    orders = orders_with_totals(SalesTables(spark, folder), value=F.sum(revenue()))
    quantiles = F.percentile_approx(
        "value", list(VALUE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return orders.groupBy("ship_country", F.year("order_date").alias("year")).agg(
        F.count("*").alias("order_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(VALUE_QUANTILES)),
    )
