"""Forecast monthly demand per category using a linear trend with multiplicative seasonality."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.dates import month_index
from starforge.functions.numbers import null_to_zero
from starforge.runtime import checkpoint
from starforge.sales.amounts import sold_lines, with_category
from starforge.sales.tables import SalesTables

HOLDOUT_MONTHS = 6


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each category's demand for the last six months, training on the earlier months.

    The output includes the `actual` quantity and the training mean, `baseline`, for comparison with
    the `forecast`. Window functions run on aggregated data, with one row per category and month.
    """
    category_window = Window.partitionBy("category_id")
    month = month_index("month_start")
    is_training = month <= F.max(month).over(category_window) - HOLDOUT_MONTHS
    series = _monthly_quantities(SalesTables(spark, folder))
    series = series.withColumn("known", F.when(is_training, F.col("actual")))

    def mask_holdout(value: Column) -> Column:
        return F.when(F.isnotnull("known"), value)

    # Year-over-year differencing removes seasonality, which would bias the slope of a fitted line.
    series = series.withColumn(
        "growth",
        F.col("known") - F.lag("known", 12).over(category_window.orderBy(month)),
    )
    baseline = null_to_zero(F.avg("known").over(category_window))
    month_offset = null_to_zero(
        month - F.avg(mask_holdout(month)).over(category_window)
    )
    trend = (
        baseline
        + null_to_zero(F.avg("growth").over(category_window)) / 12 * month_offset
    )
    series = series.withColumns(
        {"baseline": baseline, "trend": F.greatest(trend, F.lit(0))}
    )

    seasonal_window = Window.partitionBy("category_id", F.month("month_start"))
    seasonal_factor = F.try_divide(
        F.sum("known").over(seasonal_window),
        F.sum(mask_holdout(F.col("trend"))).over(seasonal_window),
    )
    forecast = F.greatest(
        F.col("trend") * F.coalesce(seasonal_factor, F.lit(1)), F.lit(0)
    )
    holdout = series.withColumn("forecast", forecast).filter("known IS NULL")
    return holdout.select(
        "category_id", "month_start", "actual", "baseline", "forecast"
    )


def _monthly_quantities(tables: SalesTables) -> DataFrame:
    """Return monthly quantities per category with sales, zero-filled from the first order to the last."""
    keys = ["category_id", "month_start"]
    month_start = F.trunc("order_date", "month")
    lines = with_category(sold_lines(tables), tables).withColumn(
        "month_start", month_start
    )
    monthly_sales = checkpoint(
        lines.dropna(subset=keys).groupBy(keys).agg(F.sum("quantity").alias("actual"))
    )
    month_range = F.sequence(
        F.min(month_start), F.max(month_start), F.expr("INTERVAL 1 MONTH")
    )
    months = F.explode(tables.source("orders").agg(month_range).scalar())
    date_spine = (
        monthly_sales.select("category_id").distinct().withColumn("month_start", months)
    )
    return date_spine.join(monthly_sales, keys, "left").withColumn(
        "actual", null_to_zero("actual")
    )
