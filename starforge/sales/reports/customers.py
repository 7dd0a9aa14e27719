"""Customer reports. Customer IDs are compared exactly and need not exist in the customers table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import month_index
from starforge.functions.numbers import null_to_zero
from starforge.operators.ordering import with_quantile_scores
from starforge.runtime import checkpoint, new_work_dir_path
from starforge.sales.amounts import (
    customer_activity,
    decimal_revenue,
    last_order_date,
    sold_lines,
    with_category,
)
from starforge.sales.tables import SalesTables
from starforge.storage.table import save_table

SCORE_LEVELS = 5
# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each purchasing customer from 1 to 5 on recency, frequency and revenue; 5 is the top quintile.

    The scores segment customers for loyalty and win-back campaigns. Tied values get the same score.
    """
    customers = checkpoint(
        customer_activity(SalesTables(spark, folder), decimal_revenue())
    )
    measures = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "revenue_score": F.col("revenue"),
    }
    scored = with_quantile_scores(customers, measures, SCORE_LEVELS)
    return scored.withColumn("revenue", F.col("revenue").cast("double"))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly retention for customer cohorts, grouped by the month of their first order.

    Retention is the share of a cohort that orders in a given month, which makes newer and older cohorts
    comparable. Months with no active customers are included.
    """
    tables = SalesTables(spark, folder)
    join_keys = ["cohort_month", "months_since"]
    orders = tables.source("orders").dropna(subset=["customer_id", "order_date"])
    # The set holds calendar months, so it stays small even for the most active customer.
    customer_months = orders.groupBy("customer_id").agg(
        F.collect_set(F.trunc("order_date", "month")).alias("all")
    )
    activity = customer_months.select(
        F.array_min("all").alias("cohort_month"), F.explode("all").alias("month")
    )
    cohort_age = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    active_counts = checkpoint(activity.groupBy("cohort_month", cohort_age).count())

    max_cohort_age = month_index(last_order_date(tables)) - month_index("cohort_month")
    cohorts = active_counts.filter("months_since = 0").select(
        "cohort_month",
        F.explode(F.sequence(F.lit(0), max_cohort_age)).alias("months_since"),
        F.col("count").alias("cohort_size"),
    )
    return cohorts.join(active_counts, join_keys, "left").select(
        *cohorts.columns,
        null_to_zero("count").alias("active_customers"),
        (null_to_zero("count") / F.col("cohort_size")).alias("retention"),
    )


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each category's distinct customers per month, per year and for all time.

    A HyperLogLog sketch is stored per category and month. Longer periods merge those sketches, so a
    returning customer is counted once without rescanning the order lines.
    """
    tables = SalesTables(spark, folder)
    monthly_sketches = (
        with_category(
            sold_lines(tables).dropna(subset=["order_date", "customer_id"]), tables
        )
        .groupBy("category_id", F.trunc("order_date", "month").alias("month"))
        .agg(
            F.count("*").alias("line_count"),
            # Hash the ID first, because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("customer_id"), SKETCH_BITS).alias("buyers"),
        )
    )
    periods = F.array(
        F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        save_table(monthly_sketches, new_work_dir_path(spark, "buyer-sketches"))
        .withColumn("period", F.explode(periods))
        .groupBy("category_id", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customers"),
        )
    )
