"""Employee sales reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.dates import month_index
from starforge.functions.numbers import null_to_zero
from starforge.operators.dimensions import with_derived_attributes
from starforge.operators.graph import roll_up_hierarchy
from starforge.runtime import checkpoint
from starforge.sales.amounts import decimal_revenue, orders_with_totals, revenue
from starforge.sales.model import EMPLOYEES
from starforge.sales.tables import SalesTables


def employee_quarter_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank employees by revenue in each quarter, with their revenue share and previous quarter's rank.

    Ties get the same rank. Window functions run over one aggregated row per employee and quarter.
    """
    tables = SalesTables(spark, folder)
    names = with_derived_attributes(tables.source("employees"), EMPLOYEES).select(
        "employee_id", "full_name"
    )
    sales = (
        orders_with_totals(tables, revenue=F.sum(decimal_revenue()))
        .dropna(subset=["order_date", "employee_id"])
        .groupBy(F.trunc("order_date", "quarter").alias("quarter_start"), "employee_id")
        .agg(F.count("*").alias("order_count"), F.sum("revenue").alias("revenue"))
        .join(names, "employee_id", "left")
    )
    quarter_window = Window.partitionBy("quarter_start")
    revenue_col = F.col("revenue").cast("double")
    ranking_exprs = {
        "place": F.rank().over(quarter_window.orderBy(F.desc("revenue"))),
        "share": F.try_divide(
            revenue_col, F.sum("revenue").over(quarter_window).cast("double")
        ),
    }
    # Use a range frame instead of lag: an employee may have no orders in the previous quarter.
    employee_window = Window.partitionBy("employee_id").orderBy(
        month_index("quarter_start")
    )
    return sales.withColumns(ranking_exprs).select(
        "quarter_start",
        "employee_id",
        "full_name",
        "order_count",
        revenue_col,
        "place",
        F.max("place")
        .over(employee_window.rangeBetween(-3, -3))
        .alias("previous_place"),
        "share",
    )


def employee_hierarchy_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return each employee's own revenue, with team size and revenue rolled up the reporting hierarchy.

    Team totals include the manager and all direct and indirect reports. `depth` and `head_id` are null
    where reporting lines form a cycle.
    """
    tables = SalesTables(spark, folder)
    orders = orders_with_totals(tables, revenue=F.sum(revenue()))
    sales = orders.groupBy("employee_id").agg(F.sum("revenue").alias("revenue"))
    employees = checkpoint(
        tables.source("employees")
        .join(sales, "employee_id", "left")
        .select(
            "employee_id", "reports_to", null_to_zero("revenue").alias("own_revenue")
        )
    )
    measures = {
        "team_size": F.lit(1).cast("bigint"),
        "team_revenue": F.col("own_revenue"),
    }
    teams = roll_up_hierarchy(
        employees.withColumns(measures), "employee_id", "reports_to", list(measures)
    )
    return teams.join(employees, "employee_id").selectExpr(
        "employee_id",
        "depth",
        "root AS head_id",
        "team_size",
        "own_revenue",
        "team_revenue",
    )
