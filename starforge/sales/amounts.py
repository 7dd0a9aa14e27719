"""Revenue expressions and the per-order and per-customer aggregates used by reports and models.

Order lines are pre-aggregated before joining to orders, so a very large order cannot skew the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.numbers import exact_net_amount, net_amount, null_to_zero
from starforge.sales.tables import SalesTables


def revenue() -> Column:
    """Return an order line's price times quantity, net of discount, treating nulls as 0."""
    return net_amount("unit_price", "quantity", "discount")


def decimal_revenue() -> Column:
    """Return `revenue` as an exact decimal for ranking, with price and discount to two decimal places."""
    return exact_net_amount("unit_price", "quantity", "discount")


def last_order_date(tables: SalesTables) -> Column:
    """Return a scalar subquery for the latest order date in the database dump."""
    return tables.source("orders").agg(F.max("order_date")).scalar()


def sold_lines(tables: SalesTables) -> DataFrame:
    """Inner join order lines to their orders."""
    return tables.source("order_details").join(tables.source("orders"), "order_id")


def ordered_products(tables: SalesTables) -> DataFrame:
    """Return the distinct (order, product) pairs, joined to their orders."""
    order_products = (
        tables.source("order_details")
        .select("order_id", "product_id")
        .dropna()
        .distinct()
    )
    return order_products.join(tables.source("orders"), "order_id")


def with_category(lines: DataFrame, tables: SalesTables) -> DataFrame:
    """Add the product's `category_id`, null if the product is unknown."""
    return lines.join(
        tables.source("products").select("product_id", "category_id"),
        "product_id",
        "left",
    )


def orders_with_totals(tables: SalesTables, **totals: Column) -> DataFrame:
    """Return every order with the named aggregates over its lines, or 0 for orders without lines."""
    lines = tables.source("order_details")
    order_totals = lines.groupBy("order_id").agg(
        *(expr.alias(name) for name, expr in totals.items())
    )
    orders = tables.source("orders").join(order_totals, "order_id", "left")
    return orders.withColumns({name: null_to_zero(name) for name in totals})


def customer_activity(tables: SalesTables, line_revenue: Column) -> DataFrame:
    """Return recency in days, order count and revenue (RFM) per customer, ignoring undated orders."""
    orders = orders_with_totals(tables, revenue=F.sum(line_revenue))
    customer_totals = (
        orders.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            F.count("*").alias("order_count"),
            F.sum("revenue").alias("revenue"),
        )
    )
    recency = F.datediff(last_order_date(tables), "last_order").alias("recency_days")
    return customer_totals.select("customer_id", recency, "order_count", "revenue")
