"""Business rule validation for orders and order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.sales.tables import SalesTables

ORDER_RULES = {
    "no_order_date": "order_date IS NULL",
    "shipped_before_order": "shipped_date < order_date",
    "negative_freight": "freight < 0",
}
LINE_RULES = {
    "bad_price": "unit_price IS NULL OR unit_price < 0",
    "bad_quantity": "quantity IS NULL OR quantity <= 0",
    "bad_discount": "discount < 0 OR discount > 1",
}


def order_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per order and violated rule, with the violation count in `bad_rows`.

    In addition to `ORDER_RULES` and `LINE_RULES`, reports `repeated_line` for each extra copy of a line,
    `no_lines` for an order without lines, and `no_order` for orphaned lines.
    """
    tables = SalesTables(spark, folder)
    lines = tables.source("order_details")
    occurrences = F.col("count")
    order_checks = tables.source("orders").select(
        "order_id",
        F.lit(True).alias("known"),
        *(
            F.expr(condition).cast("bigint").alias(rule)
            for rule, condition in ORDER_RULES.items()
        ),
    )
    line_checks = (
        lines.groupBy(lines.columns)
        .count()
        .groupBy("order_id")
        .agg(
            F.sum(occurrences).alias("lines"),
            F.sum(occurrences - 1).alias("repeated_line"),
            *(
                F.sum(F.when(F.expr(condition), occurrences)).alias(rule)
                for rule, condition in LINE_RULES.items()
            ),
        )
    )
    referential_checks = {
        "no_lines": F.isnull("lines").cast("bigint"),
        "no_order": F.when(F.isnull("known"), F.col("lines")),
    }
    rules = [*ORDER_RULES, *LINE_RULES, "repeated_line", *referential_checks]
    violation_counts = order_checks.join(line_checks, "order_id", "full").withColumns(
        referential_checks
    )
    return violation_counts.unpivot("order_id", rules, "rule_name", "bad_rows").filter(
        "bad_rows > 0"
    )
