"""Market basket analysis. A basket is the set of distinct products in one order."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from starforge.runtime import checkpoint
from starforge.sales.amounts import ordered_products
from starforge.sales.tables import SalesTables

MIN_PAIR_BASKETS = 3
MIN_SET_BASKETS = 5
MIN_SET_SUPPORT = Fraction(2, 1000)


def basket_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs found in at least three baskets, with confidence and lift for cross-selling.

    `confidence` is the share of baskets with the first product that also contain the second. A `lift`
    above 1 means the products co-occur more often than expected by chance.
    """
    items, basket_count = _basket_items(SalesTables(spark, folder))
    pairs = find_frequent_pairs(items, MIN_PAIR_BASKETS)
    confidence = F.col("together") / F.col("baskets_a")
    metrics = {
        "confidence": confidence,
        "lift": confidence * basket_count / F.col("baskets_b"),
    }
    return pairs.withColumnsRenamed(
        {"item_a": "product_a", "item_b": "product_b"}
    ).withColumns(metrics)


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return itemsets of two or more products found in at least five baskets and 0.2% of all baskets.

    These are candidates for product bundles. Subsets of a frequent itemset are also included.
    """
    items, basket_count = _basket_items(SalesTables(spark, folder))
    min_count = max(MIN_SET_BASKETS, math.ceil(MIN_SET_SUPPORT * basket_count))
    return find_frequent_itemsets(items, min_count).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        "baskets",
        (F.col("baskets") / basket_count).alias("support"),
    )


def _basket_items(tables: SalesTables) -> tuple[DataFrame, int]:
    items = checkpoint(
        ordered_products(tables).selectExpr("order_id AS basket", "product_id AS item")
    )
    return items, items.select("basket").distinct().count()
