"""Detect duplicate customer accounts that belong to the same company."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.text import extract_digits
from starforge.operators.graph import connected_components
from starforge.operators.joins import null_safe_join
from starforge.sales.tables import SalesTables

MIN_DIGITS = 7


def customer_duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's cluster ID (the minimum customer ID in its cluster) and cluster size.

    Use the clusters to count or merge a company's duplicate accounts as one customer.
    """
    return cluster_accounts(SalesTables(spark, folder).source("customers"))


def cluster_accounts(customers: DataFrame) -> DataFrame:
    """Cluster accounts that share a phone or fax number, directly or transitively.

    Numbers are normalized to digits. Short numbers and placeholders of one repeated digit are ignored.
    Each account gets an edge only to the minimum customer ID for each of its numbers, so the edge count
    stays linear rather than quadratic when many accounts share a number.
    """
    number = F.col("number")
    is_placeholder = F.replace(number, F.substring(number, 1, 1)) == ""
    contact_numbers = customers.select(
        "customer_id",
        F.explode(F.array(extract_digits("phone"), extract_digits("fax"))).alias(
            "number"
        ),
    ).filter((F.length(number) >= MIN_DIGITS) & ~is_placeholder)
    number_stats = contact_numbers.groupBy(number).agg(
        F.min("customer_id").alias("first"), F.count("*").alias("uses")
    )
    edges = null_safe_join(
        contact_numbers, number_stats.filter("uses > 1"), ["number"]
    ).filter("customer_id <> first")
    clusters = connected_components(edges.select("first", "customer_id"))
    return customers.join(
        clusters, F.col("customer_id") == F.col("node"), "left"
    ).select(
        "customer_id",
        F.coalesce("component", "customer_id").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )
