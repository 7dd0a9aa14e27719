"""Standalone queries for the joins used by the silver stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.numbers import null_to_zero
from starforge.operators.joins import (
    with_hash_join_hint,
    drop_columns_matching,
    join_with_suffixes,
    find_duplicate_keys,
)
from starforge.operators.rows import key_to_string, union_all
from starforge.operators.wide import denormalize
from starforge.sales.model import SALES, SOURCES
from starforge.sales.tables import SalesTables

# Lookups that also receive rows from other systems, as (lookup table, join key, referencing table).
STACKED_LOOKUPS = (
    ("products", "product_id", "order_details"),
    ("customers", "customer_id", "orders"),
)


def wide_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return denormalized order lines with all columns of the eight source tables.

    An order without lines produces one row. The column matrix selects from these column names.
    """
    lineage = SALES.joins.columns(SOURCES)
    ordered_cols = sorted(
        lineage, key=lambda name: lineage[name].table in SALES.joins.lookup_tables
    )
    return denormalize(SalesTables(spark, folder).sources(), SALES.joins).select(
        ordered_cols
    )


def join_drop_suffixed(spark: SparkSession, folder: str) -> DataFrame:
    """Join order lines to products, keeping the order line's column when names collide.

    As a result, `unit_price` is the price charged, not the list price.
    """
    tables = SalesTables(spark, folder)
    lines = tables.source("order_details")
    products = with_hash_join_hint(tables.source("products"))
    return drop_columns_matching(
        join_with_suffixes(lines, products, ["product_id"], suffixes=("", "_y")), "_y$"
    )


def join_fanout_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate keys in the unioned sources and the number of extra rows each would add to a join.

    Run this before the silver stage: each extra copy of a key duplicates all of its sales.
    """
    tables = SalesTables(spark, folder)
    raw = tables.stacked_layer()

    def check_fanout(lookup: str, join_key: str, referencing_table: str) -> DataFrame:
        duplicate_keys = find_duplicate_keys(
            raw.read_stacked(lookup, SOURCES[lookup]).rows, [join_key]
        )
        reference_counts = tables.source(referencing_table).groupBy(join_key).count()
        return duplicate_keys.join(reference_counts, join_key, "left").select(
            F.lit(lookup).alias("table_name"),
            key_to_string([join_key]).alias("natural_key"),
            "copies",
            null_to_zero("count").alias("referring_rows"),
            (null_to_zero("count") * (F.col("copies") - 1)).alias("extra_rows"),
        )

    return union_all(check_fanout(*lookup) for lookup in STACKED_LOOKUPS)
