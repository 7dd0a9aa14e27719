"""Data profiling for the database dump."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.profiling import (
    audit_foreign_key,
    find_hot_keys,
    find_latin1_violations,
    profile_columns,
)
from starforge.operators.rows import union_all
from starforge.sales.model import SOURCES
from starforge.sales.tables import SalesTables

# Each entry is (child table, foreign key, parent table). The key references the parent's first column.
FOREIGN_KEYS = (
    ("order_details", "order_id", "orders"),
    ("order_details", "product_id", "products"),
    ("orders", "customer_id", "customers"),
    ("orders", "employee_id", "employees"),
    ("orders", "ship_via", "shippers"),
    ("products", "supplier_id", "suppliers"),
    ("products", "category_id", "categories"),
)
LARGE_TABLES = ("order_details", "orders")
HOT_KEY_MIN_SHARE = 0.01


def source_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every source column for nulls, distinct values, and empty, padded or problematic strings.

    Check these before a load: empty strings are read back from a delimited snapshot as null, and padded
    keys fail to match in joins.
    """
    return profile_columns(SalesTables(spark, folder).sources())


def encoding_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the values that must be corrected before their table can be written to a Latin-1 snapshot.

    Each row reports the first unencodable character, which may be invisible (e.g. a combining accent).
    """
    return union_all(
        find_latin1_violations(df, df.columns[:1]).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, df in SalesTables(spark, folder).sources().items()
        if "string" in SOURCES[name].values()
    )


def source_referential_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphaned child rows and unreferenced parent rows for each join of the wide table.

    The joins silently keep unmatched rows with null attributes, so this audit makes them visible.
    """
    tables = SalesTables(spark, folder).sources()

    def audit_relation(child: str, column: str, parent: str) -> DataFrame:
        counts = audit_foreign_key(
            tables[child], column, tables[parent], tables[parent].columns[0]
        )
        return counts.select(F.lit(f"{child}.{column}").alias("relation"), "*")

    return union_all(audit_relation(*relation) for relation in FOREIGN_KEYS)


def approx_hot_join_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which join key values cause skew by covering at least 1% of a large table's rows.

    Check this first when a load has a straggler task.
    """
    tables = SalesTables(spark, folder)

    def find_table_hot_keys(table: str) -> DataFrame:
        join_keys = [column for child, column, _ in FOREIGN_KEYS if child == table]
        return find_hot_keys(tables.source(table), join_keys, HOT_KEY_MIN_SHARE).select(
            F.concat(F.lit(f"{table}."), "column_name").alias("join_column"),
            "key_value",
            F.col("key_rows").alias("estimated_rows"),
            "table_rows",
        )

    return union_all(map(find_table_hot_keys, LARGE_TABLES))
