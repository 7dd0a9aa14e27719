"""Run the silver stage on the sales sources."""

from pyspark.sql import DataFrame, SparkSession

from starforge.plans.silver import build_silver, write_silver
from starforge.runtime import new_work_dir_path
from starforge.sales.model import DIMENSIONS, ORDER_LINES, SALES, SILVER_FACT_SCHEMA
from starforge.sales.tables import SalesTables, list_members
from starforge.schemas import schema_of
from starforge.sources.layers import Layer


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write the silver fact table and its six dimensions from the database dump, and return the fact.

    The fact has one row per line with a matching order, plus one per order without lines. It still uses
    the source's natural keys, and no values are cleaned.
    """
    silver = Layer(spark, new_work_dir_path(spark, "silver"))
    build_silver(SALES, SalesTables(spark, folder).raw_layer(), silver)
    return silver.read(ORDER_LINES.name, SILVER_FACT_SCHEMA)


def silver_stacked_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Like `silver_build`, but union raw files from other systems with the dump's tables.

    A customer or product present in two sources duplicates its fact rows. The stage reports duplicate
    keys and quarantines malformed records, but drops nothing else.
    """
    silver = Layer(spark, new_work_dir_path(spark, "silver"))
    build_silver(SALES, SalesTables(spark, folder).stacked_layer(), silver)
    return silver.read(ORDER_LINES.name, SILVER_FACT_SCHEMA)


def silver_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Write only the six silver dimensions and return their members: every key referenced by orders.

    Null keys and keys missing from their source table are included, with null attributes.
    """
    silver = Layer(spark, new_work_dir_path(spark, "silver"))
    names = [dim.name for dim in DIMENSIONS]
    dimension_dfs = SalesTables(spark, folder).silver_tables(*names)
    write_silver(SALES, dimension_dfs, silver)
    return list_members(
        {name: silver.read(name, schema_of(dimension_dfs[name])) for name in names}
    )
