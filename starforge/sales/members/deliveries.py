"""Analyze dimension members in the recorded runs: key conflicts, history and late arrivals."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import timestamp_ntz_literal
from starforge.model import Link
from starforge.operators.dimensions import deduplicate_members, find_key_conflicts
from starforge.operators.history import build_scd2_history
from starforge.operators.joins import null_safe_join
from starforge.operators.placeholders import (
    INFERRED_AT,
    RESOLVED_AT,
    add_placeholder_attributes,
    build_placeholder_update_rule,
    with_placeholders,
)
from starforge.operators.rows import key_to_string, union_all
from starforge.runtime import checkpoint, run_concurrently, new_work_dir_path
from starforge.sales.model import CUSTOMERS, DIMENSIONS, ORDER_LINES, SALES
from starforge.sales.tables import SalesTables
from starforge.sources.recorded_runs import RUN_ORDER
from starforge.storage.dimension_table import DimensionTable


def dimension_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return natural keys with conflicting versions within a run, and the row deduplication would keep.

    A load with no tie-breaking rule rejects such a run.
    """
    tables = SalesTables(spark, folder)
    return union_all(
        find_key_conflicts(
            tables.deliveries(dimension), dimension, ["run_at"], "row_id"
        ).select(
            "run_at",
            F.lit(dimension.name).alias("dim_name"),
            key_to_string(dimension.natural_key).alias("natural_key"),
            "row_count",
            "versions",
            F.col("row_id").alias("winning_row_id"),
        )
        for dimension in DIMENSIONS
    )


def dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's tracked attributes, with validity periods.

    The dimension overwrites these attributes, so this is the only record of earlier names and numbers.
    Reverting to an earlier value starts a new version.
    """
    deliveries = SalesTables(spark, folder).deliveries(CUSTOMERS)
    return build_scd2_history(deliveries, CUSTOMERS, *RUN_ORDER)


def dimension_inferred_members(spark: SparkSession, folder: str) -> DataFrame:
    """Load the dimensions run by run and list the placeholders inferred for late-arriving members.

    Each row has the run that first referenced the member, the run that resolved it, if any, and
    `early_rows`, the number of fact rows that would have been rejected without the placeholder.
    """
    tables = SalesTables(spark, folder)
    work_dir = new_work_dir_path(spark, "dimensions")
    run_times = [run.run_at for run in tables.runs()]

    def load_and_summarize(link: Link) -> DataFrame:
        references = checkpoint(
            tables.fact_rows().groupBy("run_at", *link.columns).count()
        )
        deliveries = tables.deliveries(link.dimension)
        dim_table = load_with_placeholders(
            link, deliveries, references, run_times, work_dir
        )
        return _summarize_early_references(
            link, references, dim_table.read().filter(F.isnotnull(INFERRED_AT))
        )

    return union_all(
        run_concurrently(spark, load_and_summarize, ORDER_LINES.links).values()
    )


def load_with_placeholders(
    link: Link,
    deliveries: DataFrame,
    references: DataFrame,
    run_times: list[datetime],
    output_dir: str,
) -> DimensionTable:
    """Merge each run's members, adding a placeholder for every other key that its fact rows reference."""
    spark = references.sparkSession
    dimension = link.dimension
    audit_columns = dict.fromkeys([INFERRED_AT, RESOLVED_AT], "timestamp_ntz")
    schema = SALES.silver_schema(dimension.name) | audit_columns
    path = f"{output_dir}/{dimension.name}"
    dim_table = DimensionTable(
        spark, path, add_placeholder_attributes(dimension), schema
    )
    for run_at in run_times:
        in_run = F.col("run_at") == timestamp_ntz_literal(run_at)
        members = deduplicate_members(deliveries.filter(in_run), dimension, RUN_ORDER)
        incoming = with_placeholders(members, references.filter(in_run), link, run_at)
        dim_table.merge(incoming, build_placeholder_update_rule(dimension, run_at))
    return dim_table


def _summarize_early_references(
    link: Link, references: DataFrame, placeholders: DataFrame
) -> DataFrame:
    is_unresolved = F.isnull(RESOLVED_AT) | (F.col("run_at") < F.col(RESOLVED_AT))
    member_key = F.lit(link.dimension.name).alias("dim_name"), key_to_string(
        link.columns
    ).alias("natural_key")
    return (
        null_safe_join(
            references, placeholders, link.columns, right_on=link.dimension.natural_key
        )
        .filter(is_unresolved)
        .groupBy(*member_key, INFERRED_AT, RESOLVED_AT)
        .agg(F.sum("count").alias("early_rows"))
    )
