"""Reconstruct the history of an overwritten (SCD Type 1) dimension from its recorded source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.model import Dimension
from starforge.operators.joins import null_safe_join
from starforge.operators.rows import get_latest_per_key
from starforge.runtime import broadcast_if_small


def build_scd2_history(
    source_df: DataFrame, dimension: Dimension, time_col: str, row_id_col: str
) -> DataFrame:
    """Build SCD Type 2 history: one row per period in which a member's tracked values were unchanged.

    `valid_to` is exclusive, and null where `is_current` is true. Rows with a null key are dropped.
    The input is deduplicated to one row per member and timestamp before the window functions run.
    """
    keys = dimension.natural_key
    tracked = dimension.tracked
    versions = get_latest_per_key(
        source_df.dropna(subset=keys), [*keys, time_col], tracked, [row_id_col]
    )
    window = Window.partitionBy(*keys).orderBy(time_col)
    values = F.struct(*tracked)
    flagged = versions.withColumn(
        "_starts", ~values.eqNullSafe(F.lag(values).over(window))
    )
    valid_to = F.lead(time_col).over(window)
    return flagged.filter("_starts").select(
        *keys,
        F.row_number().over(window).alias("version_no"),
        *tracked,
        F.col(time_col).alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def lookup_as_of(
    df: DataFrame,
    source_df: DataFrame,
    dimension: Dimension,
    time_col: str,
    row_id_col: str,
) -> DataFrame:
    """Add each attribute's value as of the row's timestamp (`<name>_then`) and its latest value (`<name>_now`).

    `version_at` is when the as-of values were received. Null keys never match.

    Each distinct key and timestamp is resolved once, by sorting it into that member's version timeline.
    The input rows then need only an equi-join, regardless of how many versions the member has.
    """
    keys = dimension.natural_key
    attributes = dimension.delivered_attributes
    versions = get_latest_per_key(
        source_df.dropna(subset=keys), [*keys, time_col], attributes, [row_id_col]
    )
    versions = versions.select(
        *keys, time_col, F.struct(time_col, *attributes).alias("_state")
    )
    lookup_keys = df.select(*keys, time_col).dropna(subset=keys).distinct()
    window = Window.partitionBy(*keys).orderBy(time_col, F.isnull("_state"))
    latest = F.last("_state", ignorenulls=True)
    timeline = versions.unionByName(lookup_keys, allowMissingColumns=True).withColumns(
        {
            "_then": latest.over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "_now": latest.over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    lookup_df = timeline.filter("_state IS NULL").select(
        *keys,
        time_col,
        F.col("_then")[time_col].alias("version_at"),
        *(
            F.col(suffix)[name].alias(name + suffix)
            for suffix in ("_then", "_now")
            for name in attributes
        ),
    )
    return null_safe_join(df, broadcast_if_small(lookup_df), [*keys, time_col], "left")
