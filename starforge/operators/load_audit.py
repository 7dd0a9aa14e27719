"""Audit a series of fact loads from the recorded rows alone, without replaying the loads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.conditions import concat_matching_labels, all_of
from starforge.functions.numbers import null_to_zero
from starforge.model import Fact
from starforge.operators.joins import null_safe_join
from starforge.operators.rows import get_latest_per_key
from starforge.runtime import broadcast_if_small


def with_missing_dimensions(
    df: DataFrame, fact: Fact, dim_sources: Mapping[str, DataFrame], time_col: str
) -> DataFrame:
    """Add `missing_dimensions`, listing the dimensions that lacked the row's key as of its timestamp.

    The list is empty for accepted rows. `members_known_now` indicates whether all of the
    row's keys eventually arrived.
    """
    joined, first_seen_cols = df, {}
    for link in fact.links:
        name, keys = link.dimension.name, link.dimension.natural_key
        first_seen_cols[name] = f"_known_to_{name}"
        first_seen_df = (
            dim_sources[name]
            .groupBy(*keys)
            .agg(F.min(time_col).alias(first_seen_cols[name]))
        )
        joined = null_safe_join(
            joined, first_seen_df, link.columns, "left", right_on=keys
        )
    missing = {
        name: F.isnull(col) | (F.col(col) > F.col(time_col))
        for name, col in sorted(first_seen_cols.items())
    }
    return joined.select(
        *df.columns,
        concat_matching_labels(missing).alias("missing_dimensions"),
        all_of(map(F.isnotnull, first_seen_cols.values())).alias("members_known_now"),
    )


def find_slices_to_reload(
    audit_df: DataFrame, slice_col: str, time_col: str
) -> DataFrame:
    """Find slices in `with_missing_dimensions` output whose latest load rejected rows that would now be accepted."""
    is_rejected = F.col("missing_dimensions") != ""
    counts = {
        "received": F.count("*"),
        "rejected": F.count_if(is_rejected),
        "recoverable": F.count_if(is_rejected & F.col("members_known_now")),
    }
    loads = audit_df.groupBy(slice_col, time_col).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return get_latest_per_key(
        loads, [slice_col], [time_col, *counts], [time_col]
    ).filter("recoverable > 0")


def reconcile_slice_counts(
    audit_df: DataFrame, slice_col: str, time_col: str
) -> DataFrame:
    """Count rows received, rejected, deleted and inserted per load and slice of `with_missing_dimensions` output."""
    loads = audit_df.groupBy(time_col, slice_col).agg(
        F.count("*").alias("received"),
        F.count_if(F.col("missing_dimensions") != "").alias("rejected"),
    )
    inserted = F.col("received") - F.col("rejected")
    preceding_window = (
        Window.partitionBy(slice_col)
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rows_before = null_to_zero(
        F.last(F.when(inserted > 0, inserted), ignorenulls=True).over(preceding_window)
    )
    deleted = F.when(inserted > 0, rows_before).otherwise(0)
    return loads.withColumns(
        {
            "inserted": inserted,
            "rows_before": rows_before,
            "deleted": deleted,
            "rows_after": rows_before - deleted + inserted,
        }
    )


def build_slice_change_feed(
    df: DataFrame, slice_col: str, time_col: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Build a change feed from full slice snapshots, with the `delta` in each distinct row's count.

    Each load of a slice is compared with its previous load, at `previous_<time_col>`. A row counts +1
    in its own load and -1 in the next, which avoids joining the two snapshots.
    """
    prev_time_col = f"previous_{time_col}"
    window = Window.partitionBy(slice_col).orderBy(time_col)
    adjacent_times = {
        "_before": F.lag(time_col).over(window),
        "_after": F.lead(time_col).over(window),
    }
    loads = broadcast_if_small(
        df.select(slice_col, time_col).distinct().withColumns(adjacent_times)
    )
    deltas = [
        F.struct(
            F.col(later).alias(time_col),
            F.col(earlier).alias(prev_time_col),
            F.lit(sign).alias("delta"),
        )
        for later, earlier, sign in [(time_col, "_before", 1), ("_after", time_col, -1)]
    ]
    return (
        null_safe_join(df, loads, [slice_col, time_col])
        .select(slice_col, F.inline(F.array(*deltas)), *compare_cols)
        .dropna(subset=[time_col, prev_time_col])
        .groupBy(slice_col, time_col, prev_time_col, *compare_cols)
        .agg(F.sum("delta").alias("delta"))
        .filter("delta <> 0")
    )
