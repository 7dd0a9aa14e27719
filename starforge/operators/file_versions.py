"""Compare file listings with a stage's ledger entries.

A listing has `file_path` and `modified_at` columns, with one row per file or one per record in the files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.file_ids import file_id, extract_file_path
from starforge.functions.text import contains_any

LEDGER_ENTRY_SCHEMA = {
    "stage": "string",
    "file_id": "string",
    "source_path": "string",
    "source_modified_at": "timestamp_ntz",
    "entries": "bigint",
    "first_recorded_at": "timestamp_ntz",
    "run_id": "string",
    # False for entries imported from text ledgers, whose timestamps only have second precision.
    "exact_time": "boolean",
}

ANY_NEW = "any_new"
ALL_NEW = "all_new"


def with_seen_flag(files: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `file_id` and a `seen` flag indicating whether the file version is in the ledger.

    Two writes within the same second share an ID, so exact timestamps must also match where available.
    """
    recorded = entries.groupBy("file_id").agg(
        F.bool_or(~F.col("exact_time")).alias("_any_time"),
        F.collect_set("source_modified_at").alias("_times"),
    )
    is_seen = F.col("_any_time") | F.array_contains("_times", F.col("modified_at"))
    joined = files.withColumn("file_id", file_id()).join(recorded, "file_id", "left")
    return joined.select(
        *files.columns, "file_id", F.coalesce(is_seen, F.lit(False)).alias("seen")
    )


def filter_unseen_files(files: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the listing rows whose file version is not in the ledger, with their `file_id`."""
    recorded = entries.selectExpr(
        "file_id AS _id", "source_modified_at AS _time", "exact_time"
    )
    same_time = ~F.col("exact_time") | (F.col("_time") == F.col("modified_at"))
    same_version = (F.col("file_id") == F.col("_id")) & same_time
    return files.withColumn("file_id", file_id()).join(
        recorded, same_version, "left_anti"
    )


def with_file_state(files: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the `state` of unseen files: `rewritten` if the path is in the ledger, otherwise `new`."""
    known_paths = entries.select(
        extract_file_path(F.col("file_id")).alias("file_path")
    ).distinct()
    joined = files.join(
        known_paths.withColumn("state", F.lit("rewritten")), "file_path", "left"
    )
    return joined.fillna({"state": "new"})


def is_watched(keywords: Sequence[str]) -> Column:
    """Return a condition matching paths that contain any of the keywords, or all paths if none are given."""
    return contains_any("file_path", keywords) if keywords else F.lit(True)


def build_trigger_metrics(watch_filter: Column) -> dict[str, Column]:
    """Build the aggregates over `with_seen_flag` output that determine whether a stage runs.

    `any_new` triggers if any watched file is unseen. `all_new` triggers only if all of them are, which
    waits for a complete new snapshot but can block new data indefinitely.
    """
    tracked_count = F.count_if(watch_filter)
    seen_count = F.count_if(watch_filter & F.col("seen"))
    return {
        "files": F.count("*"),
        "tracked_files": tracked_count,
        "seen_files": seen_count,
        f"run_{ALL_NEW}": (tracked_count > 0) & (seen_count == 0),
        f"run_{ANY_NEW}": seen_count < tracked_count,
    }
