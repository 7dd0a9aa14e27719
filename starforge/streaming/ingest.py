"""Streaming ingestion of files and service responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.schemas import Schema
from starforge.sources.delimited import Dialect, read_records
from starforge.sources.pages import get_latest_records
from starforge.storage.table import StoredTable
from starforge.storage.upsert import BucketSpec, upsert
from starforge.streaming.runner import StreamRun


def append_files(
    files: DataFrame,
    schema: Schema,
    dialect: Dialect,
    table: str,
    quarantine: str,
    run: StreamRun,
) -> list[StreamingQuery]:
    """Append each new file's valid records to the `table` path and the rest to `quarantine`, exactly once."""
    records = read_records(files.select("file_path", "content"), schema, dialect)
    return [
        run.append_to(records.good.select("file_path", *schema), table, "good"),
        run.append_to(records.quarantined, quarantine, "quarantine"),
    ]


def keep_latest_records(
    responses: DataFrame,
    schema: Schema,
    table: StoredTable,
    buckets: BucketSpec,
    run: StreamRun,
) -> StreamingQuery:
    """Upsert the latest record per key, with first and last seen times and an occurrence count (`sightings`).

    Spark's state store holds the running aggregates and emits the keys that changed. There is no watermark,
    so late responses are never dropped. State grows with the number of keys, not the number of responses.
    """
    audit_aggs = [
        F.min("fetched_at").alias("first_seen_at"),
        F.max("fetched_at").alias("last_seen_at"),
        F.count("*").alias("sightings"),
    ]
    latest_df = get_latest_records(responses, schema, buckets.key, *audit_aggs)
    return run.start(
        latest_df, lambda updates_df, _: upsert(table, updates_df, buckets), "update"
    )
