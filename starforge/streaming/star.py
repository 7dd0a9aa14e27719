"""Incrementally refresh a star schema from a stream of silver runs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starforge.model import StarModel
from starforge.plans.gold import load_runs
from starforge.sources.recorded_runs import RUN_SCHEMA, split_runs
from starforge.storage.paths import Folder
from starforge.storage.warehouse import Warehouse
from starforge.streaming.runner import StreamRun, parquet_stream


def inbox_schema(model: StarModel) -> dict[str, str]:
    """Return the merged schema of all silver tables, plus the columns that identify the run and table."""
    table_schemas = (model.silver_schema(target).items() for target in model.targets)
    return {
        name: data_type for fields in table_schemas for name, data_type in fields
    } | RUN_SCHEMA


def publish_runs(runs_df: DataFrame, inbox: str) -> None:
    """Publish complete runs to `inbox` atomically, so that no run is split across micro-batches.

    This relies on an atomic directory rename. On storage without one, publish only while no stream is running.
    """
    inbox_dir = Folder(runs_df.sparkSession, inbox)
    dir_name = uuid.uuid4().hex
    runs_df.write.parquet(inbox_dir / f"_{dir_name}")
    inbox_dir.publish(f"_{dir_name}", dir_name)


def refresh_star(
    inbox: str, warehouse: Warehouse, run: StreamRun, export: bool = False
) -> StreamingQuery:
    """Load the runs that arrive in `inbox`, complete and in order, exactly as the gold stage would.

    A micro-batch may contain several runs, which are applied sequentially. A replayed micro-batch
    skips the runs that the warehouse's ledger records as completed.
    """

    def load_batch(batch_df: DataFrame, _: str) -> None:
        load_runs(split_runs(batch_df), warehouse, export=export)

    for fact in warehouse.model.facts:
        warehouse.publish_calendar(fact)
    return run.start(
        parquet_stream(warehouse.spark, inbox, inbox_schema(warehouse.model)),
        load_batch,
    )
