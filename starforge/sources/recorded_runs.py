"""Silver rows stored in a single table, each tagged with its run and source file version."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import timestamp_ntz_literal
from starforge.model import StarModel
from starforge.operators.file_versions import filter_unseen_files
from starforge.operators.rows import union_all
from starforge.runtime import checkpoint_with_metrics
from starforge.sources.deliveries import FILE_VERSION_KEY, Delivery, batch_name
from starforge.storage.ledger import GOLD_STAGE, Ledger

# Metadata columns on each recorded row, in addition to its silver table's columns.
RUN_SCHEMA = {
    "run_at": "timestamp_ntz",
    "file_path": "string",
    "modified_at": "timestamp_ntz",
    "table_name": "string",
    "is_fact": "boolean",
    "row_id": "bigint",
}
# Sorts a dimension member's recorded rows from oldest to newest.
RUN_ORDER = ("run_at", "row_id")


@dataclass(frozen=True)
class RecordedRun:
    """The rows of one run, with the columns of all silver tables plus those of `RUN_SCHEMA`.

    For duplicate dimension keys, the row with the highest `row_id` is kept.
    """

    run_at: datetime
    rows: DataFrame

    def deliver(self, model: StarModel, ledger: Ledger) -> Delivery:
        """Return all rows of each table with an unprocessed file, since one date may span all of its files."""
        run_name = batch_name(self.run_at)
        listing = self.rows.select(
            *FILE_VERSION_KEY, "table_name", "is_fact"
        ).distinct()
        entries = ledger.entries(GOLD_STAGE)
        if not ledger.has_finished(run_name):
            # A file may contain several runs, so ledger entries that predate this run cannot cover its rows.
            entries = entries.filter(
                F.col("first_recorded_at") >= timestamp_ntz_literal(self.run_at)
            )
        new_files, metrics = checkpoint_with_metrics(
            filter_unseen_files(listing, entries),
            pending=F.collect_set(F.struct("table_name", "is_fact")),
            dimension_files=F.count_if(~F.col("is_fact")),
            fact_files=F.count_if("is_fact"),
        )

        fact_names = {fact.name for fact in model.facts}
        tables = {}
        for name, is_fact in metrics.pop("pending"):
            if name in model.targets and is_fact == (name in fact_names):
                table_rows = self.rows.filter(f"is_fact = {is_fact}").filter(
                    F.col("table_name") == name
                )
                tables[name] = table_rows.select(*model.silver_schema(name), *RUN_ORDER)
        return Delivery(
            tables,
            new_files,
            name=run_name,
            row_order=RUN_ORDER,
            is_run=True,
            **metrics,
        )


def stack_runs(dimension_rows: DataFrame, facts: Mapping[str, DataFrame]) -> DataFrame:
    """Union dimension rows, identified by `dim_name`, with the rows of each fact table."""
    members = dimension_rows.withColumnRenamed("dim_name", "table_name")
    dfs = [members.withColumn("is_fact", F.lit(False))]
    for name, df in facts.items():
        dfs.append(df.withColumns({"table_name": F.lit(name), "is_fact": F.lit(True)}))
    return union_all(dfs)


def split_runs(df: DataFrame) -> list[RecordedRun]:
    """Split the combined rows into one `RecordedRun` per `run_at`, oldest first."""
    run_timestamps = sorted(
        row.run_at for row in df.select("run_at").distinct().collect()
    )
    return [
        RecordedRun(run_at, df.filter(F.col("run_at") == timestamp_ntz_literal(run_at)))
        for run_at in run_timestamps
    ]
