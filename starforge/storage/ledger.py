"""Track which file versions each stage has processed.

A stage commits its files only after writing its outputs. If it stops before then, the files remain
unrecorded and are reprocessed by the next run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import timestamp_ntz_literal
from starforge.functions.file_ids import run_id
from starforge.operators.file_versions import LEDGER_ENTRY_SCHEMA, filter_unseen_files
from starforge.operators.joins import null_safe_join
from starforge.runtime import checkpoint_with_metrics
from starforge.storage.table import StoredTable

# Names of the two stages that maintain a ledger.
SILVER_STAGE = "from-rawdata-to-silver"
GOLD_STAGE = "from-silver-to-gold"
# Each commit adds a file, so the ledger is compacted after this many commits.
COMMITS_PER_MERGE = 32


class Ledger:
    """The ledger table at `path`. A missing table reads as empty; other read errors propagate."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path)

    def entries(self, stage: str | None = None) -> DataFrame:
        entries = self.table.read_or_empty(LEDGER_ENTRY_SCHEMA)
        return entries if stage is None else entries.filter(F.col("stage") == stage)

    def commit(self, files: DataFrame, stage: str, at: datetime) -> None:
        """Mark file versions, keyed by `file_path` and `modified_at`, as processed, skipping duplicates."""
        recorded_at = timestamp_ntz_literal(at)
        new_versions_df = filter_unseen_files(
            files.select("file_path", "modified_at"), self.entries(stage)
        ).distinct()
        self._append(
            new_versions_df.select(
                F.lit(stage).alias("stage"),
                "file_id",
                F.col("file_path").alias("source_path"),
                F.col("modified_at").alias("source_modified_at"),
                F.lit(1).cast("bigint").alias("entries"),
                recorded_at.alias("first_recorded_at"),
                run_id(recorded_at).alias("run_id"),
                F.lit(True).alias("exact_time"),
            )
        )

    def adopt(self, entries: DataFrame) -> int:
        """Import missing entries from another ledger and return the number added."""
        join_keys = ["stage", "file_id", "source_modified_at"]
        missing_df = null_safe_join(
            entries, self.entries().select(join_keys), join_keys, "left_anti"
        )
        missing_df, metrics = checkpoint_with_metrics(missing_df, rows=F.count("*"))
        if metrics["rows"]:
            self._append(missing_df)
        return metrics["rows"]

    def finish(self, run: str) -> None:
        """Mark a run as loaded. This is tracked separately because one file version may contain several runs."""
        if not self.has_finished(run):
            self.table.folder.write_line(f"_finished/{run}", "")

    def has_finished(self, run: str) -> bool:
        return self.table.folder.exists(f"_finished/{run}")

    def _append(self, entries: DataFrame) -> None:
        commit_count = self.table.notes().get("commits", 0)
        if commit_count >= COMMITS_PER_MERGE:
            self.table.overwrite(
                self.table.read().unionByName(entries).hint("rebalance"), commits=1
            )
        else:
            self.table.replace(entries, (), commits=commit_count + 1)
