"""Read ledgers stored as many small text files: a header line, then one file ID per line."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.file_ids import extract_file_path, run_id, time_in
from starforge.operators.file_versions import LEDGER_ENTRY_SCHEMA
from starforge.sources.delimited import UTF8
from starforge.sources.files import filter_by_prefix


def read_text_ledger(
    files: DataFrame, prefix: str = "ledger/", stage: str | None = None
) -> DataFrame:
    """Read `<prefix><stage>/<name>.csv` files into one ledger entry per stage and file ID.

    The header line is skipped regardless of its content. `entries` counts the occurrences of each ID.
    """
    stage_name = F.regexp_extract("file_path", f"^{re.escape(prefix)}([^/]+)/", 1)
    lines = F.posexplode(F.split(UTF8.decode("content"), r"\r?\n")).alias(
        "line", "file_id"
    )
    ledger_entries = (
        filter_by_prefix(files, f"{prefix}{stage}/" if stage else prefix)
        .select(stage_name.alias("stage"), "modified_at", lines)
        .filter("stage <> '' AND line > 0 AND file_id <> ''")
        .groupBy("stage", "file_id")
        .agg(
            F.count("*").alias("entries"),
            F.min("modified_at").alias("first_recorded_at"),
        )
    )
    file_id = F.col("file_id")
    derived_columns = {
        "source_path": F.when(time_in(file_id).isNotNull(), extract_file_path(file_id)),
        "source_modified_at": time_in(file_id),
        "run_id": run_id(F.col("first_recorded_at")),
        "exact_time": F.lit(False),
    }
    return ledger_entries.withColumns(derived_columns).select(*LEDGER_ENTRY_SCHEMA)
