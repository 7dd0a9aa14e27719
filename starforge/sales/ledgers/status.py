"""Report the processing status of raw and silver files from the text ledgers in the object store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.numbers import total
from starforge.functions.text import extract_parent_dir
from starforge.operators.file_versions import (
    build_trigger_metrics,
    is_watched,
    filter_unseen_files,
    with_file_state,
    with_seen_flag,
)
from starforge.sales.model import SALES
from starforge.sales.tables import SalesTables
from starforge.sources.files import filter_by_prefix
from starforge.sources.text_ledger import read_text_ledger
from starforge.storage.ledger import GOLD_STAGE, SILVER_STAGE


def ledger_unseen_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the raw files whose current version silver hasn't processed, marked `new` or `rewritten`.

    This is the stage's backlog. Only files marked `tracked` can trigger a run.
    """
    files = SalesTables(spark, folder).files()
    ledger_entries = read_text_ledger(files, stage=SILVER_STAGE)
    size_bytes = F.octet_length("content").cast("bigint").alias("size_bytes")
    raw_files = filter_by_prefix(files, "raw/").select(
        "file_path", "modified_at", size_bytes
    )
    pending_files = with_file_state(
        filter_unseen_files(raw_files, ledger_entries), ledger_entries
    )
    is_tracked = is_watched(SALES.watched).alias("tracked")
    return pending_files.select(
        "file_path", "file_id", "modified_at", "size_bytes", "state", is_tracked
    )


def silver_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each silver trigger policy. Scope `*` is the decision; other rows break it down by folder.

    `any_new` triggers if any order or order line file is unseen, and `all_new` only if all of them are.
    """
    files = SalesTables(spark, folder).files()
    raw_files = filter_by_prefix(files, "raw/").drop("content")
    flagged_files = with_seen_flag(
        raw_files, read_text_ledger(files, stage=SILVER_STAGE)
    )
    metrics = [
        expr.alias(name)
        for name, expr in build_trigger_metrics(is_watched(SALES.watched)).items()
    ]
    folder_metrics = flagged_files.groupBy(
        extract_parent_dir("file_path").alias("scope")
    ).agg(*metrics)
    return folder_metrics.unionByName(
        flagged_files.agg(F.lit("*").alias("scope"), *metrics)
    )


def gold_ledger_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per run and table, whether all, some or none of its files are in the gold ledger.

    After an interruption, this shows where the stage must resume and how many rows are still pending.
    """
    tables = SalesTables(spark, folder)
    file_versions = (
        tables.recorded_rows()
        .groupBy("run_at", "table_name", "file_path", "modified_at")
        .count()
    )
    is_seen = F.col("seen")
    progress = (
        with_seen_flag(
            file_versions, read_text_ledger(tables.files(), stage=GOLD_STAGE)
        )
        .groupBy("run_at", "table_name")
        .agg(
            F.count_distinct("file_id").alias("files"),
            F.count_distinct(F.when(is_seen, F.col("file_id"))).alias("recorded_files"),
            total(F.when(~is_seen, F.col("count"))).alias("pending_rows"),
        )
    )
    recorded_count = F.col("recorded_files")
    state = F.when(recorded_count == F.col("files"), "done").when(
        recorded_count == 0, "pending"
    )
    return progress.withColumn("state", state.otherwise("partial"))
