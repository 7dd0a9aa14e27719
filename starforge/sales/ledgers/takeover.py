"""Migrate from text ledgers to the ledger table without reprocessing any file."""

from pyspark.sql import DataFrame, SparkSession

from starforge.functions.dates import utc_now
from starforge.operators.file_versions import filter_unseen_files
from starforge.runtime import new_work_dir_path
from starforge.sales.model import SILVER_FACT_SCHEMA
from starforge.sales.tables import SalesTables
from starforge.sources.text_ledger import read_text_ledger
from starforge.storage.ledger import GOLD_STAGE, Ledger
from starforge.storage.table import StoredTable


def ledger_consolidate(spark: SparkSession, folder: str) -> DataFrame:
    """Compact both stages' small ledger files into one table, deduplicating file versions.

    Every run adds a text file, so reads get slower over time. The table needs a single scan and also
    stores the path and timestamp of each file ID.
    """
    ledger = Ledger(spark, new_work_dir_path(spark, "ledger"))
    ledger.adopt(read_text_ledger(SalesTables(spark, folder).files()))
    return ledger.entries().drop("exact_time")


def gold_read_unseen_files(spark: SparkSession, folder: str) -> DataFrame:
    """Resume from a copy of the gold ledger, reading only fact rows from unprocessed file versions.

    An overwritten path counts as a new file. The original ledger is not modified.
    """
    tables = SalesTables(spark, folder)
    work_dir = new_work_dir_path(spark, "resume")
    ledger = Ledger(spark, f"{work_dir}/ledger")
    ledger.adopt(read_text_ledger(tables.files(), stage=GOLD_STAGE))
    batch = ingest_unseen_rows(tables.fact_rows(), ledger, f"{work_dir}/batch")
    return batch.select("file_id", "run_at", *SILVER_FACT_SCHEMA)


def ingest_unseen_rows(rows: DataFrame, ledger: Ledger, batch_path: str) -> DataFrame:
    """Write rows from unseen file versions as a batch, and only then commit those files to the ledger."""
    batch_table = StoredTable(rows.sparkSession, batch_path)
    batch_table.overwrite(filter_unseen_files(rows, ledger.entries(GOLD_STAGE)))
    ledger.commit(batch_table.read(), GOLD_STAGE, utc_now())
    return batch_table.read()
