"""Replay stored tables through a streaming job to backfill its output or test checkpoint recovery."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.runtime import run_concurrently
from starforge.schemas import schema_of
from starforge.storage.paths import Folder
from starforge.streaming.runner import StreamRun, parquet_stream

NUM_REPLAY_ROUNDS = 3

# File streams ignore directories whose names start with an underscore.
_PENDING_DIR = "_waiting"


def replay(
    tables: Sequence[DataFrame],
    job: Callable[..., StreamingQuery | list[StreamingQuery]],
    folder: str,
    num_rounds: int = NUM_REPLAY_ROUNDS,
) -> None:
    """Stream every row of `tables` once, unchanged and in arbitrary order, over `num_rounds` rounds.

    `job` receives one stream per table and a `run` argument. It is restarted for each round and stops
    once that round's input is processed, so every round after the first resumes from the checkpoint.
    """
    work_dir = Folder(tables[0].sparkSession, folder)
    tables_by_inbox = {f"inbox-{index}": df for index, df in enumerate(tables)}

    def prepare_stream(inbox: str) -> DataFrame:
        df = tables_by_inbox[inbox]
        df_with_round = df.withColumn(
            "wave", F.pmod(F.xxhash64(*df.columns), F.lit(num_rounds))
        )
        df_with_round.write.partitionBy("wave").parquet(
            work_dir / f"{inbox}/{_PENDING_DIR}"
        )
        if not work_dir.glob(f"{inbox}/{_PENDING_DIR}/wave=*"):
            # An empty file still triggers a micro-batch, which lets the job create its tables.
            df.write.parquet(work_dir / f"{inbox}/{_PENDING_DIR}/wave=0")
        return parquet_stream(work_dir.spark, work_dir / inbox, schema_of(df))

    streams = run_concurrently(work_dir.spark, prepare_stream, tables_by_inbox).values()
    for round_index in range(num_rounds):
        for inbox in tables_by_inbox:
            for pending_path in work_dir.glob(
                f"{inbox}/{_PENDING_DIR}/wave={round_index}"
            ):
                work_dir.publish(pending_path, f"{inbox}/wave-{round_index}")
        queries = job(*streams, run=StreamRun(work_dir / "checkpoint"))
        for query in queries if isinstance(queries, list) else [queries]:
            query.awaitTermination()
