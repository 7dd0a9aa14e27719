"""Create file streams and run the streaming queries that write them to stored tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starforge.runtime import persisted
from starforge.schemas import Schema, to_ddl
from starforge.sources.files import to_file_listing
from starforge.storage.paths import Folder, literal_glob

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Receives a micro-batch and its batch ID, which is stable across replays.
Sink = Callable[[DataFrame, str], object]


def parquet_stream(
    spark: SparkSession, folder: str, schema: Schema, max_files: int | None = None
) -> DataFrame:
    """Stream rows from Parquet files anywhere under `folder`, reading up to `max_files` files per trigger."""
    rate_limit_options = {"maxFilesPerTrigger": max_files} if max_files else {}
    reader = spark.readStream.schema(to_ddl(schema)).options(
        recursiveFileLookup=True, **rate_limit_options
    )
    return reader.parquet(literal_glob(folder))


def file_stream(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream whole files under `folder`, with the same schema as `sources.files.list_files`.

    Spark tracks processed files by path, so a corrected file must arrive under a new name.
    """
    rate_limit_options = {"maxFilesPerTrigger": max_files} if max_files else {}
    base_path = Folder(spark, folder).path
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    return to_file_listing(
        reader.options(recursiveFileLookup=True, **rate_limit_options).load(
            literal_glob(base_path)
        ),
        base_path,
    )


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location and trigger settings of a streaming query.

    With an `interval` such as `10 minutes`, the query runs until stopped. Without one, it processes
    the input available at startup and then terminates.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self, stream: DataFrame, sink: Sink, output_mode: str = "append"
    ) -> StreamingQuery:
        """Pass each micro-batch to `sink`, caching it because sinks run several actions on it."""

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            # The query ID is stored in the checkpoint, so it changes exactly when batch numbering restarts.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with persisted(batch_df):
                sink(batch_df, f"{query_id}-{batch_number}")

        writer = self._writer(stream).outputMode(output_mode)
        return writer.foreachBatch(process_batch).start(
            checkpointLocation=self.checkpoint
        )

    def append_to(self, stream: DataFrame, path: str, sink_name: str) -> StreamingQuery:
        """Append to a Parquet directory using Spark's exactly-once file sink. `sink_name` must be unique per run."""
        return self._writer(stream).start(
            path, "parquet", checkpointLocation=f"{self.checkpoint}/{sink_name}"
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream.writeStream.trigger(**trigger)
