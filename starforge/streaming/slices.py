"""Overwrite tables by date from streams that split a date across batches or deliver its runs out of order.

There is no watermark, so a date can be resent years later. The state holds one row per date.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.operators.rows import union_all
from starforge.runtime import checkpoint_with_metrics
from starforge.storage.sliced import SlicedTable, period_name
from starforge.storage.table import PARTITION_COLUMN, StoredTable
from starforge.streaming.runner import StreamRun

Transform = Callable[[DataFrame], DataFrame]


class LatestSliceTable:
    """A table that keeps only the rows with the highest `version_column` value for each date in `date_column`.

    Each partition holds one day's rows from one micro-batch, and a small state table tracks each day's latest
    version. A micro-batch therefore reads no stored data rows and writes only its own, regardless of history size.
    """

    def __init__(
        self, spark: SparkSession, path: str, date_column: str, version_column: str
    ) -> None:
        self.table = StoredTable(spark, f"{path}/rows")
        self._newest = StoredTable(spark, f"{path}/newest")
        self._day = period_name(date_column, "day")
        self._version = F.col(version_column)

    def read_days(self, days: Collection[str]) -> DataFrame:
        return self.table.read(self._partitions_of(days))

    def merge(self, batch_df: DataFrame, batch_id: str) -> list[str]:
        """Merge a micro-batch by date: overwrite on a newer version, append on the same one and ignore older ones.

        Returns the days that received rows. Replays are idempotent because a batch overwrites its own partitions.
        """
        incoming_versions = batch_df.select(
            self._day.alias("_day"), self._version.alias("_newest")
        )
        stored_versions = self._newest.read_or_empty(
            dict(incoming_versions.dtypes)
        ).withColumnRenamed("_newest", "_known")
        grouped_by_day = union_all([incoming_versions, stored_versions]).groupBy("_day")
        daily_versions = grouped_by_day.agg(
            F.max("_newest").alias("sent"), F.max("_known").alias("known")
        )
        daily_versions, metrics = checkpoint_with_metrics(
            daily_versions.withColumn("_newest", F.greatest("sent", "known")),
            taken=F.collect_list(
                F.when(F.col("sent") == F.col("_newest"), F.col("_day"))
            ),
            overtaken=F.collect_list(
                F.when(F.col("sent") > F.col("known"), F.col("_day"))
            ),
        )
        latest_versions = daily_versions.select("_day", "_newest")
        # Safe to broadcast: at one row per day, a century is only 36,525 rows.
        is_latest = (self._day == F.col("_day")) & (self._version == F.col("_newest"))
        latest_df = batch_df.join(F.broadcast(latest_versions), is_latest, "left_semi")
        partitioned_df = latest_df.withColumn(
            PARTITION_COLUMN, F.concat(self._day, F.lit(f"_{batch_id}"))
        ).hint("rebalance", PARTITION_COLUMN)
        batch_partitions = [f"{day}_{batch_id}" for day in metrics["taken"]]
        self.table.replace(
            partitioned_df,
            [*batch_partitions, *self._partitions_of(metrics["overtaken"])],
        )
        self._newest.overwrite(latest_versions)
        return metrics["taken"]

    def _partitions_of(self, days: Collection[str]) -> list[str]:
        return self.table.partitions([f"{day}_" for day in days])


def maintain_slices(
    stream: DataFrame, slices: LatestSliceTable, run: StreamRun
) -> StreamingQuery:
    """Merge every micro-batch into `slices`."""
    return run.start(stream, slices.merge)


def maintain_totals(
    stream: DataFrame,
    partials: LatestSliceTable,
    totals: SlicedTable,
    condense: Transform,
    finish: Transform,
    run: StreamRun,
) -> StreamingQuery:
    """Incrementally aggregate the latest version of each date's rows.

    `condense` reduces a micro-batch to partial aggregates that retain the date and version. `finish`
    combines all partial aggregates for the given dates into totals, which allows exact distinct
    counts. Only the dates that a micro-batch changes are recomputed.
    """

    def update_totals(batch_df: DataFrame, batch_id: str) -> None:
        updated_days = partials.merge(condense(batch_df), batch_id)
        totals.replace(finish(partials.read_days(updated_days)))

    return run.start(stream, update_totals)
