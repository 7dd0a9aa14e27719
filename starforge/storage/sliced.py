"""A table that overwrites rows by date, rewriting only the affected partitions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.rows import union_all
from starforge.runtime import measure, persisted
from starforge.schemas import Schema, schema_of
from starforge.storage.table import PARTITION_COLUMN, StoredTable

PERIOD_FORMATS = {"year": "yyyy", "month": "yyyy-MM", "day": "yyyy-MM-dd"}
UNDATED = "undated"
# Write tasks sort their rows, which takes over ten times their Parquet size in memory.
COPIED_BYTES_PER_TASK = 8 * 1024 * 1024

# Epoch day that represents a null date; it is earlier than any real date.
_NULL_DAY_SENTINEL = -(2**31)


class Slice(NamedTuple):
    """A date, as days since the Unix epoch, and the partition that contains it."""

    day: int
    partition: str


def period_name(date: Column | str, period: str) -> Column:
    return F.coalesce(F.date_format(date, PERIOD_FORMATS[period]), F.lit(UNDATED))


class SlicedTable:
    """A table partitioned by the day, month or year of `column`. Null is treated as a separate date.

    Overwriting a date rewrites the rest of its partition, so choose the shortest `period` that still produces
    reasonably sized files. The period is fixed when the table is created.
    """

    def __init__(
        self, spark: SparkSession, path: str, column: str, period: str = "month"
    ) -> None:
        if period not in PERIOD_FORMATS:
            raise ValueError(f"period must be one of {', '.join(PERIOD_FORMATS)}")
        self.table = StoredTable(spark, path)
        self.column = column
        self._period_when_new = period

    @property
    def period(self) -> str:
        return self.table.notes().get("period", self._period_when_new)

    def read(self) -> DataFrame:
        return self.table.read()

    def read_ends(self) -> DataFrame:
        """Read the first and last partitions, which are enough to determine the date range."""
        date_partitions = [name for name in self.table.partitions() if name != UNDATED]
        # Years before 0 or after 9999 are formatted with a sign and don't sort lexicographically.
        is_chronological = all(name[0].isdigit() for name in date_partitions)
        return self.table.read(
            date_partitions[:1] + date_partitions[-1:]
            if is_chronological
            else date_partitions
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the dates present in `rows` in a single commit."""
        if not self.table.exists():
            self.rewrite(rows)
            return
        with persisted(rows):
            self.replace_slices(rows, self.slices_in(rows))

    def delete(self, dates_df: DataFrame) -> None:
        """Delete all rows whose date appears in `dates_df`, dropping any partitions left empty."""
        existing_partitions = set(self.table.partitions())
        if slices := [
            s for s in self.slices_in(dates_df) if s.partition in existing_partitions
        ]:
            self.replace_slices(self.read().limit(0), slices)

    def rewrite(
        self, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite the given partitions, or the entire table, with `rows`."""
        if partitions is None:
            self.table.overwrite(self._gathered(rows), period=self.period)
        else:
            self.table.replace(self._gathered(rows), partitions)

    def replace_slices(
        self, rows: DataFrame, slices: Collection[Slice], gathered: bool = False
    ) -> None:
        """Overwrite `slices` with `rows`. The slices must cover every date in `rows`.

        Set `gathered` to skip the shuffle when the rows are already clustered by period.
        """
        partitions = {s.partition for s in slices}
        output_df = (
            rows.withColumn(PARTITION_COLUMN, self._partition())
            if gathered
            else self._gathered(rows)
        )
        if multi_day_partitions := (
            partitions - {UNDATED} if self.period != "day" else ()
        ):
            retained_df = self._read_for_copying(
                multi_day_partitions, schema_of(rows)
            ).withColumn("_day", self._day())
            # Build one SQL expression so that thousands of dates need only a single Py4J call.
            retained_df = retained_df.filter(
                f"_day NOT IN ({', '.join(str(s.day) for s in slices)})"
            ).drop("_day")
            # The source files are already partitioned by period, so these rows need no shuffle.
            output_df = output_df.unionByName(
                retained_df.withColumn(PARTITION_COLUMN, self._partition())
            )
        self.table.replace(output_df, partitions, period=self.period)

    def slices(self, among: Column | None = None) -> Column:
        """Return an aggregate that collects distinct slices. Its size is bounded by date count, not row count."""
        slice_struct = F.struct(
            self._day().alias("day"), self._partition().alias("partition")
        )
        return F.collect_set(
            slice_struct if among is None else F.when(among, slice_struct)
        )

    def slices_in(self, rows: DataFrame) -> list[Slice]:
        return measure(rows, slices=self.slices())["slices"]

    def _read_for_copying(
        self, partitions: Collection[str], schema: Schema
    ) -> DataFrame:
        """Read a few partitions per scan to keep tasks small, since Spark splits each scan across the cores."""
        bytes_per_scan = (
            COPIED_BYTES_PER_TASK * self.table.spark.sparkContext.defaultParallelism
        )
        scan_groups, total_bytes = defaultdict(list), 0
        for partition in sorted(partitions):
            total_bytes += self.table.size_bytes([partition])
            scan_groups[total_bytes // bytes_per_scan].append(partition)
        return union_all(
            self.table.read_or_empty(schema, group) for group in scan_groups.values()
        )

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by period, so small partitions get one file and large ones are split across tasks."""
        return rows.withColumn(PARTITION_COLUMN, self._partition()).hint(
            "rebalance", PARTITION_COLUMN
        )

    def _day(self) -> Column:
        return F.coalesce(F.unix_date(self.column), F.lit(_NULL_DAY_SENTINEL))

    def _partition(self) -> Column:
        return period_name(self.column, self.period)
