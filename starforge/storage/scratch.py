"""Temporary tables scoped to a single job."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starforge.runtime import new_work_dir_path
from starforge.storage.paths import Folder
from starforge.storage.table import save_table

# A reader's strategy for materializing an expensive DataFrame before reuse, e.g. `ScratchFolder.keep`.
Materializer = Callable[[DataFrame], DataFrame]


def recompute(rows: DataFrame) -> DataFrame:
    """Return `rows` unchanged, acting as a no-op `Materializer`."""
    return rows


class ScratchFolder(Folder):
    """A randomly named temporary folder in the shared work directory, deleted on context exit."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, new_work_dir_path(spark, "scratch"))

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._fs.delete(self._hadoop_path(self.path), True)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as Parquet. Unlike a checkpoint, this provides column pruning and size statistics."""
        return save_table(rows, self / uuid.uuid4().hex)
