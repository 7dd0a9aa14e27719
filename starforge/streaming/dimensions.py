"""Maintain a dimension table from out-of-order updates."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.model import Dimension
from starforge.operators.dimensions import (
    UpdateRule,
    stored_value,
    with_derived_attributes,
)
from starforge.schemas import Schema
from starforge.storage.dimension_table import DimensionTable
from starforge.streaming.runner import StreamRun

TRACKED_AS_OF = "tracked_as_of"
UNTRACKED_AS_OF = "untracked_as_of"


class UnorderedDimension:
    """A dimension table that records the event time and row ID its values came from.

    Tracked attributes come from a member's row with the latest `time_column` value, and untracked attributes
    from the earliest. In both cases the highest `row_id` breaks ties. Late and duplicate rows are therefore
    safe, and only the surrogate keys, assigned on first arrival, depend on arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dimension: Dimension,
        schema: Schema,
        time_column: str,
        row_id: str,
    ) -> None:
        self._dimension = dimension
        self._time, self._row_id = time_column, row_id
        extended_dim = replace(
            dimension,
            attributes=(*dimension.attributes, TRACKED_AS_OF, UNTRACKED_AS_OF),
        )
        as_of_type = (
            f"struct<{time_column}:{schema[time_column]},{row_id}:{schema[row_id]}>"
        )
        self._stored = DimensionTable(
            spark,
            path,
            extended_dim,
            {**schema, TRACKED_AS_OF: as_of_type, UNTRACKED_AS_OF: as_of_type},
        )

    def read(self) -> DataFrame:
        return self._stored.read().select(self._dimension.columns)

    def maintain(self, stream: DataFrame, run: StreamRun) -> StreamingQuery:
        return run.start(stream, lambda batch, _: self.merge(batch))

    def merge(self, batch: DataFrame) -> None:
        dimension = self._dimension
        tracked_columns = [TRACKED_AS_OF, *dimension.tracked]
        untracked_columns = [
            UNTRACKED_AS_OF,
            *(name for name in dimension.attributes if name not in tracked_columns),
        ]
        descending_id = F.bitwise_not(self._row_id).alias(self._row_id)
        versioned_df = with_derived_attributes(batch, dimension).withColumns(
            {
                TRACKED_AS_OF: F.struct(self._time, self._row_id),
                UNTRACKED_AS_OF: F.struct(self._time, descending_id),
            }
        )
        members_df = versioned_df.groupBy(*dimension.natural_key).agg(
            F.max_by(F.struct(*tracked_columns), TRACKED_AS_OF).alias("latest"),
            F.min_by(F.struct(*untracked_columns), UNTRACKED_AS_OF).alias("first"),
        )

        is_newer = F.col(TRACKED_AS_OF) > stored_value(TRACKED_AS_OF)
        is_older = F.col(UNTRACKED_AS_OF) < stored_value(UNTRACKED_AS_OF)
        update_exprs = {
            name: F.when(should_update, F.col(name)).otherwise(stored_value(name))
            for should_update, columns in [
                (is_newer, tracked_columns),
                (is_older, untracked_columns),
            ]
            for name in columns
        }
        updates_df = members_df.select(*dimension.natural_key, "latest.*", "first.*")
        self._stored.merge(updates_df, UpdateRule(is_newer | is_older, update_exprs))
