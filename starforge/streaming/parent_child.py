"""Left join a parent stream, such as orders, to a child stream, with no limit on late-arriving data.

Spark's stream-stream outer join requires a watermark and drops rows that arrive behind it. An inner
join without a watermark keeps every child in state indefinitely, with all children of a hot key in
one task. This module writes joined rows directly to storage. Parents and unmatched children are
bucketed by join key, and a micro-batch touches only the buckets that contain its keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.operators.rows import union_all
from starforge.runtime import persisted
from starforge.schemas import schema_of
from starforge.storage.table import PARTITION_COLUMN, StoredTable
from starforge.storage.upsert import BucketSpec
from starforge.streaming.runner import StreamRun

# The output has one partition per micro-batch for matched rows and one per bucket for childless parents.
MATCHED_PREFIX = "matched_"
CHILDLESS_PREFIX = "childless_"


class ParentChildJoin:
    """The output and state tables of a parent-child join.

    The key of `buckets` is the join key and identifies a parent. `finish` transforms joined rows before
    they are written, for example by enriching them from static tables. It must preserve the join key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: BucketSpec,
        finish: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._buckets, self._finish = buckets, finish
        self._parents = StoredTable(spark, f"{path}/parents")
        self._waiting = StoredTable(spark, f"{path}/waiting_children")
        self._joined = StoredTable(spark, f"{path}/joined")

    def read(self) -> DataFrame:
        """Return one row per matched child and one per parent that has no children yet."""
        return self._joined.read()

    def maintain(
        self, parents: DataFrame, children: DataFrame, run: StreamRun
    ) -> StreamingQuery:
        streams = {"parent": parents, "child": children}
        combined_stream = union_all(
            df.select(F.struct("*").alias(side)) for side, df in streams.items()
        )

        def join_batch(batch_df: DataFrame, batch_id: str) -> None:
            self.add(
                *(
                    batch_df.filter(F.isnotnull(side)).select(f"{side}.*")
                    for side in streams
                ),
                batch_id,
            )

        return run.start(combined_stream, join_batch)

    def add(self, parents: DataFrame, children: DataFrame, batch_id: str) -> None:
        """Process one micro-batch idempotently.

        Rows already written by this batch are excluded when the state tables are read, and a child stays
        pending until the batch after the one that delivered its parent. A replay therefore produces the
        same rows after a failure following any of the three writes.

        A single join of children to parents yields both the matched and the pending rows.
        """
        buckets, key = self._buckets, self._buckets.key
        affected_buckets = buckets.named_by(
            parents.select(key).union(children.select(key))
        )
        existing_parents = self._parents.read_or_empty(
            schema_of(parents), affected_buckets
        ).join(parents, key, "left_anti")
        all_parents = existing_parents.unionByName(parents)
        new_children = children.withColumn("arrived_in", F.lit(batch_id))
        pending_children = self._waiting.read_or_empty(
            schema_of(new_children), affected_buckets
        ).filter(F.col("arrived_in") != batch_id)
        # Number each new parent's rows from 1, so a duplicate parent doesn't duplicate its pending children.
        numbered_parents = parents.withColumn(
            "_copy", F.row_number().over(Window.partitionBy(key).orderBy(key))
        )
        flagged_parents = existing_parents.withColumn("_copy", F.lit(0)).unionByName(
            numbered_parents
        )
        padded_parents = parents.unionByName(
            children.limit(0), allowMissingColumns=True
        )

        with persisted(
            pending_children.unionByName(new_children).join(
                flagged_parents, key, "left"
            )
        ) as joined_df:
            is_orphan = F.isnull("_copy")
            is_new_child = F.col("arrived_in") == batch_id
            has_late_parent = (F.col("_copy") > 0) & ~is_new_child
            matches = joined_df.filter(
                has_late_parent | (is_new_child & ~is_orphan)
            ).drop("arrived_in", "_copy")
            self._store_joined(matches, padded_parents, affected_buckets, batch_id)
            retained_children = joined_df.filter(
                (has_late_parent & (F.col("_copy") == 1)) | is_orphan
            ).select(new_children.columns)
            self._waiting.replace(buckets.arrange(retained_children), affected_buckets)
        self._parents.replace(buckets.arrange(all_parents), affected_buckets)

    def _store_joined(
        self,
        matches: DataFrame,
        new_parents: DataFrame,
        affected_buckets: Sequence[str],
        batch_id: str,
    ) -> None:
        """Write a batch's matched rows and refresh the childless parents in the affected buckets."""
        buckets, key = self._buckets, self._buckets.key
        childless_partitions = [
            CHILDLESS_PREFIX + bucket for bucket in affected_buckets
        ]
        childless_df = self._finish(new_parents)
        existing_childless_df = self._joined.read_or_empty(
            schema_of(childless_df), childless_partitions
        ).join(new_parents, key, "left_anti")
        childless_df = childless_df.unionByName(existing_childless_df).join(
            matches.select(key).distinct(), key, "left_anti"
        )
        childless_df = childless_df.withColumn(
            PARTITION_COLUMN, F.concat(F.lit(CHILDLESS_PREFIX), buckets.of_row)
        ).hint("rebalance", PARTITION_COLUMN)
        matched_df = self._finish(matches).withColumn(
            PARTITION_COLUMN, F.lit(MATCHED_PREFIX + batch_id)
        )
        self._joined.replace(
            matched_df.unionByName(childless_df),
            [MATCHED_PREFIX + batch_id, *childless_partitions],
        )
