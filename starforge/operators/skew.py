"""Salt skewed keys to avoid straggler tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import null_safe_join
from starforge.runtime import checkpoint_with_metrics

SALT_COLUMN = "_salt"


def with_salt(df: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """Add `SALT_COLUMN` to shuffle by alongside `keys`, limiting each group to about 1/`tasks` of the rows.

    Groups within that limit get salt 0 and are not split. The salt is a hash of the row, so it is
    deterministic across task retries.
    """
    counts, metrics = checkpoint_with_metrics(
        df.groupBy(*keys).count(), total=F.sum("count")
    )
    salt_buckets = F.ceil(F.col("count") * tasks / (metrics["total"] or 1)).alias(
        "_pieces"
    )
    hot_keys = counts.select(*keys, salt_buckets).filter("_pieces > 1")
    # Fewer than `tasks` groups can each exceed 1/`tasks` of the rows, which bounds the broadcast size.
    joined = null_safe_join(df, F.broadcast(hot_keys), keys, "left")
    salt = F.pmod(F.xxhash64(*df.columns), F.coalesce("_pieces", F.lit(1)))
    return joined.withColumn(SALT_COLUMN, salt).drop("_pieces")
