"""Grouping and join helpers for heavily skewed data."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files when it finishes, instead of waiting for garbage collection.

    If each step materializes its result, only one step's shuffle files are on disk at a time.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def document_key(*content_cols: str) -> Column:
    """Build a composite key from `doc_id` and a content hash to distinguish documents with duplicate or null IDs."""
    return F.struct("doc_id", F.xxhash64(*content_cols).alias("content")).alias("key")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, /, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without forcing a group into one task.

    Rows are salted by `salt_by`. Each group is partially aggregated before the shuffle, and its result is
    replicated only to the salts it uses, so single-row groups are not expanded. Keys must not be null.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), get_shuffle_partitions(df.sparkSession))
    )
    agg_df = salted_df.groupBy(*keys).agg(
        F.collect_set("_salt").alias("_salt"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return salted_df.join(
        agg_df.withColumn("_salt", F.explode("_salt")), [*keys, "_salt"]
    ).drop("_salt")


def mark_group_survivors(df: DataFrame, group_col: str, *order_by: Column) -> DataFrame:
    """Mark the first row in each group as kept, sorting ascending by `order_by`, then by ID (nulls last).

    `df` must have a `key` column and a unique `row_no`. Adds `keep_id`, `group_size` and `kept`.
    """
    sort_key = F.struct(*order_by, F.isnull("key.doc_id"), "key", "row_no")
    ranked_df = with_group_aggregates(
        df, [group_col], "row_no", first=F.min(sort_key), group_size=F.count("*")
    )
    return ranked_df.withColumns(
        {
            "keep_id": F.col("first.key.doc_id"),
            "kept": F.col("row_no") == F.col("first.row_no"),
        }
    ).drop("first")


def join_documents(
    docs: DataFrame, join_key: Column, decisions_df: DataFrame
) -> DataFrame:
    """Join each decision to its full `document` struct on `key`. This is the only step that shuffles full texts."""
    keyed_df = docs.select(join_key, F.struct("*").alias("document")).dropDuplicates(
        ["key"]
    )
    return keyed_df.join(decisions_df, "key")


def filter_kept_documents(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the rows of `docs` marked as kept by `mark_group_survivors`, preserving all columns."""
    return join_documents(
        docs, document_key("text"), decisions_df.filter("kept").select("key")
    ).select("document.*")
