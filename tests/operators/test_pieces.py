"""Tests for partitioned lookup joins."""

from starforge.operators.pieces import Partitioner, join_lookups_partitioned
from tests.support import to_multiset, track_rows_per_task, track_shuffle_metrics


def test_lookup_keys_spread_across_input_partitions_are_not_shuffled_per_row(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(4_000, numPartitions=20).selectExpr(
        "id", "id % 200 AS buyer", "id % 100 AS item"
    )
    buyers_df = spark.range(200).selectExpr("id AS code", "-id AS rating")
    items_df = spark.range(100).selectExpr("id AS code", "2 * id AS price")
    partitioner = Partitioner(4)
    lookups = [(buyers_df, ["buyer"], ["code"]), (items_df, ["item"], ["code"])]
    with track_shuffle_metrics(spark) as shuffle_metrics:
        actual = to_multiset(
            join_lookups_partitioned(
                df, partitioner, partitioner.by_hash(["buyer"]), lookups
            ),
            "id",
            "rating",
            "price",
        )
    assert actual == to_multiset([(i, -(i % 200), 2 * (i % 100)) for i in range(4_000)])
    assert 4_000 <= shuffle_metrics["rows"] < 6_000


def test_partitioned_lookup_bounds_rows_per_task(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(20_000).selectExpr("id", "id % 2000 AS item")
    items_df = spark.range(2_000).selectExpr("id AS code", "2 * id AS price")
    partitioner = Partitioner(20)
    with track_rows_per_task(spark) as rows_per_task:
        actual = to_multiset(
            join_lookups_partitioned(
                df,
                partitioner,
                partitioner.by_hash(["id"]),
                [(items_df, ["item"], ["code"])],
            ),
            "price",
        )
    assert actual == {(2 * item,): 10 for item in range(2_000)}
    assert max(rows_per_task.values()) <= 2_000
