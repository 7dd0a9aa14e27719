import random
from itertools import accumulate

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starforge.operators.ordering import (
    assign_sequential_keys,
    with_quantile_scores,
    compute_running_sums,
)
from tests.support import to_multiset


@pytest.fixture(autouse=True)
def many_ranges(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@given(
    st.sets(st.none() | st.text(max_size=3), max_size=40),
    st.integers(1, 5),
    st.booleans(),
)
@example({"a", "A", "a ", "", None, "￿", "😀", "é", "é"}, 3, False)
@example({"a", "A", "a ", "", None, "￿", "😀", "é", "é"}, 3, True)
def test_sequential_keys_are_contiguous_in_code_point_order_with_nulls_last(
    frame, keys, num_partitions, row_count_known
):
    df = frame("key string", *zip(keys)).repartition(num_partitions)
    numbered_df = assign_sequential_keys(
        df, ["key"], "id", after=10, row_count=len(keys) if row_count_known else None
    )
    sorted_keys = sorted(keys, key=lambda key: (key is None, key))
    assert to_multiset(numbered_df) == to_multiset(
        [(key, number) for number, key in enumerate(sorted_keys, start=11)]
    )


def test_key_assignment_distributes_large_input_across_partitions(spark):
    numbered_df = assign_sequential_keys(
        spark.range(300_000).repartition(5), ["id"], "key"
    )
    assert numbered_df.filter("key <> id + 1").count() == 0
    assert (
        numbered_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 75_000
    )


def test_running_sums_continue_across_range_partitions(frame):
    values = random.Random(1).choices(range(-50, 50), k=200)
    df = frame("at int, value bigint", *enumerate(values)).repartition(3)
    running_sums_df, totals = compute_running_sums(
        df, [F.asc("at")], {"upto": F.col("value")}
    )
    assert [row.upto for row in running_sums_df.orderBy("at").collect()] == list(
        accumulate(values)
    )
    assert totals == {"upto": sum(values)}


@given(st.lists(st.integers(0, 12), max_size=40))
@example([1] * 30 + [2, 3, 4, 5, 6])
def test_quantile_scores_count_strictly_smaller_values(frame, values):
    scored_df = with_quantile_scores(
        frame("v int", *zip(values)), {"up": F.col("v"), "down": -F.col("v")}, 5
    )

    def compute_score(value, sign):
        return 1 + 5 * sum(other * sign < value * sign for other in values) // len(
            values
        )

    assert to_multiset(scored_df) == to_multiset(
        [(value, compute_score(value, 1), compute_score(value, -1)) for value in values]
    )
