import pytest
from pyspark.sql import functions as F

from starforge import Join, JoinTree, denormalize, split_star
from starforge.errors import ModelError
from starforge.operators.joins import (
    with_hash_join_hint,
    drop_columns_matching,
    join_with_suffixes,
    left_join_skewed,
    null_safe_join,
)
from starforge.operators.rows import get_latest_per_key, union_all
from starforge.operators.skew import SALT_COLUMN, with_salt
from starforge.operators.wide import find_duplicate_lookup_keys
from tests.shop import CUSTOMER_ROWS, ROWS, SALE_ROWS, SHOP, source_tables
from tests.support import to_multiset, final_plan

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    ids_df = spark.range(0, 40_000, numPartitions=8)
    return ids_df.selectExpr("if(id % 2 = 0, 0, id) AS key", "rand(1) AS load")


def test_overlapping_columns_are_suffixed_and_can_be_dropped(frame):
    left_df = frame("id int, name string", (1, None), (2, "b"))
    right_df = frame("id int, name string", (1, "x"))
    joined_df = join_with_suffixes(left_df, right_df, ["id"], suffixes=("", "_y"))
    assert joined_df.columns == ["id", "name", "name_y"]
    assert to_multiset(drop_columns_matching(joined_df, "_y$")) == to_multiset(
        [(1, None), (2, "b")]
    )


@pytest.mark.parametrize("null_safe, found", [(False, None), (True, "none")])
@pytest.mark.parametrize("to_many", [False, True])
def test_null_keys_match_only_in_null_safe_joins(frame, null_safe, found, to_many):
    tables = {
        "a": frame("id int", (1,), (None,)),
        "b": frame("id int, v string", (1, "one"), (None, "none")),
    }
    tree = JoinTree("a", (Join("b", on=("id",), null_safe=null_safe, to_many=to_many),))
    assert to_multiset(denormalize(tables, tree)) == to_multiset(
        [(1, "one"), (None, found)]
    )


def test_split_star_keeps_all_orders_and_only_referenced_members(frame):
    targets = split_star(source_tables(frame), SHOP)
    assert to_multiset(targets["sale"]) == to_multiset(SALE_ROWS)
    assert to_multiset(targets["customer"]) == to_multiset(CUSTOMER_ROWS)


def test_split_star_matches_wide_table_projections_with_duplicate_lookup_keys(frame):
    tables = source_tables(
        frame, customers=[*ROWS["customers"], ("ann", "9", None), ("bob", "2", None)]
    )
    wide_df = denormalize(tables, SHOP.joins)
    targets = split_star(tables, SHOP)
    assert to_multiset(targets["sale"]) == to_multiset(
        wide_df, "order_id", "day", "buyer", "amount"
    )
    assert to_multiset(targets["customer"]) == to_multiset(
        wide_df.select("buyer", "phone", "note").distinct()
    )
    assert targets["sale"].count() == len(SALE_ROWS) + 3
    duplicates_df = find_duplicate_lookup_keys(tables, SHOP.joins)
    assert to_multiset(duplicates_df) == to_multiset(
        [("customers", "ann", 2), ("customers", "bob", 2)]
    )


def test_split_star_prunes_joins_that_cannot_affect_the_target(frame):
    tables = source_tables(frame)
    fail_on_read = F.raise_error("this table was read").isNull()
    without_lines = tables | {"lines": tables["lines"].filter(fail_on_read)}
    assert to_multiset(
        split_star(without_lines, SHOP, only=["customer"])["customer"]
    ) == to_multiset(CUSTOMER_ROWS)
    without_customers = tables | {"customers": tables["customers"].filter(fail_on_read)}
    assert to_multiset(
        split_star(without_customers, SHOP, ["customers"], ["sale"])["sale"]
    ) == to_multiset(SALE_ROWS)


def test_split_star_rejects_table_missing_a_declared_column(frame):
    tables = source_tables(frame)
    with pytest.raises(ModelError, match="orders lacks day"):
        split_star(tables | {"orders": tables["orders"].drop("day")}, SHOP)


def test_left_join_splits_skewed_child_partition_across_tasks(spark, configure, skewed):
    configure(SKEW_JOIN_CONF)
    joined_df = left_join_skewed(spark.range(40_000), skewed, ["id"], ["key"])
    assert "skew=true" in final_plan(joined_df)
    assert joined_df.count() == 40_000 + 19_999


def test_hot_key_is_split_when_joined_to_its_own_aggregate(configure, skewed):
    configure(SKEW_JOIN_CONF)
    assert "skew=true" in final_plan(
        null_safe_join(skewed, skewed.groupBy("key").count(), ["key"])
    )


def test_hash_join_hint_avoids_sorting_skewed_rows_for_large_lookup(
    spark, configure, skewed
):
    lookup_df = spark.range(1_000).selectExpr("id AS key", "string(id) AS name")
    assert "BroadcastHashJoin" in final_plan(
        join_with_suffixes(skewed, with_hash_join_hint(lookup_df), ["key"])
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    joined_df = join_with_suffixes(skewed, with_hash_join_hint(lookup_df), ["key"])
    assert "Sort" not in final_plan(joined_df)
    assert tuple(joined_df.agg(F.count("*"), F.count("name")).first()) == (
        40_000,
        20_500,
    )


def test_salting_splits_hot_key_evenly_and_leaves_other_keys_unsalted(skewed):
    salted_df = with_salt(skewed, ["key"], tasks=8)
    rows_per_salt = dict(
        salted_df.filter("key = 0").groupBy(SALT_COLUMN).count().collect()
    )
    assert rows_per_salt == pytest.approx(dict.fromkeys(range(4), 5_000), rel=0.1)
    assert to_multiset(salted_df.filter("key <> 0"), SALT_COLUMN) == to_multiset(
        [(0,)] * 20_000
    )


def test_union_all_aligns_columns_by_name(frame):
    union_df = union_all(
        [
            frame("a int, b int", (1, 2)),
            frame("b int, a int", (2, 1)),
            frame("b int", (3,)),
        ]
    )
    assert to_multiset(union_df) == to_multiset([(1, 2), (1, 2), (None, 3)])


def test_get_latest_per_key_preserves_nulls_in_latest_row(frame):
    versions = [("a", "old", 1), ("a", None, 2), (None, "x", 1), (None, "y", 3)]
    df = frame("k string, v string, at int", *versions)
    assert to_multiset(get_latest_per_key(df, ["k"], ["v"], ["at"])) == to_multiset(
        [("a", None), (None, "y")]
    )
