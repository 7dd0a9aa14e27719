"""Tests for denormalizing tables that exceed the per-partition row limit."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from starforge import Join, JoinTree, denormalize, split_star
from starforge.operators import pieces
from tests.shop import CUSTOMER_ROWS, SALE_ROWS, SHOP, source_tables
from tests.support import to_multiset, track_shuffle_metrics

LINES = Join("lines", on=("order_id",), to_many=True)
TREE = JoinTree("orders", (LINES, Join("products", on=("product_id",))))

LONG_TEXT = "array_join(transform(sequence(1, 8), part -> sha2(concat(id, '/', part), 512)), '')"


@pytest.fixture
def tables(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return {
        "orders": spark.range(2_000).selectExpr(
            "id AS order_id", "sha2(string(id), 512) AS address"
        ),
        "lines": spark.range(20_000).selectExpr(
            "id DIV 10 AS order_id", "id % 50 AS product_id"
        ),
        "products": spark.range(50).selectExpr(
            "id AS product_id", "string(id) AS name"
        ),
    }


def test_order_lines_are_shuffled_once(spark, tables, monkeypatch):
    monkeypatch.setattr(pieces, "ROWS_PER_PIECE", 5_000)
    with track_shuffle_metrics(spark) as shuffle_metrics:
        assert len(denormalize(tables, TREE).collect()) == 20_000
    assert shuffle_metrics["rows"] < 30_000


def test_products_are_looked_up_per_partition(spark, tables, monkeypatch):
    monkeypatch.setattr(pieces, "ROWS_PER_PIECE", 5_000)
    # Each input partition has 500 distinct products, but repartitioning co-locates all lines of a product.
    tables["lines"] = spark.range(20_000, numPartitions=40).selectExpr(
        "id % 500 AS order_id", "id % 500 AS product_id"
    )
    with track_shuffle_metrics(spark) as shuffle_metrics:
        name_counts = to_multiset(denormalize(tables, TREE), "name")
    assert name_counts == {(None,): 18_000 + 1_500} | {
        (str(product),): 40 for product in range(50)
    }
    assert 20_000 <= shuffle_metrics["rows"] < 25_000


def test_joined_partitions_stay_near_row_limit(tables, monkeypatch):
    monkeypatch.setattr(pieces, "ROWS_PER_PIECE", 1_000)
    partition_ids_df = denormalize(tables, JoinTree("orders", (LINES,))).select(
        F.spark_partition_id()
    )
    assert max(to_multiset(partition_ids_df).values()) < 1_500


@pytest.mark.parametrize("null_safe", [False, True])
def test_partitioning_preserves_results_with_duplicate_null_and_unmatched_keys(
    frame, monkeypatch, null_safe
):
    lines = [(1, 5), (1, 5), (2, None), (2, 7), (None, 6), (9, 5)]
    tables = {
        "orders": frame(
            "order_id int, shop int", (1, 1), (1, 2), (2, 1), (3, None), (None, 1)
        ),
        "lines": frame("order_id int, product_id int", *lines),
        "products": frame(
            "product_id bigint, name string",
            (5, "a"),
            (5, "b"),
            (6, "c"),
            (None, "none"),
        ),
        "shops": frame("shop int, town string", (1, "here")),
    }
    joins = (
        Join("lines", on=("order_id",), to_many=True, null_safe=null_safe),
        Join("products", on=("product_id",), null_safe=null_safe),
        Join("shops", on=("shop",)),
    )
    expected = to_multiset(denormalize(tables, JoinTree("orders", joins)))
    monkeypatch.setattr(pieces, "ROWS_PER_PIECE", 3)
    assert to_multiset(denormalize(tables, JoinTree("orders", joins))) == expected


def test_partitioning_preserves_split_star_results(frame, monkeypatch):
    monkeypatch.setattr(pieces, "ROWS_PER_PIECE", 2)
    targets = split_star(source_tables(frame), SHOP)
    assert (to_multiset(targets["sale"]), to_multiset(targets["customer"])) == (
        to_multiset(SALE_ROWS),
        to_multiset(CUSTOMER_ROWS),
    )


def test_orders_are_shuffled_once_without_customer_columns(spark, tables, monkeypatch):
    monkeypatch.setattr(pieces, "ROWS_PER_PIECE", 5_000)
    tables["orders"] = spark.range(20_000).selectExpr(
        "id AS order_id", "id % 100 AS customer_id"
    )
    tables["customers"] = spark.range(100).selectExpr(
        "id AS customer_id", f"{LONG_TEXT} AS notes"
    )
    tree = JoinTree("orders", (Join("customers", on=("customer_id",)), LINES))
    with track_shuffle_metrics(spark) as shuffle_metrics:
        assert to_multiset(denormalize(tables, tree), F.length("notes")) == {
            (1_024,): 38_000
        }
    assert shuffle_metrics["bytes"] < 20_000 * 1_024 / 2
    assert shuffle_metrics["rows"] < 50_000


def test_products_are_shuffled_without_supplier_columns(spark, tables, monkeypatch):
    monkeypatch.setattr(pieces, "ROWS_PER_PIECE", 5_000)
    tables["lines"] = spark.range(20_000).selectExpr(
        "id DIV 10 AS order_id", "id % 9973 AS product_id"
    )
    tables["products"] = spark.range(9_973).selectExpr(
        "id AS product_id", "id % 100 AS supplier_id"
    )
    tables["suppliers"] = spark.range(100).selectExpr(
        "id AS supplier_id", f"{LONG_TEXT} AS notes"
    )
    products_join = Join(
        "products", on=("product_id",), joins=(Join("suppliers", on=("supplier_id",)),)
    )
    with track_shuffle_metrics(spark) as shuffle_metrics:
        assert to_multiset(
            denormalize(tables, JoinTree("orders", (LINES, products_join))),
            F.length("notes"),
        ) == {(1_024,): 20_000}
    assert shuffle_metrics["bytes"] < 20_000 * 1_024 / 2


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_partitioning_preserves_results_of_parent_and_nested_lookups(
    frame, configure, monkeypatch, null_safe, broadcast_limit
):
    tables = {
        "orders": frame(
            "order_id int, shop int",
            (1, 1),
            (1, 2),
            (2, 3),
            (3, None),
            (4, 1),
            (None, 1),
        ),
        "shops": frame(
            "shop bigint, town string",
            (1, "here"),
            (1, "there"),
            (2, None),
            (None, "here"),
        ),
        "towns": frame("town string, size int", ("here", 1), ("here", 2), (None, 3)),
        "lines": frame(
            "order_id int, product_id int",
            (1, 5),
            (1, 5),
            (2, None),
            (2, 7),
            (3, 6),
            (None, 6),
            (9, 5),
        ),
        "products": frame(
            "product_id int, maker int", (5, 1), (5, 2), (6, None), (None, 1)
        ),
        "makers": frame("maker int, name string", (1, "a"), (1, "b"), (None, "none")),
    }
    make_join = partial(Join, null_safe=null_safe)
    joins = (
        make_join("shops", on=("shop",)),
        make_join("towns", on=("town",)),
        make_join("lines", on=("order_id",), to_many=True),
        Join(
            "products", on=("product_id",), joins=(make_join("makers", on=("maker",)),)
        ),
    )
    expected = to_multiset(denormalize(tables, JoinTree("orders", joins)))
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    monkeypatch.setattr(pieces, "ROWS_PER_PIECE", 3)
    assert to_multiset(denormalize(tables, JoinTree("orders", joins))) == expected
