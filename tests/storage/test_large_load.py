"""Tests for fact loads that span multiple shuffle partitions, with a dimension too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from starforge.operators import pieces
from starforge.storage.warehouse import Warehouse
from tests.shop import CUSTOMER_SCHEMA, JAN_1, MONDAY, SALE_SCHEMA, SALES, SHOP
from tests.support import to_multiset, track_shuffle_metrics


def test_load_evaluates_batch_once_and_resolves_surrogate_keys(
    spark, frame, tmp_path, configure, monkeypatch
):
    warehouse = Warehouse(spark, SHOP, str(tmp_path))
    udf_calls = spark.sparkContext.accumulator(0)
    warehouse.load_dimensions(
        {"customer": frame(CUSTOMER_SCHEMA, ("ann", "1", None), (None, None, None))}
    )

    @F.udf("string")
    def count_calls(buyer):
        udf_calls.add(1)
        return buyer

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(pieces, "ROWS_PER_PIECE", 2)
    batch_df = frame(
        SALE_SCHEMA,
        (1, JAN_1, "ann", 5),
        (1, JAN_1, "ann", 5),
        (2, None, None, 1),
        (3, JAN_1, "eve", 1),
    )
    rejected_df = warehouse.load_fact(
        SALES, batch_df.withColumn("buyer", count_calls("buyer")), MONDAY, "first"
    )
    assert to_multiset(
        warehouse.read_fact(SALES), "order_id", "customer_key"
    ) == to_multiset([(1, 1), (1, 1), (2, 2)])
    assert to_multiset(rejected_df, "order_id") == to_multiset([(3,)])
    assert udf_calls.value == 4


@pytest.fixture
def shop(spark, frame, tmp_path, configure, monkeypatch):
    warehouse = Warehouse(spark, SHOP, str(tmp_path / "gold"))
    warehouse.load_dimensions(
        {
            "customer": frame(
                CUSTOMER_SCHEMA, *((str(code), None, None) for code in range(7))
            )
        }
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(pieces, "ROWS_PER_PIECE", 500)
    return warehouse


@pytest.fixture
def year_of_sales(spark):
    day_expr = "date_add(DATE '2024-01-01', int(nullif(id % 360, 5))) AS day"
    return spark.range(4_000, numPartitions=2).selectExpr(
        "id AS order_id", day_expr, "string(id % 7) AS buyer", "id amount"
    )


def test_key_lookup_and_partitioned_write_share_one_shuffle(spark, shop, year_of_sales):
    with track_shuffle_metrics(spark) as shuffle_metrics:
        shop.load_fact(SALES, year_of_sales, MONDAY, "first")
    fact_df = shop.read_fact(SALES)
    expected_df = year_of_sales.selectExpr("order_id", "day", "bigint(buyer) + 1")
    assert to_multiset(fact_df, "order_id", "day", "customer_key") == to_multiset(
        expected_df
    )
    assert 4_000 <= shuffle_metrics["rows"] < 6_000
    partition_count = len(shop.facts[SALES.name].table.partitions())
    task_count = pieces.Partitioner.holding(spark, 4_000).count
    assert partition_count == 13
    assert len(fact_df.inputFiles()) <= 2 * (partition_count + task_count)
