"""Tests for exports that span multiple shuffle partitions, with dimensions too large to broadcast."""

from pyspark.sql import functions as F

from starforge.operators import pieces
from starforge.sales.model import ORDER_LINES, SALES
from starforge.storage.export import rows_to_export
from starforge.storage.warehouse import Warehouse
from tests import shop
from tests.support import to_multiset, track_shuffle_metrics, final_plan


def test_export_shuffles_fact_once_for_all_dimensions(
    spark, tmp_path, configure, monkeypatch
):
    def generate_df(row_count, schema, key_expr):
        exprs_by_type = {"bigint": key_expr, "string": F.col("id")}
        columns = (
            exprs_by_type.get(dtype, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in schema.items()
        )
        return spark.range(row_count, numPartitions=1).select(*columns)

    warehouse = Warehouse(spark, SALES, str(tmp_path))
    fact_table = warehouse.facts[ORDER_LINES.name]
    skewed_key_expr = F.expr("if(id % 2 = 0, 1, nullif(id % 23, 2))")
    dimension_dfs = {
        name: generate_df(20, table.schema, F.col("id"))
        for name, table in warehouse.dimensions.items()
    }
    lines_df = generate_df(4_000, fact_table.schema, skewed_key_expr).withColumn(
        "order_id", F.monotonically_increasing_id()
    )
    warehouse.adopt(dimension_dfs | {ORDER_LINES.name: lines_df})
    expected = to_multiset(warehouse.read_flat(ORDER_LINES))

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(pieces, "ROWS_PER_PIECE", 500)
    with track_shuffle_metrics(spark) as shuffle_metrics:
        rows = (
            rows_to_export(fact_table)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert to_multiset([row[:-1] for row in rows]) == expected
    assert shuffle_metrics["rows"] < 2 * 4_000
    assert max(to_multiset([row[-1:] for row in rows]).values()) <= 3 * 500


def test_export_sorts_rows_before_joining_dimensions(
    spark, frame, tmp_path, configure, monkeypatch
):
    warehouse = Warehouse(spark, shop.SHOP, str(tmp_path))
    fact = shop.SALES
    warehouse.load_dimensions(
        {"customer": frame(shop.CUSTOMER_SCHEMA, *shop.CUSTOMER_ROWS)}
    )
    warehouse.load_fact(
        fact, frame(shop.SALE_SCHEMA, *shop.SALE_ROWS), shop.MONDAY, "first"
    )
    expected = to_multiset(warehouse.read_flat(fact))

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(pieces, "ROWS_PER_PIECE", 2)
    plan = final_plan(
        rows_to_export(warehouse.facts[fact.name]).sortWithinPartitions(*fact.export_by)
    )
    post_join_plan, _ = plan.split("ShuffledHashJoin", 1)
    assert "Sort " not in post_join_plan
    warehouse.refresh_export(fact)
    assert to_multiset(warehouse.read_export(fact)) == expected
