from dataclasses import replace

import pytest

from starforge import LATIN1, Layer
from starforge.operators import pieces
from starforge.sales.model import SALES
from starforge.sales.warehouse.drills import silver_restart_after_stop
from tests.shop import (
    CUSTOMER_ROWS,
    CUSTOMER_SCHEMA,
    SALE_ROWS,
    SALE_SCHEMA,
    SHOP,
    SOURCES,
    source_tables,
)
from tests.support import to_multiset, track_reshuffled_rows


def populate_layer(layer, tables):
    for name, df in tables.items():
        layer.write(name, df.coalesce(1))
    return layer


@pytest.fixture
def raw(spark, frame, tmp_path):
    return populate_layer(
        Layer(spark, str(tmp_path / "raw"), LATIN1), source_tables(frame)
    )


@pytest.fixture
def silver(spark, tmp_path):
    return Layer(spark, str(tmp_path / "silver"))


def test_restarted_large_build_bounds_rows_per_task_in_product_lookup(
    spark, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(pieces, "ROWS_PER_PIECE", 1_000)
    row_counts = {"orders": 2_000, "order_details": 20_000, "products": 997}
    for name, schema in SALES.sources.items():
        value_exprs = (
            {"order_id": "id DIV 10", "product_id": "id % 997"}
            if name == "order_details"
            else {}
        )
        value_exprs = {next(iter(schema)): "id"} | value_exprs
        select_exprs = (
            f"CAST({value_exprs.get(column, 'NULL')} AS {dtype}) AS {column}"
            for column, dtype in schema.items()
        )
        spark.range(row_counts.get(name, 1)).selectExpr(*select_exprs).write.parquet(
            str(tmp_path / f"oltp_{name}.parquet")
        )
    with track_reshuffled_rows(spark) as rows_per_task:
        report_df = silver_restart_after_stop(spark, str(tmp_path))
    stored_counts = to_multiset(
        report_df.filter("attempt = 2 AND stored_rows > 1"), "target", "stored_rows"
    )
    assert stored_counts == to_multiset(
        [("fato_pedidos", 20_000), ("dim_produtos", 997)]
    )
    assert max(rows_per_task.values()) < 3_000
