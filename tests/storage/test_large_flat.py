"""Tests for denormalized reads that span multiple shuffle partitions, with dimensions too large to broadcast."""

from starforge.model.config import load_model
from starforge.operators import pieces
from starforge.storage.warehouse import Warehouse
from starforge.wholesale.star import MODEL_FILE
from tests.support import to_multiset, track_shuffle_metrics


def test_read_flat_shuffles_fact_once(spark, tmp_path, configure, monkeypatch):
    def generate_df(row_count, schema, key_expr):
        exprs_by_type = {"bigint": key_expr, "double": "id", "string": "id"}
        columns = (
            f"CAST({exprs_by_type.get(dtype, 'NULL')} AS {dtype}) AS {name}"
            for name, dtype in schema.items()
        )
        return spark.range(row_count, numPartitions=1).selectExpr(*columns)

    warehouse = Warehouse(spark, load_model(MODEL_FILE), str(tmp_path))
    (fact,), skewed_key_expr = (
        warehouse.model.facts,
        "if(id % 2 = 0, 1, nullif(id % 23, 2))",
    )
    dimension_dfs = {
        name: generate_df(20, table.schema, "id")
        for name, table in warehouse.dimensions.items()
    }
    warehouse.adopt(
        dimension_dfs
        | {
            fact.name: generate_df(
                4_000, warehouse.facts[fact.name].schema, skewed_key_expr
            )
        }
    )
    expected = to_multiset(warehouse.read_flat(fact))

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(pieces, "ROWS_PER_PIECE", 500)
    with track_shuffle_metrics(spark) as shuffle_metrics:
        assert to_multiset(warehouse.read_flat(fact)) == expected
    assert 4_000 <= shuffle_metrics["rows"] < 2 * 4_000
