from dataclasses import replace

import pytest

from starforge import (
    ColumnMatrix,
    Link,
    Warehouse,
    backfill_model,
    merge_twins,
    take_over_warehouse,
)
from starforge.errors import KeyConflictError, ModelError
from starforge.storage.dimension_table import DimensionTable
from tests.shop import (
    CUSTOMER_SCHEMA,
    CUSTOMERS,
    FEB_1,
    JAN_1,
    MONDAY,
    SALE_SCHEMA,
    SALES,
    SHOP,
    SOURCES,
    TUESDAY,
)
from tests.support import to_multiset, get_file_mtimes

MEMBERS = [
    ("ann", "1", "first", 7),
    ("ann", None, "twin", 2**40),
    (None, None, None, 5),
    (None, None, None, 3),
]
# Order 1 has a legitimately repeated row and was stored for both duplicate members, order 2 for only one. Key 99 is orphaned.
STORED_SALES = [
    (1, 7),
    (1, 7),
    (1, 2**40),
    (1, 2**40),
    (2, 2**40),
    (3, 3),
    (3, 5),
    (4, 99),
    (5, None),
]


@pytest.fixture
def inherited(frame):
    sales = ((order_id, JAN_1, 1, key, MONDAY) for order_id, key in STORED_SALES)
    return {
        "customer": frame(
            "code string, phone string, note string, customer_key bigint", *MEMBERS
        ),
        "sale": frame(
            "order_id int, day date, amount int, customer_key bigint, loaded_at timestamp_ntz",
            *sales
        ),
    }


@pytest.fixture
def warehouse(spark, inherited, tmp_path):
    adopted_warehouse = Warehouse(spark, SHOP, str(tmp_path))
    adopted_warehouse.adopt(inherited, allow_twins=True)
    return adopted_warehouse


def model_with_column(table, column, target):
    """Return the shop model with a string column added to one source table and one target table."""
    customer_dim = replace(
        CUSTOMERS, attributes=CUSTOMERS.attributes + (column,) * (target == "customer")
    )
    links = (Link(customer_dim, through=("buyer",)),)
    return replace(
        SHOP,
        sources=SOURCES | {table: SOURCES[table] | {column: "string"}},
        matrix=ColumnMatrix(
            SHOP.matrix.rows + ColumnMatrix.of((column, None, target)).rows
        ),
        dimensions=(customer_dim,),
        facts=(
            replace(
                SALES,
                links=links,
                carried=SALES.carried + (column,) * (target == "sale"),
            ),
        ),
    )


def test_takeover_reports_duplicate_keys_and_orphans_and_is_idempotent(
    inherited, warehouse, tmp_path
):
    report_df = take_over_warehouse(inherited, warehouse)
    assert to_multiset(
        report_df, "dim_name", "repeated_natural_keys", "orphan_rows"
    ) == to_multiset([("customer", 2, 2)])
    mtimes_before = get_file_mtimes(tmp_path)
    take_over_warehouse(inherited, warehouse)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_duplicate_members_are_updated_individually_and_do_not_fan_out_new_facts(
    frame, warehouse
):
    warehouse.load_dimensions(
        {"customer": frame(CUSTOMER_SCHEMA, ("ann", "2", "new"), ("bob", None, None))}
    )
    sales = [(6, FEB_1, "ann", 1), (7, FEB_1, "bob", 1), (8, FEB_1, None, 1)]
    warehouse.load_fact(SALES, frame(SALE_SCHEMA, *sales), TUESDAY, "next")
    expected_members = [
        ("ann", "2", "first", 7),
        *MEMBERS[1:],
        ("bob", None, None, 2**40 + 1),
    ]
    assert to_multiset(warehouse.dimensions["customer"].read()) == to_multiset(
        expected_members
    )
    added_sales = [(6, 7), (7, 2**40 + 1), (8, 3)]
    assert to_multiset(
        warehouse.read_flat(SALES), "order_id", "customer_key"
    ) == to_multiset(STORED_SALES + added_sales)


def test_member_deduplication_keeps_legitimate_repeats_and_recovers_from_crash(
    spark, warehouse, tmp_path, monkeypatch
):
    def simulate_crash(*args, **kwargs):
        raise OSError("power cut")

    expected_sales = to_multiset([(1, 7), (1, 7), (2, 7), (3, 3), (4, 99), (5, None)])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(DimensionTable, "rewrite", simulate_crash)
        merge_twins(warehouse)
    assert (
        to_multiset(warehouse.read_fact(SALES), "order_id", "customer_key")
        == expected_sales
    )

    assert merge_twins(warehouse).merged_members == {"customer": 2}
    assert (
        to_multiset(warehouse.read_fact(SALES), "order_id", "customer_key")
        == expected_sales
    )
    assert to_multiset(warehouse.dimensions["customer"].read()) == to_multiset(
        [MEMBERS[0], MEMBERS[3]]
    )
    audit_df = spark.read.parquet(str(tmp_path / "audit/merged_members"))
    assert set(to_multiset(audit_df, "dim_name", "deleted", "survivor")) == {
        ("customer", 2**40, 7),
        ("customer", 5, 3),
    }


def test_member_deduplication_is_idempotent(warehouse, tmp_path):
    assert merge_twins(warehouse).removed_rows == {"sale": 3}
    mtimes_before = get_file_mtimes(tmp_path)
    assert merge_twins(warehouse).removed_rows == {"sale": 0}
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_attribute_backfill_updates_all_duplicate_members_without_rewriting_fact(
    frame, warehouse, tmp_path
):
    model = model_with_column("customers", "town", "customer")
    fact_mtimes = get_file_mtimes(tmp_path / "sale")
    sources = {
        "customers": frame(
            "code string, phone string, town string",
            ("ann", "9", "Porto"),
            (None, "9", "?"),
        )
    }
    backfilled, added_columns = backfill_model(model, warehouse, sources)
    assert (added_columns, get_file_mtimes(tmp_path / "sale")) == (
        {"customer": ["town"]},
        fact_mtimes,
    )
    members = to_multiset(
        backfilled.dimensions["customer"].read(), "customer_key", "phone", "town"
    )
    assert members == to_multiset(
        [(7, "1", "Porto"), (2**40, None, "Porto"), (5, None, None), (3, None, None)]
    )

    mtimes_before = get_file_mtimes(tmp_path)
    assert backfill_model(model, backfilled, sources)[1] == {}
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_fact_column_backfill_updates_export_and_requires_unique_source_keys(
    frame, warehouse
):
    model = model_with_column("orders", "channel", "sale")
    orders_df = frame("order_id bigint, channel string", (1, "web"))
    with pytest.raises(KeyConflictError):
        backfill_model(model, warehouse, {"orders": orders_df.union(orders_df)})
    backfilled, _ = backfill_model(model, warehouse, {"orders": orders_df})
    expected = [
        (order_id, key, "web" if order_id == 1 else None, MONDAY)
        for order_id, key in STORED_SALES
    ]
    export_df = backfilled.read_export(model.facts[0])
    assert to_multiset(
        export_df, "order_id", "customer_key", "channel", "loaded_at"
    ) == to_multiset(expected)
    with pytest.raises(ModelError, match="drops or retypes channel"):
        backfill_model(SHOP, backfilled, {})


def test_backfill_rejects_source_table_without_key(warehouse):
    with pytest.raises(ModelError, match="key of lines"):
        backfill_model(model_with_column("lines", "colour", "sale"), warehouse, {})
