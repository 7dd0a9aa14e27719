import pytest
from pyspark.sql import functions as F

from starforge import Warehouse
from starforge.errors import KeyConflictError, IncompleteTableError
from starforge.storage import export as export_module
from starforge.storage.export import rows_to_export
from tests.shop import (
    CUSTOMER_SCHEMA,
    JAN_1,
    JAN_2,
    JAN_3,
    MONDAY,
    SALE_SCHEMA,
    SALES,
    SHOP,
    TUESDAY,
    WEDNESDAY,
)
from tests.support import to_multiset, final_plan

MEMBER_SCHEMA = "code string, phone string, note string, customer_key int"
STORED_SALES_SCHEMA = (
    "order_id int, day date, amount int, customer_key int, loaded_at timestamp_ntz"
)


@pytest.fixture
def empty(spark, tmp_path):
    return Warehouse(spark, SHOP, str(tmp_path / "gold [1]"))


@pytest.fixture
def warehouse(frame, empty):
    empty.load_dimensions(
        {"customer": frame(CUSTOMER_SCHEMA, ("ann", "1", "first"), (None, None, None))}
    )
    empty.load_fact(
        SALES,
        frame(SALE_SCHEMA, (1, JAN_1, "ann", 5), (2, None, None, None)),
        MONDAY,
        "first",
    )
    return empty


@pytest.fixture
def sales(warehouse):
    return warehouse.facts[SALES.name]


@pytest.mark.parametrize("batch_size, members_read", [(3, 4), (500, 1002)])
def test_large_dimension_is_prefiltered_only_for_small_batches(
    frame, warehouse, configure, batch_size, members_read
):
    def build_customers_df(count, phone):
        return frame(
            CUSTOMER_SCHEMA,
            (None, None, None),
            *((f"c{n}", phone, None) for n in range(count)),
        )

    customers = warehouse.dimensions["customer"]
    customers.upsert(build_customers_df(1000, "old"))
    configure({"spark.sql.autoBroadcastJoinThreshold": "1000"})
    assert (
        customers.read_for(build_customers_df(batch_size, "new"), ["code"]).count()
        == members_read
    )

    changes = customers.upsert(
        build_customers_df(batch_size, "new").union(
            frame(CUSTOMER_SCHEMA, ("eve", None, None))
        )
    )
    assert (changes.update_count, to_multiset(changes.inserted)) == (
        batch_size,
        to_multiset([("eve", None, None, 1003)]),
    )
    assert customers.read().count() == 1003


def test_fact_load_evaluates_each_input_row_once(spark, frame, warehouse):
    udf_calls = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def count_calls(amount):
        udf_calls.add(1)
        return amount

    batch_df = frame(
        SALE_SCHEMA, (3, JAN_1, "eve", 1), (4, JAN_2, "ann", 2), (5, None, "ann", 3)
    )
    warehouse.load_fact(
        SALES, batch_df.withColumn("amount", count_calls("amount")), TUESDAY, "second"
    )
    assert udf_calls.value == 3
    assert to_multiset(warehouse.read_fact(SALES), "order_id", "amount") == to_multiset(
        [(1, 5), (4, 2), (5, 3)]
    )
    assert to_multiset(warehouse.rejects(SALES).read()) == to_multiset(
        [("eve", 1, 3, JAN_1, TUESDAY, "customer")]
    )


def test_snapshot_reloads_only_dates_with_changes_or_rejected_rows(
    frame, warehouse, sales
):
    unchanged_rows = [
        (1, JAN_1, "ann", 5),
        (1, JAN_1, "ann", 5),
        (3, JAN_3, "late", 1),
        (4, JAN_3, "ann", 1),
    ]
    sales.load_changed_dates(
        frame(SALE_SCHEMA, *unchanged_rows, (7, None, None, None)), MONDAY, "a"
    )
    warehouse.load_dimensions(
        {"customer": frame(CUSTOMER_SCHEMA, ("late", None, None))}
    )
    # Moving a value to another column counts as a change; reordering the other rows does not.
    snapshot_df = frame(SALE_SCHEMA, (None, None, None, 7), *reversed(unchanged_rows))
    sales.load_changed_dates(snapshot_df, TUESDAY, "b")
    expected = [(1, MONDAY), (1, MONDAY), (3, TUESDAY), (4, TUESDAY), (None, TUESDAY)]
    assert to_multiset(
        warehouse.read_fact(SALES), "order_id", "loaded_at"
    ) == to_multiset(expected)

    last_write = sales.table.last_write()
    sales.load_changed_dates(snapshot_df, WEDNESDAY, "c")
    assert sales.table.last_write() == last_write


def test_other_fact_writes_invalidate_fingerprints(frame, warehouse, sales):
    snapshot_df = frame(SALE_SCHEMA, (1, JAN_1, "ann", 5))
    sales.load_changed_dates(snapshot_df, MONDAY, "a")
    sales.delete(snapshot_df)
    sales.load_changed_dates(snapshot_df, TUESDAY, "b")
    assert to_multiset(
        warehouse.read_fact(SALES), "order_id", "loaded_at"
    ) == to_multiset([(1, TUESDAY), (2, MONDAY)])


@pytest.mark.parametrize("limit, shuffle_comes_first", [("10m", True), ("-1", False)])
def test_broadcast_dimensions_are_joined_after_export_shuffle(
    sales, configure, monkeypatch, limit, shuffle_comes_first
):
    monkeypatch.setattr(export_module, "SMALL_FACT_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    export_df = rows_to_export(sales)
    plan = final_plan(export_df)
    assert (plan.index("Join") < plan.index("REBALANCE")) == shuffle_comes_first
    assert to_multiset(export_df, "order_id", "code", "note") == to_multiset(
        [(1, "ann", "first"), (2, None, None)]
    )


def test_new_session_can_publish_and_query_views(spark, warehouse):
    session = spark.newSession()
    Warehouse(session, SHOP, warehouse.folder.path).publish_views()
    result_df = session.sql("""
        SELECT code, year, amount
        FROM sale JOIN customer USING (customer_key) JOIN shop_days ON sale.day = calendar_date
    """)
    assert to_multiset(result_df) == to_multiset([("ann", 2024, 5)])


def test_reading_export_after_failed_rewrite_raises(warehouse):
    assert warehouse.read_export(SALES).isEmpty()
    assert warehouse.refresh_export(SALES).row_count == 2
    failing_df = warehouse.read_flat(SALES).withColumn(
        "note", F.raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.export(SALES).write(failing_df, versions={})
    with pytest.raises(IncompleteTableError):
        warehouse.read_export(SALES)
    assert (
        warehouse.refresh_export(SALES).row_count
        == warehouse.read_export(SALES).count()
        == 2
    )


def test_adopt_preserves_surrogate_keys_and_continues_sequence(frame, empty):
    customers_df = frame(MEMBER_SCHEMA, ("bob", "1", None, 1), ("ann", "2", None, 7))
    empty.adopt(
        {
            "customer": customers_df,
            "sale": frame(STORED_SALES_SCHEMA, (1, JAN_1, 5, 7, MONDAY)),
        }
    )
    empty.load_dimensions(
        {"customer": frame(CUSTOMER_SCHEMA, ("ann", "3", None), ("eve", "4", None))}
    )
    empty.load_fact(SALES, frame(SALE_SCHEMA, (2, JAN_3, "eve", 1)), TUESDAY, "next")
    flat_rows = to_multiset(
        empty.read_flat(SALES), "order_id", "code", "phone", "customer_key"
    )
    assert flat_rows == to_multiset([(1, "ann", "3", 7), (2, "eve", "4", 8)])
    with pytest.raises(FileExistsError):
        empty.dimensions["customer"].adopt(customers_df)


@pytest.mark.parametrize("code, key", [("ann", 2), ("bob", 1), ("bob", None)])
def test_adopt_rejects_duplicate_keys_and_null_surrogate_keys(frame, empty, code, key):
    customers = empty.dimensions["customer"]
    with pytest.raises(KeyConflictError):
        customers.adopt(
            frame(MEMBER_SCHEMA, ("ann", None, None, 1), (code, None, None, key))
        )
    assert not customers.table.exists()
