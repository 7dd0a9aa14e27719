"""Tests for approximate reports and models on synthetic datasets small enough to verify by hand."""

from datetime import date, timedelta

import pytest

from starforge.sales.learning.demand import category_demand_forecast
from starforge.sales.learning.lateness import late_shipment_risk
from starforge.sales.learning.recommendations import product_recommendations
from starforge.sales.learning.segments import customer_segments
from starforge.sales.model import SOURCES
from starforge.sales.reports.customers import approx_distinct_customers
from starforge.sales.reports.orders import approx_order_value_quantiles
from tests.shop import FEB_1, JAN_1
from tests.support import to_multiset

LONG_AGO = date(2020, 1, 1)


@pytest.fixture
def dump(frame, tmp_path):
    """Return a function that writes order, line and product dicts to Parquet, filling missing columns with null."""

    def write_dump(orders, lines=(), products=()):
        for name, records in {
            "orders": orders,
            "order_details": lines,
            "products": products,
        }.items():
            rows = (
                [record.get(column) for column in SOURCES[name]] for record in records
            )
            frame(SOURCES[name], *rows).write.parquet(
                str(tmp_path / f"oltp_{name}.parquet")
            )
        return str(tmp_path)

    return write_dump


def order(order_id, customer_id=None, day=None, **extra_columns):
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_date": day,
        **extra_columns,
    }


def line(order_id, product_id=None, quantity=1, price=1.0):
    return {
        "order_id": order_id,
        "product_id": product_id,
        "quantity": quantity,
        "unit_price": price,
    }


def test_repeat_customer_counts_once_in_yearly_and_overall_totals(spark, dump):
    orders = [
        order(1, "a", JAN_1),
        order(2, "a", FEB_1),
        order(3, "", FEB_1),
        order(4, "A", LONG_AGO),
    ]
    orders += [order(5, None, JAN_1), order(6, "b", None)]
    lines = [line(order_id, 7) for order_id in (1, 1, 2, 3, 4, 5, 6, 99)] + [
        line(1, 404),
        line(1, None),
    ]
    actual_df = approx_distinct_customers(
        spark, dump(orders, lines, [{"product_id": 7, "category_id": 1}])
    )
    monthly_rows = [(1, "2020-01", 1, 1), (1, "2024-01", 2, 1), (1, "2024-02", 2, 2)]
    rollup_rows = [(1, "2020", 1, 1), (1, "2024", 4, 2), (1, "all", 5, 3)]
    uncategorized_rows = [(None, period, 2, 1) for period in ("2024-01", "2024", "all")]
    assert to_multiset(actual_df) == to_multiset(
        monthly_rows + rollup_rows + uncategorized_rows
    )


def test_quantiles_are_exact_for_small_groups(spark, dump):
    orders = [
        order(order_id, day=JAN_1, ship_country="PT") for order_id in range(1, 101)
    ]
    orders += [order(101), order(102, day=JAN_1, ship_country="pt ")]
    lines = [line(order_id, price=float(order_id)) for order_id in range(1, 101)] + [
        line(102, quantity=-2)
    ]
    assert to_multiset(
        approx_order_value_quantiles(spark, dump(orders, lines))
    ) == to_multiset(
        [
            ("PT", 2024, 100, 50, 90, 99),
            (None, None, 1, 0, 0, 0),
            ("pt ", 2024, 1, -2, -2, -2),
        ]
    )


def test_risk_increases_from_fast_to_unknown_to_slow_shipper(spark, dump):
    def make_order(order_id, day, shipper_id, days_to_ship=None):
        required_date = day + timedelta(7)
        shipped_date = day + timedelta(days_to_ship) if days_to_ship else None
        return order(
            order_id,
            day=day,
            ship_via=shipper_id,
            required_date=required_date,
            shipped_date=shipped_date,
        )

    late_orders = [
        make_order(order_id, LONG_AGO, 1, days_to_ship=9) for order_id in range(20)
    ]
    on_time_orders = [
        make_order(order_id, LONG_AGO, 2, days_to_ship=7) for order_id in range(20, 40)
    ]
    orders_to_score = [
        make_order(101, JAN_1, 1, days_to_ship=1),
        make_order(102, JAN_1, 2),
        make_order(103, JAN_1, None),
    ]
    actual_df = late_shipment_risk(
        spark,
        dump([*late_orders, *on_time_orders, *orders_to_score, order(104, day=JAN_1)]),
    )
    orders_by_risk = actual_df.orderBy("risk").select("order_id", "was_late").collect()
    assert orders_by_risk == [(102, None), (103, None), (101, False)]


def test_linear_trend_is_forecast_exactly(spark, dump):
    months = [date(2021 + i // 12, i % 12 + 1, 1) for i in range(36)]
    orders = [order(i, day=month) for i, month in enumerate(months)] + [order(99)]
    lines = [line(i, 7, 100 + 10 * i) for i in range(36)]
    lines += [line(0, 7, None), line(35, 404, 5000), line(99, 7, 5000)]
    actual_df = category_demand_forecast(
        spark, dump(orders, lines, [{"product_id": 7, "category_id": 1}])
    )
    assert sorted(actual_df.collect()) == [
        (1, months[i], 100 + 10 * i, 245, pytest.approx(100 + 10 * i))
        for i in range(30, 36)
    ]


def test_five_customer_groups_map_to_segments_by_descending_revenue(spark, dump):
    expected_segments = dict(enumerate([1, 2, 3, 4, 5] * 3))
    orders = [order(i, f"c{i}", JAN_1) for i in expected_segments] + [
        order(98, "undated"),
        order(99),
    ]
    lines = [
        line(i, price=10.0 ** (6 - segment))
        for i, segment in expected_segments.items()
        if segment < 5
    ]
    actual_df = customer_segments(spark, dump(orders, lines))
    assert dict(actual_df.select("customer_id", "segment").collect()) == {
        f"c{i}": segment for i, segment in expected_segments.items()
    }


def test_co_purchased_product_outranks_best_seller_and_held_out_purchases_are_ignored(
    spark, dump
):
    baskets = [[1, 2]] * 8 + [[3]] * 10 + [[4]] * 9
    orders = [
        order(order_id, f"c{order_id}", LONG_AGO) for order_id in range(len(baskets))
    ]
    orders += [
        order(50, "me", LONG_AGO),
        order(51, "me", JAN_1),
        order(52, None, LONG_AGO),
    ]
    lines = [
        line(order_id, product_id)
        for order_id, basket in enumerate(baskets)
        for product_id in basket
    ]
    lines += [
        line(50, 1),
        line(50, 1),
        line(50, None),
        line(51, 2),
        line(51, 8),
        line(52, 9),
    ]
    actual_df = product_recommendations(spark, dump(orders, lines)).filter(
        "customer_id = 'me'"
    )
    assert to_multiset(actual_df, "place", "product_id") == to_multiset(
        [(1, 2), (2, 3), (3, 4)]
    )
