"""Check that approximate and nondeterministic jobs stay within their documented bounds of the exact result."""

import pytest

from starforge.definitions import load_sql_definition
from starforge.sales.reports.customers import approx_distinct_customers
from starforge.sales.reports.orders import VALUE_QUANTILES, approx_order_value_quantiles
from starforge.sales.streams.warehouse import stream_dimension_upsert
from tests.support import assert_matches_sql, connect


def test_approx_distinct_customers_is_within_five_percent(spark, large_tables):
    exact = connect(large_tables).sql(f"""
        SELECT category_id, period, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) AS period
              FROM ({load_sql_definition("sold_lines")}) WHERE order_date IS NOT NULL AND customer_id IS NOT NULL)
        GROUP BY ALL""")
    expected = {
        row[:2]: (row[2], pytest.approx(row[3], rel=0.05, abs=2))
        for row in exact.fetchall()
    }
    assert {
        row[:2]: row[2:]
        for row in approx_distinct_customers(spark, large_tables).collect()
    } == expected


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, large_tables):
    exact = connect(large_tables).sql(f"""
        SELECT ship_country, year(order_date), list(revenue ORDER BY revenue)
        FROM ({load_sql_definition("order_totals")}) GROUP BY ALL""")
    values_by_group = {row[:2]: row[2] for row in exact.fetchall()}
    actual = approx_order_value_quantiles(spark, large_tables).collect()
    assert {row[:2]: row.order_count for row in actual} == {
        key: len(values) for key, values in values_by_group.items()
    }
    for row in actual:
        values, order_count = values_by_group[row[:2]], row.order_count
        for name, quantile in VALUE_QUANTILES.items():
            rank_tolerance = order_count / 200 + 1
            acceptable_values = [
                value
                for rank, value in enumerate(values, 1)
                if abs(rank - quantile * order_count) <= rank_tolerance
            ]
            assert pytest.approx(row[name]) in acceptable_values


def test_streaming_upsert_produces_contiguous_surrogate_keys_and_expected_attributes(
    spark, medium_tables
):
    customers = stream_dimension_upsert(spark, medium_tables).toArrow()
    assert sorted(customers["id_dim_clientes"].to_pylist()) == list(
        range(1, len(customers) + 1)
    )
    attributes = customers.drop_columns("id_dim_clientes")
    assert_matches_sql(
        attributes, load_sql_definition("customer_attributes"), medium_tables
    )
