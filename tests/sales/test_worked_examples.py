"""Tests for reports and data quality checks on a small synthetic dataset. All expected rows were computed by hand."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from starforge.jobs import all_jobs
from starforge.sales.model import DIMENSIONS
from tests.shop import FEB_1, MONDAY, TUESDAY
from tests.support import to_multiset, write_tables

OCTOBER = date(2023, 10, 1)
DECEMBER = date(2023, 12, 1)
SAT = date(2023, 12, 30)
SUN = date(2023, 12, 31)
MON = date(2024, 1, 1)

DUMP = {
    "oltp_orders": (
        "order_id customer_id employee_id ship_via order_date required_date shipped_date freight ship_country",
        (1, "a", 1, 1, SAT, SAT, MON, 10.0, "PT"),
        (2, "a", 1, 1, MON, None, SAT, -1.0, None),
        (3, "b", 2, 9, MON, MON, None, None, "PT"),
        (4, None, None, None, None, None, None, 5.0, None),
    ),
    "oltp_order_details": (
        "order_id product_id unit_price quantity discount",
        (1, 7, 10.0, 2, 0.0),
        (1, 7, 10.0, 2, 0.0),
        (2, 7, 10.0, 8, 0.5),
        (3, 8, 15.0, 1, None),
        (3, 404, 5.0, 1, 0.0),
        (3, None, None, 0, 1.5),
        (99, 7, 1.0, 1, 0.0),
    ),
    "oltp_products": (
        "product_id product_name supplier_id category_id units_in_stock units_on_order reorder_level discontinued",
        (7, "Tea", 1, 1, 20, 4, 24, 0),
        (8, "Jam", None, None, None, None, 5, 1),
        (9, "Salt", None, 1, 1, None, None, 0),
    ),
    "oltp_categories": ("category_id category_name", (1, "Drinks")),
    "oltp_customers": ("customer_id", ("a",)),
    "oltp_employees": ("employee_id first_name last_name", (1, "Ann", "Lee")),
    "oltp_shippers": ("shipper_id company_name", (1, "Swift")),
    "silver_fact_rows": (
        "run_at order_id order_date product_id supplier_id quantity units_in_stock units_on_order",
        (MONDAY, 1, SAT, 7, 1, 2, 20, 4),
        (MONDAY, 1, SAT, 7, 1, 2, 20, 4),
        (MONDAY, 5, MON, 8, 1, 1, None, None),
        (TUESDAY, 2, MON, 7, 1, 8, 15, None),
        (TUESDAY, 6, MON, None, None, None, None, None),
    ),
    # Every dimension has a null member from the first run. Product 7 arrives one run late; product 8 never arrives.
    "silver_dim_rows": (
        "row_id run_at dim_name product_id supplier_id",
        *(
            (row_id, MONDAY, dimension.name, None, None)
            for row_id, dimension in enumerate(DIMENSIONS)
        ),
        (10, MONDAY, "dim_fornecedores", None, 1),
        (11, TUESDAY, "dim_produtos", 7, None),
    ),
    "bucket_files": (
        "file_path content",
        ("raw/products_x/a.csv", b"product_id\n7\n7.0\nx\n9\n"),
        ("raw/customers_x/b.csv", b"customer_id\na\nA\n"),
    ),
}

# Line count, order count, quantity and revenue for each of the three orders that have lines.
FIRST = (2, 1, 4, 40)
SECOND = (1, 1, 8, 40)
THIRD = (3, 1, 2, 20)

EXPECTED = {
    "sales_cube": [
        (0, 2023, "Drinks", "PT", *FIRST),
        (0, 2024, "Drinks", None, *SECOND),
        (0, 2024, None, "PT", *THIRD),
        (1, 2023, "Drinks", None, *FIRST),
        (1, 2024, "Drinks", None, *SECOND),
        (1, 2024, None, None, *THIRD),
        (2, 2023, None, "PT", *FIRST),
        (2, 2024, None, None, *SECOND),
        (2, 2024, None, "PT", *THIRD),
        (3, 2023, None, None, *FIRST),
        (3, 2024, None, None, 4, 2, 10, 60),
        (4, None, "Drinks", "PT", *FIRST),
        (4, None, "Drinks", None, *SECOND),
        (4, None, None, "PT", *THIRD),
        (5, None, "Drinks", None, 3, 2, 12, 80),
        (5, None, None, None, *THIRD),
        (6, None, None, "PT", 5, 2, 6, 60),
        (6, None, None, None, *SECOND),
        (7, None, None, None, 6, 3, 14, 100),
    ],
    "open_order_backlog": [
        (1, SAT, 1, 4, 0),
        (1, SUN, 1, 4, 1),
        (9, MON, 1, 2, 0),
        *(
            (*idle_shipper_day, 0, 0, 0)
            for idle_shipper_day in [
                (1, MON),
                (9, SAT),
                (9, SUN),
                (None, SAT),
                (None, SUN),
                (None, MON),
            ]
        ),
    ],
    "shipper_service_levels": [
        (1, DECEMBER, "Swift", 1, 10, 1, 1, 2, 2),
        (1, MON, "Swift", 1, -1, 1, 0, -2, -2),
        (None, MON, None, 1, 0, 0, 0, None, None),
        (None, None, None, 1, 5, 0, 0, None, None),
    ],
    "employee_quarter_ranking": [
        (OCTOBER, 1, "Ann Lee", 1, 40, 1, None, 1),
        (MON, 1, "Ann Lee", 1, 40, 1, 1, 0.667),
        (MON, 2, None, 1, 20, 2, None, 0.333),
    ],
    "daily_category_sales": [
        (1, SAT, 40, 40, 40),
        (1, SUN, 0, 20, 40),
        (1, MON, 40, 26.667, 40),
        (None, SAT, 0, 0, 0),
        (None, SUN, 0, 0, 0),
        (None, MON, 20, 6.667, 20),
    ],
    "product_abc_classes": [
        (7, 80, 1, 0.8, "A"),
        (8, 15, 2, 0.95, "B"),
        (404, 5, 3, 1, "C"),
    ],
    "product_stock_cover": [
        (7, 1, 12, 24, 180, True),
        (8, None, 1, 0, 0, False),
        (9, None, 0, 1, None, False),
    ],
    "supplier_stock_by_run": [(MONDAY, 1, 2, 20, 4, None), (TUESDAY, 1, 1, 15, 0, -5)],
    "top_products_by_category": [
        (2023, 1, 1, 7, "Tea", 4, 40),
        (2024, 1, 1, 7, "Tea", 8, 40),
        (2024, None, 1, 8, "Jam", 1, 15),
    ],
    "order_header_fact": [
        (1, "a", 1, SAT, 10, 2, 1, 4, 40, 50, 2),
        (2, "a", 1, MON, -1, 1, 1, 8, 40, 39, -2),
        (3, "b", 2, MON, None, 3, 2, 2, 20, 20, None),
        (4, None, None, None, 5, 0, 0, 0, 0, 5, None),
    ],
    "order_rule_violations": [
        (1, "repeated_line", 1),
        (2, "shipped_before_order", 1),
        (2, "negative_freight", 1),
        (3, "bad_price", 1),
        (3, "bad_quantity", 1),
        (3, "bad_discount", 1),
        (4, "no_order_date", 1),
        (4, "no_lines", 1),
        (99, "no_order", 1),
    ],
    "fact_source_reconciliation": [
        (SAT, 2, 2, 4, 4, 0, 0, True),
        (MON, 4, 2, 10, 8, 1, 1, False),
    ],
    "fact_dates_to_resend": [(SAT, MONDAY, 2, 2, 2)],
    "join_fanout_check": [
        ("products", "7", 3, 4, 8),
        ("products", "9", 2, 0, 0),
        ("customers", "a", 2, 2, 2),
    ],
}


@pytest.fixture
def run(spark, small_tables, tmp_path):
    def run_job(job, tables):
        df = all_jobs()[job](spark, write_tables(tables, small_tables, tmp_path))
        return df.withColumns(
            {name: F.round(name, 3) for name, dtype in df.dtypes if dtype == "double"}
        )

    return run_job


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(run, job):
    assert to_multiset(run(job, DUMP)) == to_multiset(EXPECTED[job])


def test_cohort_retention_includes_months_with_no_returning_customers(run):
    orders = (
        "order_id customer_id order_date",
        (1, "a", SAT),
        (2, "A", SUN),
        (3, "a", FEB_1),
        (4, "a", FEB_1),
    )
    expected = [
        (DECEMBER, 0, 2, 2, 1),
        (DECEMBER, 1, 2, 0, 0),
        (DECEMBER, 2, 2, 1, 0.5),
    ]
    assert to_multiset(
        run("customer_cohort_retention", {"oltp_orders": orders})
    ) == to_multiset(expected)


def test_year_over_year_matches_on_week_number_and_week_0_may_be_unmatched(run):
    tables = {
        "oltp_orders": (
            "order_id order_date",
            (1, date(2023, 1, 1)),
            (2, date(2024, 1, 7)),
        ),
        "oltp_order_details": (
            "order_id unit_price quantity",
            (1, 10.0, 1),
            (2, 5.0, 5),
        ),
    }
    weekly_df = run("weekly_sales_year_over_year", tables)
    zero_sales_weeks = [
        (2023, week, 7 if week < 53 else 1, 0, 0, None, None) for week in range(2, 54)
    ]
    other_weeks = [
        (2023, 1, 7, 1, 10, None, None),
        (2024, 0, 6, 0, 0, None, None),
        (2024, 1, 1, 1, 25, 10, 2.5),
    ]
    assert to_multiset(weekly_df) == to_multiset(zero_sales_weeks + other_weeks)
