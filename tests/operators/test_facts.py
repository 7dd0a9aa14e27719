from datetime import date, timedelta

import pytest

from starforge import calendar, delete_slices, flatten, load_fact, summarize
from starforge.operators.facts import lookup_surrogate_keys, get_rejected_rows
from starforge.operators.integrity import audit_star
from starforge.operators.slices import get_latest_slices
from tests.shop import JAN_1, JAN_2, JAN_3, JAN_4, MONDAY, SALE_SCHEMA, SALES, TUESDAY
from tests.support import to_multiset


@pytest.fixture
def dimensions(frame):
    members = [("ann", "1", "first", 1), (None, None, None, 2)]
    return {
        "customer": frame(
            "code string, phone string, note string, customer_key bigint", *members
        )
    }


def test_load_fact_overwrites_only_dates_with_accepted_rows(frame, dimensions):
    old_rows = [
        (order_id, day, "ann", 1)
        for order_id, day in enumerate([JAN_1, JAN_1, JAN_2, JAN_4, None], start=1)
    ]
    new_rows = [
        (6, JAN_1, None, 2),
        (7, JAN_3, "ann", 2),
        (7, JAN_3, "ann", 2),
        (8, JAN_4, "Ann", 2),
        (9, None, "ann", 2),
    ]
    stored = load_fact(None, frame(SALE_SCHEMA, *old_rows), SALES, dimensions, MONDAY)
    result = load_fact(
        stored, frame(SALE_SCHEMA, *new_rows), SALES, dimensions, TUESDAY
    )

    assert result.columns == ["amount", "order_id", "day", "customer_key", "loaded_at"]
    unchanged_rows = [(3, 1, MONDAY), (4, 1, MONDAY)]
    inserted_rows = [(6, 2, TUESDAY), (7, 1, TUESDAY), (7, 1, TUESDAY), (9, 1, TUESDAY)]
    assert to_multiset(result, "order_id", "customer_key", "loaded_at") == to_multiset(
        unchanged_rows + inserted_rows
    )
    assert to_multiset(
        load_fact(result, frame(SALE_SCHEMA, *new_rows), SALES, dimensions, TUESDAY)
    ) == to_multiset(result)


def test_rejected_rows_include_natural_keys_and_missing_dimensions(frame, dimensions):
    batch = frame(SALE_SCHEMA, (1, JAN_1, "ann ", 5), (2, JAN_1, "ann", 5))
    lookup_result = lookup_surrogate_keys(batch, SALES, dimensions)
    assert to_multiset(get_rejected_rows(lookup_result, SALES, MONDAY)) == to_multiset(
        [("ann ", 5, 1, JAN_1, MONDAY, "customer")]
    )


def test_supports_non_date_slice_columns(frame):
    df = frame(
        "region string, version int", ("n", 1), ("n", 2), ("n", 2), (None, 1), ("s", 1)
    )
    assert to_multiset(get_latest_slices(df, "region", "version")) == to_multiset(
        [("n", 2), ("n", 2), (None, 1), ("s", 1)]
    )
    assert to_multiset(
        delete_slices(df, frame("region string", ("n",), (None,)), "region")
    ) == to_multiset([("s", 1)])


def test_flatten_preserves_rows_and_adds_dimension_attributes(frame, dimensions):
    batch = frame(SALE_SCHEMA, (1, JAN_1, "ann", 5), (2, None, None, None))
    flattened = flatten(
        load_fact(None, batch, SALES, dimensions, MONDAY), SALES, dimensions
    )
    assert flattened.columns == SALES.flat_columns
    assert to_multiset(flattened, "order_id", "code", "note") == to_multiset(
        [(1, "ann", "first"), (2, None, None)]
    )


def test_audit_counts_duplicate_keys_orphans_and_unused_members(frame):
    members = [("ann", 1), (None, 2), (None, 3), ("bob", 3), ("idle", 5)]
    facts = frame("customer_key bigint", *zip([1, 1, 2, 3, 9, 9, None]))
    audit = audit_star(
        facts, SALES, {"customer": frame("code string, customer_key bigint", *members)}
    )
    assert audit.first().asDict() == {
        "dim_name": "customer",
        "members": 5,
        "highest_key": 5,
        "unused_members": 1,
        "repeated_natural_keys": 1,
        "repeated_surrogates": 1,
        "orphan_rows": 3,
        "sound": False,
    }


def test_calendar_matches_python_datetime_over_full_calendar_cycle(frame):
    start_date = date(1995, 1, 1)
    end_date = date(2023, 12, 31)
    expected = [
        (
            *(
                day,
                day.year,
                day.month,
                day.day,
                day.isoweekday() % 7 + 1,
                (day.month + 2) // 3,
            ),
            *(int(f"{day:%U}"), int(f"{day:%j}"), day.replace(day=1)),
            *(date(day.year, (day.month - 1) // 3 * 3 + 1, 1), date(day.year, 1, 1)),
            day + timedelta(7 - day.isoweekday()),
        )
        for day in (
            start_date + timedelta(offset)
            for offset in range((end_date - start_date).days + 1)
        )
    ]
    assert to_multiset(
        calendar(frame("d date", (end_date,), (None,), (start_date,)), "d")
    ) == to_multiset(expected)


def test_calendar_is_empty_when_all_dates_are_null(frame):
    assert calendar(frame("d date", (None,)), "d").isEmpty()


@pytest.mark.parametrize("order_by", [[], ["a"]])
def test_preview_sorts_nulls_last_and_preserves_duplicates(frame, order_by):
    df = frame(
        "a int, b int", (None, 0), (2, None), (2, 1), (1, 1), (1, 1), (3, 0), (4, 0)
    ).repartition(4)
    summary = summarize(df, order_by)
    assert summary.row_count == 7
    assert to_multiset(summary.preview) == to_multiset(
        [(1, 1, 1), (2, 1, 1), (3, 2, 1), (4, 2, None), (5, 3, 0)]
    )
    filtered_summary = summarize(df.filter("b = 0"), order_by)
    assert to_multiset(filtered_summary.report()) == to_multiset(
        [(1, 3, 0, 3), (2, 4, 0, 3), (3, None, 0, 3)]
    )
    empty_summary = summarize(df.limit(0), order_by)
    assert (empty_summary.row_count, empty_summary.preview.count()) == (0, 0)
