import pytest

from starforge import Link
from starforge.operators.history import lookup_as_of, build_scd2_history
from starforge.operators.load_audit import (
    reconcile_slice_counts,
    build_slice_change_feed,
)
from starforge.operators.placeholders import (
    add_placeholder_attributes,
    build_placeholder_update_rule,
    with_placeholders,
)
from starforge.storage.dimension_table import DimensionTable
from tests.shop import CUSTOMER_SCHEMA, CUSTOMERS, JAN_1, MONDAY, TUESDAY, WEDNESDAY
from tests.support import to_multiset


@pytest.fixture
def deliveries(frame):
    return frame(
        "code string, phone string, note string, at int, row_id int",
        ("ann", "overruled", None, 2, 1),
        ("ann", "1", "a", 2, 2),
        ("ann", "1", "b", 4, 3),
        ("ann", None, "b", 6, 4),
        ("ann", "1", None, 8, 5),
        (None, "0", None, 2, 6),
    )


def test_scd2_creates_version_only_when_tracked_attribute_changes(deliveries):
    assert to_multiset(
        build_scd2_history(deliveries, CUSTOMERS, "at", "row_id")
    ) == to_multiset(
        [
            ("ann", 1, "1", 2, 6, False),
            ("ann", 2, None, 6, 8, False),
            ("ann", 3, "1", 8, None, True),
        ]
    )


def test_as_of_lookup_returns_point_in_time_and_current_values(frame, deliveries):
    df = frame(
        "code string, at int",
        ("ann", 1),
        ("ann", 2),
        ("ann", 7),
        ("ann", 7),
        ("bob", 5),
        (None, 5),
    )
    result = lookup_as_of(df, deliveries, CUSTOMERS, "at", "row_id")
    assert to_multiset(
        result, "at", "version_at", "phone_then", "phone_now"
    ) == to_multiset(
        [
            (1, None, None, "1"),
            (2, 2, "1", "1"),
            *[(7, 6, None, "1")] * 2,
            *[(5, None, None, None)] * 2,
        ]
    )


def test_late_arriving_member_updates_placeholder_and_keeps_surrogate_key(
    spark, frame, tmp_path
):
    table = DimensionTable(
        spark, str(tmp_path), add_placeholder_attributes(CUSTOMERS), CUSTOMER_SCHEMA
    )

    def load_batch(loaded_at, members, buyers):
        customers = frame(CUSTOMER_SCHEMA, *members)
        facts = frame("buyer string", *zip(buyers))
        incoming = with_placeholders(
            customers, facts, Link(CUSTOMERS, ("buyer",)), loaded_at
        )
        table.merge(incoming, build_placeholder_update_rule(CUSTOMERS, loaded_at))

    load_batch(MONDAY, [("bob", "2", "b")], ["ann", "bob", None])
    load_batch(TUESDAY, [("ann", "1", "a")], ["ann", "bob", None])
    load_batch(WEDNESDAY, [("ann", "9", "ignored")], [])
    assert to_multiset(table.read()) == to_multiset(
        [
            ("ann", "9", "a", MONDAY, TUESDAY, 1),
            ("bob", "2", "b", None, None, 2),
            (None, None, None, MONDAY, None, 3),
        ]
    )


def test_change_feed_reports_row_count_deltas_against_previous_slice_load(frame):
    initial_rows = [
        (None, 1, "kept"),
        (None, 1, "halved"),
        (None, 1, "halved"),
        (None, 1, None),
    ]
    later_rows = [
        (None, 3, "kept"),
        (None, 3, "halved"),
        (None, 3, "added"),
        (JAN_1, 2, "only once"),
    ]
    changes = build_slice_change_feed(
        frame("day date, at int, line string", *initial_rows, *later_rows),
        "day",
        "at",
        ["line"],
    )
    assert to_multiset(changes) == to_multiset(
        [(None, 3, 1, "halved", -1), (None, 3, 1, None, -1), (None, 3, 1, "added", 1)]
    )


def test_fully_rejected_load_deletes_no_rows(frame):
    rows = [(1, JAN_1, ""), (1, JAN_1, ""), (2, JAN_1, "customer"), (3, JAN_1, "")]
    reconciliation = reconcile_slice_counts(
        frame("at int, day date, missing_dimensions string", *rows), "day", "at"
    )
    assert to_multiset(
        reconciliation, "at", "rejected", "rows_before", "deleted", "rows_after"
    ) == to_multiset([(1, 0, 0, 0, 2), (2, 1, 2, 0, 2), (3, 0, 2, 2, 1)])
