from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starforge import Dimension, update_tracked, upsert_dimension
from starforge.errors import KeyConflictError
from starforge.operators.dimensions import (
    find_matched_members,
    find_new_members,
    diff_tracked_attributes,
)
from tests.support import to_multiset

PEOPLE = Dimension(
    "people", ("code",), "id", ("phone", "fax", "note"), tracked=("phone", "fax")
)
BATCH_SCHEMA = "code string, phone string, fax string, note string"

STORED = [
    ("same", "p", "f", "n", 1),
    ("changed", "p", "f", "n", 2),
    ("from null", "p", None, "n", 3),
    ("changed and to null", "p", "f", "n", 4),
    ("not sent", "p", "f", "n", 5),
    (None, "p", None, None, 9),
]
INCOMING = [
    ("same", "p", "f", "other"),
    ("changed", "p2", "f", "other"),
    ("from null", "p", "f", "n"),
    ("changed and to null", "p2", None, "n"),
    (None, "p2", None, None),
    ("new z", "p", "f", "n"),
    ("new a", None, None, None),
]
UPDATED = [
    STORED[0],
    ("changed", "p2", "f", "n", 2),
    ("changed and to null", "p2", None, "n", 4),
    STORED[4],
]
INSERTED = [("new a", None, None, None, 10), ("new z", "p", "f", "n", 11)]


@pytest.fixture
def stored(frame):
    return frame(f"{BATCH_SCHEMA}, id bigint", *STORED)


@pytest.fixture
def incoming(frame):
    return frame(BATCH_SCHEMA, *INCOMING)


def test_upsert_overwrites_tracked_attributes_and_assigns_next_surrogate_keys(
    stored, incoming
):
    result = upsert_dimension(stored, incoming, PEOPLE)
    assert to_multiset(result) == to_multiset(
        [*UPDATED, STORED[2], STORED[5], *INSERTED]
    )
    assert to_multiset(upsert_dimension(result, incoming, PEOPLE)) == to_multiset(
        result
    )


def test_null_safe_upsert_detects_changes_involving_nulls(stored, incoming):
    result = upsert_dimension(stored, incoming, replace(PEOPLE, null_safe=True))
    null_safe_updates = [("from null", "p", "f", "n", 3), (None, "p2", None, None, 9)]
    assert to_multiset(result) == to_multiset([*UPDATED, *null_safe_updates, *INSERTED])


def test_update_tracked_does_not_insert_rows(stored, incoming):
    assert to_multiset(update_tracked(stored, incoming, PEOPLE)) == to_multiset(
        [*UPDATED, STORED[2], STORED[5]]
    )


def test_surrogate_keys_start_at_one_for_empty_dimension(frame, stored):
    batch = frame(BATCH_SCHEMA, (None, None, None, None), ("a", None, None, None))
    assert to_multiset(
        upsert_dimension(stored.limit(0), batch, PEOPLE), "code", "id"
    ) == to_multiset([("a", 1), (None, 2)])


def test_null_key_member_is_neither_new_nor_matched(stored, incoming):
    assert to_multiset(find_new_members(incoming, stored, PEOPLE)) == to_multiset(
        INCOMING[5:]
    )
    assert to_multiset(find_matched_members(incoming, stored, PEOPLE)) == to_multiset(
        INCOMING[:4]
    )


def test_attribute_diff_flags_changes_that_would_be_applied(stored, incoming):
    assert to_multiset(
        diff_tracked_attributes(incoming, stored, PEOPLE)
    ) == to_multiset(
        [
            ("changed", "phone", "p", "p2", True),
            ("from null", "fax", None, "f", False),
            ("changed and to null", "phone", "p", "p2", True),
            ("changed and to null", "fax", "f", None, True),
        ]
    )


def test_conflicting_rows_for_same_key_require_order_by(frame):
    batch = frame(
        f"{BATCH_SCHEMA}, at int", ("a", "1", None, None, 2), ("a", "", None, None, 1)
    )
    with pytest.raises(KeyConflictError, match="people"):
        upsert_dimension(None, batch, PEOPLE)
    assert to_multiset(
        upsert_dimension(None, batch, PEOPLE, order_by=["at"])
    ) == to_multiset([("a", "1", None, None, 1)])


def test_identical_rows_are_deduplicated_without_conflict(incoming):
    assert upsert_dimension(None, incoming.union(incoming), PEOPLE).count() == len(
        INCOMING
    )


def test_derived_attribute_propagates_nulls(frame):
    staff = Dimension(
        "staff", ("n",), "id", ("a", "b", "full"), derived={"full": "concat(a, ' ', b)"}
    )
    batch = frame("n int, a string, b string", (1, "Ana", "Sá"), (2, "Rui", None))
    assert to_multiset(
        upsert_dimension(None, batch, staff), "n", "full"
    ) == to_multiset([(1, "Ana Sá"), (2, None)])


VALUE_STRATEGY = st.sampled_from([None, "", "a"])
RUN_STRATEGY = st.dictionaries(
    st.tuples(VALUE_STRATEGY, VALUE_STRATEGY),
    st.tuples(VALUE_STRATEGY, VALUE_STRATEGY),
    min_size=3,
)


@given(st.lists(RUN_STRATEGY, min_size=2, max_size=3))
def test_composite_key_upserts_match_python_reference(frame, runs):
    places = Dimension(
        "places", ("a", "b"), "id", ("tracked", "fixed"), tracked=("tracked",)
    )
    stored, expected = None, {}
    for run in runs:
        batch = frame(
            dict.fromkeys(places.member_columns, "string"),
            *(k + v for k, v in run.items()),
        )
        stored = upsert_dimension(stored, batch, places).checkpoint()
        for key in sorted(
            run, key=lambda parts: [(part is None, part) for part in parts]
        ):
            member = expected.setdefault(key, [*run[key], len(expected) + 1])
            if None not in (*key, member[0], run[key][0]):
                member[0] = run[key][0]
    assert to_multiset(stored) == to_multiset(
        [(*key, *member) for key, member in expected.items()]
    )
