"""Tests for paginated API responses. The service, URL, credentials and responses are all fake."""

import json
from datetime import datetime

import pytest
from starforge.sources.pages import (
    RESPONSE_SCHEMA,
    audit_pulls,
    get_complete_pull_records,
    explode_page_records,
    parse_responses,
)
from tests.support import to_multiset

SCHEMA = {"id": "string"}


def body(ids, total_pages):
    return json.dumps(
        {
            "data": [{"id": record_id} for record_id in ids],
            "admpages": {"total_pages": total_pages},
        }
    )


@pytest.fixture
def pages(frame):
    def build_pages_df(*responses):
        rows = (
            (response_id, pull_id, page, datetime(2025, 1, 1), status, payload)
            for response_id, (pull_id, page, status, payload) in enumerate(responses)
        )
        return parse_responses(frame(RESPONSE_SCHEMA, *rows), SCHEMA)

    return build_pages_df


def test_response_requires_well_formed_json_object_with_data_array(pages):
    valid = body(["a"], 1)
    invalid = [
        valid[:-1],
        valid + "x",
        f"{valid},{valid}",
        f"[{valid}]",
        valid.replace('"', "'"),
        "",
        "<html>",
        None,
    ]
    invalid += [
        '{"data": "[]"}',
        '{"data": null}',
        '{"data": {}}',
        '{"DATA": []}',
        '{"error": "ended"}',
    ]
    invalid += [
        valid + ",1]",
        valid + "}",
        valid[:-1] + ',"x": NaN}',
        valid[:-1] + ',"x": "\\q"}',
    ]
    pages_df = pages(
        (1, 1, 200, f" {valid}\n"),
        (1, 1, 500, valid),
        *((1, 1, 200, payload) for payload in invalid),
    )
    assert to_multiset(
        pages_df.filter("records IS NOT NULL"), "response_id"
    ) == to_multiset([(0,)])


def test_field_names_are_case_sensitive_and_values_are_preserved(pages):
    payload = (
        r'{"data": [{"x": 1, "id": " é😀 "}, {"ID": "a"}, {"id": ""}, {"id": null}]}'
    )
    records_df = explode_page_records(pages((1, 1, 200, payload)))
    assert to_multiset(records_df, "record_no", "id") == to_multiset(
        [(1, " é😀 "), (2, None), (3, ""), (4, None)]
    )


def test_tolerates_duplicate_keys_and_invalid_pagination_metadata(pages):
    payload = '{"x": 1, "x": 2, "admpages": "none", "data": [{"id": "a", "y": {"z": 1, "z": 1}}]}'
    assert to_multiset(
        explode_page_records(pages((1, 1, 200, payload))), "id", "total_pages"
    ) == to_multiset([("a", None)])


def test_total_pages_accepts_only_integers_and_digit_strings(pages):
    page_counts = [7, "07", -1, "-1", 7.5, "7 ", True, None, 2**40]
    pages_df = pages(*((1, 1, 200, body([], count)) for count in page_counts)).orderBy(
        "response_id"
    )
    assert [row.total_pages for row in pages_df.collect()] == [7, 7, -1, *[None] * 6]


def test_records_come_from_complete_pulls_using_latest_successful_retry(pages):
    complete_pull = [
        (1, 1, 200, body("a", 3)),
        (1, 1, 200, body("bb", 2)),
        (1, 1, None, None),
    ]
    complete_pull += [(1, 2, 200, body("", 2)), (1, 3, 200, body("z", 2))]
    pages_df = pages(
        *complete_pull, (2, 1, 200, body("c", 2_000_000_000)), (3, 2, 200, body("d", 2))
    )
    assert to_multiset(
        get_complete_pull_records(pages_df), "pull_id", "record_no", "id"
    ) == to_multiset([(1, 1, "b"), (1, 2, "b")])
    assert to_multiset(audit_pulls(pages_df, "id")) == to_multiset(
        [
            (1, 5, 1, 2, 0, 2, 1, True),
            (2, 1, 0, 2_000_000_000, 1_999_999_999, 1, 1, False),
            (3, 1, 0, None, None, None, None, False),
        ]
    )
