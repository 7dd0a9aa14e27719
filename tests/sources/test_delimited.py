"""Tests for delimited file parsing. All data is synthetic, and some is intentionally malformed."""

import csv
import io

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from starforge import LATIN1, UTF8, Dialect
from starforge.sources.delimited import read_records, split_records
from starforge.sources.files import require_files
from starforge.sources.inspection import detect_header_drift, infer_schema
from tests.support import to_multiset

SCHEMA = {"id": "bigint", "name": "string", "price": "double"}
FIELD_STRATEGY = st.text(alphabet='a é;,|"\\\r\n\t', max_size=6)


@pytest.fixture
def files(frame):
    def build_files_df(*contents):
        return frame(
            "file_path string, content binary",
            *((f"{i}.csv", content) for i, content in enumerate(contents)),
        )

    return build_files_df


@pytest.mark.parametrize(
    "dialect", [LATIN1, Dialect("UTF-8", "|"), Dialect("UTF-8", "\t")]
)
@given(
    st.lists(
        st.lists(FIELD_STRATEGY, min_size=1, max_size=4), min_size=20, max_size=40
    ),
    st.booleans(),
)
@example(
    [
        ["a"],
        [""],
        ["", ""],
        ['"'],
        ['""', "\r"],
        ["\n\n", " "],
        ["x" * 200_000 + '"' * 50_000],
    ],
    True,
)
def test_split_records_round_trips_csv_writer_output(
    files, dialect, records, has_trailing_newline
):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=dialect.separator).writerows(records)
    content = (
        buffer.getvalue()
        if has_trailing_newline
        else buffer.getvalue().removesuffix("\r\n")
    )
    parsed_rows = (
        split_records(files(content.encode(dialect.encoding)), dialect)
        .orderBy("record_no")
        .collect()
    )
    assert [row.fields for row in parsed_rows] == records[1:]
    assert all(row.header == records[0] for row in parsed_rows)


def test_each_file_is_parsed_with_its_own_header(files):
    contents = [
        b"id;name;price\n1;NA;2.5\n",
        b'\xef\xbb\xbf\r\n"price";extra;id\r\n\r\n3;x;2.0\r\n;;',
        b"id;name;price\n",
        b"",
    ]
    valid_df = read_records(files(*contents), SCHEMA, UTF8).good
    assert to_multiset(valid_df, *SCHEMA) == to_multiset(
        [(1, "NA", 2.5), (2, None, 3.0), (None, None, None)]
    )


def test_invalid_record_is_quarantined_with_record_number_and_first_error(files):
    lines = [
        "price;name;id",
        '1;"two\nlines";1',
        "",
        "1;short",
        "12,50;€;n/a",
        "1;€;1",
        "1;a;1;long",
    ]
    content = "\n".join(lines).encode() + b"\n1;\xff;1"
    records = read_records(files(content), SCHEMA, UTF8, latin1_only=True)
    assert to_multiset(records.good, "name") == to_multiset([("two\nlines",)])
    assert to_multiset(
        records.quarantined, "record_no", "reason", "column_name"
    ) == to_multiset(
        [
            (2, "field_count", None),
            (3, "bad_value", "id"),
            (4, "unencodable", "name"),
            (5, "field_count", None),
            (6, "unencodable", "name"),
        ]
    )


def test_utf8_bom_is_stripped_when_reading_as_latin1(files):
    assert to_multiset(
        read_records(files(b"\xef\xbb\xbfid\n7"), SCHEMA, LATIN1).good, "id"
    ) == to_multiset([(7,)])


def test_detects_header_drift(files):
    contents = [b"id;name;price\n", b'\nname;Z;"id";a;name;Z\r\n1', b"id;price", b""]
    assert to_multiset(
        detect_header_drift(files(*contents), SCHEMA, UTF8)
    ) == to_multiset(
        [
            ("0.csv", "", "", False),
            ("1.csv", "price", "Z,a", True),
            ("2.csv", "name", "", False),
            ("3.csv", "id,name,price", "", False),
        ]
    )


def test_infers_schema_from_all_well_formed_records(files):
    contents = [
        b"id;zip;price;day;blank\n1;01234;2;2024-02-29;\nbroken",
        b"id;zip;price\n-2.0;5;0.5",
    ]
    expected = [
        ("id", "bigint"),
        ("zip", "string"),
        ("price", "double"),
        ("day", "date"),
        ("blank", "string"),
    ]
    assert list(infer_schema(split_records(files(*contents), UTF8)).items()) == expected


def test_require_files_raises_when_no_file_matches_prefix(files):
    with pytest.raises(FileNotFoundError, match="raw/orders"):
        require_files(files(b"id"), "raw/orders")
