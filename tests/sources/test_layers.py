"""Tests for layer reads and writes. All data is synthetic, and some is intentionally malformed."""

import os
from datetime import date, datetime
from decimal import Decimal

import pytest

from starforge import LATIN1, UTF8, Layer
from starforge.errors import UnencodableTextError
from starforge.sources.files import list_files
from tests.support import to_multiset, write_file

SCHEMA = {"id": "bigint", "name": "string"}
VALUES_REQUIRING_QUOTES = ["a;b", '"', '"a" ""', "a\r\nb", "\r", "\n"]
EDGE_CASE_VALUES = [
    *VALUES_REQUIRING_QUOTES,
    " a ",
    " ",
    "\\",
    '\\"',
    "#a",
    "\x00",
    "NA",
    "01",
    "ßÿ",
]


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "raw [1] 100%+"


@pytest.fixture
def raw(spark, folder):
    return Layer(spark, str(folder), LATIN1)


@pytest.mark.parametrize("dialect, extra", [(LATIN1, "é"), (UTF8, "😀﻿"), (None, "😀")])
def test_edge_case_values_round_trip(spark, frame, folder, dialect, extra):
    schema = {
        "text": "string",
        "whole": "bigint",
        "tiny": "double",
        "money": "decimal(9,2)",
        "day": "date",
        "at": "timestamp_ntz",
    }
    non_string_values = (
        2**63 - 1,
        1e-7,
        Decimal("1.50"),
        date(2024, 2, 29),
        datetime(2024, 1, 1, 1, 1, 1, 123_456),
    )
    rows = [(text, *non_string_values) for text in [*EDGE_CASE_VALUES, extra]] + [
        (None,) * len(schema)
    ] * 2
    layer = Layer(spark, str(folder), dialect)
    layer.write("things", frame(schema, *rows))
    assert to_multiset(layer.read("things", schema)) == to_multiset(rows)


def test_snapshot_is_written_as_latin1_csv_with_header(frame, raw, folder):
    raw.write("things", frame(SCHEMA, (1, 'é "x"'), (2, "")).coalesce(1))
    (part_file,) = (folder / "things").glob("*.csv")
    assert part_file.read_bytes() == b'id;name\n1;"\xe9 ""x"""\n2;\n'


def test_non_latin1_text_raises_and_preserves_previous_snapshot(frame, raw):
    raw.write("things", frame(SCHEMA, (1, "old")))
    with pytest.raises(UnencodableTextError):
        raw.write("things", frame(SCHEMA, (2, "5 €")))
    assert to_multiset(raw.read("things", SCHEMA)) == to_multiset([(1, "old")])


@pytest.mark.parametrize(
    "block_bytes", ["128m", "16"], ids=["small files", "large files"]
)
def test_external_files_are_unioned_with_snapshot_by_prefix(
    frame, raw, folder, configure, block_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": block_bytes})
    raw.write("part", frame("extra int, id bigint", (0, 1)))
    write_file(
        folder / "part_x/a b+c.csv",
        b'name;id\r\n"two\nlines";1.0\r\nshort\r\nbad;x\r\na;1;long\r\n',
    )
    write_file(folder / "part_x/deeper/d.csv", b"id;name\n3;\xdf\n")
    write_file(folder / "part_x/upload.tmp", b"id\n98\n")
    write_file(folder / "partsupp/e.csv", b"id\n99\n")

    result = raw.read_stacked("part", SCHEMA, others=["part", "partsupp"])
    assert to_multiset(result.rows) == to_multiset(
        [(1, None), (1, "two\nlines"), (3, "ß")]
    )
    path = f"{folder.name}/part_x/a b+c.csv"
    expected_errors = [
        (path, "field_count"),
        (path, "field_count"),
        (path, "bad_value"),
    ]
    assert to_multiset(result.quarantined, "file_path", "reason") == to_multiset(
        expected_errors
    )


def test_reads_parquet_from_partitioned_and_unpartitioned_subfolders(
    spark, frame, folder
):
    frame(SCHEMA, (1, "a"), (2, "b")).write.partitionBy("name").parquet(
        str(folder / "things")
    )
    frame(SCHEMA, (3, "c")).write.parquet(str(folder / "things_x/2024/january"))
    result = Layer(spark, str(folder)).read_stacked("things", SCHEMA)
    assert to_multiset(result.rows) == to_multiset([(1, "a"), (2, "b"), (3, "c")])


def test_overwriting_external_folder_requires_take_over(frame, raw, folder):
    external_file = write_file(folder / "things/theirs.csv", b"id\n1\n")
    with pytest.raises(FileExistsError, match="things"):
        raw.write("things", frame(SCHEMA, (2, "ours")))
    assert external_file.exists()

    Layer(raw.spark, str(folder), LATIN1, take_over=True).write(
        "things", frame(SCHEMA, (2, "ours"))
    )
    assert to_multiset(raw.read_stacked("things", SCHEMA).rows) == to_multiset(
        [(2, "ours")]
    )
    assert (folder / "_replaced/things/theirs.csv").exists()


def test_reading_table_without_files_raises(raw):
    with pytest.raises(FileNotFoundError, match="orders"):
        raw.read_stacked("orders", SCHEMA)


def test_reading_snapshot_after_failed_write_raises(frame, raw):
    raw.write("things", frame(SCHEMA, (1, "old")))
    failing_df = raw.spark.range(5).selectExpr(
        "id", "CAST(raise_error('disk full') AS string) AS name"
    )
    with pytest.raises(Exception, match="disk full"):
        raw.write("things", failing_df, checked=True)
    with pytest.raises(FileNotFoundError, match="things"):
        raw.read_stacked("things", SCHEMA)


def test_lists_files_by_string_prefix_with_utc_timestamps(spark, folder, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    for name in ("products/a b.csv", "products_x/b.csv", "orders/c.csv"):
        os.utime(write_file(folder / name, b"id"), (86_400, 86_400))
    expected = [
        (name, datetime(1970, 1, 2), 2)
        for name in ("products/a b.csv", "products_x/b.csv")
    ]
    files_df = list_files(spark, str(folder), "products")
    assert to_multiset(
        files_df, "file_path", "modified_at", "size_bytes"
    ) == to_multiset(expected)
    assert list_files(spark, str(folder), "nothing").isEmpty()
