"""Tests for delimited file scans. All data is synthetic, and some is intentionally malformed."""

import csv
import io
import random

import pytest

from starforge import LATIN1, UTF8, Layer
from starforge.sources.delimited import split_records
from starforge.sources.delimited_scan import scan_records
from starforge.sources.files import list_files
from starforge.storage.paths import Folder
from tests.support import to_multiset, write_file

SCHEMA = {"id": "bigint", "name": "string"}


def scan_folder(spark, folder, dialect=LATIN1):
    base_path = Folder(spark, str(folder)).path
    return scan_records(spark, [base_path], dialect, base_path)


def collect_sorted_records(records_df):
    return sorted(
        (row.file_path, row.record_no, row.header, row.fields)
        for row in records_df.collect()
    )


@pytest.mark.parametrize("block_bytes", ["128m", "7"])
def test_parsing_and_record_numbers_are_independent_of_split_size(
    spark, tmp_path, configure, block_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": block_bytes})
    write_file(tmp_path / "t/mostly crlf.csv", b"id;name\r\n1;a\n2;b\n3;c\n4;d\r\n")
    write_file(tmp_path / "t/mostly lf.csv", b"\xef\xbb\xbf\nname;id\ne;5\r\n\r\nf;6")
    write_file(
        tmp_path / "t/quoted.csv",
        b'id;name\r\n7;"a\r\n\r\nb"\r\nx;bad\r\n8;5" disk\r\n9\r\n',
    )
    result = Layer(spark, str(tmp_path), LATIN1).read_stacked("t", SCHEMA)
    assert to_multiset(result.rows) == to_multiset(
        list(enumerate([*"abcdef", "a\r\n\r\nb", '5" disk'], start=1))
    )
    assert to_multiset(result.quarantined, "record_no", "reason") == to_multiset(
        [(2, "bad_value"), (4, "field_count")]
    )


def test_scan_records_and_split_records_round_trip_csv_writer_output(
    spark, tmp_path, configure
):
    rng, expected = random.Random(1), []
    for name in map("{}.csv".format, range(12)):
        records = [
            [
                "".join(rng.choices('aé;""\n\n\r ', k=rng.randint(0, 9)))
                for _ in range(3)
            ]
            for _ in range(12)
        ]
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=";").writerows(records)
        write_file(tmp_path / name, buffer.getvalue().encode())
        expected += [
            (name, record_no, records[0], fields)
            for record_no, fields in enumerate(records)
            if record_no
        ]
    assert collect_sorted_records(
        split_records(list_files(spark, str(tmp_path)), UTF8)
    ) == sorted(expected)
    configure({"spark.sql.files.maxPartitionBytes": "23"})
    assert collect_sorted_records(scan_folder(spark, tmp_path, UTF8)) == sorted(
        expected
    )


def test_unclosed_quote_quarantines_remaining_lines(spark, tmp_path):
    write_file(tmp_path / "t/a.csv", b'id;name\n1;a\n2;"cut off\n3;c\n')
    result = Layer(spark, str(tmp_path), LATIN1).read_stacked("t", SCHEMA)
    assert to_multiset(result.rows) == to_multiset([(1, "a")])
    assert sorted(row.fields for row in result.quarantined.collect()) == [
        ['2;"cut off'],
        ["3;c"],
    ]
