"""Read delimited files from external systems, resolving each file's columns by name.

Spark's CSV reader maps columns by position across all files, so a file with a different column order
silently swaps values. This module parses each file against its own header, inside the JVM, and
quarantines invalid records with their location and rejection reason.

A file contains a header and records, terminated by LF or CRLF. Blank lines are skipped. Double-quoted
fields may contain separators, line breaks and doubled quotes. Backslash is not an escape character.

These functions take DataFrames with one row per file. Use `delimited_scan` to read files from storage.
"""

from __future__ import annotations

import codecs
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.conditions import first_matching_label
from starforge.functions.parsing import parse_value
from starforge.functions.text import beyond_latin1
from starforge.schemas import Schema
from starforge.storage.scratch import Materializer

# The UTF-8 byte order mark, decoded as UTF-8 and as Latin-1.
BYTE_ORDER_MARKS = ("\ufeff", "ï»¿")

QUARANTINE_SCHEMA = {
    "file_path": "string",
    "record_no": "bigint",
    "reason": "string",
    "column_name": "string",
    "header": "array<string>",
    "fields": "array<string>",
}

# Possessive quantifiers prevent recursion in Java's regex engine, regardless of value length.
_OPEN_QUOTE = '"(?:[^"]++|"")*+'
_QUOTED = f'(?:{_OPEN_QUOTE}")?+'


@dataclass(frozen=True)
class Dialect:
    """The encoding (Latin-1 or UTF-8) and single-character separator of a delimited file."""

    encoding: str = "ISO-8859-1"
    separator: str = ";"

    def __post_init__(self) -> None:
        if codecs.lookup(self.encoding).name not in ("iso8859-1", "utf-8"):
            raise ValueError("delimited files must be Latin-1 or UTF-8")
        if len(self.separator) != 1 or self.separator in '"\r\n':
            raise ValueError(
                "the separator must be one character, and no quote or line break"
            )

    @property
    def is_latin1(self) -> bool:
        return codecs.lookup(self.encoding).name == "iso8859-1"

    @property
    def csv_options(self) -> dict[str, str | bool]:
        """Spark CSV reader and writer options for this dialect."""
        encoding = "ISO-8859-1" if self.is_latin1 else "UTF-8"
        return {
            "header": True,
            "sep": self.separator,
            "encoding": encoding,
            "escape": '"',
        }

    @property
    def record_pattern(self) -> str:
        field_pattern = rf"{_QUOTED}(?:[^{self._escaped}\r\n]++|\r(?!\n|\z))*+"
        return rf"(?!\r?(?:\n|\z)){field_pattern}(?:{self._escaped}{field_pattern})*+"

    def text_of(self, content: Column) -> Column:
        """Decode bytes to a string, replacing invalid UTF-8 with U+FFFD instead of failing."""
        return (
            F.decode(content, "ISO-8859-1")
            if self.is_latin1
            else F.make_valid_utf8(content.cast("string"))
        )

    def decode(self, content: str) -> Column:
        """Decode a file's content and strip any leading byte order mark."""
        return F.regexp_replace(
            self.text_of(F.col(content)), f"^(?:{'|'.join(BYTE_ORDER_MARKS)})", ""
        )

    def leaves_quote_open(self, line: Column) -> Column:
        """Check whether the first line of a record ends inside a quoted field."""
        complete_field = f'(?:{_OPEN_QUOTE}"|(?!"))[^{self._escaped}]*+{self._escaped}'
        return line.rlike(rf"^(?:{complete_field})*+{_OPEN_QUOTE}\z")

    def split(self, record: Column) -> Column:
        """Split a record into fields and unquote them."""
        field_pattern = F.lit(f"({_QUOTED}[^{self._escaped}]*+){self._escaped}")
        quoted_fields = F.regexp_extract_all(
            F.concat(record, F.lit(self.separator)), field_pattern
        )
        plain_fields = F.split(record, self._escaped)
        return F.when(
            record.contains('"'), F.transform(quoted_fields, _unquote)
        ).otherwise(plain_fields)

    @property
    def _escaped(self) -> str:
        return self.separator if self.separator.isalnum() else "\\" + self.separator


LATIN1 = Dialect("ISO-8859-1")
UTF8 = Dialect("UTF-8")


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_extract(field, r'(?s)^"(.*)"\z', 1), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def with_headers(files: DataFrame, dialect: Dialect) -> DataFrame:
    """Replace each file's `content` with `text` and `header` columns. Empty files get an empty header."""
    decoded = files.withColumn("text", dialect.decode("content")).drop("content")
    with_raw_header = decoded.withColumn(
        "header", F.regexp_substr("text", F.lit(dialect.record_pattern))
    )
    return with_raw_header.withColumn(
        "header", F.coalesce(dialect.split(F.col("header")), F.array())
    )


def split_records(files: DataFrame, dialect: Dialect) -> DataFrame:
    """Return one row per record with its file's columns, `header`, 1-based `record_no` and `fields`."""
    file_columns = [*files.drop("content").columns, "header"]
    lines = F.regexp_extract_all("text", F.lit(dialect.record_pattern), 0)
    records = with_headers(files, dialect).select(
        *file_columns, F.posexplode(lines).alias("line", "text")
    )
    # Explode a one-element array so Spark splits each record only once. Otherwise, predicate
    # pushdown would repeat the split for every column that a downstream filter references.
    fields = F.explode(F.array(dialect.split(F.col("text")))).alias("fields")
    record_no = F.col("line").cast("bigint").alias("record_no")
    return records.filter("line > 0").select(*file_columns, record_no, fields)


@dataclass(frozen=True)
class TypedRecords:
    """Parsed records with typed columns. Invalid records have a non-null `reason`."""

    rows: DataFrame

    def kept(self, materialize: Materializer) -> TypedRecords:
        """Materialize the records so `good` and `quarantined` share one parse. Only invalid rows retain raw text."""
        raw_columns = {
            name: F.when(F.isnotnull("reason"), F.col(name))
            for name in ("header", "fields")
        }
        return TypedRecords(materialize(self.rows.withColumns(raw_columns)))

    def with_latin1_paths(self) -> TypedRecords:
        """Also quarantine records whose `file_path` cannot be encoded as Latin-1 in the output."""
        path_error = F.when(beyond_latin1("file_path"), "unencodable")
        return TypedRecords(
            self.rows.withColumn("reason", F.coalesce("reason", path_error))
        )

    @property
    def good(self) -> DataFrame:
        return self.rows.filter("reason IS NULL").drop(
            "header", "fields", "reason", "column_name"
        )

    @property
    def quarantined(self) -> DataFrame:
        return self.rows.filter("reason IS NOT NULL").select(*QUARANTINE_SCHEMA)


def apply_schema(
    records: DataFrame, schema: Schema, latin1_only: bool = False
) -> TypedRecords:
    """Cast split records to `schema`. Missing columns and empty fields become null; unknown columns are ignored.

    `reason` is the first failed check: `field_count`, `bad_value` or, when `latin1_only` is set,
    `unencodable`. `column_name` is the first column that failed that check.
    """
    raw_columns = {name: f"_text_{position}" for position, name in enumerate(schema)}
    raw_df = records.withColumns(
        {raw_column: _field_named(name) for name, raw_column in raw_columns.items()}
    )
    typed = raw_df.withColumns(
        {
            name: parse_value(F.col(raw_columns[name]), dtype)
            for name, dtype in schema.items()
        }
    )
    string_columns = [name for name, dtype in schema.items() if dtype == "string"]
    unparsable_column = first_matching_label(
        {
            name: F.isnull(name) & F.isnotnull(raw_columns[name])
            for name in schema
            if name not in string_columns
        }
    )
    unencodable_column = first_matching_label(
        {name: beyond_latin1(name) for name in string_columns if latin1_only}
    )
    field_count_matches = F.size("fields") == F.size("header")
    error_conditions = {
        "field_count": ~field_count_matches,
        "bad_value": unparsable_column.isNotNull(),
        "unencodable": unencodable_column.isNotNull(),
    }
    error_column = F.when(
        field_count_matches, F.coalesce(unparsable_column, unencodable_column)
    )
    validated = typed.withColumns(
        {"reason": first_matching_label(error_conditions), "column_name": error_column}
    )
    return TypedRecords(validated.drop(*raw_columns.values()))


def read_records(
    files: DataFrame, schema: Schema, dialect: Dialect, latin1_only: bool = False
) -> TypedRecords:
    """Parse a batch or streaming DataFrame of files into typed records."""
    return apply_schema(split_records(files, dialect), schema, latin1_only)


def _field_named(name: str) -> Column:
    position = (F.array_position("header", name) - 1).cast("int")
    return F.nullif(F.get("fields", position), F.lit(""))
