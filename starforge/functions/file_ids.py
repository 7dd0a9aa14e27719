"""Build and parse the file version IDs and run IDs recorded in the ledger."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions.dates import format_compact_timestamp, parse_compact_timestamp

FILE_ID_PATTERN = r"(?s)^(.*)_(\d{14})\z"


def file_id(
    path_col: str = "file_path", modified_at_col: str = "modified_at"
) -> Column:
    """Build a `<path>_<yyyyMMddHHmmss>` ID, so that a rewritten file gets a new ID."""
    return F.concat(
        path_col, F.lit("_"), format_compact_timestamp(F.col(modified_at_col))
    )


def extract_file_path(identifier: Column) -> Column:
    """Extract the path from a file ID. Returns null unless the ID ends in an underscore and 14 digits."""
    return F.when(
        identifier.rlike(FILE_ID_PATTERN),
        F.regexp_extract(identifier, FILE_ID_PATTERN, 1),
    )


def time_in(identifier: Column) -> Column:
    """Extract the modification time from a file ID. Returns null if it is not a valid timestamp."""
    return parse_compact_timestamp(F.regexp_extract(identifier, FILE_ID_PATTERN, 2))


def run_id(timestamp: Column) -> Column:
    """Format a timestamp as a `yyyyMMdd HHmmss` run ID."""
    return F.regexp_replace(format_compact_timestamp(timestamp), r"^(\d{8})", "$1 ")
