"""Strict conversion of delimited text to typed values.

Spark's casts are lenient: they trim whitespace and accept `2021-3` as a date and `1d` as a number.
Values are validated against the expected format first, so malformed ones are reported, not coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")

# Systems that store nullable integers as floats write 11 as `11.0`.
INTEGER_PATTERN = r"^(-?\d+)(?:\.0)?\z"
NUMBER_PATTERN = r"^-?\d+(?:\.\d+(?:[eE][-+]?\d+)?)?\z"
DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"

# Type inference is stricter: a leading zero indicates a string code, and 18 digits always fit in a bigint.
INFERRED_INTEGER_PATTERN = r"^(?!0\d)-?\d{1,18}(?:\.0)?\z"
INFERRED_NUMBER_PATTERN = r"^(?!0\d)-?\d+(?:\.\d+)?\z"


def parse_value(text: Column, data_type: str) -> Column:
    """Parse `text` as the SQL type `data_type`, returning null for invalid values."""
    if data_type == "string":
        return text
    if data_type in INTEGER_TYPES:
        text = F.regexp_extract(text, INTEGER_PATTERN, 1)
    elif data_type.startswith(("float", "double", "decimal")):
        text = F.regexp_substr(text, F.lit(NUMBER_PATTERN))
    elif data_type == "date":
        text = F.regexp_substr(text, F.lit(DATE_PATTERN))
    return text.try_cast(data_type)


def check_candidate_types(text: Column) -> dict[str, Column]:
    """Return whether `text` parses as each candidate type for schema inference, narrowest first."""
    return {
        "bigint": text.rlike(INFERRED_INTEGER_PATTERN),
        "double": text.rlike(INFERRED_NUMBER_PATTERN),
        "date": parse_value(text, "date").isNotNull(),
    }
