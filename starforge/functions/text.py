"""String expressions for detecting non-Latin-1 characters and parsing paths."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions.conditions import any_of

NON_LATIN1_PATTERN = r"[^\x00-\xFF]"
LATIN1_PREFIX_PATTERN = r"^[\x00-\xFF]*+"


def beyond_latin1(*texts: Column | str) -> Column:
    """Return whether any of `texts` contains a character above U+00FF. The result is never null."""
    return F.concat_ws("", *texts).rlike(NON_LATIN1_PATTERN)


def count_beyond_latin1(text: Column | str) -> Column:
    return F.regexp_count(text, F.lit(NON_LATIN1_PATTERN))


def first_position_beyond_latin1(text: Column | str) -> Column:
    """Return the 1-based position of the first character above U+00FF. Assumes `text` contains one."""
    return F.length(F.regexp_extract(text, LATIN1_PREFIX_PATTERN, 0)) + 1


def first_code_point_beyond_latin1(text: Column | str) -> Column:
    return F.ascii(F.regexp_extract(text, NON_LATIN1_PATTERN, 0))


def contains_any(text: str, substrings: Iterable[str]) -> Column:
    return any_of(F.col(text).contains(substring) for substring in substrings)


def extract_digits(text: Column | str) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def extract_parent_dir(path: Column | str) -> Column:
    """Return the part of a path before its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*)/", 1)
