"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace only, matching `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(words(text)).cast("bigint")


def utf8(text: Column | str) -> Column:
    """Cast text to bytes (empty for null), so Python receives it without decoding or validation."""
    return null_to_empty(text).cast("binary")


def draw(*columns: Column | str, seed: int = 0) -> Column:
    """Hash `columns` to a pseudorandom number in [0, 1) that is deterministic across runs and task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` uses it for each array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]
