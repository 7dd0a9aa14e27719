"""Arrow UDF helpers for processing columns with NumPy, and hash functions for text features."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

# Maximum number of rows from an Arrow batch to materialize as Python objects at a time.
UDF_BATCH_SIZE = 256
# Fibonacci hashing: multiplying by the golden ratio as a 64-bit fraction mixes any input into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slices(
    columns: Sequence[pa.Array], batch_size: int = UDF_BATCH_SIZE
) -> Iterator[list[np.ndarray]]:
    """Yield Arrow columns as NumPy mini-batches. Binary values become bytes and lists become arrays."""
    for start in range(0, len(columns[0]), batch_size):
        yield [
            column.slice(start, batch_size).to_numpy(zero_copy_only=False)
            for column in columns
        ]


def make_batch_udf(
    func: Callable[..., list], return_type: str, batch_size: int = UDF_BATCH_SIZE
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on mini-batches of its columns. `func` returns one value per row."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            pa.array(func(*batch), arrow_type) for batch in slices(columns, batch_size)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark as nondeterministic so Spark doesn't inline the UDF into a filter on its result and evaluate it twice.
    return F.arrow_udf(apply, spark_type).asNondeterministic()


def make_row_udf(func: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Wrap a row-level function with `make_batch_udf`. Input values must not be null."""
    return make_batch_udf(lambda *columns: list(map(func, *columns)), return_type)


def hash_words(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def decode_lowercase(text: bytes) -> str:
    return text.decode(errors="replace").lower()


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
