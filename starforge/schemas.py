"""Helpers for schemas represented as ordered mappings of column name to Spark SQL type name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())


def schema_of(df: DataFrame) -> dict[str, str]:
    return dict(df.dtypes)


def typed_nulls(schema: Schema) -> list[str]:
    """Return a typed, aliased SQL NULL expression for each column."""
    return [
        f"CAST(NULL AS {dtype}) AS {quoted(name)}" for name, dtype in schema.items()
    ]


def empty_frame(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a typed DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.sql(f"SELECT {', '.join(typed_nulls(schema))} LIMIT 0")


def report_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a small job report without starting Python workers."""
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    if not records:
        return empty_frame(spark, schema)
    return spark.createDataFrame(pa.Table.from_pylist(records), to_ddl(schema))
