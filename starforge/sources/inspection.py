"""Header drift detection and type inference for inspecting delimited files before a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.conditions import first_matching_label
from starforge.functions.numbers import null_to_zero
from starforge.functions.parsing import check_candidate_types
from starforge.functions.text import extract_parent_dir
from starforge.schemas import Schema
from starforge.sources.delimited import Dialect, split_records, with_headers


def detect_header_drift(
    files: DataFrame, schema: Schema, dialect: Dialect
) -> DataFrame:
    """Report each file's `missing_columns` and `extra_columns`, and whether the shared columns are `reordered`."""

    def format_names(names: Column) -> Column:
        return F.array_join(F.sort_array(names), ",")

    expected = F.lit(list(schema))
    header = F.col("header")
    # array_intersect preserves the order of its first argument.
    is_reordered = F.array_intersect(header, expected) != F.array_intersect(
        expected, header
    )
    return with_headers(files, dialect).select(
        "file_path",
        format_names(F.array_except(expected, header)).alias("missing_columns"),
        format_names(F.array_except(header, expected)).alias("extra_columns"),
        is_reordered.alias("reordered"),
    )


def infer_types(files: DataFrame, dialect: Dialect) -> DataFrame:
    """Infer the narrowest type that fits all values per folder and column, falling back to `string`.

    Also counts the `files` that contain the column and its non-empty values (`filled`). Records with
    the wrong number of fields are skipped, since their values may be misaligned with the header.
    """
    keys = ["folder", "column_name"]
    files_with_folder = files.select(
        extract_parent_dir("file_path").alias("folder"), "content"
    )
    file_counts = (
        with_headers(files_with_folder, dialect)
        .select("folder", F.explode(F.array_distinct("header")).alias("column_name"))
        .groupBy(keys)
        .agg(F.count("*").alias("files"))
    )
    value_types = _infer_value_types(split_records(files_with_folder, dialect), keys)
    return file_counts.join(value_types, keys, "left").select(
        *keys,
        "files",
        null_to_zero("filled").alias("filled"),
        F.coalesce("kind", F.lit("string")).alias("inferred_type"),
    )


def infer_schema(records: DataFrame) -> dict[str, str]:
    """Infer a single schema from the split records of all files, for reading without a declared schema."""
    header_columns = (
        records.select("header")
        .distinct()
        .select(F.posexplode("header").alias("at", "column_name"))
    )
    positions = header_columns.groupBy("column_name").agg(F.min("at").alias("at"))
    column_types = positions.join(
        _infer_value_types(records, ["column_name"]), "column_name", "left"
    ).orderBy("at", "column_name")
    return {row.column_name: row.kind or "string" for row in column_types.collect()}


def _infer_value_types(records: DataFrame, keys: list[str]) -> DataFrame:
    """Count non-empty values (`filled`) and infer the narrowest type (`kind`) per group.

    `keys` must end with `column_name`.
    """
    type_checks = check_candidate_types(F.col("value"))
    values = (
        records.filter(F.size("fields") == F.size("header"))
        .select(
            *keys[:-1],
            F.inline(F.arrays_zip("header", "fields")).alias("column_name", "value"),
        )
        .filter("value <> ''")
    )
    narrowest_type = first_matching_label(
        {dtype: F.bool_and(is_valid) for dtype, is_valid in type_checks.items()}
    )
    return values.groupBy(keys).agg(
        F.count("*").alias("filled"), narrowest_type.alias("kind")
    )
