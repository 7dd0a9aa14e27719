"""Profile source tables: column statistics, encodings, referential integrity and hot keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions import text
from starforge.functions.conditions import concat_matching_labels, first_matching_label
from starforge.functions.numbers import total
from starforge.operators.rows import key_to_string, union_all
from starforge.schemas import report_frame

NEEDS_QUOTES_PATTERN = r'[;"\r\n]'


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, nulls, exact distinct values and strings that delimited files tend to corrupt, per column.

    Each table is scanned once. Equal values are aggregated before the shuffle and checked once after it.
    """
    spark = next(iter(tables.values())).sparkSession
    metadata_schema = {
        "table_name": "string",
        "column_name": "string",
        "is_text": "boolean",
    }
    metadata_rows = [
        (table, name, dtype == "string")
        for table in tables
        for name, dtype in tables[table].dtypes
    ]
    # One row with a null count per column ensures that empty tables are reported too.
    metadata_df = report_frame(spark, metadata_rows, metadata_schema)
    unpivoted = union_all(_unpivot_table(name, df) for name, df in tables.items())
    value_counts = (
        unpivoted.groupBy(*metadata_schema, "value")
        .count()
        .unionByName(metadata_df, allowMissingColumns=True)
    )

    def count_rows_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("count")))

    value = F.col("value")
    string_metrics = {
        "empty_count": count_rows_where(value == ""),
        "padded_count": count_rows_where(value.startswith(" ") | value.endswith(" ")),
        "quoted_count": count_rows_where(value.rlike(NEEDS_QUOTES_PATTERN)),
        "max_length": F.max(F.length(value)).cast("bigint"),
    }
    profile = value_counts.groupBy(*metadata_schema).agg(
        total("count").alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        F.count(value).alias("distinct_count"),
        *(
            F.when(F.col("is_text"), metric).alias(name)
            for name, metric in string_metrics.items()
        ),
    )
    return profile.drop("is_text")


def _unpivot_table(table: str, df: DataFrame) -> DataFrame:
    """Unpivot a table to one row per cell, with `value` cast to string."""
    # Adding zero normalizes -0.0 to 0.0; otherwise the two would cast to different strings.
    cast_columns = [
        (F.col(name) + 0.0 if dtype in ("float", "double") else F.col(name))
        .cast("string")
        .alias(name)
        for name, dtype in df.dtypes
    ]
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    unpivoted = df.select(cast_columns).unpivot([], df.columns, "column_name", "value")
    return unpivoted.withColumns(
        {
            "table_name": F.lit(table),
            "is_text": unpivoted.column_name.isin(string_columns),
        }
    )


def find_latin1_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per string value that cannot be encoded as Latin-1, with its first invalid character."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    invalid_df = df.filter(text.beyond_latin1(*string_columns)).withColumn(
        "row_key", key_to_string(keys)
    )
    unpivoted = invalid_df.unpivot("row_key", string_columns, "column_name", "value")
    metrics = {
        "bad_chars": text.count_beyond_latin1("value"),
        "first_position": text.first_position_beyond_latin1("value"),
        "first_code_point": text.first_code_point_beyond_latin1("value"),
    }
    return unpivoted.filter(text.beyond_latin1("value")).select(
        "row_key",
        "column_name",
        *(metric.cast("bigint").alias(name) for name, metric in metrics.items()),
    )


def audit_foreign_key(
    children: DataFrame, foreign_key: str, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Return one row with counts of null foreign keys, orphans and unreferenced parents."""
    child_keys = children.select(
        F.col(foreign_key).alias("key"), F.lit(True).alias("is_child")
    )
    all_keys = child_keys.unionByName(
        parents.select(F.col(parent_key).alias("key"), F.lit(False).alias("is_child"))
    )
    key_counts = all_keys.groupBy("key").agg(
        F.count_if("is_child").alias("children"),
        F.count_if(~F.col("is_child")).alias("parents"),
    )
    is_orphan = F.isnotnull("key") & (F.col("parents") == 0)
    return key_counts.agg(
        total("children").alias("child_rows"),
        total(F.when(F.isnull("key"), F.col("children"))).alias("null_rows"),
        total(F.when(is_orphan, F.col("children"))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
        total(F.when(F.col("children") == 0, F.col("parents"))).alias("unused_parents"),
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_fraction: float = 0.01
) -> DataFrame:
    """Return the values, including null, that make up at least `min_fraction` of a column, with their `key_rows`.

    The first pass builds a fixed-size sketch of frequent items, which can have false positives but
    no false negatives. The second counts only those candidates, so rare values are never shuffled.
    """
    frequent_items = dict(
        zip(
            columns,
            df.stat.freqItems(list(columns), min_fraction / 2).first(),
            strict=True,
        )
    )

    def build_candidate_struct(name: str) -> Column:
        is_frequent = F.col(name).isin(
            [value for value in frequent_items[name] if value is not None]
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            (F.isnull(name) | is_frequent).alias("is_candidate"),
            F.when(is_frequent, F.col(name).cast("string")).alias("key_value"),
        )

    row_count = df.agg(F.count("*")).scalar()
    return (
        df.select(F.inline(F.array(*map(build_candidate_struct, columns))))
        .filter("is_candidate")
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("key_rows"))
        .withColumn("table_rows", row_count)
        .filter(F.col("key_rows") / F.col("table_rows") >= min_fraction)
    )


def compare_tables(
    tables: Mapping[str, DataFrame], keys: Sequence[str], compare_columns: Sequence[str]
) -> DataFrame:
    """Compare two named tables using null-safe equality. Both must be unique on `keys`.

    `status` is `<name>_only`, `same` or `different`. `differing_columns` is set only for `different` rows.
    """
    left_name, right_name = tables
    left, right = (
        tables[side].select(*keys, F.struct(*compare_columns).alias(side))
        for side in (left_name, right_name)
    )
    differing_columns = concat_matching_labels(
        {
            name: ~F.col(left_name)[name].eqNullSafe(F.col(right_name)[name])
            for name in compare_columns
        }
    )
    status = first_matching_label(
        {
            f"{left_name}_only": F.isnull(right_name),
            f"{right_name}_only": F.isnull(left_name),
            "same": differing_columns == "",
            "different": F.lit(True),
        }
    )
    return left.join(right, list(keys), "full").select(
        *keys,
        status.alias("status"),
        F.when(status == "different", differing_columns).alias("differing_columns"),
    )
