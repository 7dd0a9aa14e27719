"""Migrate, repair and extend an existing warehouse. Each job can be safely interrupted and rerun."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.errors import KeyConflictError, ModelError
from starforge.functions.dates import utc_now
from starforge.model import StarModel
from starforge.operators.integrity import audit_star
from starforge.operators.joins import find_duplicate_keys
from starforge.operators.rows import union_all
from starforge.operators.twins import merge_duplicate_fact_rows, find_duplicate_members
from starforge.runtime import (
    broadcast_if_within_limit,
    checkpoint_with_metrics,
    run_concurrently,
)
from starforge.sources.deliveries import batch_name
from starforge.storage.table import StoredTable, save_table
from starforge.storage.warehouse import Warehouse

_MERGE_BYTES = 16


def take_over_warehouse(
    tables: Mapping[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Import another system's dimensions and facts unchanged, and report key integrity violations.

    Duplicate members and orphan fact rows are allowed. The report counts both per dimension, and is saved in the
    warehouse's audit folder.
    """
    warehouse.adopt(tables, allow_twins=True)
    report = StoredTable(warehouse.spark, warehouse.folder / "audit/takeover")
    if not report.exists():
        audits = (
            audit_star(
                warehouse.read_fact(fact), fact, warehouse.read_dimensions(fact)
            ).select(F.lit(fact.name).alias("fact_name"), "*")
            for fact in warehouse.model.facts
        )
        report.overwrite(union_all(audits))
    return report.read()


@dataclass(frozen=True)
class RepairResult:
    """Counts of members merged per dimension and rows removed per fact."""

    merged_members: Mapping[str, int]
    removed_rows: Mapping[str, int]


def merge_twins(warehouse: Warehouse) -> RepairResult:
    """Merge the members that share a natural key into the one with the smallest surrogate key.

    The surrogate key mapping is written to `audit/merged_members` first, for reports that still use the old keys.
    Facts are repaired before any member is deleted, so a failure never leaves an orphan row.
    """
    spark, model = warehouse.spark, warehouse.model

    def find_duplicates(dimension):
        return checkpoint_with_metrics(
            find_duplicate_members(
                warehouse.dimensions[dimension.name].read(), dimension
            ),
            n=F.count("*"),
        )

    duplicates = run_concurrently(spark, find_duplicates, model.dimensions)
    merged_counts = {
        dimension.name: metrics["n"] for dimension, (_, metrics) in duplicates.items()
    }
    key_mappings = {
        dimension: broadcast_if_within_limit(mapping, _MERGE_BYTES * metrics["n"])
        for dimension, (mapping, metrics) in duplicates.items()
        if metrics["n"]
    }
    removed_counts = dict.fromkeys(warehouse.facts, 0)
    if not key_mappings:
        return RepairResult(merged_counts, removed_counts)

    audits = (
        mapping.select(F.lit(dimension.name).alias("dim_name"), "*")
        for dimension, mapping in key_mappings.items()
    )
    save_table(
        union_all(audits),
        warehouse.folder / f"audit/merged_members/repair={batch_name(utc_now())}",
    )
    for fact in model.facts:
        stored, fact_mappings = warehouse.facts[fact.name], {
            dim: key_mappings[dim] for dim in fact.dimensions if dim in key_mappings
        }
        if fact_mappings and stored.table.exists():
            count_before = stored.read().count()
            stored.rewrite(
                merge_duplicate_fact_rows(stored.read(), fact, fact_mappings)
            )
            removed_counts[fact.name] = count_before - stored.read().count()

    def delete_duplicates(dimension) -> None:
        stored = warehouse.dimensions[dimension.name]
        surrogate_key = dimension.surrogate_key
        survivors = stored.read().join(
            key_mappings[dimension],
            F.col(surrogate_key) == F.col("deleted"),
            "left_anti",
        )
        stored.rewrite(survivors, may_have_twins=False)

    run_concurrently(spark, delete_duplicates, key_mappings)
    warehouse.publish_in_catalog()
    return RepairResult(merged_counts, removed_counts)


def backfill_model(
    model: StarModel, warehouse: Warehouse, sources: Mapping[str, DataFrame]
) -> tuple[Warehouse, dict[str, list[str]]]:
    """Add the new columns in `model` to the stored tables, and backfill them from `sources`.

    Returns the warehouse with the new model, and the columns added to each table. Existing rows, keys and values
    are preserved, and tables without new columns aren't rewritten. Rows with no match in the source get nulls.
    """
    updated_warehouse = Warehouse(warehouse.spark, model, warehouse.folder.path)
    added_columns = {}
    tables = updated_warehouse.dimensions | updated_warehouse.facts
    for name, stored in tables.items():
        existing_schema = dict(stored.read().dtypes)
        if incompatible_columns := existing_schema.items() - stored.schema.items():
            raise ModelError(
                f"the model drops or retypes {', '.join(sorted(dict(incompatible_columns)))} of {name}"
            )
        if new_columns := [
            column for column in stored.schema if column not in existing_schema
        ]:
            added_columns[name] = new_columns

    backfilled = {
        name: _backfill_columns(
            tables[name].read(), name, added_columns[name], model, sources
        )
        for name in added_columns
    }
    run_concurrently(
        warehouse.spark,
        lambda name: tables[name].rewrite(
            backfilled[name].select(*tables[name].schema)
        ),
        added_columns,
    )
    for fact in model.facts:
        updated_warehouse.refresh_export(fact)
    updated_warehouse.publish_in_catalog()
    return updated_warehouse, added_columns


def _backfill_columns(
    df: DataFrame,
    target: str,
    columns: Sequence[str],
    model: StarModel,
    sources: Mapping[str, DataFrame],
) -> DataFrame:
    """Join each new column from its source table in the model's matrix, or compute it if it is derived."""
    derived_exprs = {
        name: sql
        for dim in model.dimensions
        if dim.name == target
        for name, sql in dim.derived.items()
    }
    origins = model.origins(target)
    lookup_columns = [name for name in columns if name not in derived_exprs]
    if unmapped_columns := [name for name in lookup_columns if name not in origins]:
        raise ModelError(
            f"no source holds {', '.join(unmapped_columns)} of {target}; load its dates again instead"
        )
    for table in dict.fromkeys(origins[name].table for name in lookup_columns):
        keys = model.key_columns(table, target)
        if not keys or not set(keys).issubset(df.columns):
            raise ModelError(
                f"{target} doesn't store the key of {table}; load its dates again instead"
            )
        column_mapping = keys | {
            name: origins[name].column
            for name in lookup_columns
            if origins[name].table == table
        }
        lookup = sources[table].select(
            *(F.col(column).alias(name) for name, column in column_mapping.items())
        )
        if not find_duplicate_keys(lookup, list(keys)).isEmpty():
            raise KeyConflictError(
                f"keys repeat in {table}, which would multiply rows of {target}"
            )
        df = df.join(lookup, list(keys), "left")
    return df.withColumns(
        {name: F.expr(derived_exprs[name]) for name in columns if name in derived_exprs}
    )
