"""Dimension and fact definitions, and the model that maps them to source tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field

from starforge.errors import ModelError
from starforge.model.join_tree import JoinTree, SourceColumn
from starforge.model.matrix import ColumnMatrix
from starforge.model.names import require_unique_names, require_known_names
from starforge.schemas import Schema


@dataclass(frozen=True)
class Dimension:
    """A dimension table with a dense surrogate key.

    Attributes:
        attributes: All non-key columns, in table order.
        tracked: Attributes that later batches overwrite (SCD Type 1). The others keep their initial value.
        derived: Attributes computed from other columns, as Spark SQL expressions.
        null_safe: Whether change detection includes changes to or from null.
    """

    name: str
    natural_key: tuple[str, ...]
    surrogate_key: str
    attributes: tuple[str, ...] = ()
    tracked: tuple[str, ...] = ()
    derived: Mapping[str, str] = field(default_factory=dict, hash=False)
    null_safe: bool = False

    @property
    def member_columns(self) -> list[str]:
        return [*self.natural_key, *self.attributes]

    @property
    def delivered_attributes(self) -> list[str]:
        return [name for name in self.attributes if name not in self.derived]

    @property
    def columns(self) -> list[str]:
        return [*self.member_columns, self.surrogate_key]


@dataclass(frozen=True)
class Link:
    """A foreign key from a fact to a dimension; `through` lists the fact's key columns if the names differ."""

    dimension: Dimension
    through: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return self.through or self.dimension.natural_key


@dataclass(frozen=True)
class Fact:
    """A fact table whose rows are overwritten by date.

    Attributes:
        carried: Non-measure columns passed through unchanged, such as the order id and date.
        slice_column: The date column. A batch overwrites all existing rows for the dates it contains.
        period: Partition granularity: `day`, `month` or `year`. Overwriting a date rewrites the rest
            of its partition, so use `day` for a fact with a million rows per day.
        calendar: Name of the optional calendar view over this fact's dates.
        export_by: Partition columns for the flat export.
    """

    name: str
    links: tuple[Link, ...]
    measures: tuple[str, ...]
    carried: tuple[str, ...]
    slice_column: str
    load_time_column: str = "loaded_at"
    period: str = "month"
    calendar: str | None = None
    export_by: tuple[str, ...] = ()

    @property
    def dimensions(self) -> list[Dimension]:
        return [link.dimension for link in self.links]

    @property
    def surrogate_keys(self) -> list[str]:
        return [dimension.surrogate_key for dimension in self.dimensions]

    @property
    def batch_columns(self) -> list[str]:
        """Columns required in an incoming batch: natural keys, measures and pass-through columns."""
        keys = [column for link in self.links for column in link.columns]
        return list(dict.fromkeys([*keys, *self.measures, *self.carried]))

    @property
    def columns(self) -> list[str]:
        return [
            *self.measures,
            *self.carried,
            *self.surrogate_keys,
            self.load_time_column,
        ]

    def flat_names(self, dimension: Dimension) -> dict[str, str]:
        """Map a dimension's columns to their flat table names, prefixed with the dimension name on collision."""
        name_counts = Counter(self.columns)
        for linked_dimension in self.dimensions:
            name_counts.update(linked_dimension.member_columns)
        return {
            name: f"{dimension.name}_{name}" if name_counts[name] > 1 else name
            for name in dimension.member_columns
        }

    @property
    def flat_columns(self) -> list[str]:
        renamed = (self.flat_names(dimension).values() for dimension in self.dimensions)
        return [*self.columns, *(name for names in renamed for name in names)]


@dataclass(frozen=True)
class StarModel:
    """The warehouse definition shared by the three pipeline stages.

    A model is validated against its declared schemas on construction, so an invalid name or type
    fails before any job writes data.

    Attributes:
        sources: The declared schema of each source table.
        watched: Path substrings that select which raw files can trigger the silver stage.
            If empty, any raw file can.
    """

    sources: Mapping[str, Schema] = field(hash=False)
    joins: JoinTree
    matrix: ColumnMatrix
    dimensions: tuple[Dimension, ...]
    facts: tuple[Fact, ...]
    watched: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        require_known_names(
            self.matrix.columns, self.joins.columns(self.sources), "the wide table"
        )
        require_unique_names(self.targets, "the model")
        for dimension in self.dimensions:
            self._check_dimension(dimension)
        for fact in self.facts:
            self._check_fact(fact)

    @property
    def targets(self) -> list[str]:
        return [table.name for table in (*self.dimensions, *self.facts)]

    def origins(self, target: str) -> dict[str, SourceColumn]:
        """Map each column that the matrix selects for `target` to its source column."""
        lineage = self.joins.columns(self.sources)
        return {
            name: lineage[column]
            for name, column in self.matrix.selection(target).items()
        }

    def silver_schema(self, target: str) -> dict[str, str]:
        """Map each column of `target` to the data type of its source column."""
        return {
            name: self.sources[table][column]
            for name, (table, column) in self.origins(target).items()
        }

    def key_columns(self, table: str, target: str) -> dict[str, str]:
        """Map the `target` columns that hold the unique key of source `table` to their source names.

        Returns an empty dict if `target` is missing any key column.
        """
        lineage, key_mapping = self.origins(target), {}
        for column, equivalents in self.joins.key_of(table, self.sources).items():
            name = next(
                (name for name, source in lineage.items() if source in equivalents),
                None,
            )
            if name is None:
                return {}
            key_mapping[name] = column
        return key_mapping

    def check_sources(self, actual_schemas: Mapping[str, Schema]) -> None:
        """Validate that each source table has all its declared columns with the declared types."""
        require_known_names(
            self.joins.tables, actual_schemas, "the set of source tables"
        )
        for table in self.joins.tables:
            actual_cols = [
                f"{name} {dtype}" for name, dtype in actual_schemas[table].items()
            ]
            declared_cols = [
                f"{name} {dtype}" for name, dtype in self.sources[table].items()
            ]
            require_known_names(declared_cols, actual_cols, table)

    def _check_dimension(self, dimension: Dimension) -> None:
        required_cols = [*dimension.natural_key, *dimension.delivered_attributes]
        require_known_names(
            required_cols,
            self.silver_schema(dimension.name),
            f"silver {dimension.name}",
        )
        require_known_names(
            [*dimension.tracked, *dimension.derived],
            dimension.attributes,
            dimension.name,
        )
        require_unique_names(dimension.columns, dimension.name)

    def _check_fact(self, fact: Fact) -> None:
        schema = self.silver_schema(fact.name)
        require_known_names(fact.batch_columns, schema, f"silver {fact.name}")
        require_unique_names(fact.flat_columns, f"the flat table of {fact.name}")
        require_known_names(
            [fact.slice_column, *fact.export_by], fact.columns, fact.name
        )
        if schema.get(fact.slice_column) != "date":
            raise ModelError(
                f"{fact.name} must be sliced by a date, not by {fact.slice_column}"
            )
        for link in fact.links:
            if link.dimension not in self.dimensions:
                raise ModelError(f"the model lacks {link.dimension.name}")
            dimension_schema = self.silver_schema(link.dimension.name)
            key_types = [dimension_schema[name] for name in link.dimension.natural_key]
            if [schema[name] for name in link.columns] != key_types:
                raise ModelError(
                    f"{fact.name} and {link.dimension.name} differ in their key types"
                )
