"""The tree of left joins that denormalizes source tables into one wide table."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from starforge.errors import ModelError
from starforge.model.names import (
    require_unique_names,
    require_known_names,
    resolve_join_column_names,
)


class SourceColumn(NamedTuple):
    """The source table and column that a wide table column comes from."""

    table: str
    column: str


@dataclass(frozen=True)
class Join:
    """A left join of `table` onto the result of the preceding joins.

    Attributes:
        on: Left join keys, as named after the preceding joins.
        right_on: Join keys in `table`, if their names differ from `on`.
        to_many: Whether the join is expected to be one-to-many, such as orders to order lines.
        null_safe: Whether null keys match each other.
        joins: Nested joins applied to `table` before this join.
    """

    table: str
    on: tuple[str, ...]
    right_on: tuple[str, ...] = ()
    to_many: bool = False
    null_safe: bool = False
    joins: tuple[Join, ...] = ()

    @property
    def right_keys(self) -> tuple[str, ...]:
        return self.right_on or self.on

    @property
    def branch(self) -> JoinTree:
        return JoinTree(self.table, self.joins)


@dataclass(frozen=True)
class JoinTree:
    """A root table and its ordered joins. Join order determines the column name suffixes."""

    table: str
    joins: tuple[Join, ...] = ()

    def all_joins(self) -> Iterator[Join]:
        for join in self.joins:
            yield join
            yield from join.branch.all_joins()

    @property
    def without_last_join(self) -> JoinTree:
        return JoinTree(self.table, self.joins[:-1])

    @property
    def tables(self) -> list[str]:
        return [self.table, *(join.table for join in self.all_joins())]

    @property
    def lookup_tables(self) -> list[str]:
        """Tables expected to have at most one match per left row."""
        return [join.table for join in self.all_joins() if not join.to_many]

    def key_of(
        self, table: str, schemas: Mapping[str, Collection[str]]
    ) -> dict[str, set[SourceColumn]]:
        """Infer the unique key of `table`, mapping each key column to the source columns a join equates it to.

        A lookup table is keyed by its join keys, and a parent table by the keys of its one-to-many join.
        """
        for index, join in enumerate(self.joins):
            left = JoinTree(self.table, self.joins[:index]).columns(schemas)
            key_pairs = [
                (left[left_key], SourceColumn(join.table, right_key))
                for left_key, right_key in zip(join.on, join.right_keys)
            ]
            unique_key = {
                pair[0 if join.to_many else 1]: set(pair) for pair in key_pairs
            }
            if all(source.table == table for source in unique_key):
                return {
                    source.column: equivalents
                    for source, equivalents in unique_key.items()
                }
            if branch_key := join.branch.key_of(table, schemas):
                return branch_key
        return {}

    def columns(
        self, schemas: Mapping[str, Collection[str]]
    ) -> dict[str, SourceColumn]:
        """Map each wide table column name to its source column, in output order."""
        require_unique_names(self.tables, "the join tree")
        require_known_names(self.tables, schemas, "the set of source tables")
        left = {name: SourceColumn(self.table, name) for name in schemas[self.table]}
        for join in self.joins:
            if not join.on or len(join.on) != len(join.right_keys):
                raise ModelError(
                    f"the join to {join.table} needs the same keys on both sides"
                )
            require_known_names(
                join.on, left, f"the left side of the join to {join.table}"
            )
            require_known_names(join.right_keys, schemas[join.table], join.table)
            right = join.branch.columns(schemas)
            shared_keys = [
                left_key
                for left_key, right_key in zip(join.on, join.right_keys)
                if left_key == right_key
            ]
            left_names, right_names = resolve_join_column_names(
                left, right, shared_keys
            )
            left = {new: left[old] for old, new in left_names.items()}
            left |= {new: right[old] for old, new in right_names.items()}
        return left
