"""Denormalize source tables into a wide table, and project facts and dimensions from it.

The wide table repeats every attribute on every row, so it is far larger than its sources. It is
therefore never materialized: each projection runs only the joins that its own columns need.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.model import JoinTree, StarModel
from starforge.model.join_tree import SourceColumn
from starforge.operators.dimensions import with_derived_attributes
from starforge.operators.joins import (
    fits_broadcast,
    keys_match,
    left_join_skewed,
    find_duplicate_keys,
)
from starforge.operators.pieces import (
    PARTITION_COLUMN,
    Partitioner,
    join_copartitioned,
    with_optimizer_barrier,
)
from starforge.operators.rows import key_to_string, union_all
from starforge.runtime import checkpoint
from starforge.schemas import empty_frame, quoted, schema_of

DUPLICATE_KEY_SCHEMA = {
    "table_name": "string",
    "natural_key": "string",
    "copies": "bigint",
}

_ColumnSet = frozenset[SourceColumn]


def denormalize(tables: Mapping[str, DataFrame], tree: JoinTree) -> DataFrame:
    """Build the full wide table. Names that collide in a join are suffixed with `_x` (left) and `_y` (right)."""
    builder = _WideTableBuilder(tables, tree)
    return builder.select({name: name for name in builder.origins})


def split_star(
    tables: Mapping[str, DataFrame],
    model: StarModel,
    unique: Collection[str] = (),
    only: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Project the silver tables, or just those in `only`, from the wide table using the model's matrix.

    A fact has one row per wide row. A dimension has the distinct rows of its columns, so it contains
    only referenced members, plus a null member if any row has no match.

    `unique` names lookup tables known to have unique keys. A fact that takes no column from such
    a table skips the join, since it cannot change the row count.
    """
    model.check_sources({name: schema_of(df) for name, df in tables.items()})
    sources = {
        name: tables[name].select(*model.sources[name]) for name in model.joins.tables
    }
    builder = _WideTableBuilder(sources, model.joins)
    dimensions = {dimension.name: dimension for dimension in model.dimensions}

    def build_target(target: str) -> DataFrame:
        selection = model.matrix.selection(target)
        if target in dimensions:
            return with_derived_attributes(
                builder.select_distinct(selection), dimensions[target]
            )
        return builder.select(selection, unique)

    return {target: build_target(target) for target in only or model.targets}


def find_duplicate_lookup_keys(
    tables: Mapping[str, DataFrame], tree: JoinTree
) -> DataFrame:
    """Return the duplicate join keys in lookup tables that should have at most one match per row."""
    reports = [
        find_duplicate_keys(tables[join.table], join.right_keys, join.null_safe).select(
            F.lit(join.table).alias("table_name"),
            key_to_string(join.right_keys).alias("natural_key"),
            "copies",
        )
        for join in tree.all_joins()
        if not join.to_many
    ]
    return union_all(
        reports or [empty_frame(tables[tree.table].sparkSession, DUPLICATE_KEY_SCHEMA)]
    )


def _column_alias(origin: SourceColumn) -> str:
    """Return a table-qualified internal alias that avoids name collisions."""
    return quoted(f"{origin.table}/{origin.column}")


class _JoinSide(NamedTuple):
    """One side of a join: its join tree, its required columns, and the join keys among them."""

    tree: JoinTree
    needed: _ColumnSet
    keys: Sequence[SourceColumn]

    @property
    def on(self) -> list[str]:
        return [_column_alias(key) for key in self.keys]


class _WideTableBuilder:
    """Builds the joins required for a selection of wide columns.

    Spark prunes unused columns but not unused joins, since it doesn't know which keys are unique.
    Nor does it deduplicate before a join, which reduces a dimension's input from all rows to the
    referenced keys.

    Large child tables are shuffled only once, to co-partition them with their parents. Each lookup
    table is sent to those partitions separately, so no row is shuffled with its looked-up columns.
    """

    def __init__(self, tables: Mapping[str, DataFrame], tree: JoinTree) -> None:
        self._tables = tables
        self._tree = tree
        self._schemas = {name: df.columns for name, df in tables.items()}
        self._keys_in_use: dict[tuple[JoinTree, _ColumnSet], DataFrame] = {}
        self._pieces: dict[JoinTree, Partitioner | None] = {}
        self._small: dict[tuple[JoinTree, _ColumnSet, frozenset[str]], bool] = {}
        # The repartitioned child tables of the selection that is being built.
        self._children: dict[JoinTree, DataFrame] = {}
        self.origins = tree.columns(self._schemas)

    def select(
        self, selection: Mapping[str, str], unique: Collection[str] = ()
    ) -> DataFrame:
        """Select and rename wide columns, returning one row per wide row."""
        required = frozenset(self.origins[column] for column in selection.values())
        return self._named(self._rows(self._tree, required, optional=unique), selection)

    def select_distinct(self, selection: Mapping[str, str]) -> DataFrame:
        required = frozenset(self.origins[column] for column in selection.values())
        return self._named(self._distinct_rows(self._tree, required), selection)

    def _named(self, df: DataFrame, selection: Mapping[str, str]) -> DataFrame:
        aliases = (
            f"{_column_alias(self.origins[column])} AS {quoted(name)}"
            for name, column in selection.items()
        )
        return df.selectExpr(*aliases)

    def _rows(
        self, tree: JoinTree, required: _ColumnSet, optional: Collection[str]
    ) -> DataFrame:
        """Return the `required` columns of a tree. An `optional` table is joined only if it provides one of them."""
        if not tree.joins:
            aliases = (
                f"{quoted(origin.column)} AS {_column_alias(origin)}"
                for origin in sorted(required)
            )
            return self._tables[tree.table].selectExpr(*aliases)
        if _can_skip_last_join(tree, required, optional):
            return self._rows(tree.without_last_join, required, optional)
        return self._last_join(
            tree, required, optional, partial(self._rows, optional=optional)
        )

    def _distinct_rows(self, tree: JoinTree, required: _ColumnSet) -> DataFrame:
        """Like `_rows`, but deduplicated, which makes every table optional."""
        build_with_duplicates = partial(self._rows, optional=tree.tables)
        if not tree.joins:
            return build_with_duplicates(tree, required).distinct()
        if not _columns_from_last_join(tree, required):
            return self._distinct_rows(tree.without_last_join, required)
        if not tree.joins[-1].to_many:
            return self._last_join(
                tree, required, tree.tables, self._distinct_rows
            ).distinct()

        # Checkpoint this join: it scans the largest table, and several dimensions reuse its few distinct keys.
        if (tree, required) not in self._keys_in_use:
            df = self._last_join(tree, required, tree.tables, build_with_duplicates)
            self._keys_in_use[tree, required] = checkpoint(
                df.drop(PARTITION_COLUMN).distinct()
            )
        return self._keys_in_use[tree, required]

    def _last_join(
        self,
        tree: JoinTree,
        required: _ColumnSet,
        optional: Collection[str],
        build_left: Callable[[JoinTree, _ColumnSet], DataFrame],
    ) -> DataFrame:
        """Apply a tree's last join, with both sides pruned to the join keys and the `required` columns."""
        join, (left, right) = tree.joins[-1], self._sides(tree, required)
        if join.to_many and (partitioner := self._pieces_for(tree, left.keys)):
            parents = self._gathered(
                left,
                optional,
                partitioner,
                partial(partitioner.gather_by, keys=left.on),
            )
            children = partitioner.gather_by(self._whole(right, optional), right.on)
            children = self._children[tree] = (
                children if tree == self._tree else with_optimizer_barrier(children)
            )
            df = join_copartitioned(
                parents, children.hint("merge"), left.on, right.on, join.null_safe
            )
        else:
            df = build_left(left.tree, left.needed)
            if join.to_many:
                df = left_join_skewed(
                    df.drop(PARTITION_COLUMN),
                    self._whole(right, optional),
                    left.on,
                    right.on,
                    join.null_safe,
                )
            elif PARTITION_COLUMN in df.columns and (
                subtree := self._family_with_keys(tree, left.keys)
            ):
                df = self._look_up(
                    tree,
                    required,
                    optional,
                    self._pieces[subtree],
                    df,
                    self._children[subtree],
                )
            else:
                condition = keys_match(left.on, right.on, join.null_safe)
                df = df.drop(PARTITION_COLUMN).join(
                    self._whole(right, optional), condition, "left"
                )
        return df.select(
            *map(_column_alias, sorted(required)),
            *{PARTITION_COLUMN}.intersection(df.columns),
        )

    def _sides(
        self, tree: JoinTree, required: _ColumnSet
    ) -> tuple[_JoinSide, _JoinSide]:
        left_tree = tree.without_last_join
        join = tree.joins[-1]
        right_columns = _columns_from_last_join(tree, required)
        left_origins = left_tree.columns(self._schemas)
        left_keys = [left_origins[name] for name in join.on]
        right_keys = [SourceColumn(join.table, name) for name in join.right_keys]
        return (
            _JoinSide(
                left_tree, (required - right_columns).union(left_keys), left_keys
            ),
            _JoinSide(join.branch, right_columns.union(right_keys), right_keys),
        )

    def _whole(self, side: _JoinSide, optional: Collection[str]) -> DataFrame:
        return self._rows(side.tree, side.needed, optional).drop(PARTITION_COLUMN)

    def _gathered(
        self,
        side: _JoinSide,
        optional: Collection[str],
        partitioner: Partitioner,
        repartition: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Repartition a side as soon as it has its join keys, then apply its remaining lookups within each partition."""
        tree = side.tree
        required = side.needed
        deferred_lookups = []
        while (
            tree.joins
            and not tree.joins[-1].to_many
            and not _columns_from_last_join(tree, side.keys)
        ):
            if not _can_skip_last_join(tree, required, optional):
                deferred_lookups.append((tree, required))
                required = self._sides(tree, required)[0].needed
            tree = tree.without_last_join

        base_df = repartition(
            self._rows(tree, required, optional).drop(PARTITION_COLUMN)
        )
        if not all(self._is_small(*lookup, optional) for lookup in deferred_lookups):
            base_df = with_optimizer_barrier(base_df)
        df = base_df
        for lookup in reversed(deferred_lookups):
            key_source = (
                base_df if required.issuperset(self._sides(*lookup)[0].keys) else df
            )
            df = self._look_up(*lookup, optional, partitioner, df, key_source)
        return df.select(*map(_column_alias, sorted(side.needed)), PARTITION_COLUMN)

    def _look_up(
        self,
        tree: JoinTree,
        required: _ColumnSet,
        optional: Collection[str],
        partitioner: Partitioner,
        df: DataFrame,
        users: DataFrame,
    ) -> DataFrame:
        """Apply a tree's last join without reshuffling `df`. `users` supplies each partition's join keys."""
        (left, right), null_safe = self._sides(tree, required), tree.joins[-1].null_safe
        if self._is_small(tree, required, optional):
            lookup = F.broadcast(self._whole(right, optional))
            return df.join(lookup, keys_match(left.on, right.on, null_safe), "left")
        distribute_lookup = partial(
            partitioner.share,
            users=users,
            on=left.on,
            right_on=right.on,
            null_safe=null_safe,
        )
        partitioned_lookup = self._gathered(
            right, optional, partitioner, distribute_lookup
        )
        return join_copartitioned(
            df, partitioned_lookup.hint("shuffle_hash"), left.on, right.on, null_safe
        )

    def _is_small(
        self, tree: JoinTree, required: _ColumnSet, optional: Collection[str]
    ) -> bool:
        """Return whether the right side of a tree's last join is small enough to broadcast."""
        right = self._sides(tree, required)[1]
        cache_key = right.tree, right.needed, frozenset(optional)
        if cache_key not in self._small:
            self._small[cache_key] = fits_broadcast(self._whole(right, optional))
        return self._small[cache_key]

    def _pieces_for(
        self, tree: JoinTree, parent_keys: Sequence[SourceColumn]
    ) -> Partitioner | None:
        """Return the partitioner, if any, for a final one-to-many join. Heavily skewed keys are left to Spark to split."""
        if tree not in self._pieces:
            join, self._pieces[tree] = tree.joins[-1], None
            if len({key.table for key in parent_keys}) == 1:
                parents = self._source_columns(parent_keys)
                children = self._source_columns(
                    [SourceColumn(join.table, name) for name in join.right_keys]
                )
                partitioner = (
                    Partitioner.of(parents, children)
                    if parents.dtypes == children.dtypes
                    else None
                )
                if partitioner and partitioner.are_bounded(
                    children, partitioner.by_hash(children.columns)
                ):
                    self._pieces[tree] = partitioner
        return self._pieces[tree]

    def _family_with_keys(
        self, tree: JoinTree, keys: Sequence[SourceColumn]
    ) -> JoinTree | None:
        """Return the subtree up to the last one-to-many join, if its child table is partitioned and has all lookup keys."""
        subtree = tree.without_last_join
        while not subtree.joins[-1].to_many:
            subtree = subtree.without_last_join
        child_has_keys = all(key.table == subtree.joins[-1].table for key in keys)
        # Exclude null-safe joins: parents without children produce null keys that are not in the child table.
        return (
            subtree
            if self._pieces.get(subtree)
            and child_has_keys
            and not tree.joins[-1].null_safe
            else None
        )

    def _source_columns(self, keys: Sequence[SourceColumn]) -> DataFrame:
        """Select key columns from one source table, aliased by position."""
        aliases = (
            f"{quoted(key.column)} AS key_{position}"
            for position, key in enumerate(keys)
        )
        return self._tables[keys[0].table].selectExpr(*aliases)


def _columns_from_last_join(
    tree: JoinTree, columns: Collection[SourceColumn]
) -> _ColumnSet:
    return frozenset(
        origin for origin in columns if origin.table in tree.joins[-1].branch.tables
    )


def _can_skip_last_join(
    tree: JoinTree, required: _ColumnSet, optional: Collection[str]
) -> bool:
    return not _columns_from_last_join(tree, required) and set(
        tree.joins[-1].branch.tables
    ).issubset(optional)
