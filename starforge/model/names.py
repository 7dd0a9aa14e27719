"""Shared helpers for validating names and resolving column name collisions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable

from starforge.errors import ModelError

# The (left, right) suffixes for column names that appear on both sides of a join.
JOIN_SUFFIXES = ("_x", "_y")


def require_known_names(
    names: Iterable[str], known_names: Collection[str], context: str
) -> None:
    missing = [name for name in names if name not in known_names]
    if missing:
        raise ModelError(f"{context} lacks {', '.join(missing)}")


def require_unique_names(names: Iterable[str], context: str) -> None:
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ModelError(f"{context} would have {', '.join(duplicates)} more than once")


def resolve_join_column_names(
    left: Collection[str],
    right: Collection[str],
    shared_keys: Collection[str],
    suffixes: tuple[str, str] = JOIN_SUFFIXES,
) -> tuple[dict[str, str], dict[str, str]]:
    """Map the columns on each side of a join to their output names.

    Shared join keys appear once, from the left side. Any other name on both sides gets a suffix.
    Raises `ModelError` if a suffixed name collides with another column.
    """
    right = [name for name in right if name not in shared_keys]
    left_names = {name: name + suffixes[0] if name in right else name for name in left}
    right_names = {name: name + suffixes[1] if name in left else name for name in right}
    require_unique_names(
        [*left_names.values(), *right_names.values()], "the joined table"
    )
    return left_names, right_names
