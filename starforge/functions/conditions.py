"""Helpers for combining boolean conditions and mapping them to labels."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def changed(
    column_pairs: Iterable[tuple[Column, Column]], null_safe: bool = False
) -> Column:
    """Return whether any (old, new) column pair differs. The result is never null.

    As with SQL's `<>`, changes to or from null are not detected unless `null_safe` is set.
    """
    differences = (
        ~old.eqNullSafe(new) if null_safe else old != new for old, new in column_pairs
    )
    return F.coalesce(any_of(differences), F.lit(False))


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true, comma-separated in the order given."""
    return F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if none match."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(None).cast("string"))
