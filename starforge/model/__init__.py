"""Declarative star schema definitions. This package does not process data."""

from starforge.model.join_tree import Join, JoinTree
from starforge.model.matrix import ColumnMatrix
from starforge.model.star import Dimension, Fact, Link, StarModel

__all__ = ["ColumnMatrix", "Dimension", "Fact", "Join", "JoinTree", "Link", "StarModel"]
