"""Build and maintain dimensional warehouses on Spark from a declarative model."""

import sys

from pyspark import cloudpickle

from starforge.model import (
    ColumnMatrix,
    Dimension,
    Fact,
    Join,
    JoinTree,
    Link,
    StarModel,
)
from starforge.model.config import load_model
from starforge.operators.calendar import calendar
from starforge.operators.dimensions import update_tracked, upsert_dimension
from starforge.operators.facts import load_fact
from starforge.operators.flatten import flatten, summarize
from starforge.operators.integrity import audit_star
from starforge.operators.slices import delete_slices
from starforge.operators.wide import denormalize, split_star
from starforge.plans.maintenance import backfill_model, merge_twins, take_over_warehouse
from starforge.runtime import build_session
from starforge.sources.databases import JdbcDatabase, ParquetDatabase
from starforge.sources.delimited import LATIN1, UTF8, Dialect
from starforge.sources.layers import Layer
from starforge.storage.warehouse import Warehouse
from starforge.streaming.runner import StreamRun
from starforge.streaming.star import refresh_star

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "LATIN1",
    "UTF8",
    "ColumnMatrix",
    "Dialect",
    "Dimension",
    "Fact",
    "JdbcDatabase",
    "Join",
    "JoinTree",
    "Layer",
    "Link",
    "ParquetDatabase",
    "StarModel",
    "StreamRun",
    "Warehouse",
    "audit_star",
    "backfill_model",
    "build_session",
    "calendar",
    "delete_slices",
    "denormalize",
    "flatten",
    "load_fact",
    "load_model",
    "merge_twins",
    "refresh_star",
    "split_star",
    "summarize",
    "take_over_warehouse",
    "update_tracked",
    "upsert_dimension",
]
