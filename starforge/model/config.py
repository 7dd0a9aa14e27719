"""Load a model from a JSON or YAML file, so a star schema can be defined without code."""

from __future__ import annotations

import csv
from collections.abc import Mapping
from pathlib import Path
from typing import Any

import yaml

from starforge.model.join_tree import Join, JoinTree
from starforge.model.matrix import ColumnMatrix
from starforge.model.names import require_known_names
from starforge.model.star import Dimension, Fact, Link, StarModel


def load_model(path: str | Path) -> StarModel:
    """Load a model from a config file whose keys match the field names of the model classes.

    `matrix` is the path of a `;`-delimited CSV, relative to the config file. A fact's `links` map
    dimension names to the fact's key columns, or to null when both use the same column names.
    """
    path = Path(path)
    config = yaml.safe_load(path.read_text(encoding="utf-8"))
    dimensions = {
        entry["name"]: Dimension(**_normalize_fields(entry))
        for entry in config["dimensions"]
    }
    return StarModel(
        sources=config["sources"],
        joins=JoinTree(config["joins"]["table"], _parse_joins(config["joins"])),
        matrix=load_matrix(path.parent / config["matrix"]),
        dimensions=tuple(dimensions.values()),
        facts=tuple(_parse_fact(entry, dimensions) for entry in config["facts"]),
        watched=tuple(config.get("watched", ())),
    )


def load_matrix(path: str | Path) -> ColumnMatrix:
    """Load a column matrix from a spreadsheet exported as `;`-delimited UTF-8 CSV."""
    with open(path, encoding="utf-8-sig", newline="") as csv_file:
        return ColumnMatrix.from_sheet(csv.DictReader(csv_file, delimiter=";"))


def _normalize_fields(entry: Mapping[str, Any]) -> dict[str, Any]:
    # YAML parses an unquoted `on` as boolean true, even as a key.
    return {
        "on" if key is True else key: tuple(value) if isinstance(value, list) else value
        for key, value in entry.items()
    }


def _parse_joins(parent: Mapping[str, Any]) -> tuple[Join, ...]:
    entries = parent.get("joins", ())
    return tuple(
        Join(**_normalize_fields(entry) | {"joins": _parse_joins(entry)})
        for entry in entries
    )


def _parse_fact(entry: Mapping[str, Any], dimensions: Mapping[str, Dimension]) -> Fact:
    require_known_names(entry["links"], dimensions, "the model")
    links = [
        Link(dimensions[name], tuple(keys or ()))
        for name, keys in entry["links"].items()
    ]
    return Fact(**_normalize_fields(entry) | {"links": tuple(links)})
