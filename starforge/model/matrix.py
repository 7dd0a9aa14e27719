"""The column matrix, which maps wide table columns to target tables and output column names."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from starforge.model.names import require_unique_names

# Headers of the matrix spreadsheet, and the marker that selects a column for a target.
COLUMN_HEADER = "colunas"
RENAME_HEADER = "renomear"
SELECTION_MARKER = "x"


@dataclass(frozen=True)
class MatrixRow:
    column: str
    rename: str | None
    targets: tuple[str, ...]


@dataclass(frozen=True)
class ColumnMatrix:
    """A source-to-target mapping with one row per wide table column. Renames apply to every target."""

    rows: tuple[MatrixRow, ...]

    @classmethod
    def of(cls, *rows: tuple[str | None, ...]) -> ColumnMatrix:
        """Build a matrix from `(column, new name or None, target, ...)` tuples."""
        return cls(tuple(MatrixRow(row[0], row[1], row[2:]) for row in rows))

    @classmethod
    def from_sheet(cls, records: Iterable[Mapping[str, str | None]]) -> ColumnMatrix:
        """Build a matrix from the rows of a spreadsheet that has one column per target.

        A cell must match `SELECTION_MARKER` exactly, so `X` or free text selects nothing.
        """
        rows = []
        for record in records:
            cells = dict(record)
            column = cells.pop(COLUMN_HEADER)
            rename = cells.pop(RENAME_HEADER, None)
            targets = tuple(
                target for target, cell in cells.items() if cell == SELECTION_MARKER
            )
            rows.append(MatrixRow(column, rename or None, targets))
        return cls(tuple(rows))

    @property
    def columns(self) -> list[str]:
        return [row.column for row in self.rows]

    def selection(self, target: str) -> dict[str, str]:
        """Map the target's column names to wide table columns, in matrix order."""
        selected = [
            (row.rename or row.column, row.column)
            for row in self.rows
            if target in row.targets
        ]
        require_unique_names((name for name, _ in selected), target)
        return dict(selected)
