"""Long-to-wide pivots with last-non-null cells, and column and row ordering.

A pivot is written as one ``groupBy(index).agg(...)`` with one conditional aggregate per
output cell: ``max_by(value, when(cell matches and value is not null, order))``. This is the
value of the latest row of that cell whose value is not NULL (``max_by`` skips rows whose
ordering is NULL). Compared with ``GroupedData.pivot`` it needs no job to discover the keys,
always yields the same schema from the requested key list, and lets several blocks of cells
from different source tables share a single aggregation (one shuffle) after a ``union``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.functions.names import display_to_name, qcol


@dataclass(frozen=True)
class Cell:
    """One output column of a pivot: its name, which rows feed it, and their value."""

    name: str
    when: Column
    value: Column


@dataclass(frozen=True)
class PivotBlock:
    """Cells for every requested key of ``key_column`` times each value column.

    With one value column a cell is named by the key (``'Ki-67'`` -> ``Ki_67``); with several
    it is ``'<key> <value header>'`` (``BRCA1_Result_Type``). Cells are ordered by name,
    ascending unless ``ascending`` is false. ``only_when`` restricts the rows that feed the
    block (for example one source table of a union).
    """

    key_column: str
    keys: Sequence[str]
    values: Sequence[tuple[str, str]]
    only_when: Column | None = None
    ascending: bool = True
    names: dict[str, str] = field(default_factory=dict)

    def cells(self) -> list[Cell]:
        out = []
        for key in dict.fromkeys(self.keys):
            cond = qcol(self.key_column) == F.lit(key)
            if self.only_when is not None:
                cond = self.only_when & cond
            for value_col, header in self.values:
                display = key if len(self.values) == 1 else f"{key} {header}"
                name = self.names.get(display, display_to_name(display))
                out.append(Cell(name, cond, qcol(value_col)))
        return sorted(out, key=lambda c: c.name, reverse=not self.ascending)


def last_non_null(cell: Cell, order_by: str) -> Column:
    """Aggregate: the value of the greatest-``order_by`` row feeding ``cell`` whose value is set."""
    return F.max_by(cell.value, F.when(cell.when & cell.value.isNotNull(), qcol(order_by))).alias(cell.name)


def pivot_last(
    df: DataFrame,
    index: Sequence[str],
    cells: Sequence[Cell],
    order_by: str = "row_ord",
    drop_empty_rows: bool = True,
) -> DataFrame:
    """One row per ``index`` value with one last-non-null column per cell.

    Rows with a NULL index value never form a group. With ``drop_empty_rows`` (the default) an
    index value whose cells are all NULL gives no row.
    """
    base = df
    for k in index:
        base = base.where(qcol(k).isNotNull())
    wide = base.groupBy(*[qcol(k) for k in index]).agg(*[last_non_null(c, order_by) for c in cells])
    if drop_empty_rows and cells:
        wide = wide.where(any_not_null([c.name for c in cells]))
    return wide


def any_not_null(columns: Sequence[str]) -> Column:
    """True when at least one of ``columns`` is not NULL."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | qcol(c).isNotNull()
    return cond


def drop_empty_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop those of ``columns`` that are NULL in every row.

    Costs one extra aggregation job whose single result row holds a count per column.
    """
    if not columns:
        return df
    counts = df.agg(*[F.count(qcol(c)).alias(f"_n{i}") for i, c in enumerate(columns)]).first()
    empty = [c for i, c in enumerate(columns) if counts[f"_n{i}"] == 0]
    return df.drop(*empty) if empty else df


def order_columns(df: DataFrame, first: Sequence[str], ascending: bool = True) -> DataFrame:
    """Put ``first`` in front, then the remaining columns sorted by name."""
    rest = sorted([c for c in df.columns if c not in first], reverse=not ascending)
    return df.select(*[qcol(c) for c in list(first) + rest])


def sort_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ascending by ``keys`` (a range-partitioned global sort)."""
    return df.orderBy(*[qcol(k).asc() for k in keys])
