"""Row filters on stored and derived columns.

``apply_filters`` takes a conjunction of simple ``(column, op, value)`` filters on stored
fields, with ``op`` one of ``eq``, ``gte``, ``lt`` or ``in``. Literals are cast to the
column's own type, so the predicates reach the Parquet scan as pushed filters. A NULL column
value satisfies no filter.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.functions.names import qcol

Filter = tuple[str, str, Any]

OPERATORS = ("eq", "gte", "lt", "in")


def filter_predicate(df: DataFrame, flt: Filter) -> Column:
    """The Column predicate of one ``(column, op, value)`` filter on ``df``."""
    column, op, value = flt
    if column not in df.columns:
        raise ValueError(f"unknown filter column {column!r}")
    dtype = df.schema[column].dataType
    c = qcol(column)
    if op == "eq":
        return c == F.lit(value).cast(dtype)
    if op == "gte":
        return c >= F.lit(value).cast(dtype)
    if op == "lt":
        return c < F.lit(value).cast(dtype)
    if op == "in":
        values = [value] if isinstance(value, str) else list(value)
        return c.isin([F.lit(v).cast(dtype) for v in values])
    raise ValueError(f"unsupported filter operator {op!r}; expected one of {OPERATORS}")


def apply_filters(df: DataFrame, filters: Iterable[Filter] | None) -> DataFrame:
    """Keep rows satisfying every filter; no filters keeps every row."""
    for flt in filters or ():
        df = df.where(filter_predicate(df, flt))
    return df


def filter_equals(df: DataFrame, column: str, value: Any = None) -> DataFrame:
    """Exact match on ``column``; an empty or missing ``value`` keeps every row."""
    if value is None or value == "":
        return df
    return df.where(qcol(column) == F.lit(value))


def filter_range(df: DataFrame, column: str, lo: Any = None, hi: Any = None) -> DataFrame:
    """Half-open range ``lo <= column < hi``; either bound may be omitted. NULLs drop out."""
    c = qcol(column)
    if lo is not None:
        df = df.where(c >= F.lit(lo))
    if hi is not None:
        df = df.where(c < F.lit(hi))
    if lo is None and hi is None:
        df = df.where(c.isNotNull())
    return df


def filter_reported(df: DataFrame, column: str = "reported", enabled: bool = True) -> DataFrame:
    """Keep released rows (``column`` true) when ``enabled``; otherwise keep all rows."""
    return df.where(qcol(column)) if enabled else df


def filter_in_list(df: DataFrame, column: str, values: Sequence[Any]) -> DataFrame:
    """Keep rows whose ``column`` is one of ``values``."""
    return df.where(qcol(column).isin(list(values)))


def select_cohort(df: DataFrame, column: str, ids: Sequence[int] | DataFrame) -> DataFrame:
    """Keep the rows of the listed participants; ``ids`` is a list or a one-column table."""
    if isinstance(ids, DataFrame):
        key = ids.columns[0]
        return df.join(ids.select(qcol(key).alias("_cohort_id")).distinct(), qcol(column) == F.col("_cohort_id"), "left_semi")
    return df.where(qcol(column).isin([int(i) for i in ids]))


def select_participant(df: DataFrame, column: str, participant: int) -> DataFrame:
    """The rows of one participant without the id column; an id of 0 or less gives no rows."""
    out = df.where(qcol(column) == F.lit(int(participant))) if participant > 0 else df.where(F.lit(False))
    return out.drop(column)
