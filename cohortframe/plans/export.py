"""Exporting study tables as delimited text under display headers.

``export_table`` is the one entry point: it takes a table name, an output folder, an optional
sample code and a format ('csv' or 'tsv', any letter case). The table is read with its
declared schema, its lookups are decoded, its fields take their display headers, and the rows
are written in parallel as a folder of parts with one header line each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortframe.operators.filters import filter_equals
from cohortframe.sources.delimited import read_delimited, separator, write_delimited
from cohortframe.sources.schemas import HEADERS
from cohortframe.sources.tables import StudyTables, scan_decoded


def export_frame(tables: StudyTables, table_name: str, sample: str | None = None) -> DataFrame:
    """The decoded, renamed rows an export writes (hidden fields left out)."""
    if sample:
        stored = tables.read(table_name)
        if "sample_code" not in stored.columns:
            raise ValueError(f"table {table_name!r} has no sample code to filter on")
        return scan_decoded(tables, table_name, filters=[("sample_code", "eq", sample)])
    return scan_decoded(tables, table_name)


def export_table(
    tables: StudyTables,
    table_name: str,
    output: str,
    sample: str | None = None,
    fmt: str = "tsv",
    single_file: bool = False,
) -> str:
    """Write ``table_name`` decoded and under display headers to the folder ``output``."""
    separator(fmt)
    return write_delimited(export_frame(tables, table_name, sample), output, fmt, single_file=single_file)


def read_export(tables: StudyTables, table_name: str, output: str, fmt: str = "tsv") -> DataFrame:
    """Read an export back, typed like the exported frame, headers as plain names."""
    schema = export_frame(tables, table_name).schema
    return read_delimited(tables.spark, output, fmt, schema=schema)


def export_sample_libraries(
    tables: StudyTables, output: str, sample: str | None = "SC00-000003", fmt: str = "tsv"
) -> str:
    """Write the libraries of one sample code (all rows when empty) under display headers."""
    headers = HEADERS["library_metadata"]
    rows = filter_equals(tables.library_metadata, "sample_code", sample)
    rows = rows.select(*[F.col(c).alias(h) for c, h in headers.items()])
    return write_delimited(rows, output, fmt)
