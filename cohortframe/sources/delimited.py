"""Delimited text output: one header line, then one line per row.

Spark's CSV writer trims white space, escapes quotes with backslashes and writes empty text as
``""`` by default. The options below keep values exactly: padding is preserved, quotes are
doubled, fields holding the delimiter, quotes or line breaks are quoted, empty text is an
empty field and NULL is an empty field too (so NULL and empty text read back alike).
Output is a folder of part files written in parallel; ``single_file=True`` coalesces to one
part for small reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortframe.functions.names import display_to_name, qcol

SEPARATORS = {"csv": ",", "tsv": "\t"}

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "lineSep": "\n",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "enforceSchema": "false",
}


def separator(fmt: str) -> str:
    """',' for 'csv' and tab for 'tsv', in any letter case; anything else is rejected."""
    key = (fmt or "").lower()
    if key not in SEPARATORS:
        raise ValueError(f"unsupported output format {fmt!r}; use 'csv' or 'tsv'")
    return SEPARATORS[key]


def write_delimited(
    df: DataFrame,
    path: str,
    fmt: str = "tsv",
    mode: str = "overwrite",
    single_file: bool = False,
    compression: str = "none",
) -> str:
    """Write ``df`` with a header line to the folder ``path``; returns ``path``."""
    sep = separator(fmt)
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode(mode).option("sep", sep).option("compression", compression)
    for k, v in WRITE_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)
    return path


def read_delimited(
    spark: SparkSession,
    path: str,
    fmt: str = "tsv",
    schema: StructType | None = None,
    rename_headers: bool = True,
) -> DataFrame:
    """Read a folder written by ``write_delimited``; headers become column names.

    With ``schema`` the columns are typed by position; with ``rename_headers`` display
    headers become plain names (spaces and brackets as underscores).
    """
    reader = spark.read.option("sep", separator(fmt))
    for k, v in READ_OPTIONS.items():
        reader = reader.option(k, v)
    if schema is not None:
        headers = spark.read.option("sep", separator(fmt)).option("header", "true").options(**READ_OPTIONS).csv(path).columns
        typed = StructType([type(f)(h, f.dataType, True) for h, f in zip(headers, schema.fields)])
        df = reader.schema(typed).csv(path)
    else:
        df = reader.option("inferSchema", "false").csv(path)
    if rename_headers:
        df = df.select(*[qcol(c).alias(display_to_name(c)) for c in df.columns])
    return df


def write_reports(
    reports: Sequence[tuple[str, DataFrame]],
    out_dir: str,
    sort_keys: Sequence[Sequence[str]] | None = None,
    fmt: str = "tsv",
) -> list[str]:
    """Write each ``(name, table)`` as ``<out_dir>/<name>``, globally sorted by its keys."""
    paths = []
    for i, (name, table) in enumerate(reports):
        keys = sort_keys[i] if sort_keys else ()
        ordered = table.orderBy(*[qcol(k) for k in keys]) if keys else table
        paths.append(write_delimited(ordered, f"{out_dir.rstrip('/')}/{name}", fmt))
    return paths
