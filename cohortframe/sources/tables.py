"""Reading stored study tables by name, with filters, decoding and display headers.

``StudyTables`` resolves a table name to a DataFrame read with its declared schema from a
folder of exported tables (``<root>/<name>.parquet`` by default) or from the session catalog
(``namespace=...``). The scans below compose the operators of this package:

* ``scan_table``: stored values, a conjunction of simple filters pushed to the scan;
* ``scan_decoded``: visible fields, lookups decoded, fields renamed to display headers;
* ``scan_lookup``: the code and label pairs of the lookup lists;
* ``scan_documents``: the document store, every column kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortframe.functions.names import qcol
from cohortframe.functions.parse import parse_participant_id
from cohortframe.operators.filters import Filter, apply_filters
from cohortframe.operators.lookups import Lookup, decode_lookups
from cohortframe.sources.schemas import HEADERS, HIDDEN, LOOKUP_FIELDS, SCHEMAS


# Ends the name of a filter on a coded field's label.
LABEL_SUFFIX = "/display_name"


class StudyTables:
    """Names to DataFrames for one study export.

    ``root`` is a folder holding one dataset per table; ``fmt`` is its data source format.
    With ``namespace`` set, tables are read from the catalog as ``<namespace>.<name>``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        fmt: str = "parquet",
        namespace: str | None = None,
        suffix: str | None = None,
    ):
        if root is None and namespace is None:
            raise ValueError("give a root folder or a catalog namespace")
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.fmt = fmt
        self.namespace = namespace
        self.suffix = suffix if suffix is not None else (f".{fmt}" if fmt == "parquet" else "")
        self._lookups: dict[tuple[str, str, str], Lookup] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def read(self, name: str) -> DataFrame:
        """The stored table ``name``, read with its declared schema when it has one."""
        if self.namespace is not None:
            return self.spark.table(f"{self.namespace}.{name}")
        reader = self.spark.read.format(self.fmt)
        if name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        return reader.load(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.read(name)
        raise AttributeError(name)

    def lookup(self, list_name: str, key: str, label: str = "display_name") -> Lookup:
        """The lookup list ``list_name`` keyed by ``key``; one shared object per list and key."""
        slot = (list_name, key, label)
        if slot not in self._lookups:
            self._lookups[slot] = Lookup(self.read(list_name), key, label)
        return self._lookups[slot]


def scan_table(
    tables: StudyTables, name: str, filters: Iterable[Filter] | None = None
) -> DataFrame:
    """Stored rows of ``name`` satisfying every filter, all stored columns unchanged.

    A filter on ``<code field>/display_name`` compares the label that the field's lookup list
    gives; codes without a label never match. It is answered by the codes of the matching
    labels, before anything is decoded.
    """
    df = tables.read(name)
    labels = [f for f in filters or () if f[0].endswith(LABEL_SUFFIX)]
    df = apply_filters(df, [f for f in filters or () if f not in labels])
    lists = {field: (list_name, key) for field, list_name, key in LOOKUP_FIELDS.get(name, ())}
    for column, op, value in labels:
        field = column.removesuffix(LABEL_SUFFIX)
        if field not in lists:
            raise ValueError(f"{name} has no lookup field {field!r}")
        pairs = tables.lookup(*lists[field]).pairs()
        codes = apply_filters(pairs, [("_lk_label", op, value)]).select("_lk_key")
        df = df.join(codes, qcol(field) == F.col("_lk_key"), "left_semi")
    return df


def visible_columns(name: str, df: DataFrame) -> list[str]:
    """Columns of ``df`` shown to users, in stored order (hidden fields left out)."""
    hidden = set(HIDDEN.get(name, ()))
    return [c for c in df.columns if c not in hidden]


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename by ``mapping`` in one projection; names it does not list are kept."""
    return df.select(*[qcol(c).alias(mapping.get(c, c)) for c in df.columns])


def scan_decoded(
    tables: StudyTables,
    name: str,
    filters: Iterable[Filter] | None = None,
    headers: dict[str, str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Visible fields of ``name``, codes decoded through their lists, named by display header.

    Filters apply to stored values before decoding, so they reach the scan. ``keep`` names
    hidden fields to retain under their stored names (for example ``row_ord``).
    """
    return show_decoded(tables, name, scan_table(tables, name, filters), headers, keep)


def scan_by_label(tables: StudyTables, name: str, filters: Iterable[Filter]) -> DataFrame:
    """``scan_decoded`` with filters on labels and stored fields in which ids compare as numbers.

    An id text that holds no number satisfies no filter.
    """
    stored = [f for f in filters if f[0] != "participant_id"]
    by_id = [("_id", op, value) for column, op, value in filters if column == "participant_id"]
    rows = scan_table(tables, name, stored)
    if by_id:
        rows = apply_filters(rows.withColumn("_id", parse_participant_id("participant_id")), by_id).drop("_id")
    return show_decoded(tables, name, rows)


def show_decoded(
    tables: StudyTables,
    name: str,
    df: DataFrame,
    headers: dict[str, str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Stored rows ``df`` of table ``name`` as ``scan_decoded`` returns them."""
    cols = visible_columns(name, df)
    df = df.select(*[qcol(c) for c in list(keep) + cols if c in df.columns])
    fields = [
        (field, tables.lookup(list_name, key))
        for field, list_name, key in LOOKUP_FIELDS.get(name, ())
    ]
    df = decode_lookups(df, fields)
    return rename_columns(df, headers if headers is not None else HEADERS.get(name, {}))


def scan_lookup(tables: StudyTables, lists: Sequence[tuple[str, str]] = (("marker_codes", "marker_id"), ("gene_codes", "gene_id"))) -> DataFrame:
    """One row per lookup list row: ``list``, ``code`` and ``display_name`` as stored."""
    parts = [
        tables.read(list_name).select(
            F.lit(list_name).alias("list"),
            qcol(key).cast("int").alias("code"),
            qcol("display_name").cast("string").alias("display_name"),
        )
        for list_name, key in lists
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scan_documents(
    tables: StudyTables, filters: Iterable[Filter] | None = None, name: str = "study_documents"
) -> DataFrame:
    """The document store with every column, filtered; no decoding."""
    return scan_table(tables, name, filters)
