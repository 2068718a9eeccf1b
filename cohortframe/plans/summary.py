"""Per-visit receptor subtypes and the wide patient summary.

A visit is a participant and biopsy date. The summary has one row per visit with the latest
status of each requested marker, the subtype they imply, the latest result of each requested
copy-number gene, and per mutation gene the latest variant, protein and result type.

Plan shape. The three clean long tables are projected onto one common layout and unioned;
a single keep-last window removes superseded entries of every table at once (one shuffle,
pruned per map task before the exchange); a single aggregation on (Participant_ID, Date) then
resolves every cell of every block as its last non-null value (a second shuffle of already
deduplicated rows). No joins are needed to align the three tables, so a visit present in only
one of them simply has NULL cells elsewhere, as a full outer alignment would give.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType

from cohortframe.functions.classify import lacks_subtype_info, receptor_group, subtype
from cohortframe.functions.names import display_to_name, qcol
from cohortframe.functions.recode import NEGATIVE_VALUES, POSITIVE_VALUES
from cohortframe.operators.dedup import dedup_keep_last
from cohortframe.operators.filters import select_cohort, select_participant
from cohortframe.operators.reshape import PivotBlock, any_not_null, drop_empty_columns, pivot_last
from cohortframe.plans.clean import copy_number_long, receptor_long, variants_long
from cohortframe.sources.delimited import write_delimited
from cohortframe.sources.schemas import HEADERS, LOOKUP_FIELDS, SCHEMAS
from cohortframe.sources.tables import StudyTables

INDEX = ("Participant_ID", "Date")

# Default report settings of the study summary.
MARKERS = ("ER", "PR", "HER2", "Ki-67", "PD-L1", "AR")
CNV_GENES = ("ERBB2", "CCND1", "CDKN2A")
MUTATION_GENES = ("BRCA1", "BRCA2", "PIK3CA", "TP53")
MARKER_VALUES = ("Status",)
CNV_VALUES = ("Copy Number Result",)
MUTATION_VALUES = ("Variant Type", "Protein Variant Type", "Result Type")
# The table behind each block of columns.
BLOCK_TABLES = {"ihc": "receptor_results", "cnv": "copy_number_calls", "mut": "sequence_variants"}
COHORT = (132, 133, 135, 136, 137, 147)


@dataclass(frozen=True)
class SummaryParams:
    """Report parameters of the patient summary.

    ``id_range`` is half-open (``lo <= id < hi``), None for every participant. ``cohort``
    (None: off) replaces the all-patient report by ``<cohort_name>_summaries``;
    ``participant`` above 0 adds ``<participant>_summary`` without the id column.
    ``missing_tokens`` (None: off) turns those statuses into NULL before keep-last.
    ``drop_empty_columns`` drops marker, gene and attribute columns that are NULL in every
    row, at the cost of one extra job; by default the schema is fixed by the key lists.
    ``marker_values``, ``cnv_values`` and ``mutation_values`` name the value columns shown per marker
    or gene: any display headers of the table but those of the participant and date.
    """

    id_range: tuple[int, int] | None = (100, 200)
    markers: Sequence[str] = MARKERS
    cnv_genes: Sequence[str] = CNV_GENES
    mutation_genes: Sequence[str] = MUTATION_GENES
    cnv_reported_only: bool = True
    mutation_reported_only: bool = True
    positive: Sequence[str] = POSITIVE_VALUES
    negative: Sequence[str] = NEGATIVE_VALUES
    missing_tokens: Sequence[str] | None = None
    subtype_markers: tuple[str, str, str] = ("ER", "PR", "HER2")
    cohort: Sequence[int] | None = None
    cohort_name: str = "Cohort"
    participant: int = 0
    drop_empty_columns: bool = False
    marker_values: Sequence[str] = MARKER_VALUES
    cnv_values: Sequence[str] = CNV_VALUES
    mutation_values: Sequence[str] = MUTATION_VALUES

    def value_headers(self) -> dict[str, tuple[str, ...]]:
        """The display headers of each block's value columns."""
        return {"ihc": tuple(self.marker_values), "cnv": tuple(self.cnv_values), "mut": tuple(self.mutation_values)}


_LONG_KEY = ("kind", "Participant_ID", "Date", "item", "k_start", "k_end", "k_ref", "k_alt")


def _null(dtype):
    return F.lit(None).cast(dtype)


def value_type(block: str, header: str) -> DataType:
    """The type of a block's display column; codes are shown as their labels."""
    table = BLOCK_TABLES[block]
    field = {h: f for f, h in HEADERS[table].items()}.get(header)
    if field is None or header in ("Participant ID", "Date", "Collection Date"):
        raise ValueError(f"{table} has no value column {header!r}")
    return StringType() if field in [f for f, *_ in LOOKUP_FIELDS[table]] else SCHEMAS[table][field].dataType


def _long_rows(df: DataFrame, kind: str, item: str, params: SummaryParams, variant: Sequence[str] | None = None) -> DataFrame:
    """``df`` in the layout that all blocks share: keys, row_ord and each block's value columns."""
    types = {"k_start": "bigint", "k_end": "bigint", "k_ref": "string", "k_alt": "string"}
    keys = [F.col(c).alias(k) for c, k in zip(variant, types)] if variant else [_null(t).alias(k) for k, t in types.items()]
    values = []
    for block, headers in params.value_headers().items():
        # The subtype needs every status, shown or not.
        for header in dict.fromkeys([*headers, *(MARKER_VALUES if block == "ihc" else ())]):
            name, dtype = display_to_name(header), value_type(block, header)
            value = F.col(name) if block == kind else _null(dtype)
            values.append((F.nanvl(value, _null(dtype)) if dtype == DoubleType() else value).alias(f"{block}_{name}"))
    return df.select(F.lit(kind).alias("kind"), *INDEX, F.col(item).alias("item"), *keys, "row_ord", *values)


def marker_rows(tables: StudyTables, params: SummaryParams, source: DataFrame | None = None) -> DataFrame:
    """Receptor results in the common long layout (kind 'ihc')."""
    df = receptor_long(
        tables, params.markers, params.id_range, True, params.positive, params.negative,
        params.missing_tokens, source=source, keep=("lab_comment", "modified"),
    )
    return _long_rows(df, "ihc", "Marker", params)


def copy_number_rows(tables: StudyTables, params: SummaryParams, source: DataFrame | None = None) -> DataFrame:
    """Copy-number calls in the common long layout (kind 'cnv')."""
    df = copy_number_long(tables, params.cnv_genes, params.id_range, params.cnv_reported_only, source=source, keep=("modified",))
    return _long_rows(df, "cnv", "Gene", params)


def mutation_rows(tables: StudyTables, params: SummaryParams, source: DataFrame | None = None) -> DataFrame:
    """Sequence variant calls in the common long layout (kind 'mut')."""
    df = variants_long(
        tables, params.mutation_genes, params.id_range, params.mutation_reported_only, source=source, extra=True, keep=("modified",)
    )
    return _long_rows(df, "mut", "Gene", params, ("Position_Start", "Position_End", "Reference_Base", "Variant_Base"))


def kept_rows(long: DataFrame) -> DataFrame:
    """The last entry per table, visit, marker or gene (and variant for mutations)."""
    return dedup_keep_last(long, _LONG_KEY, "row_ord")


def _block(params: SummaryParams, kind: str) -> PivotBlock:
    items = {"ihc": params.markers, "cnv": params.cnv_genes, "mut": params.mutation_genes}[kind]
    values = [(f"{kind}_{display_to_name(h)}", h) for h in params.value_headers()[kind]]
    return PivotBlock("item", items, values, only_when=F.col("kind") == kind)


def wide_visits(
    long: DataFrame,
    params: SummaryParams,
    blocks: Sequence[str] = ("ihc", "cnv", "mut"),
    with_subtype: bool = True,
    latest: bool = False,
) -> DataFrame:
    """Keep-last then pivot the long rows into one row per visit with any non-null cell.

    ``latest`` says that ``long`` holds only the last entry of each key already.
    """
    cells_by_block = {b: _block(params, b).cells() for b in blocks}
    cells = [c for b in blocks for c in cells_by_block[b]]
    # Where the statuses aren't shown under the markers' own names, the subtype has cells to itself.
    status = {m: display_to_name(m) for m in params.markers}
    unshown = []
    if "ihc" in blocks and with_subtype and tuple(params.marker_values) != MARKER_VALUES:
        status = {m: f"_{name}" for m, name in status.items()}
        unshown = PivotBlock("item", params.markers, [("ihc_Status", "Status")], F.col("kind") == "ihc", names=status).cells()
    wide = pivot_last(long if latest else kept_rows(long), INDEX, [*cells, *unshown], "row_ord")
    if unshown:
        wide = wide.where(any_not_null([c.name for c in cells]))
    order: list = [F.col(k) for k in INDEX]
    for b in blocks:
        order += [qcol(c.name) for c in cells_by_block[b]]
        if b == "ihc" and with_subtype:
            er, pr, her2 = [qcol(status[m]) if m in status else _null("string") for m in params.subtype_markers]
            order.append(F.when(any_not_null(list(status.values())), subtype(er, pr, her2)).alias("Subtype"))
    return wide.select(*order)


def value_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in INDEX and c != "Subtype"]


def patient_summary(
    tables: StudyTables, params: SummaryParams = SummaryParams(), before: datetime.datetime | None = None
) -> DataFrame:
    """The wide patient summary (unsorted; reports sort it when written).

    With ``before`` only rows entered before that moment take part.
    """

    def rows(name: str) -> DataFrame:
        df = tables.read(name)
        return df if before is None else df.where(F.col("modified") < F.lit(before))

    long = marker_rows(tables, params, rows("receptor_results")).unionByName(
        copy_number_rows(tables, params, rows("copy_number_calls"))
    ).unionByName(mutation_rows(tables, params, rows("sequence_variants")))
    wide = wide_visits(long, params)
    if params.drop_empty_columns:
        wide = drop_empty_columns(wide, value_columns(wide))
    return wide


def pivot_markers(tables: StudyTables, params: SummaryParams = SummaryParams(id_range=None)) -> DataFrame:
    """One row per visit with a latest-status column per requested marker (no subtype)."""
    return wide_visits(marker_rows(tables, params), params, ("ihc",), with_subtype=False)


def pivot_copy_number(tables: StudyTables, params: SummaryParams = SummaryParams(id_range=None)) -> DataFrame:
    """One row per visit with a latest-result column per requested copy-number gene."""
    return wide_visits(copy_number_rows(tables, params), params, ("cnv",), with_subtype=False)


def pivot_mutations(tables: StudyTables, params: SummaryParams = SummaryParams(id_range=None)) -> DataFrame:
    """One row per visit with variant, protein and result type columns per mutation gene."""
    return wide_visits(mutation_rows(tables, params), params, ("mut",), with_subtype=False)


def subtype_per_visit(tables: StudyTables, params: SummaryParams = SummaryParams(id_range=None)) -> DataFrame:
    """Participant_ID, Date, ER, PR, HER2, Subtype for every visit with a marker status."""
    wide = wide_visits(marker_rows(tables, params), params, ("ihc",), with_subtype=True)
    er, pr, her2 = [display_to_name(m) for m in params.subtype_markers]
    return wide.select(*INDEX, er, pr, her2, "Subtype")


def receptor_group_per_visit(
    tables: StudyTables, params: SummaryParams = SummaryParams(id_range=None), strict: bool = False
) -> DataFrame:
    """Participant_ID, Date, ER, PR, HER2, Receptor_Group (NULL: undetermined)."""
    visits = subtype_per_visit(tables, params)
    return visits.select(*INDEX, "ER", "PR", "HER2", receptor_group("ER", "PR", "HER2", strict).alias("Receptor_Group"))


def subtype_diagnostics(visits: DataFrame) -> DataFrame:
    """Visits whose statuses cannot yield a subtype (from ``subtype_per_visit`` rows)."""
    return visits.where(lacks_subtype_info("ER", "PR", "HER2")).select(*INDEX, "ER", "PR", "HER2")


@dataclass
class SummaryRun:
    """What a summary run wrote: the stored summary and its reports."""

    summary: DataFrame
    summary_path: str
    reports: dict[str, str]
    undetermined_visits: int
    diagnostics: DataFrame


def run_patient_summary(
    tables: StudyTables, out_dir: str, params: SummaryParams = SummaryParams(), fmt: str = "tsv"
) -> SummaryRun:
    """Build the summary, store it once, and write the requested reports from the stored copy.

    Writes ``<out_dir>/summary`` (Parquet, empty columns included), then either ``All_patient_summaries`` or, when a
    cohort is set, ``<cohort_name>_summaries`` in its place, and ``<participant>_summary``
    when a participant is set; reports are sorted by participant id then date. Also counts
    the visits whose statuses cannot yield a subtype.
    """
    out_dir = out_dir.rstrip("/")
    spark = tables.spark
    summary_path = f"{out_dir}/summary"
    patient_summary(tables, replace(params, drop_empty_columns=False)).write.mode("overwrite").parquet(summary_path)
    stored = spark.read.parquet(summary_path)
    if params.drop_empty_columns:
        stored = drop_empty_columns(stored, value_columns(stored))
    reports: dict[str, str] = {}
    if params.cohort is not None:
        name = f"{params.cohort_name}_summaries"
        rows = select_cohort(stored, "Participant_ID", params.cohort)
        reports[name] = write_delimited(rows.orderBy(*INDEX), f"{out_dir}/{name}", fmt)
    else:
        name = "All_patient_summaries"
        reports[name] = write_delimited(stored.orderBy(*INDEX), f"{out_dir}/{name}", fmt)
    if params.participant > 0:
        name = f"{params.participant}_summary"
        rows = select_participant(stored.orderBy(*INDEX), "Participant_ID", params.participant)
        reports[name] = write_delimited(rows, f"{out_dir}/{name}", fmt)
    er, pr, her2 = [display_to_name(m if len(params.marker_values) == 1 else f"{m} Status") for m in params.subtype_markers]
    # Without statuses in the summary, no visit is listed as lacking them.
    diag_src = stored.where(F.col("Subtype").isNotNull() & F.lit("Status" in params.marker_values))
    for c in (er, pr, her2):
        if c not in stored.columns:
            diag_src = diag_src.withColumn(c, _null("string"))
    diagnostics = diag_src.where(lacks_subtype_info(er, pr, her2)).select(*INDEX, er, pr, her2)
    return SummaryRun(stored, summary_path, reports, diagnostics.count(), diagnostics)
