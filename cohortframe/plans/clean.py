"""Clean long observation tables: decoded, parsed, filtered and recoded.

Each function returns one row per stored row that survives its filters, with typed keys:
``Participant_ID`` (bigint, from the id text) and ``Date`` (timestamp_ntz, from the date
text). Rows whose id or date does not parse never reach a clean table. Filters on stored
fields are applied before the decode so that they reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortframe.functions.parse import parse_date_text, parse_participant_id
from cohortframe.functions.recode import NEGATIVE_VALUES, POSITIVE_VALUES, nullify_tokens, recode_status
from cohortframe.operators.lookups import decode_column
from cohortframe.sources.tables import StudyTables


def _keyed(df: DataFrame, id_col: str, date_col: str, id_range: tuple[int, int] | None) -> DataFrame:
    """Add typed ``Participant_ID`` and ``Date`` keys and keep rows where both parse.

    Spark resolves names without regard to case, so the stored id text is first renamed to
    ``_id_text``; adding ``Participant_ID`` would otherwise replace ``participant_id``.
    """
    df = df.withColumnRenamed(id_col, "_id_text")
    df = df.select(
        "*",
        parse_participant_id("_id_text").alias("Participant_ID"),
        parse_date_text(date_col).alias("Date"),
    )
    df = df.where(F.col("Participant_ID").isNotNull() & F.col("Date").isNotNull())
    if id_range is not None:
        lo, hi = id_range
        df = df.where((F.col("Participant_ID") >= F.lit(lo)) & (F.col("Participant_ID") < F.lit(hi)))
    return df


def _with_codes_of(tables: StudyTables, df: DataFrame, field: str, list_name: str, labels: Sequence[str] | None) -> DataFrame:
    """``df`` without the rows whose code in ``field`` cannot decode to one of ``labels``.

    The labels' codes are looked up first, so the filter reaches the scan and other rows are never
    parsed. A code that its list lacks decodes to its own text, so a label may be such a text.
    """
    if labels is None:
        return df
    named = tables.lookup(list_name, field).pairs().where(F.col("_lk_label").isin(list(labels)))
    codes = [r["_lk_key"] for r in named.select("_lk_key").collect()]
    return df.where(F.col(field).isin(sorted({*codes, *(int(x) for x in labels if x.isdecimal())})))


def decoded_markers(tables: StudyTables, receptor: DataFrame | None = None) -> DataFrame:
    """receptor_results with ``marker_id`` decoded to ``Marker`` (row count unchanged)."""
    df = receptor if receptor is not None else tables.receptor_results
    return decode_column(df, "marker_id", tables.lookup("marker_codes", "marker_id"), out_name="Marker")


def decoded_genes(tables: StudyTables, name: str, source: DataFrame | None = None) -> DataFrame:
    """``name`` (a genomic table) with ``gene_id`` decoded to ``Gene``."""
    df = source if source is not None else tables.read(name)
    return decode_column(df, "gene_id", tables.lookup("gene_codes", "gene_id"), out_name="Gene")


def receptor_long(
    tables: StudyTables,
    markers: Sequence[str] | None = None,
    id_range: tuple[int, int] | None = None,
    recode: bool = True,
    positive: Sequence[str] = POSITIVE_VALUES,
    negative: Sequence[str] = NEGATIVE_VALUES,
    missing_tokens: Sequence[str] | None = None,
    source: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Participant_ID, Date, Marker, Status, row_ord and ``keep`` of parseable receptor results.

    ``markers`` keeps only those decoded labels; ``recode`` maps statuses to
    Positive/Negative; ``missing_tokens`` (opt-in) turns those statuses into NULL.
    """
    df = (source if source is not None else tables.receptor_results).select(
        "row_ord", "participant_id", "visit_date", "marker_id", "status", *keep
    )
    df = decoded_markers(tables, _with_codes_of(tables, df, "marker_id", "marker_codes", markers))
    df = _keyed(df, "participant_id", "visit_date", id_range)
    if markers is not None:
        df = df.where(F.col("Marker").isin(list(markers)))
    status = F.col("status")
    if recode:
        status = recode_status(status, positive, negative)
    if missing_tokens:
        status = nullify_tokens(status, missing_tokens)
    return df.select("Participant_ID", "Date", "Marker", status.alias("Status"), "row_ord", *keep)


def copy_number_long(
    tables: StudyTables,
    genes: Sequence[str] | None = None,
    id_range: tuple[int, int] | None = None,
    reported_only: bool = True,
    source: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Participant_ID, Date, Gene, Copy_Number_Result, Copy_Number, Reported, row_ord and ``keep``."""
    df = (source if source is not None else tables.copy_number_calls).select(
        "row_ord", "participant_id", "collection_date", "gene_id", "copy_number_result", "copy_number", "reported", *keep
    )
    if reported_only:
        df = df.where(F.col("reported"))
    df = decoded_genes(tables, "copy_number_calls", _with_codes_of(tables, df, "gene_id", "gene_codes", genes))
    df = _keyed(df, "participant_id", "collection_date", id_range)
    if genes is not None:
        df = df.where(F.col("Gene").isin(list(genes)))
    return df.select(
        "Participant_ID",
        "Date",
        "Gene",
        F.col("copy_number_result").alias("Copy_Number_Result"),
        F.col("copy_number").alias("Copy_Number"),
        F.col("reported").alias("Reported"),
        "row_ord",
        *keep,
    )


VARIANT_KEY = ("Participant_ID", "Date", "Gene", "Position_Start", "Position_End", "Reference_Base", "Variant_Base")


def variants_long(
    tables: StudyTables,
    genes: Sequence[str] | None = None,
    id_range: tuple[int, int] | None = None,
    reported_only: bool = True,
    source: DataFrame | None = None,
    extra: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parseable sequence variant calls with typed keys and display-header names.

    With ``extra`` the protein change and allele fraction are kept too, and so are the stored
    fields in ``keep``.
    """
    cols = [
        "row_ord", "participant_id", "collection_date", "gene_id", "position_start", "position_end",
        "reference_base", "variant_base", "variant_type", "protein_variant_type", "result_type", "reported", *keep,
    ]
    if extra:
        cols += ["protein_change", "allele_fraction"]
    df = (source if source is not None else tables.sequence_variants).select(*cols)
    if reported_only:
        df = df.where(F.col("reported"))
    df = decoded_genes(tables, "sequence_variants", _with_codes_of(tables, df, "gene_id", "gene_codes", genes))
    df = _keyed(df, "participant_id", "collection_date", id_range)
    if genes is not None:
        df = df.where(F.col("Gene").isin(list(genes)))
    out = [
        "Participant_ID", "Date", "Gene",
        F.col("position_start").alias("Position_Start"),
        F.col("position_end").alias("Position_End"),
        F.col("reference_base").alias("Reference_Base"),
        F.col("variant_base").alias("Variant_Base"),
        F.col("variant_type").alias("Variant_Type"),
        F.col("protein_variant_type").alias("Protein_Variant_Type"),
        F.col("result_type").alias("Result_Type"),
        F.col("reported").alias("Reported"),
    ]
    if extra:
        out += [F.col("protein_change").alias("Protein_Change"), F.col("allele_fraction").alias("Allele_Fraction")]
    return df.select(*out, "row_ord", *keep)
