"""Audits of stored text and codes: what each stored value is read as, and how often.

Each audit aggregates first (one row per distinct stored value, with partial aggregation
before the shuffle) and applies the parsing rule once per distinct value afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortframe.functions.parse import parse_date_text, parse_participant_id
from cohortframe.functions.recode import MISSING_TOKENS, nullify_tokens, recode_status
from cohortframe.plans.clean import decoded_genes, decoded_markers
from cohortframe.sources.tables import StudyTables

OBSERVATION_TABLES = ("receptor_results", "copy_number_calls", "sequence_variants")
DATE_COLUMNS = (
    ("receptor_results", "visit_date"),
    ("copy_number_calls", "collection_date"),
    ("sequence_variants", "collection_date"),
    ("specimens", "collection_date"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def participant_id_audit(tables: StudyTables) -> DataFrame:
    """participant_id (stored text), id (bigint or NULL), rows over the observation tables."""
    texts = _union([tables.read(t).select(F.col("participant_id")) for t in OBSERVATION_TABLES])
    counts = texts.groupBy("participant_id").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("participant_id", parse_participant_id("participant_id").alias("id"), "rows")


def date_text_audit(tables: StudyTables) -> DataFrame:
    """date_text, parsed (timestamp_ntz or NULL), rows over the four stored date columns."""
    texts = _union([tables.read(t).select(F.col(c).alias("date_text")) for t, c in DATE_COLUMNS])
    counts = texts.groupBy("date_text").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("date_text", parse_date_text("date_text").alias("parsed"), "rows")


def status_recoding(tables: StudyTables) -> DataFrame:
    """status, recoded, rows: how each stored receptor status is recoded."""
    counts = tables.receptor_results.groupBy("status").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("status", recode_status("status").alias("recoded"), "rows")


def nullify_missing_tokens(tables: StudyTables, tokens=MISSING_TOKENS) -> DataFrame:
    """row_ord, Status: recoded status with missing-value tokens turned into NULL."""
    rr = tables.receptor_results
    return rr.select("row_ord", nullify_tokens(recode_status("status"), tokens).alias("Status"))


def decode_marker_codes(tables: StudyTables) -> DataFrame:
    """row_ord, marker_id, Marker for every receptor result."""
    rr = tables.receptor_results.select("row_ord", "marker_id", F.col("marker_id").alias("code"))
    return decoded_markers(tables, rr.select("row_ord", "code", F.col("marker_id"))).select(
        "row_ord", F.col("code").alias("marker_id"), "Marker"
    )


def decode_gene_codes(tables: StudyTables) -> DataFrame:
    """row_ord, gene_id, Gene for every copy-number call."""
    cn = tables.copy_number_calls.select("row_ord", F.col("gene_id").alias("code"), "gene_id")
    return decoded_genes(tables, "copy_number_calls", cn).select("row_ord", F.col("code").alias("gene_id"), "Gene")


def unmatched_lookup_codes(tables: StudyTables) -> DataFrame:
    """source, code, rows: non-null codes used in a table that its lookup list lacks."""
    sources = (
        ("receptor_results", "marker_id", "marker_codes"),
        ("copy_number_calls", "gene_id", "gene_codes"),
        ("sequence_variants", "gene_id", "gene_codes"),
    )
    parts = []
    for table, column, list_name in sources:
        counts = (
            tables.read(table).where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("code")).agg(F.count(F.lit(1)).alias("rows"))
        )
        keys = tables.read(list_name).select(F.col(column).alias("list_code")).distinct()
        missing = counts.join(keys, F.col("code") == F.col("list_code"), "left_anti")
        parts.append(missing.select(F.lit(table).alias("source"), F.col("code").cast("int").alias("code"), "rows"))
    return _union(parts)
