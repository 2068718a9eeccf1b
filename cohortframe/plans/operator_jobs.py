"""Single-operator jobs over the stored tables, one per building block of the library.

Each function applies one operator (a projection, a filter, a keep-last, a join, a sort, a
cast or a writer) to a stored table, so that the operator's behaviour can be run and checked
on its own at the scale of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortframe.functions.names import qcol
from cohortframe.functions.parse import parse_date_text, parse_participant_id
from cohortframe.operators.dedup import dedup_keep_last, distinct_rows
from cohortframe.operators.filters import filter_equals, filter_in_list, filter_range, filter_reported
from cohortframe.operators.joins import align_outer, join_suffixed
from cohortframe.operators.lookups import filter_lookup_label
from cohortframe.operators.reshape import order_columns, sort_by_key
from cohortframe.plans.clean import decoded_genes, decoded_markers
from cohortframe.plans.linkage import link_libraries_specimens
from cohortframe.plans.study_jobs import ALL, plain_names
from cohortframe.plans.summary import (
    CNV_GENES, INDEX, MARKERS, marker_rows, pivot_copy_number, pivot_markers, pivot_mutations, subtype_per_visit, wide_visits,
)
from cohortframe.session import new_run_folder
from cohortframe.sources.delimited import read_delimited, write_delimited, write_reports
from cohortframe.sources.schemas import HEADERS, SCHEMAS
from cohortframe.sources.tables import StudyTables, rename_columns, visible_columns


def _tables(spark: SparkSession, root: str) -> StudyTables:
    return StudyTables(spark, root)


def project_visible_receptor(spark: SparkSession, root: str) -> DataFrame:
    """receptor_results without its hidden arrival sequence, in stored column order."""
    rr = _tables(spark, root).receptor_results
    return rr.select(*visible_columns("receptor_results", rr))


def rename_receptor_columns(spark: SparkSession, root: str) -> DataFrame:
    """Visible receptor_results fields under their display headers (as plain names)."""
    rr = project_visible_receptor(spark, root)
    return plain_names(rename_columns(rr, HEADERS["receptor_results"]))


def select_library_columns(spark: SparkSession, root: str) -> DataFrame:
    """library_id, participant_id and bems_id of every library row, in that order."""
    return _tables(spark, root).library_metadata.select("library_id", "participant_id", "bems_id")


def filter_exome_libraries(spark: SparkSession, root: str) -> DataFrame:
    """Library rows whose library type is exactly 'Exome'."""
    return filter_equals(_tables(spark, root).library_metadata, "library_type", "Exome")


def filter_participant_range(spark: SparkSession, root: str) -> DataFrame:
    """Receptor results of participants 100 <= id < 200, with the parsed id as ``parsed_id``."""
    rr = _tables(spark, root).receptor_results.withColumn("parsed_id", parse_participant_id("participant_id"))
    return filter_range(rr, "parsed_id", 100, 200)


def filter_requested_markers(spark: SparkSession, root: str) -> DataFrame:
    """Receptor results whose marker code's label is a requested marker (before decoding)."""
    tables = _tables(spark, root)
    return filter_lookup_label(tables.receptor_results, "marker_id", tables.lookup("marker_codes", "marker_id"), MARKERS)


def filter_released_copy_number(spark: SparkSession, root: str) -> DataFrame:
    """Copy-number calls that were released (reported true)."""
    return filter_reported(_tables(spark, root).copy_number_calls, "reported", True)


def filter_requested_genes(spark: SparkSession, root: str) -> DataFrame:
    """Copy-number calls with the gene decoded, for the requested copy-number genes."""
    tables = _tables(spark, root)
    return filter_in_list(decoded_genes(tables, "copy_number_calls"), "Gene", CNV_GENES)


def distinct_library_rows(spark: SparkSession, root: str) -> DataFrame:
    """library_metadata with exact repeats removed."""
    return distinct_rows(_tables(spark, root).library_metadata)


def keep_last_receptor(spark: SparkSession, root: str) -> DataFrame:
    """The last stored row (all columns) per participant text, date text and marker code."""
    rr = _tables(spark, root).receptor_results
    return dedup_keep_last(rr, ["participant_id", "visit_date", "marker_id"], "row_ord")


def align_visit_tables(spark: SparkSession, root: str) -> DataFrame:
    """The three per-visit pivots of every participant aligned by full outer joins.

    The subtype is attached to the marker pivot before alignment, so visits with only
    genomic results have a NULL subtype. Equal to the patient summary over all participants.
    """
    tables = _tables(spark, root)
    markers = wide_visits(marker_rows(tables, ALL), ALL, ("ihc",))
    return align_outer([markers, pivot_copy_number(tables, ALL), pivot_mutations(tables, ALL)], list(INDEX))


def join_receptor_to_libraries(spark: SparkSession, root: str) -> DataFrame:
    """Libraries with their specimens, joined to the results of the library's participant on the collection date.

    The composite key compares stored text exactly. A specimen can belong to another participant
    than its library; the library's counts.
    """
    tables = _tables(spark, root)
    linked = link_libraries_specimens(tables)
    rec = decoded_markers(tables).select("participant_id", "visit_date", "Marker", "status")
    return join_suffixed(linked, rec, ["Collection_Date", "Participant_ID_x"], ["visit_date", "participant_id"], "inner")


def sorted_visits(spark: SparkSession, root: str) -> DataFrame:
    """Per-visit subtypes sorted by participant id, then date."""
    return sort_by_key(subtype_per_visit(_tables(spark, root), ALL), list(INDEX))


def ordered_marker_columns(spark: SparkSession, root: str) -> DataFrame:
    """The marker pivot with its status columns in descending name order after the keys."""
    return order_columns(pivot_markers(_tables(spark, root), ALL), list(INDEX), ascending=False)


def cast_receptor_ids(spark: SparkSession, root: str) -> DataFrame:
    """row_ord, stored participant id text and the integer id it stands for."""
    rr = _tables(spark, root).receptor_results
    return rr.select("row_ord", "participant_id", parse_participant_id("participant_id").alias("parsed_id"))


def parse_receptor_dates(spark: SparkSession, root: str) -> DataFrame:
    """row_ord, stored visit date text and the timestamp it stands for."""
    rr = _tables(spark, root).receptor_results
    return rr.select("row_ord", "visit_date", parse_date_text("visit_date").alias("Date"))


def write_specimens_csv(spark: SparkSession, root: str) -> DataFrame:
    """specimens written as comma-separated text with a header and read back, typed."""
    out = f"{new_run_folder(spark, 'write_delimited')}/specimens"
    write_delimited(_tables(spark, root).specimens, out, "csv")
    return read_delimited(spark, out, "csv", schema=SCHEMAS["specimens"])


def write_visit_reports(spark: SparkSession, root: str) -> DataFrame:
    """Per-visit subtypes written as one sorted report per subtype, read back as one table."""
    tables = _tables(spark, root)
    folder = new_run_folder(spark, "write_reports")
    subtype_per_visit(tables, ALL).write.parquet(f"{folder}/visits")
    visits = spark.read.parquet(f"{folder}/visits")
    names = ["Luminal A", "Luminal B", "Triple Negative", "Undetermined"]
    reports = [(n.replace(" ", "_"), visits.where(F.col("Subtype") == n)) for n in names]
    paths = write_reports(reports, folder, [list(INDEX)] * len(reports))
    schema = visits.schema
    parts = [read_delimited(spark, p, "tsv", schema=schema) for p in paths]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*[qcol(c) for c in visits.columns])
