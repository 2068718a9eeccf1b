"""Ready-to-run study jobs: each takes a session and the folder of a study export.

Every function here reads the export's tables (``<root>/<table>.parquet``) with their
declared schemas, runs one job with its default parameters, writes whatever outputs the job
produces (reports, exports, quarantines) to a fresh folder under the session's shared
checkpoint folder, and returns the job's result as a DataFrame with plain column names.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortframe.functions.names import display_to_name, qcol
from cohortframe.operators.filters import Filter, select_cohort, select_participant
from cohortframe.plans import audits, export, genomics, histories, identity, laboratory, linkage, recruitment, regions, release, search, sharing, summary, validation, variants, visits
from cohortframe.plans.incremental import late_corrections, latest_receptor, superseded_results
from cohortframe.plans.summary import COHORT, SummaryParams
from cohortframe.session import new_run_folder
from cohortframe.sources import responses
from cohortframe.sources.delimited import read_delimited, write_delimited
from cohortframe.sources.tables import StudyTables, scan_by_label, scan_decoded, scan_documents, scan_lookup, scan_table
from cohortframe.streaming.ingest import QUERY_HEADERS

ALL = SummaryParams(id_range=None)

# Default filters of the stored-table scan and of the document scan.
SCAN_TABLE_FILTERS = [("reported", "eq", True), ("gene_id", "in", [1, 2, 3])]
SCAN_LABEL_FILTERS = [("participant_id", "gte", 100), ("participant_id", "lt", 200), ("reported", "eq", True), ("gene_id/display_name", "in", ["ERBB2", "CCND1", "CDKN2A"])]
SCAN_DOCUMENT_FILTERS = [("doc_type", "eq", "Pathology Report")]


def _tables(spark: SparkSession, root: str) -> StudyTables:
    return StudyTables(spark, root)


def plain_names(df: DataFrame) -> DataFrame:
    """Rename display headers to plain names (spaces, hyphens, brackets as underscores)."""
    return df.select(*[qcol(c).alias(display_to_name(c)) for c in df.columns])


def _store(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under ``folder`` and read it back (lineage cut)."""
    path = f"{folder.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# Visits and subtypes -------------------------------------------------------------------------

def subtype_per_visit(spark: SparkSession, root: str) -> DataFrame:
    return summary.subtype_per_visit(_tables(spark, root), ALL)


def receptor_group_per_visit(spark: SparkSession, root: str) -> DataFrame:
    return summary.receptor_group_per_visit(_tables(spark, root), ALL)


def subtype_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    return summary.subtype_diagnostics(summary.subtype_per_visit(_tables(spark, root), ALL))


def latest_subtype_per_participant(spark: SparkSession, root: str) -> DataFrame:
    return visits.latest_subtype_per_participant(visits.visits_for(_tables(spark, root)))


def subtype_distribution(spark: SparkSession, root: str) -> DataFrame:
    return visits.subtype_distribution(visits.visits_for(_tables(spark, root)))


def subtype_transitions(spark: SparkSession, root: str) -> DataFrame:
    return visits.subtype_transitions(visits.visits_for(_tables(spark, root)))


def receptor_conversions(spark: SparkSession, root: str) -> DataFrame:
    return visits.receptor_conversions(visits.markers_for(_tables(spark, root)))


def latest_marker_status(spark: SparkSession, root: str) -> DataFrame:
    return visits.latest_marker_status(visits.markers_for(_tables(spark, root)))


def pivot_markers(spark: SparkSession, root: str) -> DataFrame:
    return summary.pivot_markers(_tables(spark, root), ALL)


def pivot_copy_number(spark: SparkSession, root: str) -> DataFrame:
    return summary.pivot_copy_number(_tables(spark, root), ALL)


def pivot_mutations(spark: SparkSession, root: str) -> DataFrame:
    return summary.pivot_mutations(_tables(spark, root), ALL)


# Patient summary reports ---------------------------------------------------------------------

def _summary_run(spark: SparkSession, root: str, params: SummaryParams, name: str) -> summary.SummaryRun:
    return summary.run_patient_summary(_tables(spark, root), new_run_folder(spark, name), params)


def patient_summary(spark: SparkSession, root: str) -> DataFrame:
    """Participants 100 to 199; writes All_patient_summaries."""
    return _summary_run(spark, root, SummaryParams(), "patient_summary").summary


def patient_summary_all(spark: SparkSession, root: str) -> DataFrame:
    """Every participant; writes All_patient_summaries."""
    return _summary_run(spark, root, ALL, "patient_summary_all").summary


def patient_summary_reference_columns(spark: SparkSession, root: str) -> DataFrame:
    """Participants 100 to 199 with every all-NULL value column dropped."""
    params = SummaryParams(drop_empty_columns=True)
    return _summary_run(spark, root, params, "patient_summary_reference_columns").summary


def cohort_summary_report(spark: SparkSession, root: str) -> DataFrame:
    """The default cohort's rows; writes Cohort_summaries instead of the all-patient report."""
    run = _summary_run(spark, root, SummaryParams(cohort=COHORT), "cohort_summary_report")
    return select_cohort(run.summary, "Participant_ID", COHORT)


def participant_summary_report(spark: SparkSession, root: str, participant: int = 100) -> DataFrame:
    """One participant's rows without the id column; writes <participant>_summary."""
    folder, (low, high) = new_run_folder(spark, "participant_summary_report"), SummaryParams().id_range
    only = SummaryParams(id_range=(max(low, participant), min(high, participant + 1)))
    rows = select_participant(_store(summary.patient_summary(_tables(spark, root), only), folder, "summary"), "Participant_ID", participant)
    if participant > 0:
        write_delimited(rows.orderBy("Date"), f"{folder}/{participant}_summary", "tsv")
    return rows


def configured_patient_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every participant, with copy numbers and protein changes beside the usual values."""
    params = SummaryParams(
        id_range=None,
        cnv_values=(*summary.CNV_VALUES, "Copy Number"),
        mutation_values=(*summary.MUTATION_VALUES, "Protein Change"),
    )
    return _summary_run(spark, root, params, "configured_patient_summary").summary


def data_cut_changes(spark: SparkSession, root: str) -> DataFrame:
    """Summary values that changed between the cuts of 2024 and 2025."""
    cuts = [datetime.datetime(year, 1, 1, tzinfo=datetime.timezone.utc) for year in (2024, 2025)]
    return release.data_cut_changes(_tables(spark, root), *cuts)


def deidentified_summary(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """The summary of every participant for sharing; writes it and, apart from it, the codes."""
    folder = new_run_folder(spark, "deidentified_summary")
    rows = _store(summary.patient_summary(_tables(spark, root), ALL), f"{folder}/private", "summary")
    return release.share_summary(rows, folder, secret)


def study_release(spark: SparkSession, root: str) -> DataFrame:
    """Writes the release tables, their quarantines and a manifest."""
    return release.release_tables(_tables(spark, root), new_run_folder(spark, "study_release"))


def her2_erbb2_concordance(spark: SparkSession, root: str) -> DataFrame:
    return visits.her2_erbb2_concordance(visits.summary_for(_tables(spark, root)))


def genomic_only_visits(spark: SparkSession, root: str) -> DataFrame:
    return visits.genomic_only_visits(visits.summary_for(_tables(spark, root)))


def trial_screening(spark: SparkSession, root: str) -> DataFrame:
    """Who qualifies for which open trial, by the latest known results."""
    return recruitment.trial_screening(visits.summary_for(_tables(spark, root)))


def cohort_feasibility_counts(spark: SparkSession, root: str) -> DataFrame:
    """Participants by subtype, altered gene and specimen site, with all subtotals."""
    return recruitment.cohort_feasibility_counts(_tables(spark, root))


# Follow-up, coverage and latest entries -------------------------------------------------------

def participant_timeline(spark: SparkSession, root: str) -> DataFrame:
    return visits.participant_timeline(_tables(spark, root))


def specimen_result_coverage(spark: SparkSession, root: str) -> DataFrame:
    return visits.specimen_result_coverage(_tables(spark, root))


def status_counts_by_marker_year(spark: SparkSession, root: str) -> DataFrame:
    return visits.status_counts_by_marker_year(latest_receptor(_tables(spark, root)))


def superseded_receptor_results(spark: SparkSession, root: str) -> DataFrame:
    return superseded_results(_tables(spark, root))


def late_receptor_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Results changed by an entry made more than 90 days after the visit."""
    return late_corrections(_tables(spark, root))


def copy_number_by_subtype(spark: SparkSession, root: str) -> DataFrame:
    """Copy-number results per subtype over the summary of every participant."""
    return visits.copy_number_by_subtype(visits.summary_for(_tables(spark, root)))


def document_participant_index(spark: SparkSession, root: str) -> DataFrame:
    return laboratory.document_index(_tables(spark, root))


def library_read_depth_by_type(spark: SparkSession, root: str) -> DataFrame:
    return laboratory.library_read_depth(_tables(spark, root))


def receptor_turnaround_by_site(spark: SparkSession, root: str) -> DataFrame:
    return laboratory.receptor_turnaround(_tables(spark, root))


def sample_subtypes(spark: SparkSession, root: str) -> DataFrame:
    return laboratory.sample_subtypes(_tables(spark, root))


def result_history(spark: SparkSession, root: str) -> DataFrame:
    """Every status that was known of each receptor result, and when."""
    return histories.result_history(_tables(spark, root))


def testing_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each participant's entries in episodes without a gap of more than 30 days."""
    return histories.testing_episodes(_tables(spark, root))


def time_to_receptor_loss(spark: SparkSession, root: str) -> DataFrame:
    """The share of tumours still ER positive, by days since the first positive date."""
    return histories.time_to_receptor_loss(_tables(spark, root))


def participants_by_period(spark: SparkSession, root: str) -> DataFrame:
    """About how many participants were seen in the twelve months up to each month.

    Stores the monthly summaries that answer any other span.
    """
    path = f"{new_run_folder(spark, 'participants_by_period')}/months"
    histories.store_monthly_participants(_tables(spark, root), path)
    return histories.participants_by_period(spark.read.parquet(path))


def search_pathology_reports(spark: SparkSession, root: str, words: str = "invasive lobular carcinoma") -> DataFrame:
    """The ten pathology reports that best match ``words``; stores the index that answers any search."""
    path = f"{new_run_folder(spark, 'search_pathology_reports')}/index"
    search.store_word_index(_tables(spark, root), path)
    return search.search_documents(spark, path, words)


# Variants -------------------------------------------------------------------------------------

def pathogenic_variant_frequency(spark: SparkSession, root: str) -> DataFrame:
    return variants.pathogenic_variant_frequency(variants.latest_variants(_tables(spark, root)))


def comutation_pairs(spark: SparkSession, root: str) -> DataFrame:
    return variants.comutation_pairs(variants.latest_variants(_tables(spark, root)))


def hotspot_positions(spark: SparkSession, root: str) -> DataFrame:
    return variants.hotspot_positions(variants.latest_variants(_tables(spark, root)))


def allele_fraction_trend(spark: SparkSession, root: str) -> DataFrame:
    return genomics.allele_fraction_trend(_tables(spark, root))


def gene_alterations(spark: SparkSession, root: str) -> DataFrame:
    return genomics.gene_alterations(_tables(spark, root))


def approx_participants_per_gene(spark: SparkSession, root: str) -> DataFrame:
    return variants.approx_participants_per_gene(_tables(spark, root))


def approx_allele_fraction_median(spark: SparkSession, root: str) -> DataFrame:
    return variants.approx_allele_fraction_median(_tables(spark, root))


def approx_entry_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return variants.approx_entry_lag_quantiles(_tables(spark, root))


def variants_inside_deletions(spark: SparkSession, root: str) -> DataFrame:
    """Released point variants at positions that a deletion removes."""
    return regions.variants_inside_deletions(_tables(spark, root))


def recurrent_regions(spark: SparkSession, root: str) -> DataFrame:
    """The stretch of each gene that is altered in the most participants."""
    return regions.recurrent_regions(_tables(spark, root))


def likely_swapped_samples(spark: SparkSession, root: str) -> DataFrame:
    """Biopsy dates whose variants are more like another participant's."""
    return identity.likely_swapped_samples(_tables(spark, root))


def mistyped_participants(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of ids one slip apart that share dates and results."""
    return identity.mistyped_participants(_tables(spark, root))


# Scans, decoding and audits ------------------------------------------------------------------

def scan_copy_number_calls(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(_tables(spark, root), "copy_number_calls", SCAN_TABLE_FILTERS)


def scan_decoded_variants(spark: SparkSession, root: str) -> DataFrame:
    return plain_names(scan_decoded(_tables(spark, root), "sequence_variants"))


def scan_genes_by_label(
    spark: SparkSession, root: str, table: str = "copy_number_calls", filters: Sequence[Filter] = SCAN_LABEL_FILTERS
) -> DataFrame:
    """By default the released copy-number calls of the summary's genes for participants 100 to 199."""
    return plain_names(scan_by_label(_tables(spark, root), table, filters))


def scan_lookup_lists(spark: SparkSession, root: str) -> DataFrame:
    return scan_lookup(_tables(spark, root))


def scan_pathology_documents(spark: SparkSession, root: str) -> DataFrame:
    return scan_documents(_tables(spark, root), SCAN_DOCUMENT_FILTERS)


def participant_id_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.participant_id_audit(_tables(spark, root))


def date_text_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.date_text_audit(_tables(spark, root))


def status_recoding(spark: SparkSession, root: str) -> DataFrame:
    return audits.status_recoding(_tables(spark, root))


def nullify_missing_tokens(spark: SparkSession, root: str) -> DataFrame:
    return audits.nullify_missing_tokens(_tables(spark, root))


def decode_marker_codes(spark: SparkSession, root: str) -> DataFrame:
    return audits.decode_marker_codes(_tables(spark, root))


def decode_gene_codes(spark: SparkSession, root: str) -> DataFrame:
    return audits.decode_gene_codes(_tables(spark, root))


def unmatched_lookup_codes(spark: SparkSession, root: str) -> DataFrame:
    return audits.unmatched_lookup_codes(_tables(spark, root))


# Linkage --------------------------------------------------------------------------------------

def link_libraries_specimens(spark: SparkSession, root: str) -> DataFrame:
    return linkage.link_libraries_specimens(_tables(spark, root))


def _linkage_report(spark: SparkSession, root: str, match_null_keys: bool, name: str) -> DataFrame:
    tables = _tables(spark, root)
    folder = new_run_folder(spark, name)
    rows = _store(linkage.sample_receptor_status(tables, "Exome", None, match_null_keys), folder, "linkage")
    linkage.write_linkage(rows, folder, match_null_keys)
    return rows


def sample_receptor_status(spark: SparkSession, root: str) -> DataFrame:
    """Exome libraries; writes sample_subtypes."""
    return _linkage_report(spark, root, False, "sample_receptor_status")


def sample_receptor_status_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """As ``sample_receptor_status`` with missing keys matching each other."""
    return _linkage_report(spark, root, True, "sample_receptor_status_null_keys")


def library_receptor_group(spark: SparkSession, root: str) -> DataFrame:
    return linkage.library_receptor_group(_tables(spark, root))


def specimen_sharing_groups(spark: SparkSession, root: str) -> DataFrame:
    return sharing.specimen_sharing_groups(_tables(spark, root))


# Exports --------------------------------------------------------------------------------------

def export_receptor_results(spark: SparkSession, root: str, fmt: str = "tsv") -> DataFrame:
    """Exports receptor_results decoded under display headers and reads the folder back."""
    tables = _tables(spark, root)
    out = f"{new_run_folder(spark, 'export_table')}/receptor_results"
    export.export_table(tables, "receptor_results", out, None, fmt)
    return export.read_export(tables, "receptor_results", out, fmt)


def export_sample_libraries(spark: SparkSession, root: str, sample: str = "SC00-000003", fmt: str = "tsv") -> DataFrame:
    """Exports one sample code's libraries and reads the folder back."""
    tables = _tables(spark, root)
    out = f"{new_run_folder(spark, 'export_sample_libraries')}/libraries"
    export.export_sample_libraries(tables, out, sample, fmt)
    schema = tables.library_metadata.schema
    return read_delimited(spark, out, fmt, schema=schema)


# Saved responses ------------------------------------------------------------------------------

def _resolver(tables: StudyTables):
    return lambda _schema, list_name: tables.read(list_name)


def _ingest(spark: SparkSession, root: str, query: str) -> DataFrame:
    tables = _tables(spark, root)
    table = responses.ingest_responses(tables.api_responses, query, _resolver(tables), headers=QUERY_HEADERS[query])
    return _store(table, new_run_folder(spark, f"ingest_{query}"), query)


def ingest_receptor_responses(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, "receptor_status")


def ingest_copy_number_responses(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, "copy_number_variant")


def ingest_specimen_responses(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, "library_specimens")


def reconcile_receptor_responses(spark: SparkSession, root: str) -> DataFrame:
    """Returned receptor results that the stored table lacks or contradicts."""
    return release.reconcile_receptor(_tables(spark, root), ingest_receptor_responses(spark, root))


# Validation -----------------------------------------------------------------------------------

def _quarantine(spark: SparkSession, tagged: DataFrame, name: str) -> DataFrame:
    _clean, quarantine_path, _counts = validation.run_validation(tagged, new_run_folder(spark, name))
    return spark.read.parquet(quarantine_path).select("row_ord", "reason")


def validate_receptor_results(spark: SparkSession, root: str) -> DataFrame:
    return _quarantine(spark, validation.tag_receptor_results(_tables(spark, root)), "validate_receptor_results")


def validate_variant_calls(spark: SparkSession, root: str) -> DataFrame:
    return _quarantine(spark, validation.tag_variant_calls(_tables(spark, root)), "validate_variant_calls")


def validate_libraries(spark: SparkSession, root: str) -> DataFrame:
    rows = validation.validate_libraries(_tables(spark, root))
    return _store(rows, new_run_folder(spark, "validate_libraries"), "quarantine")


def validate_responses(spark: SparkSession, root: str) -> DataFrame:
    rows = responses.validate_responses(_tables(spark, root).api_responses)
    return _store(rows, new_run_folder(spark, "validate_responses"), "quarantine")
