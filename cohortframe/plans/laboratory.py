"""Laboratory quality and timing, and what samples and documents say about a biopsy date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortframe.functions.parse import epoch_seconds_ntz, parse_date_text, parse_participant_id
from cohortframe.operators.ordered import exact_quantiles, latest_match
from cohortframe.plans.clean import receptor_long
from cohortframe.plans.linkage import link_libraries_specimens
from cohortframe.plans.summary import SummaryParams, subtype_per_visit
from cohortframe.sources.tables import StudyTables

DAY = 86400.0


def _epoch_seconds(timestamp: str):
    return F.unix_micros(timestamp).cast("double") / 1e6


def _utc_date(timestamp: str):
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))


def library_read_depth(tables: StudyTables) -> DataFrame:
    """Read-count quantiles of the libraries with a known specimen, per type and month."""
    libraries = tables.library_metadata.join(tables.specimens.select("bems_id"), "bems_id", "left_semi")
    rows = libraries.dropDuplicates(["library_id"]).select(
        F.col("library_type").alias("Library_Type"),
        F.trunc(_utc_date("sequenced_at"), "month").alias("Month"), "read_count",
    )
    percents = {"p10_reads": 10, "p50_reads": 50, "p90_reads": 90}
    return exact_quantiles(rows, ["Library_Type", "Month"], "read_count", percents, "libraries")


def receptor_turnaround(tables: StudyTables) -> DataFrame:
    """Days from specimen collection to the first receptor result entry, per site and marker."""
    collected = tables.specimens.select(
        F.col("site").alias("Site"), parse_participant_id("participant_id").alias("Participant_ID"),
        parse_date_text("collection_date").alias("Date"),
    ).distinct()
    entered = receptor_long(tables, recode=False, keep=("modified",)).groupBy("Participant_ID", "Date", "Marker").agg(
        F.min("modified").alias("first_entry")
    )
    cases = collected.join(entered, ["Participant_ID", "Date"]).withColumn(
        "days", (_epoch_seconds("first_entry") - epoch_seconds_ntz("Date")) / DAY
    )
    return exact_quantiles(cases, ["Site", "Marker"], "days", {"p50_days": 50, "p90_days": 90}, "cases")


def document_index(tables: StudyTables) -> DataFrame:
    """Every participant's documents with the last biopsy date before each was created."""
    documents = tables.study_documents.select(
        "doc_id", parse_participant_id("participant_id").alias("Participant_ID"), "doc_type", "created"
    ).where(F.col("Participant_ID").isNotNull())
    biopsies = tables.receptor_results.select(
        parse_participant_id("participant_id").alias("Participant_ID"), parse_date_text("visit_date").alias("Biopsy_Date")
    ).dropna().distinct()
    return latest_match(
        documents, biopsies, ["Participant_ID"], _epoch_seconds("created"), epoch_seconds_ntz("Biopsy_Date"), ["Biopsy_Date"]
    )


def sample_subtypes(tables: StudyTables) -> DataFrame:
    """Every library with its participant's last determined subtype up to the collection day."""
    samples = link_libraries_specimens(tables).select(
        "Library_ID", parse_participant_id("Participant_ID_x").alias("Participant_ID"),
        parse_date_text("Collection_Date").alias("Date"),
    ).where(F.col("Participant_ID").isNotNull() & F.col("Date").isNotNull()).distinct()
    known = subtype_per_visit(tables, SummaryParams(id_range=None)).where("Subtype != 'Undetermined'").select(
        "Participant_ID", F.col("Date").alias("Subtype_Date"), "Subtype"
    )
    matched = latest_match(
        samples, known, ["Participant_ID"], F.to_date("Date"), F.to_date("Subtype_Date"), ["Subtype_Date", "Subtype"]
    )
    age = F.datediff(F.to_date("Date"), F.to_date("Subtype_Date"))
    return matched.select("Library_ID", "Participant_ID", "Date", "Subtype", "Subtype_Date", age.alias("Age_Days"))
