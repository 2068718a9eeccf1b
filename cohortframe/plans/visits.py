"""Cohort analytics over visits: subtype history, conversions, coverage and follow-up.

All of these start from the per-visit tables (``subtype_per_visit``, the marker pivot or the
patient summary), which hold one row per participant and date. Windows partition by
participant: a participant's partition holds at most one row per calendar date of follow-up,
so it is bounded by the study's time span rather than by the volume of entries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortframe.functions.recode import recode_status
from cohortframe.plans.clean import _keyed
from cohortframe.plans.summary import INDEX, SummaryParams, patient_summary, pivot_markers, subtype_per_visit
from cohortframe.sources.tables import StudyTables

ALL_PARTICIPANTS = SummaryParams(id_range=None)


def latest_subtype_per_participant(visits: DataFrame) -> DataFrame:
    """Participant_ID, Date (latest visit), Subtype on it, visits (count of visits)."""
    latest = F.max(F.struct(F.col("Date"), F.col("Subtype")))
    out = visits.groupBy("Participant_ID").agg(latest.alias("_last"), F.count(F.lit(1)).alias("visits"))
    return out.select("Participant_ID", F.col("_last.Date").alias("Date"), F.col("_last.Subtype").alias("Subtype"), "visits")


def subtype_distribution(visits: DataFrame) -> DataFrame:
    """year, Subtype, visits, participants per calendar year and subtype."""
    return visits.groupBy(F.year("Date").alias("year"), "Subtype").agg(
        F.count(F.lit(1)).alias("visits"), F.countDistinct("Participant_ID").alias("participants")
    )


def subtype_transitions(visits: DataFrame) -> DataFrame:
    """Consecutive visits of a participant whose subtype differs."""
    w = Window.partitionBy("Participant_ID").orderBy("Date")
    seq = visits.select(
        "Participant_ID",
        F.lag("Date").over(w).alias("From_Date"),
        F.col("Date").alias("To_Date"),
        F.lag("Subtype").over(w).alias("From_Subtype"),
        F.col("Subtype").alias("To_Subtype"),
    )
    return seq.where(F.col("From_Date").isNotNull() & ~F.col("From_Subtype").eqNullSafe(F.col("To_Subtype"))).select(
        "Participant_ID", "From_Date", "To_Date", "From_Subtype", "To_Subtype"
    )


def marker_cells(pivot: DataFrame, markers: list[str]) -> DataFrame:
    """Unpivot marker columns to (Participant_ID, Marker, Date, Status) with non-null status."""
    stacked = pivot.unpivot(list(INDEX), markers, "Marker", "Status")
    return stacked.where(F.col("Status").isNotNull()).select("Participant_ID", "Marker", "Date", "Status")


def receptor_conversions(pivot: DataFrame, markers=("ER", "PR", "HER2")) -> DataFrame:
    """Changes between Positive and Negative across a participant's visits, per marker."""
    cells = marker_cells(pivot, list(markers)).where(F.col("Status").isin("Positive", "Negative"))
    w = Window.partitionBy("Participant_ID", "Marker").orderBy("Date")
    seq = cells.select(
        "Participant_ID", "Marker",
        F.lag("Date").over(w).alias("From_Date"), F.col("Date").alias("To_Date"),
        F.lag("Status").over(w).alias("From_Status"), F.col("Status").alias("To_Status"),
    )
    return seq.where(F.col("From_Date").isNotNull() & (F.col("From_Status") != F.col("To_Status")))


def latest_marker_status(pivot: DataFrame, markers=("AR", "ER", "HER2", "Ki_67", "PD_L1", "PR")) -> DataFrame:
    """Participant_ID, Marker, Date, Status: the latest non-null status per participant and marker.

    Marker is the label (hyphens restored, e.g. 'Ki-67').
    """
    labels = {"Ki_67": "Ki-67", "PD_L1": "PD-L1"}
    cells = marker_cells(pivot, list(markers))
    latest = cells.groupBy("Participant_ID", "Marker").agg(F.max(F.struct("Date", "Status")).alias("_l"))
    marker = F.col("Marker")
    for col_name, label in labels.items():
        marker = F.when(F.col("Marker") == col_name, F.lit(label)).otherwise(marker)
    return latest.select("Participant_ID", marker.alias("Marker"), F.col("_l.Date").alias("Date"), F.col("_l.Status").alias("Status"))


def her2_erbb2_concordance(summary: DataFrame) -> DataFrame:
    """HER2 status against ERBB2 copy-number result on the same visits."""
    both = summary.where(F.col("HER2").isNotNull() & F.col("ERBB2").isNotNull())
    return both.groupBy("HER2", "ERBB2").agg(
        F.count(F.lit(1)).alias("visits"), F.countDistinct("Participant_ID").alias("participants")
    )


def genomic_only_visits(summary: DataFrame, cnv_columns=("CCND1", "CDKN2A", "ERBB2")) -> DataFrame:
    """Visits with genomic results but no receptor status (so no subtype)."""
    mutation_cols = [c for c in summary.columns if c not in INDEX and c not in cnv_columns and c not in ("Subtype",) and c not in ("AR", "ER", "HER2", "Ki_67", "PD_L1", "PR")]
    any_of = lambda cols: reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in cols], F.lit(False))
    return summary.where(F.col("Subtype").isNull()).select(
        *INDEX, any_of(cnv_columns).alias("has_copy_number"), any_of(mutation_cols).alias("has_mutations")
    )


def participant_timeline(tables: StudyTables) -> DataFrame:
    """First and last visit date, number of dates and rows per observation table, per participant."""
    parts = [
        _keyed(tables.receptor_results.select("participant_id", F.col("visit_date").alias("d")), "participant_id", "d", None)
        .select("Participant_ID", "Date", F.lit(0).alias("src")),
        _keyed(tables.copy_number_calls.select("participant_id", F.col("collection_date").alias("d")), "participant_id", "d", None)
        .select("Participant_ID", "Date", F.lit(1).alias("src")),
        _keyed(tables.sequence_variants.select("participant_id", F.col("collection_date").alias("d")), "participant_id", "d", None)
        .select("Participant_ID", "Date", F.lit(2).alias("src")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b), parts)
    # Pre-aggregate to one row per participant, date and table before counting dates.
    per_date = rows.groupBy("Participant_ID", "Date", "src").agg(F.count(F.lit(1)).alias("n"))
    per_date = per_date.groupBy("Participant_ID", "Date").agg(
        *[F.sum(F.when(F.col("src") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in range(3)]
    )
    return per_date.groupBy("Participant_ID").agg(
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
        F.count(F.lit(1)).alias("dates"),
        F.sum("n0").cast("bigint").alias("receptor_rows"),
        F.sum("n1").cast("bigint").alias("copy_number_rows"),
        F.sum("n2").cast("bigint").alias("variant_rows"),
    )


def specimen_result_coverage(tables: StudyTables) -> DataFrame:
    """Per parseable specimen row: whether receptor, copy-number and variant results exist that day."""
    keys = [
        _keyed(tables.receptor_results.select("participant_id", F.col("visit_date").alias("d")), "participant_id", "d", None)
        .select("Participant_ID", "Date", F.lit(0).alias("src")),
        _keyed(tables.copy_number_calls.select("participant_id", F.col("collection_date").alias("d")), "participant_id", "d", None)
        .select("Participant_ID", "Date", F.lit(1).alias("src")),
        _keyed(tables.sequence_variants.select("participant_id", F.col("collection_date").alias("d")), "participant_id", "d", None)
        .select("Participant_ID", "Date", F.lit(2).alias("src")),
    ]
    present = reduce(lambda a, b: a.unionByName(b), keys).groupBy(
        F.col("Participant_ID").alias("k_pid"), F.col("Date").alias("k_date")
    ).agg(*[F.max(F.col("src") == i).alias(f"h{i}") for i in range(3)])
    spec = _keyed(tables.specimens.select("row_ord", "bems_id", "participant_id", "collection_date"), "participant_id", "collection_date", None)
    joined = spec.join(present, (F.col("Participant_ID") == F.col("k_pid")) & (F.col("Date") == F.col("k_date")), "left")
    return joined.select(
        "row_ord", "bems_id", "Participant_ID", "Date",
        F.coalesce(F.col("h0"), F.lit(False)).alias("has_receptor"),
        F.coalesce(F.col("h1"), F.lit(False)).alias("has_copy_number"),
        F.coalesce(F.col("h2"), F.lit(False)).alias("has_variants"),
    )


def status_counts_by_marker_year(latest_receptor: DataFrame) -> DataFrame:
    """Marker, year, recoded Status, results over the latest receptor result per key."""
    return latest_receptor.groupBy(
        "Marker", F.year("Date").alias("year"), recode_status("Status").alias("Status")
    ).agg(F.count(F.lit(1)).alias("results"))


def visits_for(tables: StudyTables) -> DataFrame:
    return subtype_per_visit(tables, ALL_PARTICIPANTS)


def markers_for(tables: StudyTables) -> DataFrame:
    return pivot_markers(tables, ALL_PARTICIPANTS)


def summary_for(tables: StudyTables) -> DataFrame:
    return patient_summary(tables, ALL_PARTICIPANTS)


def copy_number_by_subtype(summary: DataFrame, genes=("CCND1", "CDKN2A", "ERBB2")) -> DataFrame:
    """Subtype, Gene, Result, visits, participants: copy-number results per breast-cancer subtype.

    Over summary rows with a subtype, each non-null copy-number cell counts once.
    """
    cells = summary.where(F.col("Subtype").isNotNull()).unpivot(
        ["Participant_ID", "Date", "Subtype"], list(genes), "Gene", "Result"
    ).where(F.col("Result").isNotNull())
    return cells.groupBy("Subtype", "Gene", "Result").agg(
        F.count(F.lit(1)).alias("visits"), F.countDistinct("Participant_ID").alias("participants")
    )
