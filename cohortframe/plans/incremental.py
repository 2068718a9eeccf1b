"""Incrementally maintained tables: latest entries per key, and the refreshed summary.

Batches of stored rows are parsed and decoded like the batch jobs, then merged into stored
keep-last tables with ``merge_latest`` (only the visit months a batch touches are rewritten).
The refreshed patient summary recomputes only the visits a batch touches, from the stored
latest entries of those visits, and replaces them in the stored summary; a visit whose cells
have all become NULL disappears.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.functions.parse import epoch_seconds_ntz
from cohortframe.operators.dedup import dedup_keep_last
from cohortframe.operators.merge import (
    MergeResult,
    merge_latest,
    merge_staged,
    read_stored,
    replace_partitions,
    staged_batch,
    table_exists,
)
from cohortframe.plans.clean import VARIANT_KEY, copy_number_long, receptor_long, variants_long
from cohortframe.plans.summary import (
    INDEX,
    _LONG_KEY,
    SummaryParams,
    copy_number_rows,
    marker_rows,
    mutation_rows,
    wide_visits,
)
from cohortframe.sources.tables import StudyTables

PARTITION = "part"
RECEPTOR_KEY = ("Participant_ID", "Date", "Marker")
COPY_NUMBER_KEY = ("Participant_ID", "Date", "Gene")

RECEPTOR_COLUMNS = ("Participant_ID", "Date", "Marker", "Status", "row_ord")
COPY_NUMBER_COLUMNS = ("Participant_ID", "Date", "Gene", "Copy_Number_Result", "Copy_Number", "Reported", "row_ord")
VARIANT_COLUMNS = (
    "Participant_ID", "Date", "Gene", "Position_Start", "Position_End", "Reference_Base", "Variant_Base",
    "Variant_Type", "Protein_Variant_Type", "Result_Type", "Reported", "row_ord",
)


def visit_month(date: Column | str = "Date") -> Column:
    """Storage partition of a visit: year * 100 + month of its date."""
    d = F.col(date) if isinstance(date, str) else date
    return (F.year(d) * 100 + F.month(d)).alias(PARTITION)


def receptor_entries(tables: StudyTables, source: DataFrame | None = None) -> DataFrame:
    """Parseable receptor results keyed for keep-last; Status is stored text (not recoded)."""
    return receptor_long(tables, None, None, recode=False, source=source).select(*RECEPTOR_COLUMNS)


def copy_number_entries(tables: StudyTables, source: DataFrame | None = None) -> DataFrame:
    """Parseable copy-number calls of every reported value."""
    return copy_number_long(tables, None, None, reported_only=False, source=source).select(*COPY_NUMBER_COLUMNS)


def variant_entries(tables: StudyTables, source: DataFrame | None = None) -> DataFrame:
    """Parseable variant calls of every reported value."""
    return variants_long(tables, None, None, reported_only=False, source=source).select(*VARIANT_COLUMNS)


def latest_receptor(tables: StudyTables, source: DataFrame | None = None) -> DataFrame:
    """The latest receptor result per participant, date and marker over all given rows."""
    return dedup_keep_last(receptor_entries(tables, source), RECEPTOR_KEY)


def latest_copy_number(tables: StudyTables, source: DataFrame | None = None) -> DataFrame:
    """The latest copy-number call per participant, date and gene."""
    return dedup_keep_last(copy_number_entries(tables, source), COPY_NUMBER_KEY)


def latest_variant_calls(tables: StudyTables, source: DataFrame | None = None) -> DataFrame:
    """The latest call per participant, date, gene, span and bases."""
    return dedup_keep_last(variant_entries(tables, source), VARIANT_KEY)


def upsert_latest_receptor(tables: StudyTables, batch: DataFrame, path: str) -> MergeResult:
    """Merge a batch of stored receptor_results rows into the latest table at ``path``."""
    rows = receptor_entries(tables, batch)
    return merge_latest(rows.withColumn(PARTITION, visit_month()), path, RECEPTOR_KEY, "row_ord", PARTITION)


def upsert_latest_copy_number(tables: StudyTables, batch: DataFrame, path: str) -> MergeResult:
    """Merge a batch of stored copy_number_calls rows into the latest table at ``path``."""
    rows = copy_number_entries(tables, batch)
    return merge_latest(rows.withColumn(PARTITION, visit_month()), path, COPY_NUMBER_KEY, "row_ord", PARTITION)


def upsert_latest_variants(tables: StudyTables, batch: DataFrame, path: str) -> MergeResult:
    """Merge a batch of stored sequence_variants rows into the latest table at ``path``."""
    rows = variant_entries(tables, batch)
    return merge_latest(rows.withColumn(PARTITION, visit_month()), path, VARIANT_KEY, "row_ord", PARTITION)


def read_latest(tables: StudyTables, path: str) -> DataFrame:
    """A stored latest table without its storage partition column."""
    return read_stored(tables.spark, path, PARTITION)


def superseded_results(tables: StudyTables, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every receptor result replaced by a later entry of its key, with its replacement.

    ``keep`` names stored columns of the replacing entry to add as ``kept_<name>``.

    Written as a join of all entries to the kept entry of their key (null-safe on the key),
    not as a window over each key: adaptive execution splits a key holding a large share of
    the rows across tasks, while the kept side has one row per key.
    """
    entries = receptor_long(tables, recode=False, keep=keep)
    kept = dedup_keep_last(entries, RECEPTOR_KEY).select(
        *[F.col(k).alias(f"_k_{k}") for k in RECEPTOR_KEY],
        F.col("row_ord").alias("kept_row_ord"), F.col("Status").alias("kept_status"),
        *[F.col(c).alias(f"kept_{c}") for c in keep],
    )
    cond = None
    for k in RECEPTOR_KEY:
        c = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        cond = c if cond is None else cond & c
    joined = entries.join(kept, cond, "inner").where(F.col("row_ord") != F.col("kept_row_ord"))
    return joined.select(
        "row_ord", "Participant_ID", "Date", "Marker", "Status", "kept_row_ord", "kept_status",
        (~F.col("Status").eqNullSafe(F.col("kept_status"))).alias("changed"),
        *[f"kept_{c}" for c in keep],
    )


def refresh_summary(
    tables: StudyTables,
    state_path: str,
    summary_path: str,
    receptor_batch: DataFrame | None = None,
    copy_number_batch: DataFrame | None = None,
    variant_batch: DataFrame | None = None,
    params: SummaryParams = SummaryParams(id_range=None),
    blocks: tuple[str, ...] = ("ihc", "cnv", "mut"),
    changes_path: str | None = None,
) -> MergeResult:
    """Apply one batch of new stored rows to the stored summary at ``summary_path``.

    ``state_path`` holds the latest entry per summary cell source (all three tables in the
    summary's common long layout). Only visits present in the batch are recomputed. A run that
    stopped at any point is completed by applying the same batch again.
    ``blocks`` selects the summary's column blocks (markers only for a subtype table). With
    ``changes_path`` the recomputed visits (new values, or ``deleted`` true) are written there.
    """
    spark = tables.spark
    parts = []
    if receptor_batch is not None:
        parts.append(marker_rows(tables, params, source=receptor_batch))
    if copy_number_batch is not None:
        parts.append(copy_number_rows(tables, params, source=copy_number_batch))
    if variant_batch is not None:
        parts.append(mutation_rows(tables, params, source=variant_batch))
    if not parts:
        return MergeResult(False, [])
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    long = long.withColumn(PARTITION, visit_month())
    with staged_batch(long, state_path, _LONG_KEY, "row_ord", PARTITION) as staged:
        result = merge_staged(staged, state_path, _LONG_KEY, "row_ord", PARTITION)
        # Also when the state was current already: an earlier run may have stopped before the summary.
        touched = staged.rows.select(*INDEX, PARTITION).distinct().persist()
        state = read_stored(spark, state_path, PARTITION, staged.partitions)
        affected = state.join(touched.drop(PARTITION), list(INDEX), "left_semi")
        # The stored state has one entry per key. Its visits are computed once for all that is written.
        fresh = wide_visits(affected, params, blocks, latest=True).withColumn(PARTITION, visit_month()).persist()
        try:
            if changes_path:
                gone = touched.join(fresh.select(*INDEX), list(INDEX), "left_anti").select(*INDEX)
                changes = fresh.drop(PARTITION).withColumn("deleted", F.lit(False)).unionByName(
                    gone.withColumn("deleted", F.lit(True)), allowMissingColumns=True
                )
                changes.hint("rebalance").write.mode("overwrite").parquet(changes_path)
            rows = fresh
            if table_exists(spark, summary_path):
                current = read_stored(spark, summary_path, None, staged.partitions)
                rows = current.join(touched.drop(PARTITION), list(INDEX), "left_anti").unionByName(fresh)
            replace_partitions(rows, summary_path, PARTITION, staged.partitions)
        finally:
            fresh.unpersist()
            touched.unpersist()
    return result


def read_summary(tables: StudyTables, summary_path: str) -> DataFrame:
    """The stored refreshed summary, in the patient summary's columns."""
    return read_stored(tables.spark, summary_path, PARTITION)


def late_corrections(tables: StudyTables, min_days: float = 90.0) -> DataFrame:
    """Receptor results changed by an entry made more than ``min_days`` after the visit.

    row_ord, Participant_ID, Date, Marker, Status (the replaced status), kept_row_ord,
    kept_status and lag_days (days from the visit date to the replacing entry).
    """
    replaced = superseded_results(tables, keep=("modified",)).where(F.col("changed"))
    lag = (F.unix_micros("kept_modified").cast("double") / 1e6 - epoch_seconds_ntz("Date")) / 86400.0
    return replaced.select(
        "row_ord", "Participant_ID", "Date", "Marker", "Status", "kept_row_ord", "kept_status", lag.alias("lag_days")
    ).where(F.col("lag_days") > F.lit(min_days))
