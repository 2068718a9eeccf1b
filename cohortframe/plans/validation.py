"""Quality checks that split stored rows into a clean table and a quarantine with reasons.

Every check is a column expression; a row's failed checks become an array of reasons that is
exploded into one quarantine row per reason. Rows with an empty array are clean, so every
input row lands in exactly one of the two tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.functions.parse import parse_date_text, parse_participant_id
from cohortframe.sources.tables import StudyTables


def _reasons(checks: Sequence[tuple[str, Column]]) -> Column:
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())


def _known_codes(tables: StudyTables, list_name: str, key: str) -> DataFrame:
    return tables.read(list_name).select(F.col(key).alias("_known"), F.lit(True).alias("_hit")).distinct()


def tag_receptor_results(tables: StudyTables) -> DataFrame:
    """receptor_results with a ``reasons`` array of failed checks."""
    rr = tables.receptor_results
    joined = rr.join(_known_codes(tables, "marker_codes", "marker_id"), F.col("marker_id") == F.col("_known"), "left")
    checks = [
        ("bad_id", parse_participant_id("participant_id").isNull()),
        ("bad_date", parse_date_text("visit_date").isNull()),
        ("unknown_marker", F.col("_hit").isNull()),
    ]
    return joined.select(*rr.columns, _reasons(checks).alias("reasons"))


def tag_variant_calls(tables: StudyTables) -> DataFrame:
    """sequence_variants with a ``reasons`` array of failed checks."""
    sv = tables.sequence_variants
    joined = sv.join(_known_codes(tables, "gene_codes", "gene_id"), F.col("gene_id") == F.col("_known"), "left")
    checks = [
        ("bad_id", parse_participant_id("participant_id").isNull()),
        ("bad_date", parse_date_text("collection_date").isNull()),
        ("bad_span", F.col("position_start").isNull() | F.col("position_end").isNull() | (F.col("position_end") < F.col("position_start"))),
        ("unknown_gene", F.col("_hit").isNull()),
    ]
    return joined.select(*sv.columns, _reasons(checks).alias("reasons"))


def tag_copy_number_calls(tables: StudyTables) -> DataFrame:
    """copy_number_calls with a ``reasons`` array of failed checks."""
    cn = tables.copy_number_calls
    joined = cn.join(_known_codes(tables, "gene_codes", "gene_id"), F.col("gene_id") == F.col("_known"), "left")
    checks = [
        ("bad_id", parse_participant_id("participant_id").isNull()),
        ("bad_date", parse_date_text("collection_date").isNull()),
        ("unknown_gene", F.col("_hit").isNull()),
    ]
    return joined.select(*cn.columns, _reasons(checks).alias("reasons"))


def quarantine(tagged: DataFrame, id_columns: Sequence[str] = ("row_ord",)) -> DataFrame:
    """One row per failed check: the id columns and ``reason``."""
    return tagged.select(*id_columns, F.explode("reasons").alias("reason"))


def clean_rows(tagged: DataFrame) -> DataFrame:
    """Rows that passed every check, without the ``reasons`` column."""
    return tagged.where(F.size("reasons") == 0).drop("reasons")


def validate_libraries(tables: StudyTables) -> DataFrame:
    """library_id, reason for libraries without a specimen, with a bad id, or repeated."""
    lib = tables.library_metadata
    known = tables.specimens.where(F.col("bems_id").isNotNull()).select(F.col("bems_id").alias("_known")).distinct()
    per_library = lib.groupBy("library_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(parse_participant_id("participant_id").isNull()).alias("bad_id"),
    )
    linked = (
        lib.where(F.col("bems_id").isNotNull()).select("library_id", "bems_id").distinct()
        .join(known, F.col("bems_id") == F.col("_known"), "left")
        .groupBy("library_id").agg(F.max(F.col("_known").isNotNull()).alias("has_specimen"))
    )
    # Libraries without a specimen id never enter the join, where they would meet in one task.
    flags = per_library.join(linked, "library_id", "left").fillna(False, ["has_specimen"])
    checks = [
        ("no_specimen", ~F.col("has_specimen")),
        ("bad_id", F.col("bad_id")),
        ("repeated", F.col("n") > 1),
    ]
    return flags.select("library_id", F.explode(_reasons(checks)).alias("reason"))


def run_validation(tagged: DataFrame, out_dir: str, id_columns: Sequence[str] = ("row_ord",)) -> tuple[str, str, dict[str, int]]:
    """Write ``clean`` and ``quarantine`` under ``out_dir``; return their paths and reason counts."""
    out_dir = out_dir.rstrip("/")
    clean_path, quarantine_path = f"{out_dir}/clean", f"{out_dir}/quarantine"
    staged = f"{out_dir}/tagged"
    tagged.write.mode("overwrite").parquet(staged)
    stored = tagged.sparkSession.read.parquet(staged)
    clean_rows(stored).write.mode("overwrite").parquet(clean_path)
    q = stored.where(F.size("reasons") > 0).select(*[c for c in stored.columns if c != "reasons"], F.explode("reasons").alias("reason"))
    q.write.mode("overwrite").parquet(quarantine_path)
    counts = {r["reason"]: r["rows"] for r in tagged.sparkSession.read.parquet(quarantine_path).groupBy("reason").agg(F.count(F.lit(1)).alias("rows")).collect()}
    return clean_path, quarantine_path, counts
