"""Releases of the study's data: validated tables, shared summaries and what changed between cuts."""

from __future__ import annotations

import datetime
import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortframe.functions.parse import parse_date_text, parse_participant_id
from cohortframe.plans import incremental, validation
from cohortframe.plans.clean import receptor_long
from cohortframe.plans.summary import INDEX, SummaryParams, patient_summary, value_columns
from cohortframe.sources.delimited import write_delimited
from cohortframe.sources.tables import StudyTables


def release_tables(tables: StudyTables, out_dir: str) -> DataFrame:
    """Write a release to ``out_dir``; returns source, row_ord and outcome of every stored row.

    Per observation table, ``<table>`` holds the latest valid row of each key and
    ``<table>_quarantine`` the rows that fail a check, with their reasons; ``manifest`` counts
    the rows of each outcome.
    """
    spark = tables.spark
    parts = {
        "receptor_results": (validation.tag_receptor_results, incremental.latest_receptor),
        "copy_number_calls": (validation.tag_copy_number_calls, incremental.latest_copy_number),
        "sequence_variants": (validation.tag_variant_calls, incremental.latest_variant_calls),
    }
    outcomes = []
    for name, (tag, latest) in parts.items():
        tag(tables).write.parquet(f"{out_dir}/checked/{name}")
        checked = spark.read.parquet(f"{out_dir}/checked/{name}")
        latest(tables, validation.clean_rows(checked)).write.parquet(f"{out_dir}/{name}")
        checked.where(F.size("reasons") > 0).write.parquet(f"{out_dir}/{name}_quarantine")
        kept = spark.read.parquet(f"{out_dir}/{name}").select("row_ord", F.lit(True).alias("kept"))
        outcome = F.when(F.size("reasons") > 0, "quarantined").when(F.col("kept"), "kept").otherwise("superseded")
        outcomes.append(checked.join(kept, "row_ord", "left").select(F.lit(name).alias("source"), "row_ord", outcome.alias("outcome")))
    reduce(DataFrame.unionByName, outcomes).write.parquet(f"{out_dir}/outcomes")
    rows = spark.read.parquet(f"{out_dir}/outcomes")
    rows.groupBy("source", "outcome").agg(F.count(F.lit(1)).alias("rows")).write.parquet(f"{out_dir}/manifest")
    return rows


def data_cut_changes(tables: StudyTables, earlier: datetime.datetime, later: datetime.datetime) -> DataFrame:
    """Every summary value that differs between the rows entered before two moments."""

    def cells(cut: datetime.datetime, name: str) -> DataFrame:
        summary = patient_summary(tables, SummaryParams(id_range=None), before=cut)
        values = [*value_columns(summary), "Subtype"]
        return summary.unpivot(list(INDEX), values, "Item", name).where(F.col(name).isNotNull())

    both = cells(earlier, "Earlier_Value").unionByName(cells(later, "Later_Value"), allowMissingColumns=True)
    values = both.groupBy(*INDEX, "Item").agg(*[F.max(c).alias(c) for c in ("Earlier_Value", "Later_Value")])
    return values.where(~F.col("Earlier_Value").eqNullSafe(F.col("Later_Value")))


def participant_code(participant: Column, secret: str) -> Column:
    """A code that only holders of ``secret`` can compute from a participant id (nested SHA-256)."""
    inner = F.sha2(F.concat(F.lit(f"{secret}:inner:"), participant.cast("string")), 256)
    return F.sha2(F.concat(F.lit(f"{secret}:outer:"), inner), 256)


def share_summary(summary: DataFrame, out_dir: str, secret: str | None = None) -> DataFrame:
    """Write ``summary`` for sharing, with coded participants and days since their first date.

    ``<out_dir>/shared`` is the tab-separated summary, and ``<out_dir>/private/codes`` the list
    of codes and ids. The same ``secret`` gives the same codes; without one, codes are new in
    every run. The shared rows are ordered by code, which says nothing about the ids.
    """
    secret = secret or secrets.token_hex(32)
    first = F.min(F.to_date("Date")).over(Window.partitionBy("Participant_ID"))
    coded = summary.withColumn("Participant_Code", participant_code(F.col("Participant_ID"), secret)).withColumn(
        "Study_Day", F.datediff(F.to_date("Date"), first)
    )
    coded.select("Participant_Code", "Participant_ID").distinct().write.parquet(f"{out_dir}/private/codes")
    shared = coded.select("Participant_Code", "Study_Day", *[c for c in summary.columns if c not in INDEX])
    write_delimited(shared.orderBy("Participant_Code", "Study_Day"), f"{out_dir}/shared", "tsv")
    return shared


def reconcile_receptor(tables: StudyTables, returned: DataFrame) -> DataFrame:
    """Receptor results that the server returned and the stored table lacks or contradicts.

    ``returned`` holds ingested records. The last fetched record of each participant, date and
    marker is compared with the last row stored by then, so later corrections raise no alarm.
    """
    key = ["Participant_ID", "Date", "Marker"]
    fetched = tables.api_responses.groupBy("response_id").agg(F.max("fetched_at").alias("fetched_at"))
    records = returned.select(
        "response_id", "row_index", parse_participant_id("Participant_ID").alias("Participant_ID"),
        parse_date_text("Date").alias("Date"), "Marker", "Status",
    ).dropna(subset=["Participant_ID", "Date"]).join(fetched, "response_id")
    last = records.groupBy(*key).agg(
        F.max(F.struct("fetched_at", "response_id", "row_index", F.col("Status").alias("Response_Status"))).alias("r")
    ).select(*key, "r.*")
    entries = receptor_long(tables, recode=False, keep=("modified",)).select(
        F.col("Participant_ID").alias("_id"), F.col("Date").alias("_date"), F.col("Marker").alias("_marker"),
        "row_ord", "modified", F.struct("Status").alias("_stored"),
    )
    same = (
        (F.col("Participant_ID") == F.col("_id")) & (F.col("Date") == F.col("_date"))
        & F.col("Marker").eqNullSafe(F.col("_marker")) & (F.col("modified") <= F.col("fetched_at"))
    )
    compared = last.join(entries, same, "left").groupBy(*key, "response_id", "Response_Status").agg(
        F.max_by("_stored", "row_ord").alias("_stored")
    )
    outcome = F.when(F.col("_stored").isNull(), "missing").when(
        ~F.col("Response_Status").eqNullSafe(F.col("_stored.Status")), "different"
    )
    return compared.select(
        *key, "response_id", "Response_Status", F.col("_stored.Status").alias("Stored_Status"), outcome.alias("outcome")
    ).where(F.col("outcome").isNotNull())
