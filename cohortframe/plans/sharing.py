"""Participant ids linked through shared specimen ids (possible mislabelling)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortframe.functions.parse import parse_participant_id
from cohortframe.operators.graph import connected_components
from cohortframe.sources.tables import StudyTables


def specimen_sharing_groups(tables: StudyTables) -> DataFrame:
    """Participant_ID, group_id (smallest id of its group), group_size for groups of 2+ ids.

    Ids are linked when specimens or library rows carry both with the same specimen id,
    directly or through a chain of such links.
    """
    edges = tables.specimens.select(
        parse_participant_id("participant_id").alias("node"), F.col("bems_id").alias("key")
    ).unionByName(
        tables.library_metadata.select(parse_participant_id("participant_id").alias("node"), F.col("bems_id").alias("key"))
    )
    comp = connected_components(edges, "node", "key")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("Participant_ID"), F.col("component").alias("group_id"), "group_size"
    ).where(F.col("group_size") >= 2)
