"""Streams that keep the latest receptor entries and the visit subtypes current."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cohortframe.plans.incremental import refresh_summary, upsert_latest_receptor
from cohortframe.plans.summary import SummaryParams
from cohortframe.sources.schemas import SCHEMAS
from cohortframe.sources.tables import StudyTables


def _reader(tables: StudyTables, source_path: str, max_files_per_trigger: int | None):
    reader = tables.spark.readStream.schema(SCHEMAS["receptor_results"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_path)


def _start(stream: DataFrame, fn, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_receptor_latest_stream(
    tables: StudyTables,
    source_path: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge arriving receptor_results rows into the latest table at ``table_path``."""
    stream = _reader(tables, source_path, max_files_per_trigger)
    return _start(stream, lambda df, _id: upsert_latest_receptor(tables, df, table_path), checkpoint, available_now)


def start_subtype_stream(
    tables: StudyTables,
    source_path: str,
    state_path: str,
    subtype_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    changes_path: str | None = None,
) -> StreamingQuery:
    """Keep the subtype of every visit current as receptor_results rows arrive.

    ``state_path`` holds the latest marker entries; ``subtype_path`` the per-visit table
    (ER, PR, HER2 and the other requested markers, and Subtype). With ``changes_path`` the
    visits recomputed by each batch are also written there, one folder per batch.
    """
    params = SummaryParams(id_range=None)
    stream = _reader(tables, source_path, max_files_per_trigger)

    def apply(df: DataFrame, batch_id: int) -> None:
        refresh_summary(
            tables, state_path, subtype_path, receptor_batch=df, params=params, blocks=("ihc",),
            changes_path=f"{changes_path.rstrip('/')}/batch_id={batch_id}" if changes_path else None,
        )

    return _start(stream, apply, checkpoint, available_now)
