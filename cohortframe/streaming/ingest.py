"""Continuous ingestion of saved server responses into one decoded table per query."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortframe.sources.responses import ingest_responses
from cohortframe.sources.schemas import SCHEMAS

# Visible headers of each saved query, in column-model order.
QUERY_HEADERS: dict[str, tuple[str, ...]] = {
    "receptor_status": ("Participant ID", "Date", "Marker", "Status"),
    "copy_number_variant": ("Participant ID", "Collection Date", "Gene", "Copy Number Result", "Reported"),
    "library_specimens": ("Participant ID", "BEMS ID", "Collection Date"),
}


def ingest_batch(
    batch: DataFrame,
    batch_id: int,
    out_root: str,
    resolve_list: Callable[[str, str], DataFrame],
    queries: Sequence[str] = tuple(QUERY_HEADERS),
) -> None:
    """Write one micro-batch's records to ``<out_root>/<query>/batch_id=<id>``.

    Overwriting the batch's own folder makes a replayed batch leave the same files.
    """
    batch = batch.persist()
    try:
        for query in queries:
            table = ingest_responses(batch, query, resolve_list, headers=QUERY_HEADERS.get(query))
            table.write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/{query}/batch_id={batch_id}")
    finally:
        batch.unpersist()


def start_ingest_stream(
    spark: SparkSession,
    source_path: str,
    out_root: str,
    checkpoint: str,
    resolve_list: Callable[[str, str], DataFrame],
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting the Parquet files arriving in ``source_path``.

    Repeated response ids are dropped with streaming deduplication (state kept in the
    checkpoint), so a response saved again, in the same batch or later, adds nothing.
    """
    reader = spark.readStream.schema(SCHEMAS["api_responses"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_path).dropDuplicates(["response_id"])
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: ingest_batch(df, batch_id, out_root, resolve_list)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, out_root: str, query: str) -> DataFrame:
    """The ingested table of ``query``, without the batch folder column."""
    return spark.read.parquet(f"{out_root.rstrip('/')}/{query}").drop("batch_id")
