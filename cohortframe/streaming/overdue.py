"""Specimens still without a receptor result some time after collection, while both arrive as streams.

A stream join would drop results and specimens that arrive later than its watermark allows, so its
outcome would depend on the order of arrival. Instead every batch adds its rows to two stored tables,
in a folder of its own that a repeated batch replaces. What is overdue is read from these tables and
depends only on the rows that have arrived.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortframe.functions.parse import parse_date_text, parse_participant_id
from cohortframe.sources.schemas import SCHEMAS


def utc_clock(moment: Column | str) -> Column:
    """A point in time as the clock shows it in UTC, whatever the session's time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(moment), F.lit("1970-01-01").cast("timestamp_ntz"))


def _clock(moment: datetime | None) -> Column:
    return F.lit(moment and moment.isoformat(" ")).cast("timestamp_ntz")


def _late(specimens: DataFrame, answers: DataFrame, present: datetime | None) -> DataFrame:
    """The specimens due before ``present`` that no result answered in time."""
    in_time = (specimens["Participant_ID"] == answers["Participant_ID"]) & (specimens["Date"] == answers["Date"]) & (answers["first"] <= specimens["Due"])
    return specimens.where(F.col("Due") < _clock(present)).join(answers, in_time, "left_anti")


def add_batch(batch: DataFrame, batch_id: int, path: str, days: int) -> None:
    """Store a batch of both tables' rows and report the specimens that became overdue with it.

    The report looks only at specimens that came with the batch or fell due since the one before.
    """
    spark, own = batch.sparkSession, f"batch_id={batch_id}"
    keyed = batch.select("*", parse_participant_id("participant_text").alias("Participant_ID"), parse_date_text("date_text").alias("Date"))
    known = keyed.where("row_ord IS NOT NULL AND Participant_ID IS NOT NULL AND Date IS NOT NULL")
    known.select("row_ord", "bems_id", "Participant_ID", "Date", (F.col("Date") + F.make_dt_interval(F.lit(days))).alias("Due")).write.mode("overwrite").parquet(f"{path}/specimens/{own}")
    # Results without an id or date answer nothing, but tell how far time has come.
    keyed.where("row_ord IS NULL").groupBy("Participant_ID", "Date").agg(
        F.min("modified").alias("first"), F.max("modified").alias("last")).write.mode("overwrite").parquet(f"{path}/answers/{own}")
    specimens, answers = (spark.read.parquet(f"{path}/{name}").where(F.col("batch_id") <= batch_id) for name in ("specimens", "answers"))
    before, present = answers.agg(F.max(F.when(F.col("batch_id") < batch_id, F.col("last"))), F.max("last")).first()
    fresh = specimens if before is None else specimens.where((F.col("batch_id") == batch_id) | (F.col("Due") >= _clock(before)))
    _late(fresh, answers, present).drop("batch_id").write.mode("overwrite").parquet(f"{path}/reports/{own}")


def start_overdue_stream(
    spark: SparkSession,
    specimens_path: str,
    results_path: str,
    path: str,
    checkpoint: str,
    days: int = 90,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Follow the specimens and receptor results arriving in two folders of Parquet files.

    Each batch writes the specimens that became overdue to ``<path>/reports``; ``overdue_specimens``
    reads the whole present list. A restart continues from ``checkpoint``.
    """
    def arriving(table: str, source: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[table])
        return (reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader).parquet(source)

    specimens = arriving("specimens", specimens_path).select(
        "row_ord", "bems_id", F.col("participant_id").alias("participant_text"), F.col("collection_date").alias("date_text"),
        F.lit(None).cast("timestamp_ntz").alias("modified"))
    results = arriving("receptor_results", results_path).select(
        F.lit(None).cast("bigint").alias("row_ord"), F.lit(None).cast("string").alias("bems_id"),
        F.col("participant_id").alias("participant_text"), F.col("visit_date").alias("date_text"), utc_clock("modified").alias("modified"))
    writer = specimens.unionByName(results).writeStream.foreachBatch(lambda batch, batch_id: add_batch(batch, batch_id, path, days)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def overdue_specimens(spark: SparkSession, path: str) -> DataFrame:
    """``row_ord``, ``bems_id``, ``Participant_ID``, ``Date`` and ``Due`` of all specimens overdue by now.

    Now is the latest entry time among all results that have arrived. A result entered after a
    specimen was due does not take it off the list.
    """
    specimens, answers = (spark.read.parquet(f"{path}/{name}").drop("batch_id") for name in ("specimens", "answers"))
    return _late(specimens, answers, answers.agg(F.max("last")).first()[0])
