"""What happened over time: known results, episodes of testing, loss of a receptor, and activity by month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortframe.functions.names import qcol
from cohortframe.functions.parse import parse_date_text, parse_participant_id
from cohortframe.plans.clean import receptor_long
from cohortframe.plans.incremental import RECEPTOR_KEY
from cohortframe.plans.summary import SummaryParams, pivot_markers
from cohortframe.sources.tables import StudyTables

# The observation tables with the column that holds a row's date.
OBSERVATIONS = {"receptor": ("receptor_results", "visit_date"), "copy_number": ("copy_number_calls", "collection_date"), "variant": ("sequence_variants", "collection_date")}


def result_history(tables: StudyTables) -> DataFrame:
    """For every receptor result, each status that was known and the time during which it was.

    At any moment the entry with the greatest ``row_ord`` counts among those made by then. An entry
    that arrives with an older number, or repeats the known status, changes nothing. The times of a
    result neither overlap nor leave gaps; ``Known_To`` is null for what is known now.
    """
    entries = receptor_long(tables, recode=False, keep=("modified",))
    by_time = Window.partitionBy(*RECEPTOR_KEY).orderBy("modified", "row_ord")
    known = F.max(F.struct("row_ord", "Status")).over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    moments = entries.select("*", known.alias("known"), F.lead("modified").over(by_time).alias("next")).where("next IS NULL OR next > modified")
    before = F.lag(F.struct(F.col("known.Status").alias("Status"))).over(by_time)
    changes = moments.withColumn("before", before).where("before IS NULL OR NOT (before.Status <=> known.Status)")
    return changes.select(*RECEPTOR_KEY, F.col("known.Status").alias("Status"), F.col("modified").alias("Known_From"), F.lead("modified").over(by_time).alias("Known_To"))


def testing_episodes(tables: StudyTables, gap_days: int = 30) -> DataFrame:
    """Each participant's entries in all observation tables, in episodes without a longer gap.

    Entries are first added up over fixed stretches of ``gap_days``, none of which can hold two
    episodes, so a participant meets in one task with one row per stretch.
    """
    gap = gap_days * 86_400_000_000
    names = [f"{kind}_entries" for kind in OBSERVATIONS]
    entries = reduce(DataFrame.unionByName, [
        tables.read(table).select(parse_participant_id("participant_id").alias("Participant_ID"), "modified",
                                  *[F.lit(int(name == f"{kind}_entries")).alias(name) for name in names])
        for kind, (table, _) in OBSERVATIONS.items()]).where("Participant_ID IS NOT NULL")
    stretches = entries.groupBy("Participant_ID", F.floor(F.unix_micros("modified") / gap).alias("stretch")).agg(
        F.min("modified").alias("Started"), F.max("modified").alias("Ended"), *[F.sum(n).alias(n) for n in names])
    by_time = Window.partitionBy("Participant_ID").orderBy("Started")
    since = F.unix_micros("Started") - F.unix_micros(F.lag("Ended").over(by_time))
    begun = stretches.withColumn("new", F.coalesce((since > gap).cast("int"), F.lit(1)))
    return begun.withColumn("episode", F.sum("new").over(by_time)).groupBy("Participant_ID", "episode").agg(
        F.min("Started").alias("Started"), F.max("Ended").alias("Ended"), *[F.sum(n).alias(n) for n in names]).drop("episode")


def time_to_receptor_loss(tables: StudyTables, marker: str = "ER") -> DataFrame:
    """The share of participants whose tumour is still positive, by days since the first positive date.

    Participants whose follow-up ends before a loss count among those at risk until then (the
    Kaplan-Meier estimate). One row per number of days after which someone's tumour turned negative.
    """
    cells = pivot_markers(tables, SummaryParams(id_range=None, markers=(marker,)))
    known = cells.select("Participant_ID", "Date", qcol(cells.columns[2]).alias("Status")).where("Status IN ('Positive', 'Negative')")
    entered = F.min(F.when(F.col("Status") == "Positive", F.col("Date"))).over(Window.partitionBy("Participant_ID"))
    followed = known.withColumn("entered", entered).where("Date >= entered").groupBy("Participant_ID", "entered").agg(
        F.min(F.when(F.col("Status") == "Negative", F.col("Date"))).alias("lost"), F.max("Date").alias("last"))
    days = F.datediff(F.coalesce("lost", "last").cast("date"), F.col("entered").cast("date"))
    # From here on there is at most one row per day of the study.
    ends = followed.groupBy(days.alias("Days")).agg(F.count(F.lit(1)).alias("ended"), F.count("lost").alias("losses"))
    at_risk = ends.withColumn("at_risk", F.sum("ended").over(Window.orderBy(F.col("Days").desc()))).where("losses > 0")
    still = F.product(1 - F.col("losses") / F.col("at_risk")).over(Window.orderBy("Days").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return at_risk.select("Days", "at_risk", "losses", still.alias("still_positive"))


def store_monthly_participants(tables: StudyTables, path: str, precision: int = 14) -> None:
    """Write one summary per calendar month of the participants seen in it.

    A summary is a HyperLogLog sketch of a few kilobytes, whatever the number of participants. Its
    relative error is about 1.04 / sqrt(2 ** precision), 0.8% by default; small numbers are exact.
    """
    seen = reduce(DataFrame.union, [
        tables.read(table).select(F.trunc(parse_date_text(date).cast("date"), "month").alias("Month"), parse_participant_id("participant_id").alias("participant"))
        for table, date in OBSERVATIONS.values()]).where("Month IS NOT NULL AND participant IS NOT NULL")
    seen.groupBy("Month").agg(F.hll_sketch_agg("participant", F.lit(precision)).alias("participants")).write.parquet(path)


def participants_by_period(summaries: DataFrame, months: int = 12) -> DataFrame:
    """For every stored month, about how many participants were seen in the ``months`` up to it.

    Only the stored summaries are read: those of a span are merged, so that a participant seen in
    several of its months counts once.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    spans = summaries.select("Month", "participants", ahead.alias("ahead")).select(F.add_months("Month", F.col("ahead")).alias("Month"), "participants")
    merged = spans.join(summaries.select("Month"), "Month", "left_semi").groupBy("Month").agg(F.hll_union_agg("participants").alias("participants"))
    return merged.select("Month", F.hll_sketch_estimate("participants").cast("double").alias("participants_estimate"))
