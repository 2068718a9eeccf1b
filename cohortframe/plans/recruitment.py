"""Participants for new studies: who meets the criteria of open trials, and how many there are of each kind."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortframe.functions.names import qcol
from cohortframe.functions.parse import parse_participant_id
from cohortframe.plans.variants import PATHOGENIC, latest_variants, pathogenic_calls
from cohortframe.plans.visits import latest_subtype_per_participant, visits_for
from cohortframe.sources.tables import StudyTables

# For each trial, columns of the patient summary and the values that it admits.
Criteria = Mapping[str, Mapping[str, Sequence[str]]]
TRIALS: Criteria = {
    "A": {"Subtype": ["Triple Negative"], "TP53_Result_Type": PATHOGENIC},
    "B": {"HER2": ["Positive"], "ERBB2": ["Gain", "Amplification"]},
    "C": {"ER": ["Positive"], "PIK3CA_Result_Type": PATHOGENIC},
}


def trial_screening(summary: DataFrame, criteria: Criteria = TRIALS) -> DataFrame:
    """``Trial``, ``Participant_ID`` and ``Oldest_Result`` of all who qualify, from the patient summary.

    A participant's latest known value of every column counts, whatever the date; one without a value
    does not qualify. ``Oldest_Result`` is the earliest date that a value comes from, so a reader sees
    which results should be taken again. All trials share one pass over the summary.
    """
    columns = sorted({column for wanted in criteria.values() for column in wanted})
    latest = [F.max(F.when(qcol(c).isNotNull(), F.struct("Date", qcol(c).alias("value")))).alias(c) for c in columns]
    current = summary.groupBy("Participant_ID").agg(*latest)
    offers = []
    for trial, wanted in criteria.items():
        meets = reduce(lambda a, b: a & b, [qcol(c)["value"].isin(list(values)) for c, values in wanted.items()])
        oldest = F.array_min(F.array(*[qcol(c)["Date"] for c in wanted]))
        offers.append(F.when(meets, F.struct(F.lit(trial).alias("Trial"), oldest.alias("Oldest_Result"))))
    found = current.select("Participant_ID", F.explode(F.array_compact(F.array(*offers))).alias("offer"))
    return found.select("offer.Trial", "Participant_ID", "offer.Oldest_Result")


def cohort_feasibility_counts(tables: StudyTables) -> DataFrame:
    """``participants`` for every ``Subtype``, ``Gene`` and ``Site``, null standing for any or none.

    Genes are those with a released pathogenic variant, sites those of the specimens; a participant
    with several counts in each. Participants alike in everything are counted first, so the
    combinations are made once for each kind of participant.
    """
    people = latest_subtype_per_participant(visits_for(tables)).select("Participant_ID", "Subtype")
    genes = pathogenic_calls(latest_variants(tables)).groupBy("Participant_ID").agg(F.array_sort(F.collect_set("Gene")).alias("genes"))
    sites = tables.specimens.where("site IS NOT NULL").groupBy(parse_participant_id("participant_id").alias("Participant_ID")).agg(
        F.array_sort(F.collect_set("site")).alias("sites"))
    kinds = people.join(genes, "Participant_ID", "left").join(sites, "Participant_ID", "left").groupBy("Subtype", "genes", "sites").count()
    any_or = lambda values: F.array_distinct(F.concat(F.coalesce(values, F.array().cast("array<string>")), F.array(F.lit(None).cast("string"))))
    each = kinds.select(F.explode(any_or(F.array("Subtype"))).alias("Subtype"), "genes", "sites", "count")
    each = each.select("Subtype", F.explode(any_or(F.col("genes"))).alias("Gene"), "sites", "count")
    each = each.select("Subtype", "Gene", F.explode(any_or(F.col("sites"))).alias("Site"), "count")
    return each.groupBy("Subtype", "Gene", "Site").agg(F.sum("count").alias("participants"))
