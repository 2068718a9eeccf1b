"""Released genomic results over time and across tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortframe.operators.dedup import dedup_keep_last
from cohortframe.plans.clean import VARIANT_KEY, copy_number_long, variants_long
from cohortframe.plans.incremental import COPY_NUMBER_KEY
from cohortframe.sources.tables import StudyTables

PATHOGENIC = ("Pathogenic", "Likely Pathogenic")


def allele_fraction_trend(tables: StudyTables) -> DataFrame:
    """Each released variant on each date, with its last known earlier date and fraction."""
    kept = dedup_keep_last(variants_long(tables, extra=True), VARIANT_KEY)
    variant = [c for c in VARIANT_KEY if c != "Date"]
    earlier = Window.partitionBy(*variant).orderBy("Date").rowsBetween(Window.unboundedPreceding, -1)
    measured = F.when(F.col("Allele_Fraction").isNotNull(), F.struct("Date", "Allele_Fraction"))
    rows = kept.withColumn("_previous", F.last(measured, True).over(earlier))
    return rows.select(
        *variant, "Date", "Allele_Fraction",
        F.col("_previous.Date").alias("Previous_Date"), F.col("_previous.Allele_Fraction").alias("Previous_Fraction"),
    )


def gene_alterations(tables: StudyTables) -> DataFrame:
    """Per participant, date and gene: the copy-number result and the counts of variants."""
    calls = dedup_keep_last(copy_number_long(tables).where("Gene IS NOT NULL"), COPY_NUMBER_KEY)
    found = dedup_keep_last(variants_long(tables).where("Gene IS NOT NULL"), VARIANT_KEY)
    pathogenic = F.coalesce(F.col("Result_Type").isin(*PATHOGENIC), F.lit(False))
    rows = calls.select(
        *COPY_NUMBER_KEY, "Copy_Number_Result", F.lit(0).alias("variant"), F.lit(0).alias("harmful")
    ).unionByName(
        found.select(
            *COPY_NUMBER_KEY, F.lit(None).cast("string").alias("Copy_Number_Result"),
            F.lit(1).alias("variant"), pathogenic.cast("int").alias("harmful"),
        )
    )
    return rows.groupBy(*COPY_NUMBER_KEY).agg(
        F.max("Copy_Number_Result").alias("Copy_Number_Result"),
        F.sum("variant").alias("variants"), F.sum("harmful").alias("pathogenic"),
    )
