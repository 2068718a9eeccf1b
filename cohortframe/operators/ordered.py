"""Results that depend on order: the latest earlier match of a row, and exact quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortframe.functions.names import qcol


def latest_match(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_at: Column, right_at: Column, values: Sequence[str]
) -> DataFrame:
    """``left`` with ``values`` of the last ``right`` row of its keys that is not after it.

    ``left_at`` and ``right_at`` say when a row is; among right rows of the same moment the one
    with the greatest ``values`` counts. A left row without a match keeps NULL values. Both
    sides are laid in one sequence per key, so no pairs of rows are made.
    """
    events = left.select(*keys, left_at.alias("_at"), F.lit(1).alias("_side"), F.struct(*left.columns).alias("_row"))
    matches = right.select(*keys, right_at.alias("_at"), F.lit(0).alias("_side"), F.struct(*values).alias("_match"))
    so_far = Window.partitionBy(*keys).orderBy("_at", "_side", "_match").rowsBetween(Window.unboundedPreceding, 0)
    joined = matches.unionByName(events, allowMissingColumns=True).withColumn("_last", F.last("_match", True).over(so_far))
    return joined.where("_side = 1").select("_row.*", *[F.col("_last")[v].alias(v) for v in values])


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, percents: dict[str, int], rows: str) -> DataFrame:
    """Per group the number of rows (named ``rows``) and quantiles of the non-null values.

    ``percents`` maps an output column to its percentage p: the value at rank ceil(p * n / 100)
    of the n ascending values. Equal values are counted before they meet, and a group's distinct
    values are sorted, which spills when they are many.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rows"))
    known = F.when(qcol(value).isNotNull(), F.col("_rows")).otherwise(0)
    group = Window.partitionBy(*keys)
    ranked = counts.withColumn("_upto", F.sum(known).over(group.orderBy(value))).withColumn("_all", F.sum(known).over(group))
    cells = [
        F.min(F.when(F.col("_upto") * 100 >= F.col("_all") * p, qcol(value))).alias(name) for name, p in percents.items()
    ]
    return ranked.groupBy(*keys).agg(F.sum("_rows").alias(rows), *cells)
