"""Spans of positions: points inside them, their unions, and how many cover a position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_points_to_spans(points: DataFrame, spans: DataFrame, keys: Sequence[str], at: str, first: str, last: str) -> DataFrame:
    """Every point with every span of the same ``keys`` that holds it, both ends included.

    A span of up to 2**n positions lies in one or two bins of that size, and a point in one bin of
    every size in use. So both sides meet by equality, and a long span costs no more than a short
    one. Columns other than the keys must have different names.
    """
    sized = spans.where(F.col(first) <= F.col(last)).withColumn("_size", F.length(F.bin(F.col(last) - F.col(first))))
    sizes = sorted(r["_size"] for r in sized.select("_size").distinct().collect())  # 64 at most
    binned = sized.withColumn("_bin", F.explode(F.expr(f"array_distinct(array(shiftright({first}, _size), shiftright({last}, _size)))")))
    placed = points.withColumn("_size", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>"))).withColumn("_bin", F.expr(f"shiftright({at}, _size)"))
    met = placed.join(binned, [*keys, "_size", "_bin"])
    return met.where(F.col(at).between(F.col(first), F.col(last))).drop("_size", "_bin")


def merge_spans(spans: DataFrame, keys: Sequence[str], first: str, last: str) -> DataFrame:
    """``keys``, ``first`` and ``last`` of the separate stretches that the spans of a key cover.

    Spans with the same beginning are reduced to the longest before they are sorted, so a key
    meets in one task with one row per beginning, however often its spans are repeated.
    """
    longest = spans.groupBy(*keys, first).agg(F.max(last).alias(last))
    so_far = Window.partitionBy(*keys).orderBy(first)
    reached = F.max(last).over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    begun = longest.withColumn("_new", F.coalesce((F.col(first) > reached).cast("int"), F.lit(1)))
    numbered = begun.withColumn("_stretch", F.sum("_new").over(so_far))
    return numbered.groupBy(*keys, "_stretch").agg(F.min(first).alias(first), F.max(last).alias(last)).drop("_stretch")


def coverage_levels(spans: DataFrame, keys: Sequence[str], first: str, last: str, position: str, count: str, bin_positions: int = 100_000) -> DataFrame:
    """Where the number of spans covering a position changes: ``position`` and the new ``count``.

    The changes at all ends of spans are added up along the positions. Each bin of positions is
    added up by itself and starts from the total of the bins before it, so no key is summed in one
    task. A position at which as many spans begin as end is no change.
    """
    ends = F.explode(F.array(F.struct(F.col(first).alias("at"), F.lit(1).alias("by")), F.struct((F.col(last) + 1).alias("at"), F.lit(-1).alias("by"))))
    changes = spans.select(*keys, ends.alias("_end")).groupBy(*keys, F.col("_end.at").alias(position)).agg(F.sum("_end.by").alias("_by")).where("_by != 0")
    changes = changes.withColumn("_bin", F.floor(F.col(position) / bin_positions))
    earlier = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    totals = changes.groupBy(*keys, "_bin").agg(F.sum("_by").alias("_total"))
    before = totals.select(*keys, "_bin", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    within = F.sum("_by").over(Window.partitionBy(*keys, "_bin").orderBy(position))
    return changes.withColumn("_within", within).join(before, [*keys, "_bin"]).select(*keys, position, (F.col("_before") + F.col("_within")).alias(count))
