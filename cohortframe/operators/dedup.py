"""Keep-last deduplication and distinct rows.

"Last" needs an explicit ordering column in a distributed table (arrival order is not a
property of a partitioned scan). The stored tables carry ``row_ord``, a unique arrival
sequence; a later value is a later entry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortframe.functions.names import qcol


def dedup_keep_last(df: DataFrame, keys: Sequence[str], order_by: str = "row_ord") -> DataFrame:
    """Keep the whole row with the greatest ``order_by`` per key, even if its values are NULL.

    NULL keys group together. Spark plans ``row_number() == 1`` with a partial window group
    limit before the shuffle, so each map task forwards at most one row per key: a key that
    holds a large share of the rows is reduced before it reaches a single reducer.
    """
    w = Window.partitionBy(*[qcol(k) for k in keys]).orderBy(qcol(order_by).desc())
    return (
        df.withColumn("_keep_rank", F.row_number().over(w))
        .where(F.col("_keep_rank") == 1)
        .drop("_keep_rank")
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove rows that repeat in every column; NULLs compare equal."""
    return df.distinct()
