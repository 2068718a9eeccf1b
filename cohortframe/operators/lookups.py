"""Lookup decoding: replace codes by the labels of a small lookup list.

A lookup list maps a key to a ``display_name``. Decoding never changes the row count:

* a code whose list row exists takes that row's label, even when the label is NULL;
* a code the list lacks keeps its value, as text;
* a NULL code stays NULL; labels are never decoded again.

Each field is decoded on its own with a left join against the list, deduplicated on its key.
No join is told to broadcast its list: Spark does so by the list's size in bytes, and shuffles a
list that has grown beyond ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.functions.names import qcol


def key_column_name(key_column: str) -> str:
    """The list's key column named by a lookup descriptor: 'gene_codes/gene_id' -> 'gene_id'."""
    return key_column.split("/")[1] if "/" in key_column else key_column


@dataclass(eq=False)
class Lookup:
    """A lookup list: a DataFrame with a key column and a label column."""

    table: DataFrame
    key: str
    label: str = "display_name"
    order_by: str | None = None

    def join_side(self, as_text: bool = False) -> DataFrame:
        """(``_lk_key``, ``_lk_label``, ``_lk_hit``) rows, one per key."""
        pairs = self.pairs()
        if as_text:
            pairs = pairs.select(F.col("_lk_key").cast("string").alias("_lk_key"), "_lk_label")
        return pairs.withColumn("_lk_hit", F.lit(True))

    def pairs(self) -> DataFrame:
        """One (key, label) row per key; when a key repeats, its last row wins.

        "Last" follows ``order_by`` when given; without one the largest label is kept so the
        result is still deterministic.
        """
        t = self.table
        if self.label not in t.columns:
            return t.select(qcol(self.key).alias("_lk_key"), F.lit(None).cast("string").alias("_lk_label")).where("false")
        k = qcol(self.key).alias("_lk_key")
        if self.order_by:
            return t.groupBy(k).agg(
                F.max_by(qcol(self.label), qcol(self.order_by)).alias("_lk_label")
            )
        return t.groupBy(k).agg(F.max(qcol(self.label)).alias("_lk_label"))


def decode_column(
    df: DataFrame,
    column: str,
    lookup: Lookup,
    out_name: str | None = None,
    match_as_text: bool = False,
    only_when: Column | None = None,
) -> DataFrame:
    """Replace ``column`` by its decoded label, in place, under ``out_name`` (default: same).

    With ``match_as_text`` codes and keys are compared as text, for codes that arrive as text
    (saved responses); otherwise they compare in their own types. ``only_when`` limits
    decoding to the rows where it holds; other rows keep their code as text.
    """
    if lookup.label not in lookup.table.columns:
        return df
    pairs = lookup.join_side(match_as_text)
    code = qcol(column)
    cond = code.cast("string") == F.col("_lk_key") if match_as_text else code == F.col("_lk_key")
    if only_when is not None:
        cond = cond & only_when
    joined = df.join(pairs, cond, "left")
    decoded = F.when(F.col("_lk_hit"), F.col("_lk_label")).otherwise(code.cast("string"))
    name = out_name or column
    cols: list[Column] = []
    for c in df.columns:
        if c == column:
            cols.append(decoded.alias(name))
        else:
            cols.append(qcol(c))
    return joined.select(*cols)


def decode_lookups(
    df: DataFrame,
    fields: Sequence[tuple[str, Lookup]],
    skip_key_columns: Sequence[str] = ("ParticipantID",),
) -> DataFrame:
    """Decode several coded fields, each through its own list.

    Fields whose list is keyed by a column in ``skip_key_columns`` are left as they are
    (participant ids are lookups into the participant register, not labels). Fields absent
    from ``df`` are ignored.
    """
    for column, lookup in fields:
        if column not in df.columns or lookup.key in skip_key_columns:
            continue
        df = decode_column(df, column, lookup)
    return df


def filter_lookup_label(
    df: DataFrame,
    column: str,
    lookup: Lookup,
    labels: Sequence[str],
) -> DataFrame:
    """Keep rows whose code's label is one of ``labels``, before any decoding.

    A semi-join against the list rows carrying those labels; codes the list lacks can never
    match.
    """
    wanted = lookup.pairs().where(F.col("_lk_label").isin(list(labels))).select("_lk_key")
    return df.join(wanted, qcol(column) == F.col("_lk_key"), "left_semi")
