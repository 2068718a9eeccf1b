"""Exact dedup: every distinct text gets one integer name, and one document of each name stays.

A normalised text is cut into blocks of fixed size. Sorted blocks get integer names, equal blocks
the same one. Then adjacent names are paired and each distinct pair is named in turn, which
halves a text at every level until one name is left. A name stands for its content itself and not
for a hash of it, so two different texts can never share one.

Names are given inside buckets that the content's hash selects, so no step needs a total order. A
few contents may fill a large part of the table: a sample finds them, at most
``1 / HOT_SHARE`` of them, 40 MB in all. They are named beforehand and joined by broadcast, and their rows are
spread out instead of meeting in one task. Which contents the sample finds changes no result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortframe.llm.tables import stored

BLOCK_BYTES = 4096
BUCKETS = 1 << 20
HOT_SHARE = 0.0001
SAMPLE_SHARE = 0.02


def _name(rows: DataFrame) -> DataFrame:
    """``rows`` with ``content`` replaced by ``name``: equal contents have equal names, others not."""
    sample = rows.select("content").sample(SAMPLE_SHARE, 7)
    counted = stored(sample.groupBy("content").count(), "blocks-sampled")
    total = counted.agg(F.sum("count")).first()[0] or 0
    hot = counted.where(F.col("count") > max(4, HOT_SHARE * total)).select(
        "content", (-F.row_number().over(Window.orderBy("content"))).cast("long").alias("hot_name"))
    marked = rows.join(F.broadcast(hot), "content", "left")
    known = F.col("hot_name").isNotNull()
    spread = marked.select(
        *[c for c in marked.columns if c != "content"],
        F.when(~known, F.col("content")).alias("content"),
        F.when(known, F.xxhash64("row_id", "position")).otherwise(F.xxhash64("content")).bitwiseAND(BUCKETS - 1).alias("bucket"))
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("content"))
    return spread.withColumn(
        "name", F.coalesce("hot_name", F.shiftleft("bucket", 43) + rank)).drop("content", "bucket", "hot_name")


def name_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, ``text_sha256`` and the identity (``level``, ``name``) of every row's text.

    Texts are compared after A-Z become lower case; a null text equals an empty one. Each input
    row gives one row, repeated rows too. ``row_id`` tells rows with the same ``doc_id`` apart.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    # Pure ASCII text takes the quick way to the same result.
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    folded = F.when(F.octet_length(value) == F.length(value), F.lower(value)).otherwise(F.translate(value, upper, lower))
    read = docs.select("doc_id", folded.cast("binary").alias("data"), F.monotonically_increasing_id().alias("row_id"))
    cut = F.transform(
        F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.octet_length("data") - 1) / BLOCK_BYTES).cast("int"))),
        lambda i: F.substring(F.col("data"), i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)))
    blocks = read.select("row_id", "doc_id", F.sha2("data", 256).alias("text_sha256"), cut.alias("blocks")).select(
        "row_id", "doc_id", "text_sha256", F.size("blocks").alias("n"), F.posexplode("blocks").alias("position", "content"))
    level, rows, done = 0, stored(_name(blocks), "blocks-named"), []
    while True:
        done.append(rows.where("n = 1").select("row_id", "doc_id", "text_sha256", F.lit(level).alias("level"), "name"))
        rest = rows.where("n > 1")
        if rest.isEmpty():
            break
        even = F.col("position") % 2 == 0
        pairs = rest.groupBy("row_id", F.floor(F.col("position") / 2).cast("int").alias("position")).agg(
            F.max("doc_id").alias("doc_id"), F.max("text_sha256").alias("text_sha256"),
            F.ceil(F.max("n") / 2).cast("int").alias("n"),
            F.struct(F.max(F.when(even, F.col("name"))).alias("left"), F.max(F.when(~even, F.col("name"))).alias("right")).alias("content"))
        level, rows = level + 1, stored(_name(pairs), "pairs-named")
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def group_copies(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` for every row.

    Of equal texts the row with the largest ``doc_id`` stays. When that id is repeated too, one of
    its rows stays.
    """
    named = stored(name_texts(docs, text), "texts-named")
    groups = stored(named.groupBy("level", "name").agg(
        F.max(F.struct("doc_id", "row_id")).alias("keep"), F.count(F.lit(1)).alias("group_size")), "text-groups")
    return named.join(groups, ["level", "name"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row_id") == F.col("keep.row_id")).alias("kept"), "text_sha256")
