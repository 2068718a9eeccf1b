"""Word search over stored documents: an index written once, and ranked answers from it."""

from __future__ import annotations

from math import log
from unicodedata import category

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortframe.sources.tables import StudyTables, scan_documents

# What separates words: everything but letters and digits of any script.
BETWEEN_WORDS = r"[^\p{L}\p{Nd}]+"


def store_word_index(tables: StudyTables, path: str, doc_type: str = "Pathology Report") -> None:
    """Index the words of all documents of ``doc_type`` in two tables under ``path``.

    ``words`` has one row per word and document, sorted by word, so that a search reads only the
    parts of files that can hold its words. ``documents`` has their titles and lengths.
    """
    docs = scan_documents(tables, [("doc_type", "eq", doc_type)]).select("doc_id", "title", F.coalesce("content", F.lit("")).alias("content"))
    words = F.transform(F.array_remove(F.split("content", BETWEEN_WORDS), ""), F.lower)
    read = docs.select("doc_id", "title", words.alias("words")).withColumn("length", F.size("words"))
    read.select("doc_id", "title", "length").write.parquet(f"{path}/documents")
    uses = read.select("doc_id", "length", F.explode("words").alias("word")).groupBy("word", "doc_id", "length").agg(F.count(F.lit(1)).alias("uses"))
    # The id is part of the order, so a very common word fills several files.
    uses.repartitionByRange("word", "doc_id").sortWithinPartitions("word", "doc_id").write.parquet(f"{path}/words")


def words_in(text: str) -> list[str]:
    """The distinct words of a search, split as the index splits texts."""
    in_word = lambda c: category(c).startswith("L") or category(c) == "Nd"
    return sorted({word.lower() for word in "".join(c if in_word(c) else " " for c in text).split()})


def search_documents(spark: SparkSession, path: str, words: str, k: int = 10) -> DataFrame:
    """``rank``, ``doc_id``, ``title`` and ``score`` of the ``k`` documents that best match ``words``.

    Scores follow Okapi BM25: rare words count more, and so do words used often in a short document.
    Documents without any of the words never appear.
    """
    asked = words_in(words)
    docs = spark.read.parquet(f"{path}/documents")
    total, mean = docs.agg(F.count(F.lit(1)), F.avg("length")).first()
    found = spark.read.parquet(f"{path}/words").where(F.col("word").isin(asked))
    holding = found.groupBy("word").count().collect()  # a row for each word asked for
    rarity = F.coalesce(*[F.when(F.col("word") == word, F.lit(log(1 + (total - n + 0.5) / (n + 0.5)))) for word, n in holding], F.lit(0.0))
    share = 2.2 * F.col("uses") / (F.col("uses") + 1.2 * (0.25 + 0.75 * F.col("length") / F.lit(mean)))
    order = [F.col("score").desc(), F.col("doc_id")]
    best = found.groupBy("doc_id").agg(F.sum(rarity * share).alias("score")).orderBy(*order).limit(k)
    return best.join(docs.select("doc_id", "title"), "doc_id").select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "doc_id", "title", "score")
