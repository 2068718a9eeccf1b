"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns a table, which ``run``
writes as Parquet before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortframe.llm.exact import group_copies
from cohortframe.llm.mixing import write_mix
from cohortframe.llm.packing import pack_documents
from cohortframe.llm.rules import keep_good
from cohortframe.llm.simhash import group_near_copies
from cohortframe.llm.tables import lower_ascii, read_table, stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return keep_good(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, the one with the largest id; repeated rows become one."""
    kept = group_copies(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_text"))
    same = docs["doc_id"].eqNullSafe(kept["kept_id"]) & (F.sha2(lower_ascii(docs["text"]), 256) == kept["kept_text"])
    left = docs.join(kept, same, "left_semi")
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return left
    rows = left.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), lower_ascii(F.col("text")).alias("same_text"))
    return rows.dropDuplicates(["id", "same_text"]).select("row.*")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Documents are told apart by id and text, so one that shares its id with a near copy stays. So do
    all documents of a group in which none has an id.
    """
    groups = group_near_copies(docs, shingle_words=3, max_bits=2)
    removed = groups.where("component_id IS NOT NULL AND (doc_id IS NULL OR doc_id > component_id)").select(
        F.col("doc_id").alias("removed_id"), F.col("text_key").alias("removed_text")).distinct()
    same = docs["doc_id"].eqNullSafe(removed["removed_id"]) & (F.xxhash64(docs["text"]) == removed["removed_text"])
    return docs.join(removed, same, "left_anti")


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in the proportions of the target weights, some of them twice or in part."""
    return write_mix(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences, with their token ids."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
