"""Every operator applied to the stored text tables: functions of (spark, export folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortframe.llm.chat import expand_replies, read_conversations
from cohortframe.llm.exact import group_copies
from cohortframe.llm.mixing import mix_sources
from cohortframe.llm.packing import pack_documents
from cohortframe.llm.personal import find_personal_data
from cohortframe.llm.quality import score_quality
from cohortframe.llm.resampling import draw_documents
from cohortframe.llm.rules import apply_quality_rules
from cohortframe.llm.secrets import find_secrets
from cohortframe.llm.simhash import group_near_copies
from cohortframe.llm.tables import read_table
from cohortframe.llm.toxicity import score_toxicity


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measures and verdict of every document."""
    checked = apply_quality_rules(read_table(spark, folder, "documents").select("doc_id", "text", "lang"))
    q = F.col("quality")
    return checked.select("doc_id", *[q[c].alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance")])


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return group_copies(read_table(spark, folder, "documents").select("doc_id", "text"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document."""
    mix = mix_sources(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def conversation_digest(conversations: DataFrame) -> DataFrame:
    """A digest of what the formatted examples say about each conversation."""
    read = read_conversations(expand_replies(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("replies", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near copies."""
    groups = group_near_copies(read_table(spark, folder, "documents").select("doc_id", "text"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences, with checksums of their ids."""
    pieces = pack_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document: counts, and where they are."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(F.array_join(F.transform(base, place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("secrets", place), ",").alias("spans"))


def _fold(divisor: int) -> Column:
    """A fixed division of documents into folds, one of which is held out."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; one fold of three is never learned from."""
    labels = read_table(spark, folder, "labels").where(_fold(3) != 1).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(read_table(spark, folder, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document; one fold of four is never learned from."""
    labels = read_table(spark, folder, "labels").where(_fold(4) != 2).select("doc_id", F.col("toxic").alias("label"))
    scored = score_toxicity(read_table(spark, folder, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document: counts, and where they are."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    numbers = ("email", "ip", "card", "phone")
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    base = F.filter("items", lambda s: s["kind"].isin(*numbers))
    count = lambda kind: F.size(F.filter("items", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in numbers],
        F.sha2(F.array_join(F.transform(base, place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("items", place), ",").alias("spans"))


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A draw of the documents that are most like the benchmark's texts."""
    return draw_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
