"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_labelled(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``docs`` with their ``label``, for at most ``most`` labelled documents in hashed order.

    Only ids are ranked, so the texts of other documents are never moved. Rows of ``labels``
    without an id or a label teach nothing.
    """
    chosen = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").dropDuplicates(["doc_id"]).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.join(F.broadcast(chosen.select("doc_id", "label")), "doc_id")
