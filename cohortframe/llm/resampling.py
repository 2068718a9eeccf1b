"""Importance resampling: the documents whose word sequences are most typical of a target.

Every run of one to three words falls into one of a fixed number of buckets. A bucket's gain is
the logarithm of how much more often the target's texts fall into it than the documents do. A
document weighs as much as its runs gain in all. Random noise from the document's id is added, so
that the highest scores are a draw without replacement, in which a document's chance follows its
weight.

Texts are read in batches. The texts of a batch are joined with a separator between them, one
pass of a regular expression finds all words, and the places where texts begin tell which runs
would reach over two of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortframe.llm.tables import stored

# Words are runs of a-z, digits and characters beyond ASCII; no byte of the latter is below 0x80.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SEPARATOR = b"\n"


@dataclass(frozen=True)
class DrawPlan:
    """``percent`` of the documents with ``min_words`` or more are drawn."""

    buckets: int = 10_000
    percent: int = 5
    min_words: int = 20
    seed: int = 42


class WordRuns:
    """The runs of one to three words of some texts: their buckets, and the text each is in."""

    #: Words held at a time, and bytes of texts joined at a time (a longer text is joined alone).
    AT_ONCE = 1 << 17
    JOINED = 1 << 22

    def __init__(self, buckets: int):
        self.buckets = buckets

    def batches(self, texts: pa.Array) -> Iterator[tuple[int, int, list[bytes]]]:
        """``texts`` in short rows: first row, row after the last, and their bytes."""
        rows, first, size = [], 0, 0
        for i, text in enumerate(texts):
            data = (text.as_py() or "").encode()
            if rows and size + len(data) > self.JOINED:
                yield first, i, rows
                rows, first, size = [], i, 0
            rows.append(data)
            size += len(data)
        if rows:
            yield first, len(texts), rows

    def read(self, rows: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(words in a run, text, bucket) with the last two as arrays, for all runs of ``rows``."""
        starts = np.cumsum([0, *(len(r) + len(SEPARATOR) for r in rows[:-1])])
        found = WORD.finditer(SEPARATOR.join(rows).lower())
        words, places = [], np.zeros(0, np.int64)
        while more := [(m.group(), m.start()) for m in islice(found, self.AT_ONCE)]:
            # The last two words of the previous step stay, for the runs that begin with them.
            kept = len(words)
            words += [w for w, _ in more]
            places = np.concatenate([places, np.fromiter((p for _, p in more), np.int64, len(more))])
            texts = np.searchsorted(starts, places, "right") - 1
            spaced = [b" " + w for w in words]
            sums = list(map(crc32, words))
            for n in (1, 2, 3):
                new = max(0, kept - n + 1)
                inside = texts[new : len(sums)] == texts[new + n - 1 :]
                yield n, texts[new : len(sums)][inside], (np.array(sums[new:], np.int64) % self.buckets)[inside]
                sums = list(map(crc32, spaced[n:], sums))
            words, places = words[-2:], places[-2:]


def count_buckets(texts: DataFrame, buckets: int, text: str = "text") -> np.ndarray:
    """How many runs of all ``texts`` fall into each bucket. Each task counts its own first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, total = WordRuns(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, rows in runs.batches(batch.column(0)):
                for _, _, found in runs.read(rows):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": used, "n": total[used]})

    counts = np.zeros(buckets, np.int64)
    # One row for each bucket at most reaches the driver.
    for bucket, n in texts.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in ``target`` over that in ``source``."""
    buckets, t_all, s_all = len(target), float(target.sum()), float(source.sum())
    return np.array([floor(1000 * log((t + 1) * (s_all + buckets) / ((s + 1) * (t_all + buckets))))
                     for t, s in zip(target.astype(float).tolist(), source.astype(float).tolist())], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` (runs) and ``weight`` (their gains in all)."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = WordRuns(len(gains))
        for batch in batches:
            words, features, weight = np.zeros((3, batch.num_rows), np.int64)
            for first, end, rows in runs.batches(batch.column(1)):
                for n, texts, found in runs.read(rows):
                    counts = np.bincount(texts, minlength=end - first)
                    features[first:end] += counts
                    if n == 1:
                        words[first:end] += counts
                    weight[first:end] += np.bincount(texts, gains[found], end - first).astype(np.int64)
            yield pa.record_batch({"doc_id": batch.column(0), "n_words": words, "n_features": features, "weight": weight})

    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    return read.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def seeded_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that depends on the id and ``seed`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share)))


def draw_documents(docs: DataFrame, target: DataFrame, plan: DrawPlan = DrawPlan(), text: str = "text") -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for every row of ``docs``.

    ``rank`` is 1, 2, 3, ... for the drawn documents, highest score first and smaller ids first on
    equal scores; null for the others. Texts without words, null ones included, weigh 0 and are
    never drawn unless ``min_words`` is 0. Rows without an id come last among equal scores.
    Repeated rows each take part. An empty ``target`` makes every bucket that documents use often
    count against them. Other columns are neither read nor returned.
    """
    gains = bucket_gains(count_buckets(target, plan.buckets, text), count_buckets(docs, plan.buckets, text))
    score = (F.col("weight") + seeded_noise(F.col("doc_id"), plan.seed)).cast("long")
    scored = stored(weigh_documents(docs, gains, text).withColumns({"score": score, "eligible": F.col("n_words") >= plan.min_words}), "draw-scores")
    # Ranks over a table of any size: rows are dealt by ranges of the order, numbered within their
    # range, and moved up by the sizes of the ranges before it.
    order = [F.col("eligible").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    dealt = stored(scored.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "draw-ranges")
    sizes = dealt.groupBy("range").agg(F.count(F.lit(1)).alias("rows"), F.count_if("eligible").alias("eligible_rows"))
    before = F.coalesce(F.sum("rows").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    drawn = F.floor(F.sum("eligible_rows").over(Window.partitionBy(F.lit(0))) * plan.percent / 100)
    ranges = sizes.select("range", before.alias("before"), drawn.alias("drawn"))
    rank = F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return dealt.join(F.broadcast(ranges), "range").withColumn("rank", rank.cast("long")).select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("eligible") & (F.col("rank") <= F.col("drawn")), F.col("rank")).alias("rank"))
