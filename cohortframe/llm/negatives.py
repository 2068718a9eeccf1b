"""Hard negatives: for an anchor and a positive, the rows of other labels that are nearly as near.

Nearness is the inner product of whole-number vectors, found by Fagin's threshold algorithm. The
rows are dealt into blocks, and every block keeps one sorted list of its rows for each dimension.
An anchor reads all lists together, each from the end that its component's sign favours, and scores
every row it meets. A row not met yet can score no more than the values just read allow. Once this
threshold is below the last score that every answer still needs, no other row can matter.

Where vectors have little structure the threshold falls slowly, and most of a block is scored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortframe.llm.tables import stored


@dataclass(frozen=True)
class MiningPlan:
    """An anchor has ``positives`` of its own label; each gets ``negatives`` that score between
    ``lowest`` and ``highest`` percent of the positive's score. Components are multiplied by
    ``scale`` and rounded down."""

    positives: int = 5
    negatives: int = 3
    lowest: int = 50
    highest: int = 95
    scale: int = 256
    block_rows: int = 8192


#: Scores from the first to the second number, both included; None is no limit.
ScoreRange = tuple[int | None, int | None]


class SortedLists:
    """Rows in order of id, and one list of them for each dimension, by rising value."""

    FIRST_STEP = 64

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.by_id, self.ids = by_id, ids[by_id]
        largest = int(np.abs(vectors).max(initial=0))
        # Sums below 2 ** 53 are exact in floating point, which multiplies much faster.
        self.vectors = vectors[by_id].astype(np.float64 if largest**2 * vectors.shape[1] < 1 << 53 else np.int64)
        self.rows = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.rows, 0)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, ranges: list[ScoreRange], most: int) -> list[list[tuple[int, int]]]:
        """For each range the ``most`` highest (id, score) of allowed rows in it; smaller ids first."""
        n, anchor = len(self.ids), anchor.astype(self.vectors.dtype)
        low, high = (np.array([s if s is not None else limit for s in side], float)[:, None]
                     for side, limit in zip(zip(*ranges), (-np.inf, np.inf)))
        scores, met = np.zeros(n, anchor.dtype), np.zeros(n, bool)
        from_top, depth, step = anchor >= 0, 0, self.FIRST_STEP
        while depth < n:
            end = min(n, depth + step)
            new = np.zeros(n, bool)
            new[self.rows[n - end : n - depth, from_top]] = True
            new[self.rows[depth:end, ~from_top]] = True
            fresh = np.flatnonzero(new & ~met)
            scores[fresh] = self.vectors[fresh] @ anchor
            met |= new
            threshold = anchor @ np.where(from_top, self.values[n - end], self.values[end - 1])
            above = met & allowed & (scores > threshold)
            enough = np.count_nonzero(above & (scores >= low) & (scores <= high), axis=1) >= most
            if np.all(enough | (threshold < low[:, 0])):
                break
            depth, step = end, step * 2
        rows = np.flatnonzero(met & allowed)
        rows = rows[np.argsort(-scores[rows], kind="stable")]
        inside = (scores[rows] >= low) & (scores[rows] <= high)
        return [[(int(self.ids[r]), int(scores[r])) for r in rows[np.flatnonzero(i)[:most]]] for i in inside]


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """The vectors, all of one length, as rows; vectors without components get a zero."""
    flat = vectors.combine_chunks().flatten().to_numpy()
    return flat.reshape(len(vectors), -1) if len(flat) else np.zeros((len(vectors), 1), np.int64)


def _search(anchors: DataFrame, rows: DataFrame, most: int, same_label: bool, to_range: Callable[[int | None], ScoreRange], block_rows: int) -> DataFrame:
    """``anchor_id``, ``asked``, ``asked_score``, ``found`` and ``found_score``: the best rows for
    everything that an anchor asks. Every block of anchors meets every block of rows in one task."""
    parts, blocks = (max(1, -(-df.count() // block_rows)) for df in (anchors, rows))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if left.num_rows and right.num_rows:
            lists = SortedLists(right["row_id"].to_numpy(), _matrix(right["row_vector"]))
            labels = right["row_label"].to_numpy()[lists.by_id]
            for anchor, label, vector, asked in zip(left["id"].to_pylist(), left["label"].to_pylist(), _matrix(left["vector"]), left["asked"].to_pylist()):
                allowed = (labels == label) & (lists.ids != anchor) if same_label else labels != label
                answers = lists.best(vector, allowed, [to_range(a["score"]) for a in asked], most)
                out += [(anchor, a["id"], a["score"], found, score) for a, answer in zip(asked, answers) for found, score in answer]
        names = ["anchor_id", "asked", "asked_score", "found", "found_score"]
        return pa.table({name: pa.array([row[i] for row in out], pa.int64()) for i, name in enumerate(names)})

    keys = ["dimensions", "part", "block"]
    dimensions = F.size("vector").alias("dimensions")
    left = anchors.select("*", dimensions, own(parts).alias("part"), every(blocks).alias("block"))
    right = rows.select(*[F.col(c).alias(f"row_{c}") for c in ("id", "label", "vector")], dimensions, every(parts).alias("part"), own(blocks).alias("block"))
    met = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        meet, "anchor_id long, asked long, asked_score long, found long, found_score long")
    order = Window.partitionBy("anchor_id", "asked").orderBy(F.col("found_score").desc(), "found")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, plan: MiningPlan = MiningPlan(), vector: str = "embedding") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and the vector; ``is_anchor`` is a condition on these.
    Higher scores come first, smaller ids first on equal scores. Rows take no part if their id,
    label or vector is null, or a component is null or not finite. Rows with the same id count as
    one, the first by label and vector. Only vectors of the same length are compared. Scores are
    exact while they fit 64 bits. Other columns are not read.
    """
    x = F.col(vector)
    whole = F.forall(x, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    scaled = F.transform(x, lambda c: F.floor(plan.scale * c.cast("double")))
    read = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & whole).select(
        F.col("vec_id").cast("long").alias("id"), F.struct(F.col("label").cast("long").alias("label"), scaled.alias("vector"), is_anchor.alias("anchor")).alias("row"))
    rows = stored(read.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "scaled-vectors")
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    nothing = F.array(F.struct(F.lit(None).cast("long").alias("id"), F.lit(None).cast("long").alias("score")))
    positives = stored(_search(anchors.withColumn("asked", nothing), rows, plan.positives, True, lambda _: (None, None), plan.block_rows), "positives")
    asked = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("found").alias("id"), F.col("found_score").alias("score"))).alias("asked"))
    between = lambda score: (-(-plan.lowest * score // 100), plan.highest * score // 100)
    negatives = _search(anchors.join(asked, "id"), rows, plan.negatives, False, between, plan.block_rows)
    return negatives.select("anchor_id", F.col("asked").alias("positive_id"), "rank", F.col("found").alias("negative_id"),
                            F.col("asked_score").alias("positive_score"), F.col("found_score").alias("negative_score"))
