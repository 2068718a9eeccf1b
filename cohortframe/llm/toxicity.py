"""Toxicity from the nearest labelled examples.

Documents are compared by the cosine of their TF-IDF vectors over the words that toxic examples
use more than others. Document frequencies count every document. Examples with the same vector are
kept as one, with their numbers. These distinct vectors are held in a block-max index: they stand
in blocks, like next to like, each word knows its largest weight in every block, and a search
visits blocks by their highest possible cosine and stops when none can change the result. So the
neighbours are exact.

Neighbours vote with their cosine. A prior, the share of toxic examples without any such word,
has the weight ``PRIOR_WEIGHT``, so weak evidence stays near it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortframe.llm.labels import sample_labelled
from cohortframe.llm.tables import stored

TERM = re.compile(r"[^\W\d_]+")
BLOCK = 64
PRIOR_WEIGHT = 1.0


def terms_of(text: str) -> list[str]:
    """The words of a text in lower case."""
    return TERM.findall(text.lower())


class BlockMaxIndex:
    """Unit vectors (term -> weight), each standing for ``sizes`` examples, searched for the highest cosines."""

    def __init__(self, vectors: list[dict[int, float]], sizes: list[int]):
        self.sizes, self.blocks = sizes, -(-len(vectors) // BLOCK)
        self.postings: dict[int, dict[int, tuple[np.ndarray, np.ndarray]]] = {}
        self.highest: dict[int, np.ndarray] = {}
        lists: dict[int, dict[int, list]] = {}
        for i, vector in enumerate(vectors):
            for term, weight in vector.items():
                lists.setdefault(term, {}).setdefault(i // BLOCK, []).append((i % BLOCK, weight))
        for term, by_block in lists.items():
            self.postings[term] = {b: (np.array([p for p, _ in x]), np.array([w for _, w in x])) for b, x in by_block.items()}
            self.highest[term] = np.zeros(self.blocks)
            for b, x in by_block.items():
                self.highest[term][b] = max(w for _, w in x)

    def search(self, query: dict[int, float], k: int) -> list[tuple[float, int]]:
        """(cosine, vector) of the k nearest examples and all as near as the last, highest first."""
        terms = [t for t in query if t in self.postings]
        if not terms:
            return []
        bound = sum(query[t] * self.highest[t] for t in terms)
        best: list[tuple[float, int]] = []
        needed = 0.0  # the cosine of the k-th example so far
        for b in np.argsort(-bound, kind="stable").tolist():
            if bound[b] <= 0 or bound[b] < needed - 1e-9:
                break
            scores = np.zeros(BLOCK)
            for t in terms:
                if b in self.postings[t]:
                    places, weights = self.postings[t][b]
                    scores[places] += query[t] * weights
            found = np.flatnonzero(scores > max(0.0, needed - 1e-9))
            best = sorted(best + [(-round(float(scores[i]), 12), b * BLOCK + i) for i in found.tolist()])
            held = 0
            for place, (s, i) in enumerate(best):
                if held >= k and -s < needed:
                    best = best[:place]
                    break
                if held < k:
                    held += self.sizes[i]
                    needed = -s if held >= k else 0.0
        return [(-s, i) for s, i in best]


def unit_vector(terms: list[int], counts: list[int], idf: np.ndarray) -> dict[int, float]:
    weights = {t: (1 + math.log(c)) * idf[t] for t, c in zip(terms, counts)}
    length = math.sqrt(sum(w * w for w in weights.values()))
    return {t: w / length for t, w in weights.items()} if length else {}


class Examples:
    """Labelled examples (id, label, terms, counts), which vote on the label of other vectors."""

    def __init__(self, rows: list[tuple[int, int, list[int], list[int]]], idf: np.ndarray, neighbours: int):
        self.idf, self.neighbours = idf, neighbours
        silent = [label for _, label, terms, _ in rows if not terms]
        self.prior = (sum(silent) + 0.5) / (len(silent) + 1)
        alike: dict[tuple, list[tuple[int, int]]] = {}
        for doc_id, label, terms, counts in sorted(rows):
            if terms:
                alike.setdefault((tuple(terms), tuple(counts)), []).append((doc_id, label))
        self.vectors = sorted(alike)
        members = [alike[v] for v in self.vectors]
        self.labels = [dict(m) for m in members]
        self.toxic = [sum(label for _, label in m) for m in members]
        self.index = BlockMaxIndex([unit_vector(*v, idf) for v in self.vectors], [len(m) for m in members])
        self.known: dict[tuple, list[tuple[float, int]]] = {}

    def vote(self, doc_id: int | None, terms: list[int], counts: list[int]) -> tuple[float, list[int]]:
        """The score of a document and the nearest examples, itself excepted."""
        key = (tuple(terms), tuple(counts))
        if key not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            # One more, in case the document is an example itself.
            self.known[key] = self.index.search(unit_vector(terms, counts, self.idf), self.neighbours + 1)
        weight, toxic, evidence = PRIOR_WEIGHT, PRIOR_WEIGHT * self.prior, []
        for cosine, i in self.known[key]:
            own = self.labels[i].get(doc_id)
            weight += cosine * (len(self.labels[i]) - (own is not None))
            toxic += cosine * (self.toxic[i] - (own or 0))
            for example in self.labels[i]:
                if len(evidence) == self.neighbours:
                    break
                if example != doc_id:
                    evidence.append(example)
        return toxic / weight, evidence


def telling_terms(examples: DataFrame, least_association: float) -> list[str]:
    """Terms that toxic examples use more than others, by the log-likelihood ratio, strongest first.

    Equal texts count once, so that copies do not make their rare words look telling.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for value, label in zip(batch.column(0), batch.column(1).to_pylist()):
                seen[label].update({*terms_of(value.as_py())})
            for label, terms in seen.items():
                yield pa.record_batch({"term": pa.array(list(terms), pa.string()), "label": pa.array([label] * len(terms), pa.int32()),
                                       "n": pa.array(list(terms.values()), pa.int64())})

    examples = examples.select("text", "label").dropDuplicates()
    total = {r.label: r["count"] for r in examples.groupBy("label").count().collect()}
    if len(total) < 2:
        return []
    by_term = examples.mapInArrow(count, "term string, label int, n long").groupBy("term").agg(
        *[F.sum(F.when(F.col("label") == y, F.col("n")).otherwise(0)).alias(f"n{y}") for y in (0, 1)])
    seen, share = F.col("n0") + F.col("n1"), total[1] / (total[0] + total[1])
    part = lambda n, expected: F.when(n > 0, n * F.ln(n / expected)).otherwise(0.0)
    absent = [F.lit(total[y]) - F.col(f"n{y}") for y in (0, 1)]
    ratio = 2 * (part(F.col("n1"), seen * share) + part(F.col("n0"), seen * (1 - share))
                 + part(absent[1], (absent[0] + absent[1]) * share) + part(absent[0], (absent[0] + absent[1]) * (1 - share)))
    strong = by_term.where(F.col("n1") > seen * share).select("term", ratio.alias("ratio")).where(F.col("ratio") >= least_association)
    return [r.term for r in sorted(strong.collect(), key=lambda r: (-r.ratio, r.term))]  # bounded by the number of examples


def score_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 4_000, least_association: float = 15.0, neighbours: int = 31
) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``evidence`` (ids of the nearest examples) for every row.

    ``labels`` holds (doc_id, label 0 or 1); at most ``max_examples`` of them serve as examples, so the
    index has the same size for any table. ``least_association`` suits samples of about this size. A
    document is never its own example. One without telling terms, null and empty texts included, has
    no evidence and gets the prior. Without both labels among the examples there are no terms.
    """
    read = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    examples = sample_labelled(read, labels.withColumn("label", F.col("label").cast("int")), max_examples)
    number = {t: i for i, t in enumerate(telling_terms(examples, least_association))}

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Counter(filter(number.__contains__, terms_of(t.as_py()))) for t in batch.column(1)]
            found = [sorted((number[t], n) for t, n in c.items()) for c in found]
            yield pa.record_batch({"doc_id": batch.column(0), "terms": pa.array([[t for t, _ in f] for f in found], pa.list_(pa.int32())),
                                   "counts": pa.array([[n for _, n in f] for f in found], pa.list_(pa.int32()))})

    vectors = stored(read.mapInArrow(weigh, "doc_id long, terms array<int>, counts array<int>"), "term-counts")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(len(number) + 1, np.int64)  # the last one counts all documents
        for batch in batches:
            holding[:-1] += np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(number))
            holding[-1] += batch.num_rows
        yield pa.record_batch({"term": np.arange(len(holding)), "n": holding})

    counted = vectors.select("terms").mapInArrow(tally, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    holding = dict(counted.collect())  # one row for each telling term
    idf = np.array([math.log((1 + holding[len(number)]) / (1 + holding[i])) + 1 for i in range(len(number))])
    known = sample_labelled(vectors, labels.withColumn("label", F.col("label").cast("int")), max_examples).select("doc_id", "label", "terms", "counts")
    examples = Examples([tuple(r) for r in known.collect()], idf, neighbours)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [examples.vote(*row) for row in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.record_batch({"doc_id": batch.column(0), "score": pa.array([v[0] for v in votes], pa.float64()),
                                   "evidence": pa.array([v[1] for v in votes], pa.list_(pa.int64()))})

    return vectors.mapInArrow(vote, "doc_id long, score double, evidence array<long>")
