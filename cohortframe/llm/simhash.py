"""SimHash near-dedup: documents whose fingerprints differ in a few bits form one group.

A fingerprint has a bit set where more than half of the hashes of the document's shingles have
it. Pairs of near fingerprints are found by joining a binary trie with itself: pairs of nodes
descend together, differing bits add up, and a pair that has more than the allowed number ends.

The trie is dealt out as many small ones. Two fingerprints that differ in at most k bits agree on
one of any k + 1 segments whole, and on one of k + 1 parts of the remaining bits. Those that agree
on such a choice of bits make one small trie, so no pair is missed and none needs the whole
table. A trie that is still too large is dealt out again by a part of its remaining bits. Only distinct fingerprints take part, and each small trie returns groups, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.llm.tables import stored
from cohortframe.operators.graph import connected_components

HASHES_AT_ONCE = 1 << 16
MOST_MEMBERS = 1 << 20


def fingerprint(data: bytes, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of a UTF-8 text; 0 without words."""
    words = data.lower().split()  # bytes: only A-Z change, and only ASCII white space divides
    if not words:
        return 0
    total, counts = max(1, len(words) - shingle_words + 1), np.zeros(64, np.int64)
    for at in range(0, total, HASHES_AT_ONCE):
        part = words[at : at + HASHES_AT_ONCE + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def near_pairs(values: np.ndarray, starts: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of near values within each group.

    ``values`` are unsigned, sorted and distinct in each group; group g is ``starts[g]:starts[g + 1]``.
    A trie node is a range of a group, since values with a common prefix stand together.
    """
    a0 = b0 = starts[:-1]
    a1 = b1 = starts[1:]
    found = []
    errors = np.zeros(len(a0), np.int64)
    for bit in range(63, -1, -1):
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        am, bm, same = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0]), a0 == b0
        apart = ~same
        children = [
            (a0, am, b0, bm, errors), (am, a1, bm, b1, errors), (a0, am, bm, b1, errors + 1),
            (am[apart], a1[apart], b0[apart], bm[apart], errors[apart] + 1),
        ]
        a0, a1, b0, b1, errors = (np.concatenate(x) for x in zip(*children))
        alive = (a1 > a0) & (b1 > b0) & (errors <= max_bits) & ((a0 != b0) | (a1 - a0 > 1))
        leaves = alive & (a1 - a0 == 1) & (b1 - b0 == 1)
        i, j = a0[leaves], b0[leaves]  # the bits below are compared at once
        near = np.bitwise_count(values[i] ^ values[j]) <= max_bits
        found.append((i[near], j[near]))
        a0, a1, b0, b1, errors = (x[alive & ~leaves] for x in (a0, a1, b0, b1, errors))
        if not len(a0):
            break
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (a0, b0)


def smallest_linked(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n positions the first one that links ``i``-``j`` reach."""
    label = np.arange(n)
    while len(i):
        low = np.minimum(label[i], label[j])
        before = label.copy()
        for x in (i, j, before[i], before[j]):
            np.minimum.at(label, x, low)
        label = label[label]
        if (label == before).all():
            break
    return label


def finer_masks(mask: int, max_bits: int) -> list[int]:
    """``mask`` with each part of the bits it lacks; near values that agree on it agree on one of these."""
    free = [b for b in range(64) if not mask >> b & 1]
    return [mask | sum(1 << b for b in part.tolist()) for part in np.array_split(free, max_bits + 1)]


def deal_tries(fingerprints: DataFrame, max_bits: int, most_members: int) -> DataFrame:
    """``members``: groups of fingerprints that agree on some bits, near pairs always in one of them.

    No group has more than ``most_members``, which must be at least ``2 ** max_bits``.
    """
    def signed(mask: int) -> int:
        return mask - (1 << 64) if mask >> 63 else mask

    def keyed(rows: DataFrame, choices: Column) -> DataFrame:
        return rows.select("fingerprint", F.explode(choices).alias("mask")).withColumn(
            "shared", F.col("fingerprint").bitwiseAND(F.col("mask")))

    masks = [m for whole in finer_masks(0, max_bits) for m in finer_masks(whole, max_bits)]
    rows, tries = keyed(fingerprints, F.array(*[F.lit(signed(m)) for m in masks])), []
    while True:
        large = stored(rows.groupBy("mask", "shared").count().where(F.col("count") > most_members).drop("count"), "large-tries")
        last = large.isEmpty()
        small = rows if last else rows.join(large, ["mask", "shared"], "left_anti")
        tries.append(small.groupBy("mask", "shared").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1))
        if last:
            return reduce(DataFrame.unionByName, tries).select("members")
        finer = {m: finer_masks(m, max_bits) for m in masks}
        choices = F.create_map(*[x for m, parts in finer.items() for x in (F.lit(signed(m)), F.array(*[F.lit(signed(p)) for p in parts]))])
        rows = keyed(rows.join(large, ["mask", "shared"], "left_semi"), choices[F.col("mask")]).distinct()
        masks = sorted({p for parts in finer.values() for p in parts})


def link_fingerprints(fingerprints: DataFrame, max_bits: int, most_members: int = MOST_MEMBERS) -> DataFrame:
    """``fingerprint``, ``component`` for those with a near one; ``fingerprints`` are distinct."""
    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            starts = np.concatenate([[0], np.cumsum(members.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
            values = members.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            group = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            values = values[np.lexsort((values, group))]
            label = smallest_linked(len(values), *near_pairs(values, starts, max_bits))
            linked = np.bincount(label, minlength=len(values))[label] > 1
            yield pa.record_batch({"node": values[linked].view(np.int64), "key": values[label[linked]].view(np.int64)})

    links = deal_tries(fingerprints, max_bits, most_members).mapInArrow(traverse, "node long, key long")
    return connected_components(links).withColumnRenamed("node", "fingerprint")


def group_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, text: str = "text") -> DataFrame:
    """``doc_id``, ``text_key`` (hash of the text), ``fingerprint`` (long), ``component_id`` for every row.

    ``component_id`` is the smallest ``doc_id`` that links reach. Documents without words, null
    texts included, have fingerprint 0 and are linked like any other. Repeated rows get equal
    results.
    """
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x.as_py() or b"", shingle_words) for x in batch.column(1)]
            yield pa.record_batch({"doc_id": batch.column(0), "text_key": batch.column(2), "fingerprint": pa.array(prints, pa.int64())})

    read = docs.select(F.col("doc_id").cast("long"), F.col(text).cast("binary").alias("data"), F.xxhash64(text).alias("text_key"))
    prints = stored(read.mapInArrow(marked, "doc_id long, text_key long, fingerprint long"), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = distinct.join(link_fingerprints(distinct, max_bits), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    first = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = stored(groups.join(first, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return prints.join(members, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id")
