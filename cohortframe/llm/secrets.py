"""Secret scan: a trigram index finds the documents in which a rule can match.

Each rule's regular expression is turned into a Boolean query of trigrams that every match must
contain. Every batch of documents gets an inverted index from those trigrams to documents; the
query intersects and unites the postings, and the expression runs only over the candidates. A
rule without a mandatory trigram is tried on every document.

The index ignores case, as some rules do, which can only add candidates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants, _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SecretRule:
    """Matches count when the group ``measured`` (0: the whole match) has ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int = 0
    measured: int = 0
    ignore_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))


# Assigned credentials, access key ids and long hexadecimal strings; then formats that common
# services publish for their tokens, and private key files.
RULES = (
    SecretRule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, True),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]+", 24),
    SecretRule("repository", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("messenger", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)

Query = tuple | str | None  # ("and" | "or", part, ...), a trigram, or None where nothing is certain


def trigram_query(pattern: str) -> Query:
    """What every match of ``pattern`` contains, in lower case."""
    return _required(_parser.parse(pattern))


def _required(items) -> Query:
    parts, run = [], ""

    def close(run: str) -> None:
        parts.extend(run[i : i + 3].lower() for i in range(len(run) - 2) if run.isascii())

    for kind, value in items:
        if kind is _constants.LITERAL:
            run += chr(value)
            continue
        close(run)
        run = ""
        if kind is _constants.SUBPATTERN:
            parts.append(_required(value[3]))
        elif kind in (_constants.MAX_REPEAT, _constants.MIN_REPEAT) and value[0] > 0:
            parts.append(_required(value[2]))
        elif kind is _constants.BRANCH:
            choices = [_required(x) for x in value[1]]
            parts.append(None if None in choices else ("or", *choices))
    close(run)
    parts = [p for p in parts if p is not None]
    return ("and", *parts) if len(parts) > 1 else parts[0] if parts else None


def trigrams_of(query: Query) -> set[str]:
    if isinstance(query, tuple):
        return set().union(*map(trigrams_of, query[1:]))
    return {query} if query else set()


def candidates(query: Query, postings: dict[str, np.ndarray], n: int) -> np.ndarray:
    """The documents, of n, that satisfy ``query``."""
    if query is None:
        return np.arange(n)
    if isinstance(query, str):
        return postings[query]
    first, *rest = (candidates(q, postings, n) for q in query[1:])
    for more in rest:
        first = np.intersect1d(first, more, True) if query[0] == "and" else np.union1d(first, more)
    return first


class TrigramIndex:
    """Postings of chosen trigrams over batches of UTF-8 documents."""

    AT_ONCE = 1 << 20

    def __init__(self, trigrams: set[str]):
        self.trigrams = sorted(trigrams)
        self.number = np.zeros(1 << 24, np.uint8 if len(trigrams) < 256 else np.uint16)
        for i, t in enumerate(self.trigrams):
            self.number[int.from_bytes(t.encode(), "big")] = i + 1
        self.fold = np.arange(256, dtype=np.uint32)
        self.fold[65:91] += 32

    def postings(self, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        """Sorted documents for each trigram; document i is ``data[offsets[i]:offsets[i + 1]]``."""
        found = [[] for _ in range(len(self.trigrams) + 1)]
        for at in range(int(offsets[0]), int(offsets[-1]) - 2, self.AT_ONCE):
            b = self.fold[data[at : min(at + self.AT_ONCE + 2, int(offsets[-1]))]]
            number = self.number[b[:-2] << 16 | b[1:-1] << 8 | b[2:]]
            places = np.flatnonzero(number)
            docs = np.searchsorted(offsets, places + at, "right") - 1
            inside = places + at + 3 <= offsets[docs + 1]  # not across two documents
            kinds, docs = number[places][inside], docs[inside]
            for k in np.unique(kinds):
                found[k].append(docs[kinds == k])
        return {t: np.unique(np.concatenate([np.zeros(0, np.int64), *f])) for t, f in zip(self.trigrams, found[1:])}


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, text: str = "text") -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (start, kind, end, rank), for every row.

    Places count code points, ``end`` exclusive. Each rule takes its leftmost matches that do not
    overlap, and drops those that are too short. Secrets are ordered by start, then by the rules'
    order (``rank``). A null or empty text has none. Repeated rows get equal results.
    """
    queries = [trigram_query(r.pattern) for r in rules]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns, index = [r.compiled() for r in rules], TrigramIndex(set().union(*map(trigrams_of, queries)))
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
            postings = index.postings(data, offsets) if len(texts) else {t: np.zeros(0, np.int64) for t in index.trigrams}
            secrets: dict[int, list] = {}
            for rank, (rule, query, pattern) in enumerate(zip(rules, queries, patterns)):
                for i in candidates(query, postings, len(texts)).tolist():
                    for m in pattern.finditer(batch.column(1)[i].as_py() or ""):
                        if m.end(rule.measured) - m.start(rule.measured) >= rule.min_length:
                            secrets.setdefault(i, []).append({"start": m.start(), "kind": rule.kind, "end": m.end(), "rank": rank})
            rows = [sorted(secrets.get(i, ()), key=lambda s: (s["start"], s["rank"])) for i in range(len(texts))]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64()), ("rank", pa.int32())]))
            yield pa.record_batch({"doc_id": batch.column(0), "secrets": pa.array(rows, kind)})

    read = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return read.mapInArrow(scan, "doc_id long, secrets array<struct<start: long, kind: string, end: long, rank: int>>")
