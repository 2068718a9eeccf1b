"""Packing documents into training sequences of several lengths.

Documents become token ids and are routed to tiers, one for each context size. A document longer
than the longest window fills as many of those as it can; what is left, like any shorter document,
goes to the smallest tier that holds it. Each tier fills its own windows, the longest first: a
window starts with a document of its tier, and its gap is filled from shorter tiers, with a cut
document at the end where none fits. So windows are full, and most documents stay whole.

Windows are dealt to training steps of equal tokens and a like mix of lengths. Short windows are
first bundled to the length of the longest; the bundles of many steps are then dealt out in turn,
one length after the other. Each task packs the documents that it reads: nothing is shuffled, only
a task's last window can need padding, and only its last step can be smaller.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIERS = (2048, 1024, 512, 256)
STEP_BUNDLES = 16  # windows of the longest length, or as many tokens in shorter ones, in a step
STEPS_AT_ONCE = 64
END_ID = 1
WINDOWS_AT_ONCE = 1000
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "context int, step long")
# How the byte-level vocabulary divides a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Texts to little-endian 32-bit ids of a byte-level vocabulary given as ranks.

    A space that touches a character other than white space always starts a new piece, so a text
    can be encoded word by word, and words seen before are looked up.
    """

    MOST_BYTES = 64_000_000  # of words and ids that are kept
    SPECIAL, SPECIAL_ID = "<|endoftext|>", 50256
    INNER_SPACE = re.compile(r"\s (?:\s|$)")

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}
        self.held = 0

    def whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if self.SPECIAL in text:
            return np.array([self.SPECIAL_ID], "<u4").tobytes().join(map(self.encode, text.split(self.SPECIAL)))
        if self.INNER_SPACE.search(text):
            return self.whole(text)
        first, *words = text.split(" ")
        known = self.known
        for word in {*words}.difference(known):
            known[word] = self.whole(" " + word)
            self.held += len(word) + len(known[word])
        out = self.whole(first) + b"".join(map(known.__getitem__, words))
        if self.held > self.MOST_BYTES:
            known.clear()
            self.held = 0
        return out


class Packer:
    """Pieces (document, ids, start, doc_tokens) in, full windows out."""

    def __init__(self, tiers: tuple[int, ...]):
        self.tiers = sorted(tiers, reverse=True)
        self.waiting: dict[int, list] = {t: [] for t in self.tiers}

    def route(self, piece: tuple) -> None:
        size = len(piece[1]) // 4
        self.waiting[min(t for t in self.tiers if t >= size)].append(piece)

    def add(self, doc_id, ids: bytes) -> Iterator[tuple[int, list]]:
        top, n = self.tiers[0], len(ids) // 4
        whole = n - n % top
        for at in range(0, whole, top):
            yield top, [(doc_id, ids[4 * at : 4 * (at + top)], at, n)]
        if n > whole:
            self.route((doc_id, ids[4 * whole :], whole, n))

    def fill(self, last: bool = False) -> Iterator[tuple[int, list]]:
        """Windows that the waiting pieces fill; with ``last``, one more with what is left."""
        for context in self.tiers:
            own = self.waiting[context]
            while own:
                window, gap = [], context
                while gap and (tier := self.source(context, gap)):
                    doc_id, ids, start, n = self.waiting[tier].pop()
                    if len(ids) > 4 * gap:
                        self.route((doc_id, ids[4 * gap :], start + gap, n))
                        ids = ids[: 4 * gap]
                    window.append((doc_id, ids, start, n))
                    gap -= len(ids) // 4
                if gap and (not last or context != self.tiers[-1]):
                    # Nothing shorter is left. The pieces wait, or go to shorter windows at the end.
                    if not last:
                        own.extend(window)
                        return
                    self.shorten(window)
                    break
                yield context, window

    def source(self, context: int, gap: int) -> int | None:
        """The tier whose next piece goes into a gap: the longest that fits, else one to be cut."""
        tiers = [t for t in self.tiers if t <= context and self.waiting[t]]
        if gap == context:
            return context
        return next((t for t in tiers if len(self.waiting[t][-1][1]) <= 4 * gap), tiers[-1] if tiers else None)

    def shorten(self, window: list) -> None:
        """Cuts the pieces of an unfinished window so that the next shorter tiers take them."""
        limit = self.tiers[-1]
        for doc_id, ids, start, n in window:
            while ids:
                size = next((t for t in self.tiers if 4 * t <= len(ids) and t < self.tiers[0]), len(ids) // 4)
                self.waiting[size if size in self.tiers else limit].append((doc_id, ids[: 4 * size], start, n))
                ids, start = ids[4 * size :], start + size


class StepDealer:
    """Windows in, the same windows with the number of their training step out."""

    def __init__(self, tiers: tuple[int, ...]):
        self.top = max(tiers)
        self.open: dict[int, list] = {t: [] for t in sorted(tiers)}
        self.bundles: list[tuple[int, list]] = []
        self.steps = 0

    def add(self, context: int, window: list) -> Iterator[tuple[int, int, list]]:
        bundle = self.open[context]
        bundle.append(window)
        if len(bundle) == self.top // context:
            self.bundles.append((context, bundle))
            self.open[context] = []
            if len(self.bundles) == STEPS_AT_ONCE * STEP_BUNDLES:
                yield from self.deal()

    def deal(self) -> Iterator[tuple[int, int, list]]:
        """Gives the whole steps among the waiting bundles; what is left over waits on."""
        steps = len(self.bundles) // STEP_BUNDLES
        dealt, self.bundles = self.bundles[: steps * STEP_BUNDLES], self.bundles[steps * STEP_BUNDLES :]
        for i, (context, bundle) in enumerate(sorted(dealt, key=lambda b: b[0])):
            for window in bundle:
                yield self.steps + i % steps, context, window
        self.steps += steps

    def finish(self) -> Iterator[tuple[int, int, list]]:
        """All that waits; windows that fill no whole step make up the last one."""
        yield from self.deal()
        for context, bundle in [*self.bundles, *self.open.items()]:
            for window in bundle:
                yield self.steps, context, window


def pack_documents(
    docs: DataFrame, ranks_path: str | None = None, tiers: tuple[int, ...] = TIERS, text: str = "text"
) -> DataFrame:
    """One row per piece of a document in a sequence.

    ``ids`` are the piece's token ids as little-endian 32-bit numbers, ``start`` and ``offset`` its
    places in the document and in the sequence, ``doc_tokens`` the document's ids with the end id,
    ``context`` the length of the sequence's window and ``step`` its training step. A null text
    counts as empty and gives the end id alone. Repeated rows are packed each on its own account.
    Each of ``tiers`` must divide the longest. ``ranks_path`` is a vocabulary file on every machine,
    by default the one in TOKENIZER_DIR.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    end = np.array([END_ID], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, dealer = Encoder(path), Packer(tiers), StepDealer(tiers)
        first = TaskContext.get().partitionId() << 40  # tasks number their sequences and steps apart

        def windows() -> Iterator[tuple[int, list]]:
            for batch in batches:
                for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                    yield from packer.add(doc_id, encoder.encode(value.as_py() or "") + end)
                yield from packer.fill()
            yield from packer.fill(last=True)

        def dealt() -> Iterator[tuple[int, int, list]]:
            for context, window in windows():
                yield from dealer.add(context, window)
            yield from dealer.finish()

        schema = pa.schema([(n, {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[t]) for n, t in map(str.split, PIECES.split(", "))])
        numbered = enumerate(dealt(), first)
        while part := list(islice(numbered, WINDOWS_AT_ONCE)):
            rows = []
            for sequence, (step, context, window) in part:
                offset = 0
                for doc_id, ids, start, n in window:
                    rows.append((doc_id, start, len(ids) // 4, ids, n, sequence, offset, context, first + step))
                    offset += len(ids) // 4
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), text).mapInArrow(pack, PIECES)
