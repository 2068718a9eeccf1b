"""Personal data in texts, found by expanding anchors.

One Aho-Corasick pass over a text finds the anchors of every kind of personal data: at-signs,
plus signs, digits, address schemes and words that announce an account number. From an anchor a
local parser walks back over the characters that may stand before it, reads the whole item
forwards and checks it, for example by its check digit. Text without anchors is passed over once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIGITS = "0123456789"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def digits_of(text: str) -> str:
    return "".join(c for c in text if c in DIGITS)


def is_network_address(text: str) -> bool:
    """Are all parts at most 255? Leading zeros don't count."""
    parts = [part.lstrip("0") for part in text.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def is_card_number(text: str) -> bool:
    """Are there 14 to 19 digits that pass the Luhn check?"""
    digits = [int(c) for c in digits_of(text[:64])]
    doubled = sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(digits[-1::-2]) + doubled) % 10 == 0


def is_phone_number(text: str) -> bool:
    return 10 <= len(digits_of(text)) <= 15


def is_bank_account(text: str) -> bool:
    """Does an international account number leave 1 when divided by 97?"""
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


@dataclass(frozen=True)
class PersonalData:
    """One kind of personal data.

    An item begins up to where only characters of ``before`` stand in front of an anchor, and
    must match ``pattern`` from there. The group ``item`` of the match (0: all of it) counts if it
    is ``valid``.
    """

    kind: str
    anchors: tuple[str, ...]
    pattern: str
    before: str = ""
    valid: Callable[[str], bool] | None = None
    item: int = 0


# Addresses count when they name a user; account numbers when a word announces them.
KINDS = (
    PersonalData("email", ("@",), r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", LETTERS + DIGITS + "._%+-"),
    PersonalData("ip", tuple("." + d for d in DIGITS), r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", DIGITS, is_network_address),
    PersonalData("card", tuple(DIGITS), r"[0-9](?:[\x20-]?[0-9])+", valid=is_card_number),
    PersonalData("phone", ("+",), r"\+[0-9][\x20().0-9-]+[0-9]", valid=is_phone_number),
    PersonalData("address", ("://",), r"[A-Za-z][A-Za-z0-9+.-]*://[^\s/@:]+(?::[^\s/@]*)?@[A-Za-z0-9.-]*[A-Za-z0-9]", LETTERS + DIGITS + "+.-"),
    PersonalData("bank_account", ("IBAN", "Iban", "iban"), r"(?i:iban):?\x20?([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
                 valid=is_bank_account, item=1),
    PersonalData("account", ("Account", "account", "Acct", "acct"), r"[Aa](?:ccount|cct\.?)(?:\x20(?:no\.?|number))?[:#]?\x20?#?([0-9]{6,17})(?![0-9])", item=1),
)


class AnchorScanner:
    """Finds the items of ``kinds`` in texts."""

    def __init__(self, kinds: tuple[PersonalData, ...] = KINDS):
        self.kinds = kinds
        self.patterns = [re.compile(k.pattern) for k in kinds]
        self.before = [frozenset(k.before) for k in kinds]
        self.anchors = ahocorasick.Automaton()
        for anchor in {a for k in kinds for a in k.anchors}:
            self.anchors.add_word(anchor, (len(anchor), [i for i, k in enumerate(kinds) if anchor in k.anchors]))
        self.anchors.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int]]:
        """(start, number of the kind, end) of every item, in this order.

        Within a kind, the leftmost match counts and the next begins after it; a match that is not
        valid is dropped but not read again.
        """
        found, free = [], [0] * len(self.kinds)
        for last, (length, numbers) in self.anchors.iter(text):
            for i in numbers:
                start = last + 1 - length
                if start < free[i]:
                    continue
                while start > free[i] and text[start - 1] in self.before[i]:
                    start -= 1
                match = self.patterns[i].match(text, start)
                if match:
                    free[i] = match.end()
                    kind = self.kinds[i]
                    if kind.valid is None or kind.valid(match[kind.item]):
                        found.append((match.start(kind.item), i, match.end(kind.item)))
        return sorted(found)


def find_personal_data(docs: DataFrame, kinds: tuple[PersonalData, ...] = KINDS, text: str = "text") -> DataFrame:
    """``doc_id`` and ``items``, an array of (start, kind, end), for every row of ``docs``.

    Places count code points, ``end`` exclusive. Items are ordered by start, then by the order of
    ``kinds``; items of different kinds may overlap. A null or empty text has none. Repeated rows
    get equal results, and other columns are neither read nor returned.
    """
    spans = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = AnchorScanner(kinds)
        for batch in batches:
            rows = [[{"start": s, "kind": kinds[i].kind, "end": e} for s, i, e in scanner.find(t.as_py() or "")] for t in batch.column(1)]
            yield pa.record_batch({"doc_id": batch.column(0), "items": pa.array(rows, spans)})

    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    return read.mapInArrow(scan, "doc_id long, items array<struct<start: long, kind: string, end: long>>")
