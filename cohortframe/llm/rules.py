"""Quality rules: does a document look like running text of a language?

Two histograms of every document, one of character classes and one of very common words, are
compared with those of ordinary text by the Jensen-Shannon distance (0: equal, 1: nothing in
common). Counted repetition rules come first. Everything happens inside the row, in built-in
column functions, so the table is read once and never shuffled.

A document fails the comparison only when it is long enough for its histograms to mean
something, and when no language's reference is near. Documents without a language, or marked with
one that has no reference, are not compared. A table without a language column is taken to hold
the languages below.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.llm.tables import WHITE_SPACE, words_of

SYMBOLS = "#*$%&|<>"
DIGITS = "0123456789"
PUNCTUATION = ".,;:!?'\"()-/"
UPPER_CASE = "".join(chr(c) for c in range(0x250) if chr(c).isupper())

# Shares of characters in ordinary prose: upper case, digits, white space, punctuation, symbols;
# the remainder is other letters.
CHARACTER_SHARES = [0.03, 0.01, 0.16, 0.03, 0.001]

# Very common words of each language with their approximate shares of all words.
COMMON_WORDS = {
    "en": {"the": 0.06, "of": 0.03, "and": 0.03, "to": 0.026, "in": 0.02, "is": 0.01, "that": 0.01, "for": 0.01},
    "de": {"der": 0.035, "die": 0.035, "und": 0.03, "in": 0.02, "den": 0.014, "von": 0.012, "zu": 0.012, "das": 0.012},
    "fr": {"de": 0.05, "la": 0.03, "le": 0.025, "et": 0.025, "les": 0.02, "des": 0.018, "en": 0.015, "un": 0.013},
    "es": {"de": 0.06, "la": 0.04, "que": 0.03, "el": 0.03, "en": 0.027, "y": 0.026, "los": 0.017, "del": 0.012},
}


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules. ``max_distance`` holds for the mean of the two distances.

    Prose stays below 0.2, all-capital text, tables and text with decorated words above 0.23.
    """

    min_words: int = 50
    max_repeated_share: float = 0.5
    max_distance: float = 0.215
    min_compared_words: int = 100


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the array holds twice or more.

    Windows are compared by a 64-bit hash. Only arrays with a repeated window are sorted.
    """
    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            same = lambda x, j: x["h"].eqNullSafe(F.get(s, j)["h"])
            return F.array_sort(F.transform(
                F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))

        def width(p: Column) -> Column:
            return F.aggregate(
                F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))),
                F.lit(0), lambda a, x: a + x)

        return _let(placed, lambda s: _let(starts(s), width))

    windows = F.when(F.size(words) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )).otherwise(F.array().cast("array<bigint>"))
    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0)).cast("long")


def repeated_lines(text: Column) -> Column:
    """How many lines with at least one word equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def jensen_shannon_distance(shares: Column, reference: list[float]) -> Column:
    """Distance of two distributions, 0 to 1. Both get a last bin with what is left to 1."""
    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    found = F.concat(shares, F.array(F.greatest(F.lit(0.0), 1 - total(shares))))
    expected = F.array(*map(F.lit, [*reference, 1 - sum(reference)]))
    return F.sqrt(F.greatest(F.lit(0.0), total(F.zip_with(found, expected, lambda p, q: part(p, q) + part(q, p))) / 2))


def apply_quality_rules(docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` with a column ``quality`` that holds every measure and the verdict ``kept``.

    A null or empty text has no words and fails the minimum. Repeated rows get the same verdict
    each; no row is dropped and no other column is read or changed, but a column already named
    ``quality`` is replaced.
    """
    classes = {"U": UPPER_CASE, "0": DIGITS, " ": WHITE_SPACE, ".": PUNCTUATION, "#": SYMBOLS}
    coded = F.translate("_text", "".join(classes.values()), "".join(k * len(v) for k, v in classes.items()))
    vocabulary = sorted({w for words in COMMON_WORDS.values() for w in words})
    forms = sorted({f for w in vocabulary for f in (w, w.capitalize(), w.upper())})
    # Column names start with an underscore and leave the table again at the end.
    out = docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    out = out.withColumns({"_words": words_of(F.col("_text")), "_coded": coded})
    out = out.withColumns({
        "_n": F.size("_words").cast("long"),
        "_length": F.length("_coded").cast("long"),
        "_class": F.array(*[F.length("_coded") - F.length(F.replace("_coded", F.lit(k), F.lit(""))) for k in classes]),
        "_common": F.transform(F.filter("_words", lambda w: w.isin(forms)), F.lower),
        "_repeated": repeated_words(F.col("_words")),
        "_lines": repeated_lines(F.col("_text")),
    })
    out = out.withColumn("_counts", F.array(*[F.size(F.filter("_common", F.lit(w).eqNullSafe)) for w in vocabulary]))
    length, n = F.greatest(F.col("_length"), F.lit(1)), F.greatest(F.col("_n"), F.lit(1))
    characters = F.transform("_class", lambda x: x / length)
    distances = []
    for words in COMMON_WORDS.values():
        by_characters = jensen_shannon_distance(characters, CHARACTER_SHARES)
        by_words = jensen_shannon_distance(F.array(*[F.col("_counts")[vocabulary.index(w)] / n for w in words]), list(words.values()))
        distances.append(_let(F.struct(by_characters.alias("characters"), by_words.alias("words")), lambda d: F.struct(
            ((d["characters"] + d["words"]) / 2).alias("mean"), d["characters"].alias("characters"), d["words"].alias("words"))))
    out = out.withColumn("_nearest", F.array_min(F.array(*distances)))
    failed = (F.col("_n") < rules.min_words) | (F.col("_repeated") > rules.max_repeated_share * F.col("_n"))
    compared = F.coalesce(F.col(lang).isin(list(COMMON_WORDS)), F.lit(False)) if lang in docs.columns else F.lit(True)
    far = F.col("_nearest")["mean"] > rules.max_distance
    unlike = compared & far & (F.col("_n") >= rules.min_compared_words)
    return out.select(*[docs[c] for c in docs.columns if c != "quality"], F.struct(
        F.col("_n").alias("n_words"),
        (F.col("_length") - F.col("_class")[2]).alias("word_chars"),
        F.col("_class")[4].cast("long").alias("n_symbols"),
        F.col("_lines").alias("n_dup_lines"),
        F.col("_repeated").alias("n_repeat_words"),
        F.col("_nearest")["characters"].alias("character_distance"),
        F.col("_nearest")["words"].alias("word_distance"),
        failed.alias("base_failed"),
        (~failed & ~unlike).alias("kept"),
    ).alias("quality"))


def keep_good(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns whatever their names."""
    read = docs.select(F.struct(*docs.columns).alias("row"), "text", *(["lang"] if "lang" in docs.columns else []))
    # The optimizer moves a plain filter below the steps that compute the verdict and repeats them
    # there. A filter that also needs a running number stays above them.
    checked = apply_quality_rules(read, rules).withColumn("_row", F.monotonically_increasing_id())
    return checked.where("quality.kept AND _row >= 0").select("row.*")
