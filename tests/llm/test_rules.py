import math
import random
import re
from collections import Counter

import pytest

from cohortframe.llm.rules import CHARACTER_SHARES, COMMON_WORDS, PUNCTUATION, SYMBOLS, UPPER_CASE, QualityRules, apply_quality_rules, keep_good

RULES = QualityRules()


def distance(found, reference):
    found, reference = [*found, max(0.0, 1 - sum(found))], [*reference, 1 - sum(reference)]
    total = 0.0
    for p, q in zip(found, reference):
        total += sum(x * math.log2(x / ((p + q) / 2)) for x in (p, q) if x > 0)
    return math.sqrt(max(0.0, total / 2))


def slow_measures(text, lang):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    classes = [sum(c in chars for c in text) / max(1, len(text)) for chars in (UPPER_CASE, "0123456789", " \t\n\x0b\f\r", PUNCTUATION, SYMBOLS)]
    common = Counter(w.lower() for w in words if w in (w.lower(), w.lower().capitalize(), w.upper()))
    nearest = min(
        (distance(classes, CHARACTER_SHARES) + distance([common[w] / max(1, len(words)) for w in shares], list(shares.values()))) / 2
        for shares in COMMON_WORDS.values())
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    unlike = lang in COMMON_WORDS and len(words) >= RULES.min_compared_words and nearest > RULES.max_distance
    counts = (len(words), sum(map(len, words)), sum(c in SYMBOLS for c in text), len(lines) - len(set(lines)), len(repeated))
    return counts, failed, not failed and not unlike, nearest


def prose(rng, lang, n):
    """Made-up running text: common words in their usual shares between invented ones."""
    shares = COMMON_WORDS[lang]
    rare = lambda: "".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(3, 9)))
    words = [rng.choices([*shares, None], [*shares.values(), 1 - sum(shares.values())])[0] or rare() for _ in range(n)]
    return ". ".join(" ".join(words[i : i + 12]).capitalize() for i in range(0, n, 12)) + "."


def test_measures_match_a_slow_version(documents):
    rng = random.Random(8)
    texts = [None, "", " \n\t", "a", "a b", "a b c a b c", "one two three " * 30, "x\nx\n\n\n x\nx ", "É ß 漢字 🙂   # $5 | <b>",
             "w " * 20_000, "a\x1cb c\x0bd"]
    texts += [" ".join(rng.choice("ab c# D9 the The THE tHe of\n x\n x\n".split(" ")) for _ in range(rng.randint(1, 200))) for _ in range(60)]
    rows = [(i, t, lang) for i, (t, lang) in enumerate((t, lang) for t in texts for lang in ("en", "xx", None))]
    rows += [(1000 + i, prose(rng, lang, 300), lang) for i, lang in enumerate([*COMMON_WORDS] * 5)]
    got = {r.doc_id: r.quality for r in apply_quality_rules(documents(rows)).collect()}
    assert len(got) == len(rows)
    for doc_id, text, lang in rows:
        q = got[doc_id]
        counts, failed, kept, nearest = slow_measures(text, lang)
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == counts, text
        assert (q.base_failed, q.kept) == (failed, kept), (text, nearest)
        assert (q.character_distance + q.word_distance) / 2 == pytest.approx(nearest)


def test_prose_stays_and_other_text_goes(documents):
    rng = random.Random(9)
    clean = [(i, prose(rng, lang, 400), lang) for i, lang in enumerate([*COMMON_WORDS] * 10)]
    table = " ".join(f"{rng.random():.4f} |" for _ in range(300))
    odd = [(100, table, "en"), (101, clean[0][1].upper(), "en"), (102, " ".join(f"#{w}$" for w in clean[0][1].split()), "en")]
    unknown = [(200, table, None), (201, table, "xx")]  # nothing to compare with
    assert {r.doc_id for r in keep_good(documents(clean + odd + unknown)).collect()} == {*range(40), 200, 201}
    assert keep_good(documents([])).count() == 0
