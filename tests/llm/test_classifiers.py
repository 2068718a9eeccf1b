import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortframe.llm.quality import score_quality
from cohortframe.llm.toxicity import PRIOR_WEIGHT, Examples, score_toxicity, telling_terms, unit_vector

WORDS = [f"{a}{b}{c}" for a in "blmnprst" for b in "aeiou" for c in "lmnrst"]


def test_votes_match_brute_force():
    rng = random.Random(1)
    idf = np.array([1 + rng.random() for _ in range(12)])
    rows = []
    for i in range(900):
        terms = sorted(rng.sample(range(12), rng.choice([0, 1, 1, 2, 3])))
        rows.append((i, rng.randrange(2), terms, [rng.choice([1, 1, 2]) for _ in terms]))
    for neighbours in (1, 5, 40):
        examples = Examples(rows, idf, neighbours)
        for doc_id, _, terms, counts in rows[:60] + [(None, 0, [3, 7], [1, 4]), (5000, 0, [], [])]:
            query = unit_vector(terms, counts, idf)
            cosines = sorted(((round(sum(w * query.get(t, 0) for t, w in unit_vector(*v, idf).items()), 12), label, i) for i, label, *v in rows), reverse=True)
            last = cosines[neighbours][0]  # one more than asked for, with all that are as near
            near = [c for c in cosines if c[0] >= last and c[0] > 0 and c[2] != doc_id]
            weight = PRIOR_WEIGHT + sum(c for c, _, _ in near)
            score, evidence = examples.vote(doc_id, terms, counts)
            assert score == pytest.approx((PRIOR_WEIGHT * examples.prior + sum(c * label for c, label, _ in near)) / weight)
            assert len(evidence) == min(neighbours, len(near)) and set(evidence) <= {i for _, _, i in near}


def labelled(rng, mark, n=900):
    rows, labels = [], []
    for i in range(n):
        words = [rng.choice(WORDS) for _ in range(rng.randint(20, 120))]
        bad = i % 4 == 0
        rows.append((i, " ".join(mark(rng, words) if bad else words)))
        labels.append((i, int(bad)))
    return rows, labels


def test_toxic_documents_score_high(spark, documents):
    # Made-up insults: two words that no other document has.
    rows, labels = labelled(random.Random(2), lambda rng, w: w[:9] + [rng.choice(["zugwort", "zagwort"])] + w[9:] + ["zugwort"])
    known = spark.createDataFrame([x for x in labels if x[0] % 3] + [(None, 1), (7, None)], "doc_id long, label int")
    got = {r.doc_id: r for r in score_toxicity(documents(rows + [(5000, None), (5001, "")]), known).collect()}
    held_out = [(got[i].score, y) for i, y in labels if i % 3 == 0]
    assert min(s for s, y in held_out if y) > 0.5 > 0.2 > max(s for s, y in held_out if not y)
    assert got[4].evidence and 4 not in got[4].evidence and all(i % 4 == 0 for i in got[4].evidence)
    assert 0 <= got[5000].score == got[5001].score < 0.2


def test_rare_insults_beside_a_common_one(spark, documents):
    # Made-up insults: one in nine of ten toxic documents, the other in the rest.
    rows, labels = labelled(random.Random(4), lambda rng, w: w + ["zugwort" if rng.random() < 0.9 else "mekfluch"], 1200)
    known = spark.createDataFrame([x for x in labels if x[0] % 5], "doc_id long, label int")
    got = {r.doc_id: r.score for r in score_toxicity(documents(rows), known).collect()}
    rare = [got[i] for i, text in rows if i % 5 == 0 and "mekfluch" in text]
    assert rare and min(rare) > 0.5


def test_copies_do_not_make_words_telling(spark):
    rows = [("common insult" + str(i), 1) for i in range(40)] + [("common word" + str(i), 0) for i in range(80)] + [("common rareword", 1)] * 40
    found = telling_terms(spark.createDataFrame([(t.replace("insult", "zugwort "), y) for t, y in rows], "text string, label int"), 25.0)
    assert "zugwort" in found and "rareword" not in found


def test_quality_of_held_out_documents(spark, documents):
    rows, labels = labelled(random.Random(3), lambda rng, w: [x.upper() + "!!" for x in w])
    known = spark.createDataFrame([(i, 1 - y) for i, y in labels if i % 3], "doc_id long, label int")
    got = {r.doc_id: r.score for r in score_quality(documents(rows + [(5000, None), (5001, ""), (5002, "word " * 100_000)]), known).collect()}
    held_out = [(got[i] >= 0.5) == (y == 0) for i, y in labels if i % 3 == 0]
    assert sum(held_out) > 0.97 * len(held_out)
    assert all(0 <= s <= 1 for s in got.values()) and got[5000] == got[5001]


def test_quality_of_texts_that_turn_bad_late(spark, documents):
    # Made up: the last part of a bad text is junk, after 30,000 good characters.
    rng = random.Random(6)
    prose = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    rows = [(i, prose(8000) + (" " + "#%$*" * 700 if i % 2 else prose(700))) for i in range(240)]
    known = spark.createDataFrame([(i, 1 - i % 2) for i, _ in rows if i % 3], "doc_id long, label int")
    got = {r.doc_id: r.score for r in score_quality(documents(rows), known).collect()}
    assert sum((got[i] >= 0.5) == (i % 2 == 0) for i in range(0, 240, 3)) >= 78


def test_without_labels_or_documents(spark, documents):
    none = spark.createDataFrame([], "doc_id long, label int")
    for score in (score_quality, score_toxicity):
        assert 0 <= score(documents([(1, "some text")]), none).first().score <= 1
        assert score(documents([]), none).agg(F.count("*")).first()[0] == 0
