import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa

from cohortframe.llm.resampling import DrawPlan, WordRuns, draw_documents


def runs_of(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return len(words), [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(docs, target, plan):
    bucket = lambda run: zlib.crc32(run.encode()) % plan.buckets
    s, t = (Counter(bucket(r) for text in texts for r in runs_of(text)[1]) for texts in ([d[1] for d in docs], target))
    s_all, t_all = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s_all + plan.buckets) / ((s[b] + 1) * (t_all + plan.buckets))))
    rows = []
    for doc_id, text in docs:
        n_words, runs = runs_of(text)
        h = int(hashlib.sha256(f"{plan.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(r)) for r in runs)
        rows.append([n_words, doc_id, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))])
    fit = sorted((r for r in rows if r[0] >= plan.min_words), key=lambda r: (-r[4], r[1] is None, r[1] or 0))
    ranks = {id(r): i + 1 for i, r in enumerate(fit[: plan.percent * len(fit) // 100])}
    return sorted((tuple(r[1:]) + (ranks.get(id(r)),) for r in rows), key=repr)


def test_draw_matches_brute_force(spark, documents):
    rng = random.Random(3)
    vocabulary = ["sea", "Ship", "café", "ÉCOLE", "7", "漢字", "x-y", "don't", "the", "THE"]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(60))) for _ in range(300)]
    docs = list(enumerate(texts + [None, "", " .,\n", "sea " * 50_000])) + [(5, texts[5]), (5, "sea " * 30), (None, "ship " * 25)]
    target = ["sea ship sea", None, "the café"]
    targets = spark.createDataFrame([(t,) for t in target], "text string")
    for plan in (DrawPlan(), DrawPlan(buckets=50, percent=37, min_words=0, seed=7)):
        got = sorted((tuple(r) for r in draw_documents(documents(docs), targets, plan).collect()), key=repr)
        assert got == expected(docs, target, plan)
    assert draw_documents(documents([]), targets).count() == 0
    assert draw_documents(documents(docs), targets.limit(0)).count() == len(docs)


def test_runs_over_small_steps():
    texts = ["a b c d e", "", "f g", "h", "i j k l m n o p q"]
    for at_once, joined in ((1, 100), (2, 6), (3, 1), (100, 100)):
        runs = WordRuns(1 << 32)
        runs.AT_ONCE, runs.JOINED = at_once, joined
        got = Counter((first + t, b) for first, _, rows in runs.batches(pa.array(texts)) for _, where, found in runs.read(rows)
                      for t, b in zip(where.tolist(), found.tolist()))
        assert got == Counter((i, zlib.crc32(r.encode())) for i, t in enumerate(texts) for r in runs_of(t)[1])


def test_other_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 5)], "doc_id int, text string, rank string, range int")
    assert draw_documents(docs, docs, DrawPlan(percent=100, min_words=1)).collect()[0].rank == 1
