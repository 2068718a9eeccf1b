import pytest
from pyspark.sql import functions as F

from cohortframe.llm.mixing import MixPlan, apportion, mix_sources, write_mix


def brute_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    w = {s: weights[i % 3] for i, s in enumerate(names)}
    total, full = share * sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in full]
        level = (total - sum(full.values())) / max(1, sum(w[s] for s in rest))
        over = [s for s in rest if level * w[s] > most * sizes[s]]
        if not over:
            return full | {s: level * w[s] for s in rest}
        full |= {s: most * sizes[s] for s in over}


def test_targets_and_words_taken(documents):
    rows = [(i, "w " * (i % 97), "en", ["a", "b", "c", "d", None][(i % 11) % 5]) for i in range(2000)] + [(9000, None, "en", "e"), (9001, "one", None, "f")]
    plan = MixPlan(block_words=16, shard_words=5000)
    got = mix_sources(documents(rows), plan).collect()
    assert len(got) == len(rows)
    sizes = {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    want = brute_targets(sizes)
    for s in sizes:
        of = [r for r in got if r.source == s]
        assert {round(r.target, 6) for r in of} == {round(want[s], 6)} and {r.source_size for r in of} == {sizes[s]}
        assert abs(sum(r.taken for r in of) - want[s]) <= 16 * (1 + sizes[s] / 5000) + 16
        assert all(0 <= r.taken <= 2 * r.size for r in of)
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(documents(rows).repartition(7), plan).collect()))


def test_quotas_follow_the_highest_quotients(spark):
    votes = [53000, 24000, 23000, 9000, 700, 0]
    for seats in (0, 1, 7, 10, 100, 1001):
        want = [0] * len(votes)
        for _ in range(seats):
            want[max(range(len(votes)), key=lambda i: votes[i] / (2 * want[i] + 1))] += 1
        df = spark.createDataFrame([(i, float(v), seats) for i, v in enumerate(votes)], "i int, v double, seats long")
        assert [r.quota for r in apportion(df, [], F.col("i"), "v", "seats").orderBy("i").collect()] == want


def test_the_mix_repeats_and_cuts_documents(documents):
    rows = [(i, f" first\tsecond\n\nthird {i}  ", "en", s) for s, n in (("a", 30), ("b", 60)) for i in range(len(s) * 1000 * (s == "b"), 1000 * (s == "b") + n)]
    plan = MixPlan(block_words=5)
    taken = {r.doc_id: r.taken for r in mix_sources(documents(rows), plan).collect()}
    texts = {}
    for r in write_mix(documents(rows), plan).collect():
        texts.setdefault(r.doc_id, []).append(r.text)
        assert dict((x[0], x[1]) for x in rows)[r.doc_id].startswith(r.text) and r.n_chars == len(r.text)
    assert {k: sum(len(t.split()) for t in v) for k, v in texts.items()} == {k: v for k, v in taken.items() if v}


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)], [(1, "", "en", "a"), (1, "", "en", "a")]])
def test_nothing_to_mix(documents, rows):
    assert [r.taken for r in mix_sources(documents(rows)).collect()] == [0] * len(rows)
