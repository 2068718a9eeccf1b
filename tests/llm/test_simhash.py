import random

import numpy as np
import pytest
import xxhash

from cohortframe.llm.simhash import fingerprint, group_near_copies, link_fingerprints, near_pairs


def slow_fingerprint(text, k=3):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    w = low.encode().split()
    s = [b" ".join(w[i:i + k]) for i in range(max(1, len(w) - k + 1))] if w else []
    h = [xxhash.xxh64_intdigest(x, seed=42) for x in s]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_fingerprints():
    for t in ["", " \n", "One", "one TWO", "one two three", "É two three four", "a b c a b c a b c", "w " * 70_000 + "end of it"]:
        assert fingerprint(t.encode(), 3) % (1 << 64) == slow_fingerprint(t)


def test_near_pairs_match_brute_force():
    rng = random.Random(5)
    groups = []
    for size in (1, 2, 40, 200):
        centre = rng.getrandbits(64)
        near = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for _ in range(size)}
        groups.append(sorted(near | {rng.getrandbits(64) for _ in range(size // 2)}))
    starts = np.cumsum([0, *map(len, groups)])
    values = np.array([x for g in groups for x in g], np.uint64)
    got = {(min(p), max(p)) for p in zip(*(x.tolist() for x in near_pairs(values, starts, 2)))}
    want = {(s + i, s + j) for s, g in zip(starts.tolist(), groups) for i in range(len(g)) for j in range(i + 1, len(g)) if (g[i] ^ g[j]).bit_count() <= 2}
    assert got == want


def components(prints, bits=2):
    label = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= bits and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


@pytest.mark.parametrize("most_members", [1 << 20, 8])
def test_links_across_all_bits(spark, most_members):
    rng = random.Random(6)
    prints = {rng.getrandbits(64) for _ in range(40)} | {0}
    for _ in range(80):
        prints.add(rng.choice(sorted(prints)) ^ sum(1 << b for b in rng.sample(range(64), 2)))
    centre = rng.getrandbits(64)  # a family that agrees on most bits
    prints |= {centre ^ sum(1 << b for b in rng.sample(range(0, 64, 3), 4)) for _ in range(60)}
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    df = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    got = {}
    for r in link_fingerprints(df, 2, most_members).collect():
        got.setdefault(r.component, set()).add(r.fingerprint)
    want = {}
    for p, c in components(sorted(prints)).items():
        want.setdefault(c, set()).add(signed(p))
    assert sorted(map(sorted, got.values())) == sorted(sorted(g) for g in want.values() if len(g) > 1)


def test_documents(documents):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(5, base), (3, base.upper()), (9, base + " more"), (4, None), (2, ""), (2, ""), (7, "quite another text here"), (None, "no id at all")]
    got = {(r.doc_id, r.component_id) for r in group_near_copies(documents(rows)).collect()}
    assert {(5, 3), (3, 3), (4, 2), (2, 2), (7, 7), (None, None)} <= got
    assert group_near_copies(documents([])).count() == 0
