import math
import random
import struct

from pyspark.sql import functions as F

from cohortframe.llm.negatives import MiningPlan, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, id string, rank int"


def expected(rows, anchors, plan):
    kept = {}
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(plan.scale * x) for x in vector])
            kept[vec_id] = min(kept.get(vec_id, row), row)
    out = []
    for a in filter(anchors, kept):
        label, vector = kept[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), b, other) for b, (other, v) in kept.items() if b != a and len(v) == len(vector))
        for p, positive, _ in [s for s in scored if s[2] == label][: plan.positives]:
            near = [s for s in scored if s[2] != label and plan.lowest * -p <= 100 * -s[0] <= plan.highest * -p]
            out += [(a, positive, i + 1, b, -p, -n) for i, (n, b, _) in enumerate(near[: plan.negatives])]
    return sorted(out)


def test_mining_matches_brute_force(spark):
    rng = random.Random(2)
    centres = [[rng.gauss(0, 0.2) for _ in range(6)] for _ in range(4)]
    near = lambda c: [rng.choice([x, x + rng.gauss(0, 0.1)]) for x in c]
    rows = [(i, rng.randrange(4), near(rng.choice(centres))) for i in range(700)]
    rows += [(i, 1, centres[0]) for i in range(700, 760)]  # one vector many times
    rows += [(800, None, centres[1]), (805, 2, None), (None, 2, centres[1]), (810, 2, [None] * 6), (815, 2, [float("nan")] * 6), (820, 2, [float("-inf")] * 6)]
    rows += [(5, 3, centres[2]), (5, 3, centres[2]), (825, 1, [0.0] * 6), (830, 1, []), (831, 2, []), (835, 1, [0.5]), (836, 1, [0.5]), (837, 2, [0.4])]
    rows += [(840, 1, [3e6] * 6), (841, 1, [3e6] * 6), (842, 2, [2e6] * 6)]
    single = lambda x: x if x is None else struct.unpack("f", struct.pack("f", x))[0]  # as stored
    rows = [(i, label, v and list(map(single, v))) for i, label, v in rows]
    table = spark.createDataFrame([(*r, "other", 1) for r in rows], SCHEMA)
    for plan in (MiningPlan(), MiningPlan(positives=3, negatives=40, lowest=10, highest=100, block_rows=100)):
        got = sorted(tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 5 == 0, plan).collect())
        assert got == expected(rows, lambda i: i % 5 == 0, plan)
        assert got
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0
