import hashlib

from pyspark.sql import functions as F

from cohortframe.llm.exact import BLOCK_BYTES, group_copies


def test_equal_texts_share_a_group(documents):
    long = "".join(chr(97 + i * i % 23) for i in range(3 * BLOCK_BYTES + 5))
    rows = [(1, "Same Text"), (2, "same text"), (3, "same  text"), (4, None), (5, ""), (6, long), (7, long.upper()),
            (8, long + "x"), (9, "x" + long), (10, long[:BLOCK_BYTES]), (11, "É"), (12, "é"), (13, long), (13, long), (None, "alone"),
            (20, "a" * BLOCK_BYTES), (21, "a" * 2 * BLOCK_BYTES), (22, "a" * 3 * BLOCK_BYTES), (23, "a" * 4 * BLOCK_BYTES)]
    fold = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    groups = {}
    for i, t in rows:
        groups.setdefault(fold(t), []).append(i)
    want = sorted((i or 0, max(groups[fold(t)], key=lambda x: x or 0) or 0, len(groups[fold(t)]), hashlib.sha256(fold(t).encode()).hexdigest()) for i, t in rows)
    got = group_copies(documents(rows).withColumn("name", F.lit(1))).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)


def test_common_texts_get_one_name(documents):
    rows = [(i, "common " * 900 if i % 3 else f"own {i}") for i in range(3000)]
    got = group_copies(documents(rows)).where("kept").groupBy("group_size").count().collect()
    assert sorted((r.group_size, r["count"]) for r in got) == [(1, 1000), (2000, 1)]


def test_empty_table(documents):
    assert group_copies(documents([])).count() == 0
