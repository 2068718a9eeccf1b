import random

from pyspark.sql import functions as F

import corpus_pipeline
from cohortframe.llm.tables import stored

COMMON = ["the", "of", "and", "to", "in", "is", "that", "for"]


def test_stages_keep_clean_documents_and_drop_the_rest(spark, documents):
    rng = random.Random(2)
    word = lambda: rng.choice(COMMON) if rng.random() < 0.3 else "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9)))
    clean = [(i, " ".join(word() for _ in range(300)) + ".", "en", f"s{i % 4}") for i in range(60)]
    copies = [(100 + i, clean[i][1].upper() if i == 0 else clean[i][1], "en", "s1") for i in range(1, 4)]
    near = [(200 + i, clean[i][1] + ".", "en", "s2") for i in range(10, 40)]  # one other word, at the end
    junk = [(300, "BUY NOW!! " * 90, "en", "s0"), (301, "", "en", None), (302, None, None, None), (303, "short", "en", "s1")]
    repeated = [clean[20]]
    docs = documents(clean + copies + near + junk + repeated)
    ids = []
    for name, stage in corpus_pipeline.STAGES:
        before = docs.columns
        docs = stored(stage(spark, docs, ""), "test-stage")
        ids.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
        assert name == "packing" or docs.columns == before
    assert ids[0] == sorted([r[0] for r in clean + copies + near + repeated])
    assert ids[1] == sorted({*range(60)} - {1, 2, 3} | {101, 102, 103, *range(210, 240)})
    # Fingerprints of near copies are often, not always, within two bits.
    gone = {*ids[1]} - {*ids[2]}
    assert len(gone) >= 6 and gone <= {*range(210, 240)}
    assert {*ids[4]} == {*ids[3]} <= {*ids[2]}


def test_missing_and_shared_ids_and_clashing_columns(spark):
    rng = random.Random(5)
    word = lambda: rng.choice(COMMON) if rng.random() < 0.3 else "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9)))
    texts = [" ".join(word() for _ in range(300)) + "." for _ in range(8)]
    near = texts[0] + "."
    # Two texts share id 9, of which one is a near copy of text 1; two texts have no id.
    rows = [(1, texts[0]), (9, near), (9, texts[1]), (None, texts[2]), (None, texts[3]), (4, texts[4]), (4, texts[4])]
    names = ["quality", "_text", "size", "id", "own_id", "row", "taken", "left", "kept_id", "removed_id", "source_size"]
    docs = spark.createDataFrame([(i, t, "en", "s", *[f"{t[:9]}{n}" for n in names]) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} string" for n in names))
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stored(stage(spark, docs, ""), "test-stage")
        if name == "near dedup":
            assert sorted((str(r.doc_id), r.text) for r in docs.collect()) == sorted(
                [("1", texts[0]), ("9", texts[1]), ("None", texts[2]), ("None", texts[3]), ("4", texts[4])])
    for r in docs.collect():
        assert [r[n] for n in names] == [f"{r.text[:9]}{n}" for n in names]
    assert {r.text[:50] for r in docs.collect()} == {t[:50] for t in texts[:5]}


def test_empty_documents(spark, documents):
    docs = documents([])
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), "test-stage")
    assert docs.agg(F.count("*")).first()[0] == 0
