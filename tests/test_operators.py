import random

import pytest
from pyspark.sql import functions as F

from cohortframe.operators.dedup import dedup_keep_last, distinct_rows
from cohortframe.operators.filters import apply_filters, filter_range, select_cohort, select_participant
from cohortframe.operators.graph import connected_components
from cohortframe.operators.joins import align_outer, join_suffixed
from cohortframe.operators.lookups import Lookup, decode_column, decode_lookups, filter_lookup_label
from cohortframe.operators.reshape import Cell, PivotBlock, drop_empty_columns, order_columns, pivot_last


def test_decode_rules(spark):
    lookup = spark.createDataFrame(
        [(1, "ER"), (2, None), (3, "old"), (5, "b"), (6, "c")], "k int, display_name string"
    )
    ordered = spark.createDataFrame(
        [(1, "ER", 1), (2, None, 2), (3, "old", 3), (3, "new", 4), (5, "6", 5), (6, "c", 6)],
        "k int, display_name string, o int",
    )
    df = spark.createDataFrame([(1,), (9,), (None,), (2,), (3,), (5,)], "code int")
    got = decode_column(df.withColumn("orig", F.col("code")), "code", Lookup(ordered, "k", order_by="o"))
    result = {r["orig"]: r["code"] for r in got.collect()}
    assert result == {1: "ER", 9: "9", None: None, 2: None, 3: "new", 5: "6"}
    assert got.count() == df.count()
    plain = decode_column(df, "code", Lookup(lookup, "k"))
    assert plain.count() == df.count()


def test_decode_without_label_column_keeps_type(spark):
    lookup = spark.createDataFrame([(1, "x")], "k int, other string")
    df = spark.createDataFrame([(1,)], "code int")
    out = decode_column(df, "code", Lookup(lookup, "k"))
    assert dict(out.dtypes)["code"] == "int"


def test_decode_lookups_skips_register_and_decodes_each_field(spark):
    a = spark.createDataFrame([(1, "A1")], "id int, display_name string")
    b = spark.createDataFrame([(1, "B1")], "id int, display_name string")
    reg = spark.createDataFrame([(1, "P")], "ParticipantID int, display_name string")
    df = spark.createDataFrame([(1, 1, 1)], "f int, g int, p int")
    out = decode_lookups(df, [("f", Lookup(a, "id")), ("g", Lookup(b, "id")), ("p", Lookup(reg, "ParticipantID"))]).first()
    assert (out["f"], out["g"], out["p"]) == ("A1", "B1", 1)


def test_filter_lookup_label(spark):
    lookup = spark.createDataFrame([(1, "ER"), (2, "PR"), (3, None)], "k int, display_name string")
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "code int")
    got = sorted(r[0] for r in filter_lookup_label(df, "code", Lookup(lookup, "k"), ["ER"]).collect())
    assert got == [1]


def test_dedup_keep_last_keeps_trailing_null_and_groups_null_keys(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 2, None), (None, 3, "y"), (None, 4, "z"), ("b", 5, "w")],
        "k string, row_ord int, v string",
    )
    got = sorted([tuple(r) for r in dedup_keep_last(df, ["k"]).collect()], key=repr)
    assert got == sorted([("a", 2, None), (None, 4, "z"), ("b", 5, "w")], key=repr)
    again = dedup_keep_last(dedup_keep_last(df, ["k"]), ["k"])
    assert sorted(map(tuple, again.collect()), key=repr) == got


def test_dedup_survives_repartitioning(spark):
    rows = [(i % 7, i, f"v{i}") for i in range(200)]
    df = spark.createDataFrame(rows, "k int, row_ord int, v string")
    a = sorted(map(tuple, dedup_keep_last(df, ["k"]).collect()))
    b = sorted(map(tuple, dedup_keep_last(df.repartition(13), ["k"]).collect()))
    assert a == b == [(k, max(i for i in range(200) if i % 7 == k), f"v{max(i for i in range(200) if i % 7 == k)}") for k in range(7)]


def test_distinct_rows_nulls_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a")], "a int, b string")
    assert distinct_rows(df).count() == 2


def test_pivot_last_non_null_and_empty_rows(spark):
    df = spark.createDataFrame(
        [(1, "g", "A", 1), (1, "g", None, 2), (1, "h", "B", 3), (2, "g", None, 4), (None, "g", "C", 5)],
        "id int, key string, v string, row_ord int",
    )
    block = PivotBlock("key", ["g", "h"], [("v", "V")])
    out = {r["id"]: (r["g"], r["h"]) for r in pivot_last(df, ["id"], block.cells()).collect()}
    assert out == {1: ("A", "B")}


def test_pivot_block_names_and_order():
    block = PivotBlock("k", ["TP53", "BRCA1"], [("a", "Variant Type"), ("b", "Result Type")])
    assert [c.name for c in block.cells()] == [
        "BRCA1_Result_Type", "BRCA1_Variant_Type", "TP53_Result_Type", "TP53_Variant_Type"
    ]
    desc = PivotBlock("k", ["a", "b"], [("v", "V")], ascending=False)
    assert [c.name for c in desc.cells()] == ["b", "a"]


def test_drop_empty_and_order_columns(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, None, None)], "id int, e string, f string")
    assert drop_empty_columns(df, ["e", "f"]).columns == ["id", "f"]
    assert order_columns(df.select("f", "id", "e"), ["id"]).columns == ["id", "e", "f"]


def test_join_suffixed_and_null_keys(spark):
    left = spark.createDataFrame([("L1", "B1", "132"), ("L3", None, "133")], "lib string, bems string, pid string")
    right = spark.createDataFrame([("B1", "132", "d1"), (None, "147", "d2")], "b string, pid string, date string")
    plain = join_suffixed(left, right, ["bems"], ["b"])
    assert plain.columns == ["lib", "bems", "pid_x", "b", "pid_y", "date"]
    assert [tuple(r) for r in plain.collect()] == [("L1", "B1", "132", "B1", "132", "d1")]
    nulls = join_suffixed(left, right, ["bems"], ["b"], match_null_keys=True)
    assert nulls.count() == 2


def test_align_outer_keys_are_union(spark):
    a = spark.createDataFrame([(1, "x")], "k int, a string")
    b = spark.createDataFrame([(2, "y")], "k int, b string")
    c = spark.createDataFrame([(1, "z"), (3, "w")], "k int, a string")
    out = align_outer([a, b, c], ["k"])
    assert sorted(r["k"] for r in out.collect()) == [1, 2, 3]
    assert out.columns == ["k", "a_x", "b", "a_y"]


def test_filters(spark):
    df = spark.createDataFrame(
        [(1, "a", True), (2, "b", False), (3, None, None), (4, "a ", True)], "n int, s string, r boolean"
    )
    got = apply_filters(df, [("n", "gte", 2), ("n", "lt", 5), ("s", "in", ["a", "b"])])
    assert sorted(r["n"] for r in got.collect()) == [2]
    assert apply_filters(df, [("r", "eq", "true")]).count() == 2
    assert apply_filters(df, []).count() == 4
    with pytest.raises(ValueError):
        apply_filters(df, [("n", "like", 1)])
    assert sorted(r["n"] for r in filter_range(df, "n", 2, 4).collect()) == [2, 3]


def test_cohort_and_participant(spark):
    df = spark.createDataFrame([(132, "a"), (133, "b"), (999, "c")], "Participant_ID bigint, v string")
    assert sorted(r[0] for r in select_cohort(df, "Participant_ID", [132, 147]).collect()) == [132]
    one = select_participant(df, "Participant_ID", 133)
    assert one.columns == ["v"] and one.count() == 1
    assert select_participant(df, "Participant_ID", 0).count() == 0
    assert select_participant(df, "Participant_ID", 5).count() == 0


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for n, k in edges:
        if n is None or k is None:
            continue
        by_key.setdefault(k, set()).add(n)
    for nodes in by_key.values():
        nodes = sorted(nodes)
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    linked = {n for nodes in by_key.values() if len(nodes) > 1 for n in nodes}
    comps = {}
    for n in linked:
        comps.setdefault(find(n), []).append(n)
    return {n: min(ms) for ms in comps.values() for n in ms}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_connected_components_match_union_find(spark, seed):
    rnd = random.Random(seed)
    edges = [(rnd.randint(1, 60), f"k{rnd.randint(1, 45)}") for _ in range(90)]
    # A long chain, linked only through consecutive shared keys.
    edges += [(1000 + i, f"chain{i}") for i in range(30)] + [(1001 + i, f"chain{i}") for i in range(30)]
    edges += [(None, "k1"), (5, None)]
    df = spark.createDataFrame(edges, "node bigint, key string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == _union_find(edges)
