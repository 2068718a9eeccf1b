import pytest

from cohortframe.operators.graph import connected_components


@pytest.mark.parametrize("reverse", [False, True])
def test_long_chains_form_one_group(spark, reverse):
    ids = list(range(1, 401))[:: -1 if reverse else 1]
    edges = [(x, f"k{i}") for i, pair in enumerate(zip(ids, ids[1:])) for x in pair] + [(900, "a"), (901, "a"), (902, "b"), (None, "b")]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "node long, key string")).collect()}
    assert got == {i: 1 for i in ids} | {900: 900, 901: 900}
