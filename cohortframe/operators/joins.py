"""Equi-joins with suffixed name clashes, and outer alignment of wide tables.

SQL equality is the default: a NULL key matches nothing. ``match_null_keys=True`` makes NULL
equal NULL (``<=>``), which links every row with a missing key to every other such row; it is
offered for compatibility with frame libraries that behave that way, and grows quadratically
with the number of missing keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.functions.names import qcol


def _key_equal(left: Column, right: Column, match_null_keys: bool) -> Column:
    return left.eqNullSafe(right) if match_null_keys else left == right


def join_suffixed(
    left: DataFrame,
    right: DataFrame,
    left_on: Sequence[str],
    right_on: Sequence[str],
    how: str = "inner",
    suffixes: tuple[str, str] = ("_x", "_y"),
    match_null_keys: bool = False,
) -> DataFrame:
    """Join on differently (or equally) named keys, keeping both sides' columns.

    A key pair with the same name on both sides is merged into one column. Any other name
    present on both sides gets ``suffixes`` (``Participant ID_x`` / ``Participant ID_y``).
    """
    if len(left_on) != len(right_on):
        raise ValueError("left_on and right_on must have the same length")
    merged = {l for l, r in zip(left_on, right_on) if l == r}
    shared = (set(left.columns) & set(right.columns)) - merged
    lname = {c: (c + suffixes[0] if c in shared else c) for c in left.columns}
    rname = {c: (c + suffixes[1] if c in shared else c) for c in right.columns}
    lt = left.select(*[qcol(c).alias("_l_" + c) for c in left.columns])
    rt = right.select(*[qcol(c).alias("_r_" + c) for c in right.columns])
    cond = [
        _key_equal(qcol("_l_" + l), qcol("_r_" + r), match_null_keys)
        for l, r in zip(left_on, right_on)
    ]
    joined = lt.join(rt, reduce(lambda a, b: a & b, cond), how)
    cols = []
    for c in left.columns:
        if c in merged:
            cols.append(F.coalesce(qcol("_l_" + c), qcol("_r_" + c)).alias(c))
        else:
            cols.append(qcol("_l_" + c).alias(lname[c]))
    cols += [qcol("_r_" + c).alias(rname[c]) for c in right.columns if c not in merged]
    return joined.select(*cols)


def align_outer(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join of wide tables on shared ``keys``, keys merged, others suffixed.

    Every key combination of any input appears once per matching combination of the others.
    """
    return reduce(
        lambda a, b: join_suffixed(a, b, keys, keys, how="full"),
        frames,
    )
