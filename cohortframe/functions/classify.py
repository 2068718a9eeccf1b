"""Rule-based breast-cancer classifiers over ER, PR and HER2 statuses.

Both are native CASE expressions (no Python UDF). Comparisons are null-safe, so a NULL status
never equals a label and the negated predicates used for diagnostics never lose rows to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = "Positive"
NEGATIVE = "Negative"


def _is(c: Column | str, label: str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.eqNullSafe(F.lit(label))


def hormone_positive(er: Column | str, pr: Column | str) -> Column:
    """ER or PR is 'Positive'."""
    return _is(er, POSITIVE) | _is(pr, POSITIVE)


def triple_negative(er: Column | str, pr: Column | str, her2: Column | str) -> Column:
    """ER, PR and HER2 are all 'Negative'."""
    return _is(er, NEGATIVE) & _is(pr, NEGATIVE) & _is(her2, NEGATIVE)


def subtype(er: Column | str, pr: Column | str, her2: Column | str) -> Column:
    """'Luminal A', 'Luminal B', 'Triple Negative' or 'Undetermined'."""
    hr = hormone_positive(er, pr)
    return (
        F.when(hr & _is(her2, NEGATIVE), F.lit("Luminal A"))
        .when(hr & _is(her2, POSITIVE), F.lit("Luminal B"))
        .when(triple_negative(er, pr, her2), F.lit("Triple Negative"))
        .otherwise(F.lit("Undetermined"))
    )


def lacks_subtype_info(er: Column | str, pr: Column | str, her2: Column | str) -> Column:
    """True when neither hormone receptor is positive and the three are not all negative.

    These are the visits whose statuses cannot yield a subtype at all; a hormone-positive
    visit with an unusual HER2 value is Undetermined but not flagged.
    """
    return ~hormone_positive(er, pr) & ~triple_negative(er, pr, her2)


def receptor_group(
    er: Column | str, pr: Column | str, her2: Column | str, strict: bool = False
) -> Column:
    """'HER2', 'HR Positive' or 'Triple Negative'; NULL when undetermined.

    With ``strict=True`` the first undetermined row fails the job instead.
    """
    undetermined = (
        F.raise_error(F.lit("Not enough receptor information to determine the receptor group"))
        if strict
        else F.lit(None).cast("string")
    )
    return (
        F.when(_is(her2, POSITIVE), F.lit("HER2"))
        .when(hormone_positive(er, pr), F.lit("HR Positive"))
        .when(triple_negative(er, pr, her2), F.lit("Triple Negative"))
        .otherwise(undetermined)
    )
