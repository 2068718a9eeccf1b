"""Whole-value recoding of receptor statuses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored statuses read as a positive result, then as a negative one (study report settings).
POSITIVE_VALUES = ("Positive", "High Expression")
NEGATIVE_VALUES = ("Negative", "Equivocal", "Low Expression")
# Tokens that stand for a missing result; mapping them to NULL is opt-in.
MISSING_TOKENS = ("Insufficient", "NA", "N/A", "null", "")


def recode_status(
    c: Column | str,
    positive: Sequence[str] = POSITIVE_VALUES,
    negative: Sequence[str] = NEGATIVE_VALUES,
) -> Column:
    """Map ``positive`` values to 'Positive', then ``negative`` ones to 'Negative'.

    Matching is exact (case and spaces count); other values, NULL included, pass through.
    Applying it twice gives the same result as once.
    """
    c = F.col(c) if isinstance(c, str) else c
    out = c
    if negative:
        out = F.when(c.isin(list(negative)), F.lit("Negative")).otherwise(out)
    if positive:
        out = F.when(c.isin(list(positive)), F.lit("Positive")).otherwise(out)
    return out


def nullify_tokens(c: Column | str, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """NULL where the value equals one of ``tokens`` exactly, else the value."""
    c = F.col(c) if isinstance(c, str) else c
    if not tokens:
        return c
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)
