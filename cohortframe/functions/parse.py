"""Parsing of the stored text forms of participant ids and dates.

Both rules are strict and total: text that does not match gives NULL (never an error), so a
job can drop or quarantine such rows instead of aborting. Everything is a built-in Spark
expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space, removed before reading an id.
_EDGE_SPACE = r"^\s+|\s+$"
# One or more ASCII digits; signs, inner spaces and letters are rejected.
_DIGITS = r"^[0-9]+\z"
# YYYY/MM/DD or YYYY-MM-DD (one separator throughout), optionally one space and HH:MM:SS.
_DATE_FORM = r"^[0-9]{4}([/-])[0-9]{2}\1[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strict(text: Column, parsed: Column, what: str) -> Column:
    """``parsed``, failing the job when a non-null ``text`` does not parse."""
    bad = text.isNotNull() & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"unparseable {what}: "), text))).otherwise(parsed)


def parse_participant_id(c: Column | str, strict: bool = False) -> Column:
    """Integer id held by a participant id text, or NULL when it holds none.

    White space at either end is ignored and leading zeros are allowed ('0123' -> 123); the
    rest must be ASCII digits fitting in a bigint. With ``strict`` a non-null text that holds
    no id fails the job instead.
    """
    text = _as_column(c)
    trimmed = F.regexp_replace(text, _EDGE_SPACE, "")
    parsed = F.when(trimmed.rlike(_DIGITS), trimmed.try_cast("bigint"))
    return _strict(text, parsed, "participant id") if strict else parsed


def parse_date_text(c: Column | str, strict: bool = False) -> Column:
    """``timestamp_ntz`` held by a stored date text, or NULL when unparseable.

    Accepts ``YYYY/MM/DD`` or ``YYYY-MM-DD`` with an optional `` HH:MM:SS`` (24-hour clock);
    the time of day is kept, midnight when absent. Impossible dates such as 2019/02/30 and
    out-of-range fields give NULL, or fail the job with ``strict``.
    """
    c = _as_column(c)
    parsed = F.when(c.rlike(_DATE_FORM), F.translate(c, "/", "-").try_cast("timestamp_ntz"))
    return _strict(c, parsed, "date") if strict else parsed


def epoch_seconds_ntz(c: Column | str) -> Column:
    """Seconds since 1970-01-01 of a ``timestamp_ntz`` read as UTC wall-clock time.

    Independent of the session time zone: the day number comes from the date part and the
    rest from the clock fields.
    """
    c = _as_column(c)
    return (
        F.unix_date(c.cast("date")).cast("double") * 86400.0
        + F.hour(c) * 3600.0
        + F.minute(c) * 60.0
        + F.second(c)
    )
