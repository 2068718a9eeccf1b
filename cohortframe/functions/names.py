"""Column-name helpers.

Display headers hold spaces, hyphens and brackets (``Protocol[Library_Type]``). Spark accepts
them, but a dot inside a name needs backticks, so every name built from data goes through
``qcol``. Tables handed back to users name columns with ``display_to_name``: every run of
characters other than ASCII letters and digits becomes one underscore, with none at the ends.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_NON_WORD = re.compile(r"[^0-9A-Za-z]+")


def qcol(name: str) -> Column:
    """Reference a column by its exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def display_to_name(header: str) -> str:
    """``'Ki-67'`` -> ``'Ki_67'``, ``'Protocol[Library_Type]'`` -> ``'Protocol_Library_Type'``."""
    return _NON_WORD.sub("_", header).strip("_")
