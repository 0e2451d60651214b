"""Text expressions shared by the cleaning and matching operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of any kind at either end: spaces of any width, tabs, line breaks.
# ``trim`` only removes spaces, so padding with tabs needs a regex.
_EDGE_SPACE = r"(?U)^\s+|\s+\z"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def char_length(col: Column) -> Column:
    """Length in Unicode characters (not bytes)."""
    return F.char_length(col)


def all_digits(col: Column) -> Column:
    """Non-empty and only ASCII digits."""
    return col.rlike(r"^[0-9]+\z")
