"""Text normalisation for names and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at either end of a string, as Unicode defines it (plus the
# ASCII information separators that Python's str.strip also removes).
_EDGE_SPACE = r"^[\p{IsWhite_Space}\x{1C}-\x{1F}]+|[\p{IsWhite_Space}\x{1C}-\x{1F}]+$"


def strip_space(c: Column) -> Column:
    """Remove white space at both ends; inner white space is kept."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def fold(c: Column) -> Column:
    """Trim both ends, then lower-case with the default (locale-free) case mapping."""
    return F.lower(strip_space(c))
