"""String expressions for cleaning join keys and report labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when stripping names: ASCII space
# characters, every Unicode separator (no-break and typographic spaces, line
# and paragraph separators), the information separators and next-line.
_SPACE_CLASS = r"[\s\p{Z}\x1c-\x1f\x85]"
_EDGE_SPACE = rf"^{_SPACE_CLASS}+|{_SPACE_CLASS}+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing white space of any Unicode kind."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalize_name(c: str | Column) -> Column:
    """Strip surrounding white space and capitalise each word (``' new YORK '`` → ``'New York'``).

    Used on every name before it serves as a join key; null stays null.
    """
    return F.initcap(strip_spaces(c))


def strip_footnotes(c: str | Column) -> Column:
    """Drop footnote digits and commas, strip and upper-case; empty becomes null."""
    cleaned = F.upper(strip_spaces(F.regexp_replace(_col(c), "[0-9,]", "")))
    return F.nullif(cleaned, F.lit(""))


def is_blank(c: str | Column) -> Column:
    """True for null or all-white-space text."""
    c = _col(c)
    return c.isNull() | (strip_spaces(c) == "")
