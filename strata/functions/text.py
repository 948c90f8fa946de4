"""Column expressions for text: trimming and id tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex \s: space, tab, newline, vertical tab, form feed, carriage return.
_EDGE_SPACE = r"^\s+|\s+$"

# A page id token: 1 to 18 ASCII digits, leading zeros allowed (fits in BIGINT).
PAGE_ID_PATTERN = r"\A[0-9]{1,18}\z"


def trim_space(c: Column) -> Column:
    """Remove leading and trailing white space (not only the space character)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def is_page_id(c: Column) -> Column:
    """True when the token is a valid page id (NULL input gives false)."""
    return F.coalesce(c.rlike(PAGE_ID_PATTERN), F.lit(False))
