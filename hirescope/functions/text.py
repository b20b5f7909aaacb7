"""Text expressions: blank tests, Unicode-aware trimming, case-insensitive search, HTML cleaning."""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters Python's str.strip()/str.split() treat as white space: Unicode White_Space
# plus the four information separators U+001C..U+001F.
WS_CLASS = r"[\s\x{1C}-\x{1F}]"
_LEADING_WS = r"(?U)^" + WS_CLASS + "+"
_TRAILING_WS = r"(?U)" + WS_CLASS + "+$"
_WS_RUN = r"(?U)" + WS_CLASS + "+"
# A markup tag as the boards' cleaners see it: '<', one or more non-'>' characters, '>'.
TAG_PATTERN = r"<[^>]+>"


def is_blank(col: Column) -> Column:
    """Null or the empty string (a value of only spaces is not blank)."""
    return col.isNull() | (col == F.lit(""))


def non_blank(col: Column) -> Column:
    return col.isNotNull() & (col != F.lit(""))


def strip_ws(col: Column) -> Column:
    """Remove Unicode white space at both ends, like Python's str.strip()."""
    return F.regexp_replace(F.regexp_replace(col, _LEADING_WS, ""), _TRAILING_WS, "")


def collapse_ws(col: Column) -> Column:
    """Turn each run of Unicode white space into one space and trim the ends."""
    return strip_ws(F.regexp_replace(col, _WS_RUN, " "))


def escape_like(text: str) -> str:
    """Make a search text usable as an ILIKE pattern where only % and _ are wildcards."""
    return text.replace("\\", "\\\\")


def ilike_contains(col: Column, text: str) -> Column:
    """``col ILIKE '%text%'`` with % and _ in text as wildcards and everything else literal.

    Case folding covers all Unicode letters.  A null column never matches.
    """
    return col.ilike("%" + escape_like(text) + "%")


def literal_contains_ci(col: Column, text: str) -> Column:
    """Literal (no wildcard) case-insensitive substring test."""
    return F.locate(text.lower(), F.lower(col)) > 0


def strip_tags_to_space(col: Column) -> Column:
    return F.regexp_replace(col, TAG_PATTERN, " ")


@F.pandas_udf(StringType())
def _unescape_entities(values: pd.Series) -> pd.Series:
    return values.map(lambda v: html.unescape(v) if isinstance(v, str) else v)


def decode_entities(col: Column) -> Column:
    """Decode HTML5 character references once (named, decimal, hex, legacy forms without ';').

    Only values holding an '&' cross to Python; the others stay in the JVM.
    """
    return F.coalesce(_unescape_entities(F.when(F.instr(col, "&") > 0, col)), col)


def clean_board_description(col: Column) -> Column:
    """Plain text of board HTML: tags become one space, entities are decoded once,
    no-break spaces become spaces and the ends are stripped.  Null gives ''."""
    spaced = strip_tags_to_space(F.coalesce(col, F.lit("")))
    decoded = decode_entities(spaced)
    return strip_ws(F.regexp_replace(decoded, "\u00a0", " "))


def display_text(col: Column) -> Column:
    """Listing text: tags removed, white space collapsed, entities kept as written; null gives ''."""
    return collapse_ws(F.regexp_replace(F.coalesce(col, F.lit("")), TAG_PATTERN, ""))


def preview(col: Column, width: int = 500) -> Column:
    """The text itself when it fits in ``width`` code points, else its first ``width`` plus '...'."""
    return F.when(F.length(col) <= width, col).otherwise(F.concat(F.substring(col, 1, width), F.lit("...")))


def python_str(col: Column, null_text: str = "None") -> Column:
    """Text of a value as Python's f-string would print it: null becomes 'None'."""
    return F.coalesce(col, F.lit(null_text))
