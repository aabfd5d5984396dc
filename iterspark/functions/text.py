"""Tokeniser expressions.

A token is a maximal run of characters other than space, TAB, LF, CR and form
feed.  Nothing else separates: no-break and ideographic spaces belong to the
token, and case, punctuation and Unicode form are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five separator characters: space, TAB, LF, CR, form feed.
SEPARATORS = " \t\n\r\f"
SEPARATOR_RUN = "[ \t\n\r\f]+"


def tokens(line: Column) -> Column:
    """Array of the tokens of a line, in order; empty for a blank line."""
    return F.filter(F.split(line, SEPARATOR_RUN, -1), lambda t: t != F.lit(""))
