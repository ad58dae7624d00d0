"""Whitespace tokenising of free text.

Words are maximal runs of characters other than space, tab, line feed,
carriage return and form feed. Vertical tab, no-break space and ideographic
space are ordinary characters, case and punctuation are kept, and no word is
empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five delimiter characters: space, tab, LF, CR, form feed.
DELIMITERS = "[ \\t\\n\\r\\f]+"


def tokens(text: Column) -> Column:
    """Array of the words of ``text`` in order; empty for null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), DELIMITERS, -1), lambda w: w != "")
