"""Tokenizing text lines the way word counting sees them.

Lines are lower-cased, then split at every single space (U+0020).  Tabs, line
breaks, no-break spaces and punctuation stay inside tokens.  Leading and inner
empty tokens are kept (the empty word counts), trailing empty tokens are
dropped: an empty line gives one empty word, a line of only spaces gives none.

Everything is a built-in expression, so tokenizing stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = " "


def words(line: str | Column) -> Column:
    """Array of tokens of a line (null for a null line)."""
    c = F.col(line) if isinstance(line, str) else line
    lowered = F.lower(c)
    trimmed = F.rtrim(lowered)
    return (F.when(c.isNull(), F.lit(None))
             .when(c == "", F.array(F.lit("")))
             .when(trimmed == "", F.array().cast("array<string>"))
             .otherwise(F.split(trimmed, SEPARATOR, -1)))
