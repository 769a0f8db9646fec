"""Parsing ``user,colour`` vote lines.

A line is split at commas.  As with a split that drops trailing empty fields,
``u,`` and ``,`` have fewer than two fields and are bad records, while
``u,,red`` has three (its colour is empty and fails the allow-list).  Lines
without a comma are skipped; null lines are bad records.  User and colour are
lower-cased and not trimmed, later fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Colours a vote may name (compared after lower-casing).
ALLOWED_COLOURS = ["red", "green", "blue"]

NULL_LINE = "null_line"
MISSING_FIELD = "missing_field"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def bad_reason(line: str | Column) -> Column:
    """Reason a vote line is bad input, or null if it is not bad."""
    c = _c(line)
    no_trailing = F.rtrim(c, F.lit(","))
    return (F.when(c.isNull(), F.lit(NULL_LINE))
             .when(c.contains(",") & ~no_trailing.contains(","), F.lit(MISSING_FIELD)))


def vote_fields(line: str | Column) -> tuple[Column, Column]:
    """(user, colour) of a line: the first two comma fields, lower-cased."""
    parts = F.split(F.lower(_c(line)), ",", -1)
    return F.get(parts, 0), F.get(parts, 1)


def is_valid_vote(line: str | Column, allowed: list[str] = ALLOWED_COLOURS) -> Column:
    """True when the line is well formed and names an allowed colour."""
    c = _c(line)
    _, colour = vote_fields(c)
    return c.contains(",") & bad_reason(c).isNull() & colour.isin(*allowed)
