"""Column expressions that parse text records: edge lines, rank state, CSV graph files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexigraph.functions.text import UNICODE_SPACE_SPLIT, strip_control

# Rank text is a decimal or Java-style scientific number, optionally signed.
POSITIVE_NUMBER = r"^\+?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def edge_tokens(value: Column) -> Column:
    """Tokens of an edge-list line, or null when the line is no edge.

    The line is trimmed of characters up to U+0020; blank lines, ``#`` comments
    and lines with fewer than two whitespace-separated tokens give null.
    """
    v = strip_control(value)
    # The pattern to replace is compiled once, that of a split for each line unless it is a single character.
    toks = F.split(F.regexp_replace(v, UNICODE_SPACE_SPLIT, " "), " ", -1)
    keep = (v != F.lit("")) & ~v.startswith("#") & (F.size(toks) >= 2)
    return F.when(keep, toks)


def anchor_weight(third_token: Column) -> Column:
    """Weight of a link line: its third token when a positive finite number, else 1."""
    w = F.when(third_token.rlike(POSITIVE_NUMBER), third_token.try_cast("double"))
    return F.when(w.isNotNull() & (w > 0) & ~F.isnan(w) & (w < F.lit(float("inf"))), w).otherwise(F.lit(1.0))


def rank_fields(value: Column) -> Column:
    """Split a rank-state line at its first two tabs; null when it has fewer than two."""
    parts = F.split(value, "\t", 3)
    return F.when(F.size(parts) == 3, parts)


def comma_links(text: Column) -> Column:
    """Split comma-joined links, dropping empty pieces; order and repeats kept."""
    return F.filter(F.split(text, ",", -1), lambda t: t != F.lit(""))


def csv_fields(value: Column) -> Column:
    """Split a comma-separated line and strip each field of characters up to U+0020."""
    return F.transform(F.split(strip_control(value), ",", -1), strip_control)


def unquote(c: Column) -> Column:
    """Remove one pair of enclosing double quotes."""
    return F.when(
        (F.length(c) >= 2) & c.startswith('"') & c.endswith('"'),
        c.substr(F.lit(2), F.length(c) - 2),
    ).otherwise(c)
