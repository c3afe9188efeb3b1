"""Word frequency operators over any DataFrame of lines, batch or streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.functions.text import tokenizer


def explode_words(lines: DataFrame, line_col: str = "value", how: str = "normalised", keep: list[str] | None = None) -> DataFrame:
    """One row per token of each line, in column ``word``; other columns in ``keep`` ride along."""
    tok = tokenizer(how)
    cols = [F.col(c) for c in (keep or [])]
    return lines.select(*cols, F.explode(tok(F.col(line_col))).alias("word"))


def word_counts(lines: DataFrame, line_col: str = "value", how: str = "normalised") -> DataFrame:
    """``(word, count)`` for every distinct token.

    Planned as a partial aggregation before the shuffle and a final one after,
    so a very frequent word costs one row per map task, not one per occurrence.
    """
    return explode_words(lines, line_col, how).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def by_frequency(counts: DataFrame) -> DataFrame:
    """Sort counts by count descending, then word ascending."""
    return counts.orderBy(F.desc("count"), F.asc("word"))


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words with positions 1..k (ties by word).

    ``orderBy().limit()`` plans as a take-ordered top-k: each task keeps its own
    best ``k`` and only those reach the final merge.
    """
    top = by_frequency(counts).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word"))).cast("int").alias("position"),
        "word",
        "count",
    )


def totals(counts: DataFrame) -> DataFrame:
    """One row: ``tokens`` (sum of counts) and ``words`` (distinct words)."""
    return counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("tokens"),
        F.count(F.lit(1)).alias("words"),
    )

