"""Streaming word counts: running totals, time windows and per-window top words.

The transforms take a streaming DataFrame of lines and return an aggregated
streaming DataFrame; the same code runs on a batch DataFrame, which is how
the tests check a stream against its batch equivalent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.operators.text import explode_words

WINDOW = "1 minute"
SLIDE = "30 seconds"


def running_counts(lines: DataFrame, how: str = "normalised", line_col: str = "value") -> DataFrame:
    """Running ``(word, count)`` totals of the stream's tokens."""
    return explode_words(lines, line_col, how).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def windowed_counts(
    lines: DataFrame,
    time_col: str,
    size: str = WINDOW,
    slide: str | None = SLIDE,
    how: str = "normalised",
    line_col: str = "value",
    watermark: str | None = None,
) -> DataFrame:
    """Token counts per time window: ``(window_start, window_end, word, count)``.

    Windows are ``size`` long and start every ``slide`` (tumbling when
    ``slide`` is None or equal to ``size``), aligned to the epoch.  Rows with a
    null time are left out.  With ``watermark``, state for windows older than
    the latest time minus the delay is dropped, and so are rows that late.
    """
    timed = lines.where(F.col(time_col).isNotNull())
    if watermark:
        timed = timed.withWatermark(time_col, watermark)
    words = explode_words(timed, line_col, how, keep=[time_col])
    win = F.window(time_col, size, slide) if slide and slide != size else F.window(time_col, size)
    counts = words.groupBy(win.alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count"
    )


def top_per_window(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each window, ties by word: adds ``position``.

    For a batch of windowed counts (e.g. inside ``foreachBatch``); the filter
    on the row number is planned with a per-partition limit before the shuffle.
    """
    w = Window.partitionBy("window_start").orderBy(F.desc("count"), F.asc("word"))
    ranked = counts.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("position") <= k).select("window_start", "window_end", "position", "word", "count")


def ranked(counts: DataFrame) -> DataFrame:
    """Running counts ordered by count descending, then word (complete mode only)."""
    return counts.orderBy(F.desc("count"), F.asc("word"))


def ranked_windows(counts: DataFrame) -> DataFrame:
    """Windowed counts ordered by window, then count descending and word (complete mode only)."""
    return counts.orderBy("window_start", F.desc("count"), F.asc("word"))
